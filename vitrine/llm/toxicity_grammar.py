"""A weighted finite-state grammar for detecting abusive clauses.

A lexicon tags each word. Five small transducers are composed into one, which reads the tags of a clause:

- insult: marks an insulting word as an attack;
- threat: marks an attack when a violent verb is an imperative or follows an intent word, and a target follows it;
- target: upweights a clause that is directed at a person;
- negation: downweights an attack that closely follows a negation;
- reported speech: downweights an attack that is quoted or attributed to someone else.

For example, "you are an idiot" scores higher than "idiot", which scores higher than "he called me an idiot" and
"you are not an idiot". "I will kill you" is a threat, while "kill the process" does not match.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vitrine.llm import ragged
from vitrine.llm.transducers import ArcTables, Transducer, compose, build_arc_tables
from vitrine.llm.words import Words, matches, split_words

TAGS = (
    OTHER,
    INSULT,
    VIOLENCE,
    INTENT,
    ADDRESSEE,
    PERSON,
    NEGATION,
    REPORT,
    QUOTE,
    BREAK,
    ATTACK,
) = range(11)

# English lexicon for each tag, lowercased and without apostrophes.
ENGLISH = {
    INSULT: (
        "asshole assholes bastard bastards bitch bitches clown clowns cretin cretins disgusting dumb dumbass idiot "
        "idiotic idiots imbecile imbeciles jerk jerks loser losers moron moronic morons pathetic scum scumbag "
        "scumbags stupid trash vermin worthless"
    ),
    VIOLENCE: "beat burn choke destroy hang hurt kill murder punch rape shoot stab strangle torture",
    INTENT: "going gonna ill shall should wanna want will",
    ADDRESSEE: "u ya you your youre yours yourself yourselves",
    PERSON: "he her hes him she shes them they theyre",
    NEGATION: "aint arent cannot cant didnt doesnt dont hardly isnt never no nobody not wasnt werent wont wouldnt",
    REPORT: "according alleged called calling calls claimed claims quoted reported said says shouted told wrote yelled",
    QUOTE: '"',
    BREAK: ". although but however whereas",
}

THREAT_WEIGHT = 3.0
TARGET_WEIGHTS = {ADDRESSEE: 2.0, PERSON: 1.3}
NEGATED_WEIGHT = 0.1
REPORTED_WEIGHT = 0.25
# Scope, in words, of an intent word, a violent verb and a negation.
INTENT_REACH = 3
VIOLENCE_REACH = 3
NEGATION_REACH = 4

STEM_LENGTHS = range(4, 9)


class Clauses(NamedTuple):
    """Clauses that contain an attack: the text index, start and stop offsets into `Words`, and score of each."""

    owners: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    scores: np.ndarray


def clause_transducer() -> ArcTables:
    cascade = (
        Transducer(None, _insult_transition),
        Transducer((1, 0), _threat_transition),
        Transducer(1.0, _target_transition, final_weight=lambda weight: weight),
        Transducer(0, _negation_transition),
        Transducer((False, False), _reported_speech_transition),
    )
    return build_arc_tables(compose(*cascade), TAGS)


@dataclass(frozen=True)
class Grammar:
    """Clause matcher. `learned` maps extra insults to weights; keys ending in `*` are stems, others are whole words."""

    lexicon: Mapping[int, str] = field(default_factory=lambda: ENGLISH)
    learned: Mapping[str, float] = field(default_factory=dict)
    transducer: ArcTables = field(default_factory=clause_transducer)

    def match(self, words: Words) -> Clauses:
        """Run the transducer over every clause that contains an insult or a violent verb."""
        vocab_tags, vocab_weights = self._tag(words.vocabulary)
        tags = vocab_tags[words.ids]
        boundaries = np.append(True, tags == BREAK)
        boundaries[words.offsets] = True
        boundaries = np.flatnonzero(boundaries)
        triggers = np.flatnonzero((tags == INSULT) | (tags == VIOLENCE))
        clause_idx, _ = ragged.count_by_key(
            np.searchsorted(boundaries, triggers, "right")
        )
        starts = boundaries[clause_idx - 1]
        stops = boundaries[clause_idx]

        idx = ragged.concat_ranges(starts, stops - starts)
        offsets = ragged.lengths_to_offsets(stops - starts)
        outputs, weights, final_weights = self.transducer.run(tags[idx], offsets)
        scores = final_weights * ragged.segment_sums(
            (outputs == ATTACK) * weights * vocab_weights[words.ids[idx]],
            offsets,
            float,
        )
        text_idx = np.searchsorted(words.offsets, starts, "right") - 1
        return Clauses(
            *(column[scores > 0] for column in (text_idx, starts, stops, scores))
        )

    def _tag(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the tag and weight of each word. The lexicon takes precedence over learned insults."""
        tag_by_word = {
            word: tag for tag, words in self.lexicon.items() for word in words.split()
        }
        tags = lookup_values(vocabulary, tag_by_word, OTHER).astype(np.int8)
        weights = np.zeros(len(vocabulary))
        if self.learned:
            word_ids, forms = word_forms(vocabulary)
            np.maximum.at(weights, word_ids, lookup_values(forms, self.learned, 0.0))
        is_learned = (tags == OTHER) & (weights > 0)
        return np.where(is_learned, np.int8(INSULT), tags), np.where(
            is_learned, weights, 1.0
        )


def split_clause_words(texts: pa.Array) -> Words:
    """Tokenize into lowercase words, normalizing quotation marks to `"` and sentence or line terminators to `.`."""
    substitutions = (
        (r"['’]", ""),
        (r"[^\pL\pM\pN .!?;\n\"“”„«»。]+", " "),
        (r"[\"“”„«»]", ' " '),
        (r"[.!?;\n。]+", " . "),
    )
    texts = pc.utf8_lower(texts)
    for pattern, replacement in substitutions:
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    return split_words(texts)


def word_forms(vocabulary: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return (word ids, forms) for the lexicon entries that could match each word: itself and its stems with a `*`."""
    vocabulary = vocabulary.cast(pa.string())
    lengths = np.where(
        matches(vocabulary, r"^\pL"), pc.utf8_length(vocabulary).to_numpy(), 0
    )
    word_ids = [np.flatnonzero(lengths >= n) for n in (1, *STEM_LENGTHS)]
    stems = (
        pc.utf8_slice_codeunits(vocabulary.take(ids), 0, n)
        for ids, n in zip(word_ids[1:], STEM_LENGTHS)
    )
    stem_patterns = [pc.binary_join_element_wise(stem, "*", "") for stem in stems]
    return np.concatenate(word_ids), pa.concat_arrays(
        [vocabulary.take(word_ids[0]), *stem_patterns]
    )


def lookup_values(
    keys: pa.Array, mapping: Mapping[str, float], default: float
) -> np.ndarray:
    indices = (
        pc.index_in(keys, pa.array(list(mapping), keys.type))
        .fill_null(len(mapping))
        .to_numpy()
    )
    return np.array([*mapping.values(), default])[indices]


def _insult_transition(state: None, tag: int) -> tuple[None, int, float]:
    return state, ATTACK if tag == INSULT else tag, 1.0


def _threat_transition(
    state: tuple[int, int], tag: int
) -> tuple[tuple[int, int], int, float]:
    """Track the remaining scope of an intent word and a violent verb. Intent scope starts at 1 to match imperatives."""
    intent_scope, verb_scope = state
    if verb_scope and tag in TARGET_WEIGHTS:
        return (0, 0), ATTACK, THREAT_WEIGHT * TARGET_WEIGHTS[tag]
    if tag == VIOLENCE and intent_scope:
        return (0, VIOLENCE_REACH), tag, 1.0
    return (
        (
            INTENT_REACH if tag == INTENT else max(intent_scope - 1, 0),
            max(verb_scope - 1, 0),
        ),
        tag,
        1.0,
    )


def _target_transition(weight: float, tag: int) -> tuple[float, int, float]:
    """Track the highest target weight seen so far, which becomes the clause's final weight."""
    return max(weight, TARGET_WEIGHTS.get(tag, 1.0)), tag, 1.0


def _negation_transition(reach: int, tag: int) -> tuple[int, int, float]:
    next_state = NEGATION_REACH if tag == NEGATION else max(reach - 1, 0)
    return next_state, tag, NEGATED_WEIGHT if reach and tag == ATTACK else 1.0


def _reported_speech_transition(
    state: tuple[bool, bool], tag: int
) -> tuple[tuple[bool, bool], int, float]:
    """Downweight quoted or reported attacks. A reporting verb applies until the clause end or next quotation mark."""
    is_reported, is_quoted = state
    if tag == QUOTE:
        return (False, not is_quoted), tag, 1.0
    return (
        (is_reported or tag == REPORT, is_quoted),
        tag,
        REPORTED_WEIGHT if tag == ATTACK and any(state) else 1.0,
    )
