"""Per-document text statistics used as inputs to the quality rules."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from vitrine.llm import ragged
from vitrine.llm.batches import Columns, annotate
from vitrine.llm.words import Words, matches, split_words, utf8_bytes

SIGNALS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words inside a window of three that occurs more than once",
    "n_lines": "lines with a word",
    "n_sentence_lines": "lines that end as a sentence does",
    "n_letter_words": "words with a letter",
    "n_capital_words": "words of two or more letters, all capitals",
    "n_decorated_words": "words with a run of punctuation marks",
    "n_stutters": "words that equal the word before",
    "n_distinct_pairs": "different pairs of neighbouring words",
    "top_word_count": "occurrences of the commonest word",
}

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_WORD_PATTERNS = {
    "n_letter_words": r"\pL",
    "n_capital_words": r"^\PL*\p{Lu}{2,}\PL*$",
    "n_decorated_words": r"[!?#*$%&|<>=~^]{2}",
}


def compute_quality_signals(
    docs: DataFrame, passthrough_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return `passthrough_cols` and the `SIGNALS` of each full text. All signals are zero for null or blank text."""
    return annotate(
        docs,
        _compute_batch_signals,
        ", ".join(f"{name} long" for name in SIGNALS),
        passthrough_cols,
    )


def _compute_batch_signals(texts: pa.Array) -> Columns:
    words = split_words(texts)
    data, offsets = utf8_bytes(words.vocabulary)
    per_word = {
        name: matches(words.vocabulary, pattern)
        for name, pattern in _WORD_PATTERNS.items()
    }
    per_word["word_chars"] = pc.utf8_length(words.vocabulary).to_numpy()
    per_word["n_symbols"] = ragged.segment_sums(_IS_SYMBOL[data], offsets)
    totals = {
        name: ragged.segment_sums(values[words.ids], words.offsets)
        for name, values in per_word.items()
    }
    return {
        "n_words": words.counts(),
        **totals,
        **_compute_repetition_signals(words),
        **_compute_line_signals(texts),
    }


def _compute_repetition_signals(words: Words) -> Columns:
    """Compute repetition counts by assigning an id to each distinct unigram, bigram and trigram within a text."""
    vocab_size = len(words.vocabulary)
    positions = ragged.places(words.offsets)
    text_ids = ragged.owners(words.offsets)
    unigrams = ragged.factorize(text_ids * vocab_size + words.ids)
    bigram_ends = np.flatnonzero(positions >= 1)
    bigrams = ragged.factorize(
        unigrams[bigram_ends] * vocab_size + words.ids[bigram_ends - 1]
    )
    trigram_ends = bigram_ends[positions[bigram_ends] >= 2]
    trigrams = ragged.factorize(
        bigrams[positions[bigram_ends] >= 2] * vocab_size + words.ids[trigram_ends - 2]
    )

    is_repeated = np.zeros(len(positions), bool)
    repeated_trigram_ends = trigram_ends[np.bincount(trigrams)[trigrams] > 1]
    for lag in range(3):
        is_repeated[repeated_trigram_ends - lag] = True
    top_counts = np.zeros(len(words.offsets) - 1, np.int64)
    np.maximum.at(top_counts, text_ids, np.bincount(unigrams)[unigrams])
    bigram_text_ids = np.zeros(bigrams.max(initial=-1) + 1, np.int64)
    bigram_text_ids[bigrams] = text_ids[bigram_ends]
    return {
        "n_repeat_words": ragged.segment_sums(is_repeated, words.offsets),
        "n_stutters": np.bincount(
            text_ids[bigram_ends[unigrams[bigram_ends] == unigrams[bigram_ends - 1]]],
            minlength=len(top_counts),
        ),
        "n_distinct_pairs": np.bincount(bigram_text_ids, minlength=len(top_counts)),
        "top_word_count": top_counts,
    }


def _compute_line_signals(texts: pa.Array) -> Columns:
    lines_per_text = pc.split_pattern(texts, "\n")
    offsets = ragged.lengths_to_offsets(lines_per_text.value_lengths().to_numpy())
    lines = lines_per_text.flatten().dictionary_encode()
    line_ids = lines.indices.to_numpy()
    dictionary_size = len(lines.dictionary)
    is_nonblank = matches(lines.dictionary, r"[^\x20\x09-\x0D]")[line_ids]
    distinct_keys, _ = ragged.count_by_key(
        (ragged.owners(offsets) * dictionary_size + line_ids)[is_nonblank]
    )
    n_lines = ragged.segment_sums(is_nonblank, offsets)
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines
        - np.bincount(distinct_keys // dictionary_size, minlength=len(texts)),
        "n_sentence_lines": ragged.segment_sums(
            matches(lines.dictionary, r"[.!?。][\"'”)]?\s*$")[line_ids], offsets
        ),
    }
