"""Toxicity scoring based on grammar-matched clauses, with insult terms and calibration learned from labels."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm import ragged
from vitrine.llm.batches import Columns, annotate, map_batches
from vitrine.llm.labels import sample_labelled_docs
from vitrine.llm.toxicity_grammar import INSULT, Grammar, split_clause_words, word_forms
from vitrine.llm.words import hash_ngrams, to_python_strings
from vitrine.operators.frames import union_by_name
from vitrine.storage.scratch import materialize

MAX_TRAINING_ROWS = 20_000
# Approximate number of candidate words and stems sent to the executors in each pass over the sample.
FORMS_PER_PASS = 200_000
# Number of insults considered sufficient to explain a toxic label.
INSULTS_PER_LABEL = 3
# Assumed fraction of an insult's occurrences that are in toxic texts. A word or stem is learned as an insult if the
# log-likelihood ratio of this hypothesis against the base rate is at least `MIN_EVIDENCE`.
INSULT_PRECISION = 0.8
MIN_EVIDENCE = 7.0
# Prior coefficients for the log-odds of toxicity: the intercept, then the two weights for `_build_features`.
PRIOR_CALIBRATION = (-4.0, 2.0, 1.5)
PRIOR_STRENGTH = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity scorer that detects English abuse by default. Use `fit_toxicity` to adapt it to a corpus."""

    grammar: Grammar = field(default_factory=Grammar)
    calibration: Sequence[float] = PRIOR_CALIBRATION

    def measure(self, texts: pa.Array) -> Columns:
        words = split_clause_words(texts)
        clauses = self.grammar.match(words)
        weight = np.bincount(clauses.owners, clauses.scores, len(texts))
        worst_clauses: list[str | None] = [None] * len(texts)
        order = np.lexsort((-clauses.scores, clauses.owners))
        for idx in order[ragged.find_run_offsets(clauses.owners)[:-1]]:
            clause = words.vocabulary.take(
                words.ids[clauses.starts[idx] : clauses.stops[idx]]
            )
            worst_clauses[clauses.owners[idx]] = " ".join(to_python_strings(clause))
        return {
            "score": _sigmoid(
                _build_features(weight, words.counts()) @ np.array(self.calibration)
            ),
            "n_words": words.counts(),
            "n_clauses": np.bincount(clauses.owners, minlength=len(texts)),
            "clause_weight": weight,
            "worst_clause": worst_clauses,
        }


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, passthrough_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return `passthrough_cols` and `score`, the probability that the whole text is toxic, for each row.

    Also returns the diagnostics `n_words`, `n_clauses` (matched), `clause_weight` (their total) and `worst_clause`.
    Scores depend only on the text, so duplicates score the same and ids may be null. Null or empty text has no matches.
    """
    ddl = "score double, n_words long, n_clauses long, clause_weight double, worst_clause string"
    return annotate(docs, model.measure, ddl, passthrough_cols)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, max_score: float = 0.5
) -> DataFrame:
    """Keep the rows that score below `max_score`, preserving all columns. Does not trigger a shuffle."""
    safe_names = [
        name if name == "text" else f"column_{i}" for i, name in enumerate(docs.columns)
    ]
    scored = score_toxicity(docs.toDF(*safe_names), model, safe_names)
    return (
        scored.where(F.col("score") < max_score).select(*safe_names).toDF(*docs.columns)
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    grammar: Grammar | None = None,
) -> ToxicityModel:
    """Learn insult terms in any language and calibrate the score, using at most `max_rows` labelled texts.

    `labels` has the columns `doc_id` and `label` (1 for toxic). Returns the default model if there are no labels.
    """
    sample = materialize(sample_labelled_docs(docs, labels, max_rows))
    grammar = grammar or Grammar()
    grammar = replace(
        grammar, learned={**grammar.learned, **_learn_insults(sample, grammar)}
    )
    scored = score_toxicity(sample, ToxicityModel(grammar), ["label"]).select(
        "label", "clause_weight", "n_words"
    )
    label, weight, n_words = (
        column.to_numpy()
        for column in scored.orderBy(*scored.columns).limit(max_rows).toArrow()
    )
    return ToxicityModel(grammar, _calibrate(_build_features(weight, n_words), label))


def _learn_insults(sample: DataFrame, grammar: Grammar) -> dict[str, float]:
    """Score candidate forms by log-likelihood ratio (LLR) in Spark, then select among those meeting the threshold."""
    n_texts, n_toxic = sample.selectExpr("count(*)", "count_if(label = 1)").first()
    base_rate = min((n_toxic + 1) / (n_texts + 2), INSULT_PRECISION)
    toxic_llr = math.log(INSULT_PRECISION / base_rate)
    clean_llr = math.log((1 - INSULT_PRECISION) / (1 - base_rate))

    is_known = F.col("form").isin(grammar.lexicon.get(INSULT, "").split())
    batch_counts = map_batches(
        sample,
        partial(map, _count_forms),
        "form string, toxic long, clean long",
        8 << 20,
    )
    totals = batch_counts.groupBy("form").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    candidates = materialize(
        totals.where(is_known | F.expr("toxic >= 3 AND 2 * toxic > clean")).select(
            "form"
        )
    )

    occurrences = materialize(_compute_occurrence_weights(sample, candidates))
    evidence = F.sum(
        F.col("share") * F.when(F.col("toxic"), toxic_llr).otherwise(clean_llr)
    ).alias("evidence")
    eligible_forms = (
        occurrences.groupBy("form")
        .agg(evidence)
        .where(is_known | (F.col("evidence") >= MIN_EVIDENCE))
    )
    pdf = (
        occurrences.join(eligible_forms, "form", "left_semi")
        .withColumn("known", is_known)
        .toArrow()
        .to_pandas()
    )
    return _select_insult_forms(pdf, toxic_llr, clean_llr)


def _compute_occurrence_weights(sample: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the `toxic` flag, occurrence count `n` and evidence weight `share` per `form`, `word` and `doc_id`.

    Contexts are deduplicated and each text contributes at most `INSULTS_PER_LABEL` occurrences per form, so that
    neither duplicate content nor a single text's topic makes an ordinary word look abusive.
    """
    n_passes = candidates.count() // FORMS_PER_PASS + 1

    def scan_bucket(bucket: int) -> DataFrame:
        forms = candidates.where(
            F.pmod(F.xxhash64("form"), F.lit(n_passes)) == bucket
        ).toArrow()["form"]
        ddl = "form string, word long, context long, toxic boolean, doc_id long"
        return map_batches(
            sample,
            partial(map, partial(_find_occurrences, forms.combine_chunks())),
            ddl,
        )

    occurrences = union_by_name(map(scan_bucket, range(n_passes)))
    contexts = occurrences.groupBy("form", "word", "context", "toxic").agg(
        F.min("doc_id").alias("doc_id")
    )
    counts = contexts.groupBy("form", "word", "doc_id", "toxic").agg(
        F.count("*").alias("n")
    )
    doc_total = F.sum("n").over(Window.partitionBy("form", "doc_id"))
    return counts.withColumn(
        "share", F.col("n") * F.least(F.lit(1), INSULTS_PER_LABEL / doc_total)
    )


def _count_forms(batch: pa.RecordBatch) -> Columns:
    """Count each word and stem in toxic and in clean texts. A word is counted at most once per text."""
    words = split_clause_words(batch["text"])
    text_word_pairs, _ = ragged.count_by_key(
        ragged.owners(words.offsets) << 32 | words.ids
    )
    is_toxic = batch["label"].to_numpy()[text_word_pairs >> 32] == 1
    word_ids, forms = word_forms(words.vocabulary)
    forms = forms.dictionary_encode()

    def count(mask: np.ndarray) -> np.ndarray:
        word_counts = np.bincount(
            text_word_pairs[mask] & 0xFFFFFFFF, minlength=len(words.vocabulary)
        )
        return np.bincount(forms.indices.to_numpy(), word_counts[word_ids]).astype(
            np.int64
        )

    return {
        "form": forms.dictionary,
        "toxic": count(is_toxic),
        "clean": count(~is_toxic),
    }


def _find_occurrences(candidates: pa.Array, batch: pa.RecordBatch) -> Columns:
    """Find every occurrence of a candidate form, with hashes of the word and of the trigram centred on it."""
    words = split_clause_words(batch["text"])
    word_ids, forms = word_forms(words.vocabulary)
    form_ids = pc.index_in(forms, candidates).fill_null(-1).to_numpy()
    word_form_pairs = np.sort(word_ids[form_ids >= 0] << 32 | form_ids[form_ids >= 0])
    word_offsets = np.searchsorted(
        word_form_pairs, np.arange(len(words.vocabulary) + 1) << 32
    )
    form_ids, form_offsets = ragged.take(
        word_form_pairs & 0xFFFFFFFF, word_offsets, words.ids
    )
    positions = ragged.owners(form_offsets)
    hashes = words.hashes()
    text_idx = ragged.owners(words.offsets)[positions]
    padded_hashes = np.insert(hashes, words.offsets, 0)
    contexts, _ = hash_ngrams(padded_hashes, np.array([0, len(padded_hashes)]), 3)
    return {
        "form": candidates.take(form_ids),
        "word": hashes.view(np.int64)[positions],
        "context": contexts.view(np.int64)[positions + text_idx],
        "toxic": batch["label"].to_numpy()[text_idx] == 1,
        "doc_id": batch["doc_id"].take(text_idx),
    }


def _select_insult_forms(
    pdf: pd.DataFrame, toxic_llr: float, clean_llr: float
) -> dict[str, float]:
    """Greedily select the form with the most evidence among unmatched words, and map each selection to its precision.

    Occurrences in a text whose toxic label is already explained get half weight. Ties go to the longest form, which
    is the most conservative choice.
    """
    forms = sorted(set(pdf.form), key=lambda form: (-len(form), form))
    text_idx, doc_ids = pd.factorize(pdf.doc_id)
    pdf = pdf.assign(form=pd.Index(forms).get_indexer(pdf.form), text=text_idx)
    selected = {}
    matched = pdf[pdf.known]
    n_insults = np.zeros(len(doc_ids))
    while True:
        n_insults += np.bincount(matched.text, matched.n, len(doc_ids))
        pdf = pdf[~pdf.word.isin(matched.word)]
        discounted_llr = np.where(
            n_insults[pdf.text] < INSULTS_PER_LABEL, toxic_llr, toxic_llr / 2
        )
        evidence = np.bincount(
            pdf.form, pdf.share * np.where(pdf.toxic, discounted_llr, clean_llr), 1
        ).round(6)
        if evidence.max() < MIN_EVIDENCE:
            return selected
        matched = pdf[pdf.form == evidence.argmax()]
        selected[forms[evidence.argmax()]] = float(
            matched.n[matched.toxic].sum() / (matched.n.sum() + 1)
        )


def _build_features(weight: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Build the feature matrix: intercept, log clause weight, and log smoothed clause weight per 100 words."""
    return np.column_stack(
        [
            np.ones(len(weight)),
            np.log1p(weight),
            np.log1p(100 * weight / (n_words + 20)),
        ]
    )


def _calibrate(
    features: np.ndarray, labels: np.ndarray, tolerance: float = 1e-9
) -> tuple[float, ...]:
    """Fit a logistic regression, L2-regularized towards the prior, by Newton's method with backtracking line search."""
    weights = prior = np.array(PRIOR_CALIBRATION)

    def loss(candidate: np.ndarray) -> float:
        logits = features @ candidate
        penalty = PRIOR_STRENGTH * math.dist(candidate, prior) ** 2 / 2
        return (np.logaddexp(0, logits) - labels * logits).sum() + penalty

    while True:
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (probs - labels) + PRIOR_STRENGTH * (weights - prior)
        step = np.linalg.solve(
            features.T * (probs * (1 - probs)) @ features + PRIOR_STRENGTH * np.eye(3),
            gradient,
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        if loss(weights) - loss(weights - step) < tolerance:
            return tuple(weights.tolist())
        weights = weights - step


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
