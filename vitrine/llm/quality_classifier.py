"""Document quality classifier based on attention-based multiple instance learning.

Mean pooling over the full text would dilute a single low-quality page in a long document. Instead, each document is
a bag of passages, and gated attention (see `attention`) learns to weight them from document-level labels alone.
"""

import io
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm import attention, ragged
from vitrine.llm.batches import Columns, annotate
from vitrine.llm.labels import sample_labelled_docs
from vitrine.llm.words import hash_strings, matches, split_words, utf8_bytes
from vitrine.storage.scratch import materialize

PASSAGE_WORDS = 64
MAX_TRAINING_ROWS = 8_000
MAX_TRAINING_PASSAGES = 80_000
MAX_PASSAGES_PER_ROW = 1_000

# A passage is encoded as histograms of its words: by hashed spelling, by last character, by length, by shape,
# and by whether the word repeats an earlier one.
_SHAPES = (r"\p{Ll}", r"\p{Lu}", r"\pN", r"[^\pL\pN]", r"[^\pL\pN]{2}")
_BINS = _SPELLINGS, _ENDINGS, _LENGTHS, _, _ = (128, 64, 16, 2 ** len(_SHAPES), 8)
N_FEATURES = sum(_BINS) + 1


@dataclass(frozen=True)
class QualityModel:
    weights: attention.Weights
    passage_words: int
    training_passages: int = 0

    def measure(self, texts: pa.Array) -> Columns:
        features, offsets = encode_passages(texts, self.passage_words)
        output = attention.forward(self.weights, features, offsets)
        top_passages = np.lexsort((-output.attention, ragged.owners(offsets)))[
            offsets[:-1]
        ]
        return {
            "score": attention.sigmoid(output.margins),
            "n_passages": np.diff(offsets),
            "key_passage": top_passages - offsets[:-1],
            "key_attention": output.attention[top_passages],
        }


def score_quality(
    docs: DataFrame, model: QualityModel, passthrough_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return `passthrough_cols` and `score`, the probability that the full text is high quality, for each row.

    Also returns `n_passages`, `key_passage` (the zero-based index of the passage with the highest attention weight)
    and `key_attention` (that weight). Scores depend only on the text, so duplicate rows get the same score and ids
    may be null. Null or blank text is treated as one empty passage.
    """
    return annotate(
        docs,
        model.measure,
        "score double, n_passages long, key_passage long, key_attention double",
        passthrough_cols,
    )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_passages: int = MAX_TRAINING_PASSAGES,
    max_passages_per_row: int = MAX_PASSAGES_PER_ROW,
    passage_words: int = PASSAGE_WORDS,
) -> QualityModel:
    """Train on a random sample of whole labelled documents, capped at `max_rows` rows and `max_passages` passages.

    `labels` has columns `doc_id` and `label` (1 for high quality). Feature extraction is distributed, and the small
    network is fitted in a single task. Documents with more than `max_passages_per_row` passages are excluded so they
    cannot dominate the sample, but are still scored in full. With no labels, the model scores every text 0.5.
    """
    sample_df = sample_labelled_docs(docs, labels, max_rows).withColumn(
        "draw", F.xxhash64("doc_id")
    )
    bags_df = annotate(
        sample_df,
        partial(_encode_bags, passage_words),
        "n_passages long, passages binary",
        ["draw", "label"],
    )
    bags_df = materialize(
        bags_df.filter(F.col("n_passages") <= min(max_passages, max_passages_per_row))
    )
    sample_keys, bag_sizes = (
        column.to_numpy()
        for column in bags_df.select("draw", "n_passages").toArrow().sort_by("draw")
    )
    if not len(sample_keys):
        return QualityModel(
            attention.initialize_weights(N_FEATURES, np.random.default_rng(0)),
            passage_words,
        )
    train_df = bags_df.filter(
        F.col("draw") <= int(sample_keys[np.cumsum(bag_sizes) <= max_passages][-1])
    )
    schema = "weights binary, n_passages long"
    weights, n_passages = train_df.groupBy().applyInArrow(_fit, schema).first()
    return QualityModel(
        attention.Weights(**np.load(io.BytesIO(weights))), passage_words, n_passages
    )


def encode_passages(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts evenly into passages of at most `passage_words` words. Return their features and per-text offsets."""
    words = split_words(texts)
    n_words = words.counts()
    n_passages = np.maximum(-(-n_words // passage_words), 1)
    offsets = ragged.lengths_to_offsets(n_passages)
    text_ids = ragged.owners(words.offsets)
    passage_ids = (
        offsets[text_ids]
        + ragged.places(words.offsets) * n_passages[text_ids] // n_words[text_ids]
    )

    classes = [
        *(lookup[words.ids] for lookup in _compute_word_classes(words.vocabulary)),
        _compute_repeat_flags(words.ids, passage_ids),
    ]
    histograms = [
        np.bincount(passage_ids * n_bins + bin_ids, minlength=offsets[-1] * n_bins)
        .reshape(-1, n_bins)
        .astype(np.float32)
        for bin_ids, n_bins in zip(classes, _BINS)
    ]
    sizes = np.bincount(passage_ids, minlength=offsets[-1]).astype(np.float32)[:, None]
    return (
        np.hstack(
            [
                np.sqrt(np.hstack(histograms) / np.maximum(sizes, 1)),
                sizes / passage_words,
            ]
        ),
        offsets,
    )


def _compute_word_classes(vocabulary: pa.Array) -> list[np.ndarray]:
    data, offsets = utf8_bytes(vocabulary)
    last_byte = np.append(0, data)[offsets[1:]].astype(np.int64)
    is_letter = (last_byte > 127) | ((last_byte | 32) >= ord("a")) & (
        (last_byte | 32) <= ord("z")
    )
    return [
        (hash_strings(pc.utf8_lower(vocabulary)) % _SPELLINGS).astype(np.int64),
        last_byte % (_ENDINGS // 2) + is_letter * (_ENDINGS // 2),
        np.minimum(pc.utf8_length(vocabulary).to_numpy(), _LENGTHS - 1),
        sum(
            matches(vocabulary, shape).astype(np.int64) << bit
            for bit, shape in enumerate(_SHAPES)
        ),
    ]


def _compute_repeat_flags(word_ids: np.ndarray, passage_ids: np.ndarray) -> np.ndarray:
    """Return three bit flags per word: equal to the previous word, the word two back, or any other in its passage."""
    passage_word_ids = ragged.factorize(passage_ids << 32 | word_ids)
    flags = (np.bincount(passage_word_ids)[passage_word_ids] > 1) * 4
    for lag in (1, 2):
        flags[lag:] += (passage_word_ids[lag:] == passage_word_ids[:-lag]) * lag
    return flags


def _encode_bags(passage_words: int, texts: pa.Array) -> Columns:
    features, offsets = encode_passages(texts, passage_words)
    bags = np.split(features.astype(np.float16), offsets[1:-1])
    return {"n_passages": np.diff(offsets), "passages": [bag.tobytes() for bag in bags]}


def _fit(bags: pa.Table) -> pa.Table:
    bags = bags.sort_by("draw")
    features = np.frombuffer(
        b"".join(bags["passages"].to_pylist()), np.float16
    ).reshape(-1, N_FEATURES)
    weights = attention.train(
        features,
        ragged.lengths_to_offsets(bags["n_passages"].to_numpy()),
        bags["label"].to_numpy(),
    )
    np.savez(buffer := io.BytesIO(), **weights._asdict())
    return pa.table({"weights": [buffer.getvalue()], "n_passages": [len(features)]})
