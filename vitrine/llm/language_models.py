"""Language models that are trained on a whole corpus and scored with `count_models.score_texts`.

Both models treat null texts as empty and do not deduplicate rows. An empty corpus yields a uniform distribution.
`score_adaptively` needs no training because it learns from each text while encoding it.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm import ragged
from vitrine.llm.adaptive_trie import adaptive_code_lengths
from vitrine.llm.batches import Columns, annotate
from vitrine.llm.context_trie import Level, code_lengths
from vitrine.llm.count_models import count_keys
from vitrine.llm.words import split_words, utf8_bytes

# This byte never occurs in UTF-8. It pads the context before a text and serves as the end-of-text marker.
BOUNDARY = 0xFF
# The trunk (the trie's top levels) covers contexts of up to two bytes: at most 2 ** 24 n-grams for any corpus.
TRUNK_ORDER = 2
GRAMS_PER_TASK = 100_000


class PpmModel:
    """Pretrained byte-level prediction by partial matching (PPM) model, with contexts of up to `order` bytes.

    Outputs `bits`, the code length of a text including its end marker, and `n_symbols`, the byte count plus one.

    The trie is stored as a count table, and its trunk is sent to every task. Each subtree below the trunk contains
    the contexts that end in the same three bytes, and is rebuilt by a single task when code lengths are needed.
    At order 4, a subtree has at most 2 ** 16 n-grams.
    """

    def __init__(self, docs: DataFrame, order: int = 4):
        if not TRUNK_ORDER < order <= 6:
            raise ValueError("the order must be from 3 to 6")
        self.order = order
        self.keys_of = partial(_extract_byte_ngrams, order)
        self.counts = count_keys(docs, self.keys_of)
        trunk_counts = (
            self.counts.groupBy(F.pmod("key", F.lit(256 ** (TRUNK_ORDER + 1))))
            .agg(F.sum("count"))
            .toArrow()
        )
        trunk = Level(*(column.to_numpy() for column in trunk_counts))
        self._trunk = [trunk.shortened(length) for length in range(TRUNK_ORDER + 1)]
        self._n_tasks = (
            self.counts.count() // GRAMS_PER_TASK
            + docs.sparkSession.sparkContext.defaultParallelism
        )

    def values(self, keys: DataFrame) -> DataFrame:
        rows = self.counts.unionByName(keys.select("key", F.lit(0).alias("count")))
        subtree = F.pmod(F.shiftright("key", 8), F.lit(256 ** (TRUNK_ORDER + 1)))
        compute_bits = partial(_compute_subtree_code_lengths, self._trunk, self.order)
        tasks = rows.withColumn(
            "task", F.pmod(F.xxhash64(subtree), F.lit(self._n_tasks))
        ).groupBy("task")
        return tasks.applyInArrow(
            lambda ngrams: compute_bits(ngrams), "key long, bits double, n_symbols long"
        )


class UnigramModel:
    """Baseline unigram model with add-k smoothing, over lowercased words and one end marker per text.

    Each token has probability (count + k) / (total + k * (distinct + 1)). Outputs `n_tokens`, `n_known` (the number
    of tokens seen in training) and `log10_probability`.
    """

    def __init__(self, docs: DataFrame, smoothing: float = 0.5):
        self.smoothing = smoothing
        self.keys_of = _hash_words
        self.counts = count_keys(docs, self.keys_of)
        self.n_distinct, self.n_tokens = self.counts.selectExpr(
            "count(*)", "nvl(sum(count), 0)"
        ).first()

    def values(self, keys: DataFrame) -> DataFrame:
        probability = (F.col("count") + self.smoothing) / (
            self.n_tokens + self.smoothing * (self.n_distinct + 1)
        )
        return keys.select(
            "key",
            F.lit(1).cast("long").alias("n_tokens"),
            (F.col("count") > 0).cast("long").alias("n_known"),
            F.log10(probability).alias("log10_probability"),
        )


def score_adaptively(
    docs: DataFrame, order: int = 4, passthrough_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Score each text with an adaptive trie built from that text alone, without a shuffle.

    Returns `passthrough_cols` plus `bits` and `n_symbols` as defined in `PpmModel`. Low bits per symbol indicate
    repetitive text, and high values indicate noise. A null or empty text scores eight bits for its end marker.
    Null ids and duplicate rows pass through, and empty input produces no rows.
    """
    if not 1 <= order <= 6:
        raise ValueError("the order must be from 1 to 6")
    return annotate(
        docs,
        partial(_compute_adaptive_bits, order),
        "bits double, n_symbols long",
        passthrough_cols,
        batch_bytes=256 << 10,
    )


def _compute_adaptive_bits(order: int, texts: pa.Array) -> Columns:
    ngrams, offsets = _extract_byte_ngrams(order, texts)
    bits = adaptive_code_lengths(ngrams, offsets, order)
    return {
        "bits": ragged.segment_sums(bits, offsets, float),
        "n_symbols": np.diff(offsets),
    }


def _extract_byte_ngrams(order: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = utf8_bytes(texts)
    padded = np.insert(
        data, np.append(np.zeros(8 - order, int), np.repeat(offsets, order)), BOUNDARY
    )
    # View each 8-byte sliding window as one integer. Window i ends at byte i after the leading padding.
    windows = np.ndarray(len(padded) - 8, ">i8", padded, offset=1, strides=1)
    ends = offsets[1:] + order * np.arange(len(texts))
    padding = ragged.concat_ranges(ends + 1, np.full(len(texts), order - 1))
    return np.delete(windows & 256 ** (order + 1) - 1, padding), offsets + np.arange(
        len(offsets)
    )


def _compute_subtree_code_lengths(
    trunk: list[Level], order: int, rows: pa.Table
) -> pa.Table:
    """Compute code lengths for the zero-count rows. The other rows supply the n-gram counts of complete subtrees."""
    ngrams = rows["key"].to_numpy()
    counts = rows["count"].to_numpy()
    leaves = Level(ngrams[counts > 0], counts[counts > 0])
    queries = ngrams[counts == 0]
    levels = [
        *trunk,
        *(leaves.shortened(length) for length in range(len(trunk), order + 1)),
    ]
    return pa.table(
        {
            "key": queries,
            "bits": code_lengths(levels, queries),
            "n_symbols": np.ones(len(queries), np.int64),
        }
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word to a 64-bit key, appending key 0 to each text as its end marker."""
    words = split_words(pc.ascii_lower(texts))
    keys = np.insert(words.hashes().view(np.int64), words.offsets[1:], 0)
    return keys, words.offsets + np.arange(len(words.offsets))
