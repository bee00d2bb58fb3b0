"""Detect benchmark items that have leaked into training documents.

Items are indexed with BM25 weights. Each document passage is used as a query, and block-max WAND retrieves all
items that score above a threshold. Because BM25 ignores word order, each candidate is then verified by measuring
how much of its question and answer is covered by word n-grams that also occur in the passage.

Passage length scales with item length, so long items do not reduce search precision for short ones.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrine.llm import ragged
from vitrine.llm.batches import (
    Columns,
    annotate,
    document_key,
    map_batches,
    split_by_bloom_filter,
    sanitize_text,
)
from vitrine.llm.wand import BlockMaxIndex
from vitrine.llm.words import Words, hash_strings, split_terms
from vitrine.operators.frames import union_by_name
from vitrine.operators.joins import lookup_join
from vitrine.storage.scratch import materialize

SHARD_WORDS = 1_000_000
# BM25 weights are quantized to integer impacts, normalized to sum to this value for each item.
FULL_SCORE = 1 << 24
# Lower bound on an item's stride, which is otherwise its length rounded up to a power of two.
MIN_STRIDE = 64

_LEAK_METRICS_SCHEMA = (
    "bm25 double, overlap double, question_overlap double, answer_overlap double"
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Retrieval and verification settings for leak detection.

    An item is a candidate if a passage scores at least `min_bm25` times what the item's own text would score.
    A candidate is a leak if the fraction of verified words reaches `min_overlap` and their count reaches
    `min_words`, which filters out chance matches on items like "Yes". A word is verified if it belongs to an n-gram
    of `run_words` words from the question or answer that also occurs in the passage. A question or answer shorter
    than `run_words` must match in full.
    """

    min_bm25: float = 0.4
    min_overlap: float = 0.5
    run_words: int = 4
    k1: float = 1.2
    b: float = 0.75
    min_words: int = 4

    def __post_init__(self) -> None:
        if not 0 < self.min_bm25 <= 1 or self.run_words < 1:
            raise ValueError(
                "min_bm25 must be above 0 and at most 1, and a run needs a word"
            )


def split_items(items: DataFrame) -> DataFrame:
    """Split each item's `text` into `question` and `answer`.

    The answer is the text after the last question mark, falling back to the last sentence. Single-sentence items
    get an empty answer.
    """
    text = sanitize_text()
    prefixes = (
        F.nullif(F.regexp_extract(text, rf"(?s)^(.*{end})\s+\S", 1), F.lit(""))
        for end in (r"\?", r"[.!\n]")
    )
    question = F.coalesce(*prefixes, text)
    return items.select(
        "item_id",
        question.alias("question"),
        F.substr(text, F.length(question) + 1).alias("answer"),
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Return one row per document and leaked item, with `doc_id`, `item_id` and the best passage's metrics.

    The metrics are `bm25`, `overlap`, `question_overlap` and `answer_overlap`; the last two are null when that part
    has no words. `items` must have `item_id`, `question` and `answer`. Matching ignores case and punctuation. Null
    texts are treated as empty and never match. Null and duplicate ids in either table pass through unchanged, with
    one output row per matching pair of input rows.

    The index is sent to the executors in shards of about `shard_words` words, with one pass over the corpus
    per shard. BM25 statistics are computed globally, so the result does not depend on the shard count.
    """
    return _search_shards(docs, items, config, shard_words).drop("document")


def build_contamination_report(
    docs: DataFrame, items: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated`, `n_items` leaked, and the `item_id` and metrics of its worst leak."""
    worst = F.max(
        F.struct("overlap", "bm25", "question_overlap", "answer_overlap", "item_id")
    ).alias("worst")
    n_items = F.count_distinct(F.struct("item_id")).alias("n_items")
    leak_stats = (
        _search_shards(docs, items, config, SHARD_WORDS)
        .groupBy("document")
        .agg(n_items, worst)
    )
    joined = docs.select("doc_id", document_key().alias("document")).join(
        leak_stats, "document", "left"
    )
    return joined.selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "nvl(n_items, 0) AS n_items",
        "worst.*",
    )


def decontaminate(
    docs: DataFrame, items: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows of `docs` that contain a leaked item, preserving all columns."""
    leak_keys = materialize(
        _search_shards(docs, items, config, SHARD_WORDS).select("document").distinct()
    )
    candidates, clean = split_by_bloom_filter(
        docs.select(document_key().alias("document"), F.struct("*").alias("row")),
        leak_keys,
    )
    return clean.union(candidates.join(leak_keys, "document", "left_anti")).select(
        "row.*"
    )


def _search_shards(
    docs: DataFrame, items: DataFrame, config: LeakSearchConfig, shard_words: int
) -> DataFrame:
    items = materialize(_tokenize_items(items))
    n_items, total_words = items.selectExpr("count(*)", "nvl(sum(length), 0)").first()
    weighted_items = materialize(
        _with_bm25_postings(
            items, n_items, max(total_words, 1) / max(n_items, 1), config
        )
    )
    texts = docs.select("doc_id", document_key().alias("document"), sanitize_text())
    schema = StructType(
        [
            *texts.drop("text").schema,
            items.schema["item_id"],
            *StructType.fromDDL(_LEAK_METRICS_SCHEMA),
        ]
    )

    def search_shard(shard_id: int, shard_count: int) -> DataFrame:
        shard_items = weighted_items.filter(
            F.pmod(F.xxhash64("item"), F.lit(shard_count)) == shard_id
        ).toArrow()
        return materialize(
            map_batches(
                texts,
                partial(_search, _build_length_tiers(shard_items, config)),
                schema,
            )
        )

    n_shards = max(1, math.ceil(total_words / shard_words))
    return union_by_name(
        search_shard(shard_id, n_shards) for shard_id in range(n_shards)
    )


def _tokenize_items(items: DataFrame) -> DataFrame:
    """Convert `question` and `answer` to arrays of term hashes, drop empty items and assign a surrogate key."""
    items = items.select("item_id", "question", "answer")
    for part in ("question", "answer"):
        texts = items.withColumnRenamed(part, "text")
        items = annotate(
            texts, partial(_hash_terms, part), f"{part} array<long>", items.columns
        )
    items = items.withColumn("length", F.size("question") + F.size("answer")).filter(
        "length > 0"
    )
    return items.withColumn("item", F.monotonically_increasing_id())


def _hash_terms(name: str, texts: pa.Array) -> Columns:
    words = split_terms(texts)
    return {name: ragged.to_list_array(words.hashes().view(np.int64), words.offsets)}


def _with_bm25_postings(
    items: DataFrame, n_items: int, mean_length: float, config: LeakSearchConfig
) -> DataFrame:
    """Add a `postings` column with each item's terms and their BM25 weights."""
    terms = items.select(
        "item", "length", F.explode(F.concat("question", "answer")).alias("term")
    )
    postings = materialize(
        terms.groupBy("item", "length", "term").agg(F.count("*").alias("tf"))
    )
    doc_freqs = postings.groupBy("term").agg(F.count("*").alias("df"))
    tf, df = F.col("tf"), F.col("df")
    idf = F.log1p((n_items - df + 0.5) / (df + 0.5))
    weight = (
        idf
        * tf
        * (config.k1 + 1)
        / (tf + config.k1 * (1 - config.b + config.b * F.col("length") / mean_length))
    )
    postings_agg = F.sort_array(
        F.collect_list(F.struct("term", weight.alias("weight")))
    ).alias("postings")
    return items.join(
        lookup_join(postings, doc_freqs, ["term"]).groupBy("item").agg(postings_agg),
        "item",
    )


class _LengthTier:
    """Search index over the items in a shard that have similar lengths.

    Passages are sliding windows of `2 * stride` words that start every `stride` words, so any occurrence of an item
    fits entirely within at least one passage.
    """

    def __init__(self, items: pa.Table, config: LeakSearchConfig, stride: int):
        # Items of similar length have similar impacts, so sorting by length keeps the block-max bounds tight.
        items = items.sort_by("length").combine_chunks()
        self._search, self._stride = config, stride
        self._ids = items["item_id"].combine_chunks()
        self._parts = [
            ragged.from_list_array(items[part]) for part in ("question", "answer")
        ]
        postings = items["postings"].combine_chunks()
        terms, weights = (column.to_numpy() for column in postings.flatten().flatten())
        item_indices = postings.value_parent_indices().to_numpy()
        impacts = np.ceil(
            FULL_SCORE * weights / np.bincount(item_indices, weights)[item_indices]
        ).astype(np.int64)
        self._index = BlockMaxIndex(terms, item_indices, impacts)

    def leaks(self, batch: pa.RecordBatch, words: Words, hashes: np.ndarray) -> Columns:
        """Find the leaks in a batch, given its tokenized texts (`words`) and their vocabulary `hashes`."""
        doc_indices, starts, stops = self._passages(words)
        queries = self._queries(
            ragged.find(self._index.terms, hashes)[words.ids], starts, stops
        )
        best: dict[tuple[int, int], tuple] = {}
        for hits in self._index.search(
            *queries, math.ceil(self._search.min_bm25 * FULL_SCORE)
        ):
            for passage, item, score in zip(*hits):
                n_words, overlap, *by_part = self._verify(
                    item, hashes[words.ids[starts[passage] : stops[passage]]]
                )
                if (
                    overlap >= self._search.min_overlap
                    and n_words >= self._search.min_words
                ):
                    metrics = (overlap, min(score / FULL_SCORE, 1.0), *by_part)
                    best[doc_indices[passage], item] = max(
                        metrics, best.get((doc_indices[passage], item), metrics)
                    )
        row_indices, item_indices = np.array(list(best), np.int64).reshape(-1, 2).T
        metric_names = ("overlap", "bm25", "question_overlap", "answer_overlap")
        return {
            **{name: batch[name].take(row_indices) for name in ("doc_id", "document")},
            "item_id": self._ids.take(item_indices),
            **{
                name: [metrics[i] for metrics in best.values()]
                for i, name in enumerate(metric_names)
            },
        }

    def _passages(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the document index and the start and stop word offsets of each passage."""
        offsets = ragged.lengths_to_offsets(
            np.maximum((words.counts() - 1) // self._stride, 1)
        )
        doc_indices = ragged.owners(offsets)
        starts = words.offsets[doc_indices] + ragged.places(offsets) * self._stride
        return (
            doc_indices,
            starts,
            np.minimum(starts + 2 * self._stride, words.offsets[doc_indices + 1]),
        )

    @staticmethod
    def _queries(
        terms: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct indexed terms of each passage, with per-passage offsets."""
        indexed_positions = np.flatnonzero(terms >= 0)
        starts = np.searchsorted(indexed_positions, starts)
        stops = np.searchsorted(indexed_positions, stops)
        passage_keys = np.arange(len(starts) + 1) << 32
        passage_terms = terms[indexed_positions][
            ragged.concat_ranges(starts, stops - starts)
        ]
        distinct_keys, _ = ragged.count_by_key(
            np.repeat(passage_keys[:-1], stops - starts) | passage_terms
        )
        return distinct_keys & 0xFFFFFFFF, np.searchsorted(distinct_keys, passage_keys)

    def _verify(
        self, item: int, passage: np.ndarray
    ) -> tuple[int, float, float | None, float | None]:
        """Return the verified word count and the overlap ratios of the item, its question and its answer."""
        parts = [
            terms[offsets[item] : offsets[item + 1]] for terms, offsets in self._parts
        ]
        verified_counts = [
            _count_verified_words(part, passage, self._search.run_words)
            for part in parts
        ]
        overlaps = (
            count / len(part) if len(part) else None
            for count, part in zip(verified_counts, parts)
        )
        return (
            sum(verified_counts),
            sum(verified_counts) / sum(map(len, parts)),
            *overlaps,
        )


def _build_length_tiers(items: pa.Table, config: LeakSearchConfig) -> list[_LengthTier]:
    strides = 1 << np.ceil(
        np.log2(np.maximum(items["length"].to_numpy(), MIN_STRIDE))
    ).astype(np.int64)
    return [
        _LengthTier(items.filter(strides == stride), config, stride)
        for stride in np.unique(strides).tolist()
    ]


def _search(
    tiers: list[_LengthTier], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        words = split_terms(batch["text"])
        hashes = hash_strings(words.vocabulary).view(np.int64)
        yield from (tier.leaks(batch, words, hashes) for tier in tiers)


def _count_verified_words(
    part: np.ndarray, passage: np.ndarray, ngram_size: int
) -> int:
    n = min(ngram_size, len(part))
    if not 0 < n <= len(passage):
        return 0
    multipliers = ragged.mix64(np.arange(n)).view(np.int64) | 1
    part_ngrams, passage_ngrams = (
        sliding_window_view(terms, n) @ multipliers for terms in (part, passage)
    )
    return np.count_nonzero(
        np.convolve(ragged.find(np.sort(passage_ngrams), part_ngrams) >= 0, np.ones(n))
    )
