"""Sparse ingredient co-occurrence vectors (profiles) and their cosine similarities.

A list of n ingredients yields n * n pairs, so pairs are counted map-side and shuffled as one row per ingredient.
Cosine similarities are computed by block matrix multiplication.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.coded_sets import flatten, spans, sizes_to_starts
from vitrine.operators.joins import lookup_join
from vitrine.storage.scratch import materialize

CODES_PER_BATCH = 3_000_000
PROFILES_PER_BLOCK = 128
CONTEXTS_PER_MATMUL = 16_384


def build_cooccurrence_profiles(
    encoded_sets: DataFrame, vocabulary: DataFrame, wanted: DataFrame, total: int
) -> DataFrame:
    """Return the co-occurring codes (`companions`) and their `weights` for each `code` in `wanted`.

    Weights are L2-normalized positive pointwise mutual information (PPMI). `encoded_sets` and `vocabulary` come from
    `encode_by_rarity` over `total` sets. The `wanted` codes come from an inventory that fits in each task's memory.
    """
    target_codes = wanted.distinct().toArrow()["code"].to_numpy()
    # Codes are ordered by frequency, so the minimum code per distinct count is enough to look up any code's count.
    frequency_lookup = (
        vocabulary.groupBy("count")
        .agg(F.min("code").alias("code"))
        .toArrow()
        .sort_by("code")
    )
    compute_weights = partial(
        _compute_ppmi_weights,
        frequency_lookup["code"].to_numpy(),
        frequency_lookup["count"].to_numpy(),
        total,
    )
    partial_counts = encoded_sets.select("codes").mapInArrow(
        partial(_count_cooccurrences_in_batches, target_codes),
        "code long, companions array<long>, counts array<int>",
    )
    profile_schema = "code long, companions array<long>, weights array<double>"
    return partial_counts.groupBy("code").applyInArrow(
        lambda table: compute_weights(table), profile_schema
    )


def compute_profile_similarities(
    left: DataFrame, right: DataFrame, group_col: str
) -> DataFrame:
    """Return the cosine `similarity`, where positive, of each left `code` and right `other` sharing a `group_col`."""
    profiles = left.withColumn("is_one", F.lit(True)).unionByName(
        right.withColumn("is_one", F.lit(False))
    )
    block_counts = profiles.groupBy(group_col).agg(
        F.ceil(F.count_if("is_one") / PROFILES_PER_BLOCK).alias("rows"),
        F.ceil(F.count_if(~F.col("is_one")) / PROFILES_PER_BLOCK).alias("columns"),
    )

    def build_block_index_expr(count_col: str, hash_condition: str) -> str:
        return f"explode(if({hash_condition}, array(pmod(xxhash64(code), {count_col})), sequence(0, {count_col} - 1)))"

    tiles = (
        lookup_join(
            profiles,
            materialize(block_counts.filter("rows > 0 AND columns > 0")),
            [group_col],
        )
        .withColumn("row", F.expr(build_block_index_expr("rows", "is_one")))
        .withColumn("column", F.expr(build_block_index_expr("columns", "NOT is_one")))
    )
    similarities = tiles.groupBy(group_col, "row", "column").applyInArrow(
        _compute_tile_cosines, "code long, other long, similarity double"
    )
    return similarities.groupBy("code", "other").agg(
        F.max("similarity").alias("similarity")
    )


def _count_cooccurrences_in_batches(
    wanted: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, n_codes = [], 0
    for batch in batches:
        buffer.append(batch["codes"])
        n_codes += len(batch["codes"].flatten())
        if n_codes >= CODES_PER_BATCH:
            yield from _count_cooccurrences(wanted, pa.chunked_array(buffer))
            buffer, n_codes = [], 0
    if n_codes:
        yield from _count_cooccurrences(wanted, pa.chunked_array(buffer))


def _count_cooccurrences(
    wanted: np.ndarray, sets: pa.ChunkedArray
) -> Iterator[pa.RecordBatch]:
    """For each code in `wanted`, count the sets it shares with each co-occurring code."""
    codes, sizes = flatten(sets)
    unique_codes, items, frequencies = np.unique(
        codes, return_inverse=True, return_counts=True
    )
    items = items.astype(np.int32)
    set_starts = sizes_to_starts(sizes)
    posting_ends = np.cumsum(frequencies)
    postings = np.repeat(np.arange(len(sizes)), sizes)[np.argsort(items)]
    target_items = np.flatnonzero(np.isin(unique_codes, wanted))
    for block_start in range(0, len(target_items), PROFILES_PER_BLOCK):
        block = target_items[block_start : block_start + PROFILES_PER_BLOCK]
        context_codes = []
        counts = []
        for item in block:
            rows = postings[posting_ends[item] - frequencies[item] : posting_ends[item]]
            context_items, pair_counts = np.unique(
                items[spans(set_starts[rows], sizes[rows])], return_counts=True
            )
            context_codes.append(unique_codes[context_items])
            counts.append(pair_counts.astype(np.int32))
        yield pa.record_batch(
            {"code": unique_codes[block], "companions": context_codes, "counts": counts}
        )


def _compute_ppmi_weights(
    least_codes: np.ndarray, usage: np.ndarray, total: int, tallies: pa.Table
) -> pa.Table:
    code = tallies["code"][0].as_py()
    context_codes, inverse_indices = np.unique(
        flatten(tallies["companions"])[0], return_inverse=True
    )
    observed = (
        np.bincount(inverse_indices, flatten(tallies["counts"])[0]).astype(np.int64)
        * total
    )
    code_count, context_counts = (
        usage[np.searchsorted(least_codes, codes, "right") - 1]
        for codes in (code, context_codes)
    )
    ppmi_mask = (context_codes != code) & (observed > code_count * context_counts)
    weights = np.log(observed[ppmi_mask] / (code_count * context_counts[ppmi_mask]))
    return pa.table(
        {
            "code": [code],
            "companions": [context_codes[ppmi_mask]],
            "weights": [weights / np.linalg.norm(weights)],
        }
    )


def _compute_tile_cosines(tile: pa.Table) -> pa.Table:
    """Compute cosine similarities between a tile's two blocks. Only context codes present in both need a column."""
    codes = tile["code"].to_numpy()
    is_left = tile["is_one"].to_numpy()
    (context_codes, sizes), (weights, _) = flatten(tile["companions"]), flatten(
        tile["weights"]
    )
    rows = np.repeat(np.arange(len(tile)), sizes)
    shared_contexts = np.intersect1d(
        context_codes[is_left[rows]], context_codes[~is_left[rows]]
    )
    columns = np.searchsorted(shared_contexts, context_codes)
    columns[np.append(shared_contexts, -1)[columns] != context_codes] = -1
    similarities = np.zeros((np.count_nonzero(is_left), np.count_nonzero(~is_left)))
    for chunk_start in range(0, len(shared_contexts), CONTEXTS_PER_MATMUL):
        dense = np.zeros(
            (len(tile), min(CONTEXTS_PER_MATMUL, len(shared_contexts) - chunk_start))
        )
        in_chunk = (chunk_start <= columns) & (
            columns < chunk_start + CONTEXTS_PER_MATMUL
        )
        dense[rows[in_chunk], columns[in_chunk] - chunk_start] = weights[in_chunk]
        similarities += dense[is_left] @ dense[~is_left].T
    left_idx, right_idx = np.nonzero(similarities)
    return pa.table(
        {
            "code": codes[is_left][left_idx],
            "other": codes[~is_left][right_idx],
            "similarity": similarities[left_idx, right_idx],
        }
    )
