"""Blockwise comparison within clusters of similar sets, with links (similar pairs) aggregated inside each task.

A cluster of n similar sets has n * n links. Each task processes one tile of the cluster (one or two blocks of
sets), computes all overlaps by matrix multiplication, and returns a few rows per set.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.operators.components import merge_roots
from vitrine.operators.joins import lookup_join
from vitrine.storage.scratch import materialize

SETS_PER_BLOCK = 1_000
ITEMS_PER_MATMUL = 2_048

TileSummarizer = Callable[[pa.Table, np.ndarray], pa.Table]
"""Takes a tile's sets and their square similarity matrix, which is zero for pairs not linked in this tile."""


def compare_within_clusters(
    members: DataFrame, threshold: Fraction, summarize: TileSummarizer, ddl: str
) -> DataFrame:
    """Apply `summarize` to every tile. `members` has a `set_id`, distinct `codes`, and its cluster IDs in `crowds`.

    Each link between two sets that share a cluster is passed to `summarize` exactly once, in both directions.
    """
    tiles = assign_tiles(
        members.withColumn("crowd", F.explode("crowds")),
        "crowd",
        F.lit(1),
        SETS_PER_BLOCK,
    )
    grouped = tiles.groupBy("crowd", "low", "high")
    return grouped.applyInArrow(
        lambda tile: summarize(tile, _compute_tile_similarities(tile, threshold)), ddl
    )


def assign_tiles(
    sets: DataFrame, group_col: str, weight: Column, weight_per_block: int
) -> DataFrame:
    """Hash each set to a `block` of its group and replicate it to every tile (`low`, `high`) containing that block."""
    n_blocks = F.ceil(F.sum(weight) / weight_per_block).alias("n_blocks")
    group_sizes = materialize(
        sets.groupBy(group_col).agg(F.count("*").alias("count"), n_blocks)
    )
    return (
        lookup_join(
            sets,
            group_sizes.drop("count"),
            [group_col],
            counts=group_sizes.drop("n_blocks"),
        )
        .withColumn("block", F.pmod(F.xxhash64(group_col, "set_id"), "n_blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .drop("n_blocks", "other")
    )


def all_links(tile: pa.Table, similarities: np.ndarray) -> pa.Table:
    """Return each linked pair (`a`, `b`) once, with its `shared` item count and `similarity`."""
    ids = tile["set_id"].to_numpy()
    sizes = tile["codes"].combine_chunks().value_lengths().to_numpy()
    a, b = np.nonzero(np.triu(similarities))
    similarity = similarities[a, b]
    overlaps = np.rint((sizes[a] + sizes[b]) * similarity / (1 + similarity)).astype(
        np.int32
    )
    return pa.table(
        {"a": ids[a], "b": ids[b], "shared": overlaps, "similarity": similarity}
    )


def closest_partners(
    top: int, tie_break: str, tile: pa.Table, similarities: np.ndarray
) -> pa.Table:
    """Return the `top` nearest neighbours `b` of each set `a`, breaking ties by ascending `tie_break`."""
    order = tile[tie_break].combine_chunks().to_numpy(zero_copy_only=False).argsort()
    ids = tile["set_id"].to_numpy()
    rows = np.arange(len(tile))
    scores = similarities.take(order, axis=1)
    results = []
    for _ in range(top):
        best = scores.argmax(axis=1)
        is_linked = scores[rows, best] > 0
        results.append(
            pa.table(
                {"a": ids, "b": ids[order[best]], "similarity": scores[rows, best]}
            ).filter(is_linked)
        )
        scores[rows, best] = 0
    return pa.concat_tables(results)


def link_totals(weight: str, tile: pa.Table, similarities: np.ndarray) -> pa.Table:
    """Return each linked set `a`, its tile-local component root `b`, and its neighbours' total `weight` as `linked`."""
    ids = tile["set_id"].to_numpy()
    links = similarities > 0
    roots = merge_roots(np.arange(len(ids)), *np.nonzero(np.triu(links)))
    return pa.table(
        {"a": ids, "b": ids[roots], "linked": links @ tile[weight].to_numpy()}
    ).filter(links.any(axis=1))


def _compute_tile_similarities(tile: pa.Table, threshold: Fraction) -> np.ndarray:
    """Compute the Jaccard similarity matrix, with zeros for pairs below `threshold` or owned by another tile.

    A pair that shares several clusters is owned by the one with the lowest ID.
    """
    (code_rows, codes), (cluster_rows, cluster_ids) = _flatten_lists(
        tile["codes"]
    ), _flatten_lists(tile["crowds"])
    is_earlier = cluster_ids < tile["crowd"][0].as_py()
    block = tile["block"].to_numpy()
    is_owned = (
        _count_overlaps(cluster_rows[is_earlier], cluster_ids[is_earlier], len(tile))
        == 0
    )
    is_owned &= (
        ~np.eye(len(tile), dtype=bool)
        if tile["low"][0] == tile["high"][0]
        else block[:, None] != block
    )
    overlaps = _count_overlaps(code_rows, codes, len(tile))
    sizes = np.bincount(code_rows)
    union_sizes = sizes[:, None] + sizes - overlaps
    return (
        overlaps
        / union_sizes
        * (
            is_owned
            & (overlaps * threshold.denominator >= union_sizes * threshold.numerator)
        )
    )


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the parent row index and the value of each list element."""
    lists = lists.combine_chunks()
    return lists.value_parent_indices().to_numpy(), lists.flatten().to_numpy()


def _count_overlaps(rows: np.ndarray, values: np.ndarray, n_rows: int) -> np.ndarray:
    """Count the values shared by each pair of distinct rows.

    Values that occur in only one row cannot overlap, so they are left out of the matrix product.
    """
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    is_shared = (counts > 1)[inverse]
    rows = rows[is_shared]
    columns = np.cumsum(counts > 1)[inverse[is_shared]] - 1
    overlaps = np.zeros((n_rows, n_rows))
    n_columns = np.count_nonzero(counts > 1)
    for start in range(0, n_columns, ITEMS_PER_MATMUL):
        incidence = np.zeros(
            (n_rows, min(ITEMS_PER_MATMUL, n_columns - start)), np.float32
        )
        in_chunk = (start <= columns) & (columns < start + ITEMS_PER_MATMUL)
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += incidence @ incidence.T
    return overlaps
