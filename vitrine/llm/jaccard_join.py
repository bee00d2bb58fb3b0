"""Exact Jaccard similarity self-join over document word n-grams, using signature trees.

1. Documents are deduplicated by shingle set, so exact duplicates are compared only once.
2. Pigeonhole keys (see `shingles`) assign the sets to candidate groups such that every similar pair shares a group.
3. Groups are split into bounded-size blocks. Each tile (one or two blocks) is joined in one signature tree traversal.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm import ragged
from vitrine.llm.batches import Columns, annotate, document_key, split_by_bloom_filter
from vitrine.llm.shingles import SIZE_CLASSES, ShingleConfig
from vitrine.llm.signature_tree import build_shared_token_bitmaps, find_similar_sets
from vitrine.operators.components import connected_components, merge_roots
from vitrine.operators.joins import lookup_join
from vitrine.storage.scratch import materialize, releasing_shuffles

# Approximate block size limits. The first pass of `classes` does linear work and does not need large blocks.
BLOCK_SHINGLES = 250_000
BLOCK_SETS, FIRST_SWEEP_SETS = 2_000, 150


class JaccardJoin:
    """Matches documents whose sets of `n_words`-word shingles have a Jaccard similarity of at least `threshold`.

    Texts are split on ASCII whitespace, and only A-Z is lowercased. A text shorter than `n_words` is one shingle.
    Null or blank texts have no shingles and never match. Each row is compared by its own text, even if its id is
    null or duplicated, and empty input produces empty results. Shingles are compared by their 64-bit hashes.

    The constructor scans the corpus twice and materializes the candidate groups, which the methods then reuse.
    """

    def __init__(
        self,
        docs: DataFrame,
        n_words: int = 5,
        threshold: float = 0.8,
        block_shingles: int = BLOCK_SHINGLES,
    ):
        if n_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be above 0 and at most 1"
            )
        self._docs = docs
        self._block_shingles = block_shingles
        self._shingling = ShingleConfig(
            n_words, Fraction(threshold).limit_denominator(10**6)
        )
        keyed = docs.select("doc_id", "text", document_key().alias("document"))
        with releasing_shuffles(docs.sparkSession):
            ddl = "n_shingles long, digest binary, keys array<long>"
            self._rows = materialize(
                annotate(
                    keyed,
                    partial(_describe, self._shingling),
                    ddl,
                    ["doc_id", "document"],
                )
            )
            self._sets = materialize(self._distinct_sets())
            self._members = materialize(self._group_members())
            self._shingles = materialize(self._member_shingles(keyed))

    def membership(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `representative_id` (the lowest id with the same shingles)."""
        rows = self._rows_with(self._sets.select("digest", "least_id"))
        return rows.select(
            "doc_id",
            "n_shingles",
            F.coalesce("least_id", "doc_id").alias("representative_id"),
        )

    def pairs(self) -> DataFrame:
        """Return similar pairs of distinct shingle sets as representative ids `doc_a` and `doc_b`, with `jaccard`."""
        edges = self._join_tiles(
            self._all_tiles(), _build_edges, "a long, b long, jaccard double"
        )
        representatives = self._sets.select("set_id", "least_id")
        for side in "ab":
            edges = lookup_join(
                materialize(edges), representatives.toDF(side, f"{side}_id"), [side]
            )
        sorted_ids = F.array_sort(F.array("a_id", "b_id"))
        return edges.select(
            sorted_ids[0].alias("doc_a"), sorted_ids[1].alias("doc_b"), "jaccard"
        )

    def link_counts(self) -> DataFrame:
        """Return each row's `doc_id` and `n_links`, the number of other rows it matches.

        Counts are pre-aggregated within each tile, so individual pairs are never shuffled.
        """
        tile_counts = self._join_tiles(
            self._all_tiles(), _count_similar_pairs, "set_id long, linked long"
        )
        sets = self._sets.join(
            tile_counts.groupBy("set_id").agg(F.sum("linked").alias("linked")),
            "set_id",
            "left",
        )
        match_counts = materialize(
            sets.selectExpr("digest", "copies - 1 + zeroifnull(linked) AS n_links")
        )
        return self._rows_with(match_counts).selectExpr(
            "doc_id", "zeroifnull(n_links) AS n_links"
        )

    def classes(self) -> DataFrame:
        """Label each row with its connected component.

        Returns `doc_id`, `n_shingles`, `component_id` (the lowest id in the component) and `component_size`.
        """
        return self._rows_with(self._classes()).select(
            "doc_id",
            "n_shingles",
            F.coalesce("component_id", "doc_id").alias("component_id"),
            F.coalesce("component_size", F.lit(1)).alias("component_size"),
        )

    def one_per_class(self) -> DataFrame:
        """Deduplicate the input, keeping the row with the lowest id in each connected component.

        All columns are preserved. Ties on id are broken by a hash of the text, and identical rows are reduced to one.
        """
        duplicates = materialize(
            self._rows_with(self._classes())
            .filter("component_size > 1")
            .select("document", "keeper")
        )
        keyed = self._docs.select(
            document_key().alias("document"), F.struct("*").alias("row")
        )
        candidates, singletons = split_by_bloom_filter(keyed, duplicates)
        deduped = candidates.join(
            duplicates.filter("keeper <> document"), "document", "left_anti"
        ).dropDuplicates(["document"])
        return singletons.union(deduped).select("row.*")

    def _distinct_sets(self) -> DataFrame:
        distinct_sets = (
            self._rows.filter("n_shingles > 0")
            .groupBy("digest", "n_shingles")
            .agg(
                F.min("document").alias("document"),
                F.min("doc_id").alias("least_id"),
                F.count("*").alias("copies"),
                F.first("keys").alias("keys"),
            )
        )
        return distinct_sets.withColumn("set_id", F.monotonically_increasing_id())

    def _group_members(self) -> DataFrame:
        """Assign sets to candidate groups, using the lowest `set_id` for each key as the group id.

        Near-duplicates share most keys, and most of those keys have the same lowest `set_id`. Each set therefore
        belongs to a few groups rather than one per key, which limits how many copies of its shingles are shuffled.
        """
        keys = self._sets.select("set_id", F.explode("keys").alias("key"))
        shared_keys = keys.groupBy("key").agg(
            F.count("*").alias("holders"), F.min("set_id").alias("group")
        )
        shared_keys = materialize(shared_keys.filter("holders > 1"))
        size_class = F.pmod("key", F.lit(SIZE_CLASSES)).cast("int")
        n_spare_keys = F.lit(
            [min(self._shingling.spare_keys(i), 2**31 - 1) for i in range(SIZE_CLASSES)]
        )[size_class]
        frequency_window = Window.partitionBy("set_id", size_class).orderBy(
            F.desc("holders"), "key"
        )
        return (
            lookup_join(
                keys, shared_keys, ["key"], counts=shared_keys.select("key", "holders")
            )
            .repartition("set_id")
            .withColumn("needed", F.row_number().over(frequency_window) > n_spare_keys)
            .filter("needed")
            .select("set_id", "group")
            .distinct()
            .join(self._sets.select("set_id", "n_shingles"), "set_id")
        )

    def _member_shingles(self, keyed: DataFrame) -> DataFrame:
        member_docs = materialize(
            self._sets.select("set_id", "document").join(
                self._members, "set_id", "left_semi"
            )
        )
        candidates, _ = split_by_bloom_filter(keyed.drop("doc_id"), member_docs)
        texts = candidates.join(member_docs, "document").dropDuplicates(["document"])
        return annotate(
            texts,
            partial(_compute_shingles, self._shingling),
            "shingles binary",
            ["set_id"],
        )

    def _classes(self) -> DataFrame:
        """Find each distinct set's connected component, avoiding all-pairs comparison in large clusters.

        The first pass joins each block in a group with itself and the next block. For groups with over two blocks,
        members of the largest component are marked `settled`, and the second pass skips pairs where both are settled.
        """
        with releasing_shuffles(self._docs.sparkSession):
            tiles = self._tiles(
                self._members.withColumn("settled", F.lit(False)),
                FIRST_SWEEP_SETS,
                reach=1,
            )
            labels = connected_components(
                self._join_tiles(tiles, _build_spanning_edges, "a long, b long")
            )
            if not (unresolved := materialize(self._settle(labels))).isEmpty():
                edges = self._join_tiles(
                    self._tiles(unresolved, BLOCK_SETS),
                    _build_spanning_edges,
                    "a long, b long",
                )
                labels = connected_components(edges.union(labels))
            sets = self._sets.drop("keys").join(
                labels.toDF("set_id", "component"), "set_id", "left"
            )
            sets = materialize(
                sets.withColumn("component", F.coalesce("component", "set_id"))
            )
            components = materialize(
                sets.groupBy("component").agg(
                    F.count("*").alias("n_sets"),
                    F.min("least_id").alias("component_id"),
                    F.min("document").alias("keeper"),
                    F.sum("copies").alias("component_size"),
                )
            )
            counts = components.select("component", "n_sets")
            return materialize(
                lookup_join(
                    sets.select("digest", "component"),
                    components,
                    ["component"],
                    counts=counts,
                )
            )

    def _settle(self, labels: DataFrame) -> DataFrame:
        """Return the members of groups that had over two blocks in the first pass and still span several components."""
        members = self._members.join(
            labels.toDF("set_id", "component"), "set_id", "left"
        )
        members = members.withColumn("component", F.coalesce("component", "set_id"))
        sizes = members.groupBy("group", "component").agg(
            F.sum("n_shingles").alias("share"), F.count("*").alias("n")
        )
        n_blocks = self._n_blocks(F.sum("n"), F.sum("share"), FIRST_SWEEP_SETS)
        groups = sizes.groupBy("group").agg(
            F.sum("n").alias("n"),
            F.max_by("component", "share").alias("largest"),
            ((n_blocks > 2) & (F.count("*") > 1)).alias("unfinished"),
        )
        groups = materialize(groups.filter("unfinished"))
        unresolved = lookup_join(
            members, groups, ["group"], counts=groups.select("group", "n")
        )
        return unresolved.selectExpr(
            "set_id", "group", "n_shingles", "component = largest AS settled"
        )

    def _all_tiles(self) -> DataFrame:
        """Build tiles for all block pairs, including each member's `copies` count and list of `groups`."""
        groups = self._members.groupBy("set_id").agg(
            F.collect_list("group").alias("groups")
        )
        tiles = self._tiles(
            self._members.withColumn("settled", F.lit(False)), BLOCK_SETS
        )
        return tiles.join(groups, "set_id").join(
            self._sets.select("set_id", "copies"), "set_id"
        )

    def _n_blocks(self, n_sets: Column, n_shingles: Column, block_sets: int) -> Column:
        return F.ceil(
            F.greatest(n_sets / block_sets, n_shingles / self._block_shingles)
        )

    def _tiles(
        self, members: DataFrame, block_sets: int, reach: int | None = None
    ) -> DataFrame:
        """Replicate each member to the tiles (`group`, `low`, `high`) pairing its block with those within `reach`.

        Settled members are assigned to a group's last blocks, and no tile is created for a pair of settled blocks.
        """

        def count_blocks(condition: Column) -> Column:
            return self._n_blocks(
                F.count_if(condition),
                F.sum(F.when(condition, F.col("n_shingles"))),
                block_sets,
            )

        settled, n_open, n_settled, block = map(
            F.col, ("settled", "n_open", "n_settled", "block")
        )
        groups = members.groupBy("group").agg(
            F.count("*").alias("n"),
            count_blocks(~settled).alias("n_open"),
            count_blocks(settled).alias("n_settled"),
        )
        groups = materialize(groups.filter("n > 1"))
        member_hash = F.xxhash64("group", "set_id")
        assignments = lookup_join(
            members, groups, ["group"], counts=groups.select("group", "n")
        ).withColumn(
            "block",
            F.when(settled, n_open + F.pmod(member_hash, n_settled)).otherwise(
                F.pmod(member_hash, n_open)
            ),
        )
        first = F.lit(0)
        last = F.when(settled, n_open).otherwise(n_open + n_settled) - 1
        if reach is not None:
            first = F.greatest(first, block - reach)
            last = F.least(last, block + reach)
        return assignments.withColumn(
            "other", F.explode(F.sequence(first, last))
        ).selectExpr(
            "set_id",
            "group",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
            "block > other AS right",
        )

    def _join_tiles(
        self,
        tiles: DataFrame,
        join_fn: Callable[[pa.Table, Fraction], pa.Table],
        ddl: str,
    ) -> DataFrame:
        threshold = self._shingling.threshold
        grouped_tiles = tiles.join(self._shingles, "set_id").groupBy(
            "group", "low", "high"
        )
        return grouped_tiles.applyInArrow(lambda tile: join_fn(tile, threshold), ddl)

    def _rows_with(self, set_attributes: DataFrame) -> DataFrame:
        counts = self._sets.select("digest", "copies")
        rows = self._rows.drop("keys")
        joined = lookup_join(
            rows.filter("n_shingles > 0"), set_attributes, ["digest"], counts=counts
        )
        return joined.unionByName(
            rows.filter("n_shingles = 0"), allowMissingColumns=True
        )


def _describe(shingling: ShingleConfig, texts: pa.Array) -> Columns:
    shingles, offsets = shingling.sets(texts)
    digest_halves = [
        ragged.segment_sums(values, offsets, np.uint64)
        for values in (shingles, ragged.mix64(shingles))
    ]
    return {
        "n_shingles": np.diff(offsets),
        "digest": [digest.tobytes() for digest in np.column_stack(digest_halves)],
        "keys": ragged.to_list_array(*shingling.keys(shingles, offsets)),
    }


def _compute_shingles(shingling: ShingleConfig, texts: pa.Array) -> Columns:
    shingles, offsets = shingling.sets(texts)
    return {
        "shingles": [
            shingle_set.tobytes() for shingle_set in np.split(shingles, offsets[1:-1])
        ]
    }


def _iter_similar_pairs(
    tile: pa.Table, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the row indices and Jaccard similarities of a tile's similar pairs."""
    sets = tile["shingles"].to_pylist()
    sizes = np.array([len(set_bytes) // 8 for set_bytes in sets])
    right_mask = None if tile["low"][0] == tile["high"][0] else tile["right"].to_numpy()
    shingles = np.frombuffer(b"".join(sets), np.uint64)
    for a, b, overlap in find_similar_sets(
        shingles, ragged.lengths_to_offsets(sizes), threshold, right_mask
    ):
        yield a, b, overlap / (sizes[a] + sizes[b] - overlap)


def _iter_owned_pairs(
    tile: pa.Table, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the similar pairs whose lowest shared group is this tile's, to avoid duplicates across groups."""
    groups, offsets = ragged.from_list_array(tile["groups"])
    is_earlier = groups < tile["group"][0].as_py()
    earlier_groups = build_shared_token_bitmaps(
        groups[is_earlier],
        ragged.lengths_to_offsets(ragged.segment_sums(is_earlier, offsets)),
    )
    for a, b, jaccard in _iter_similar_pairs(tile, threshold):
        is_owned = ~(earlier_groups[a] & earlier_groups[b]).any(axis=1)
        yield a[is_owned], b[is_owned], jaccard[is_owned]


def _count_similar_pairs(tile: pa.Table, threshold: Fraction) -> pa.Table:
    copies = tile["copies"].to_numpy()
    match_counts = np.zeros(len(tile), np.int64)
    for a, b, _ in _iter_owned_pairs(tile, threshold):
        np.add.at(match_counts, np.append(a, b), copies[np.append(b, a)])
    return pa.table({"set_id": tile["set_id"], "linked": match_counts})


def _build_edges(tile: pa.Table, threshold: Fraction) -> pa.Table:
    ids = tile["set_id"].to_numpy()
    a, b, jaccard = map(
        np.concatenate,
        zip((ids[:0], ids[:0], np.zeros(0)), *_iter_owned_pairs(tile, threshold)),
    )
    return pa.table(
        {
            "a": np.minimum(ids[a], ids[b]),
            "b": np.maximum(ids[a], ids[b]),
            "jaccard": jaccard,
        }
    )


def _build_spanning_edges(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return at most one edge per set, preserving the connected components of the tile's similarity graph."""
    ids = tile["set_id"].to_numpy()
    roots = np.arange(len(ids))
    for a, b, _ in _iter_similar_pairs(tile, threshold):
        roots = merge_roots(roots, a, b)
    is_non_root = ids[roots] != ids
    return pa.table({"a": ids[is_non_root], "b": ids[roots[is_non_root]]})
