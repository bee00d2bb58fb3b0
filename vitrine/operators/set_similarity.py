"""Exact Jaccard similarity self-join that compares only sets with a matching signature.

Each set is packed and replicated to the buckets of its rarest items. A task processes one tile of a bucket,
generates candidate pairs from their `signatures` and verifies them locally. The number of pairs that merely share
two rare items grows quadratically with the input, so candidates are never shuffled or materialized.

Large groups of similar sets that share a signature are not paired at this stage. They form a cluster, whose links
(similar pairs) can be aggregated in the task that finds them (see `crowds`).
"""

from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.coded_sets import pack
from vitrine.operators.crowds import (
    all_links,
    closest_partners,
    compare_within_clusters,
    assign_tiles,
    link_totals,
)
from vitrine.operators.frames import repartition_small_input
from vitrine.operators.joins import lookup_join
from vitrine.operators.signatures import MIN_ITEMS_PER_CLASS, search_tile
from vitrine.operators.vocabulary import encode_by_rarity
from vitrine.storage.scratch import materialize

# Work per signature is quadratic in its number of similar sets, so even a modest cluster is split across tasks.
SETS_PER_TASK = 200
SETS_PER_BUCKET = 20_000
BUCKETS_PER_TASK = 8
CODES_PER_BLOCK = 4_000_000
LINK_SCHEMA = "a long, b long, shared int, similarity double"


def find_similar_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each pair of sets with a `similarity` of at least `threshold` once, with its `shared` item count.

    `sets` must be materialized, with a unique `set_id` and distinct `items`. All columns except `items` are returned
    in the structs `a` and `b`. Deduplicate identical sets first, since they share every signature.
    """
    links, members = _find_links_and_clusters(sets, threshold)
    pairs = links.union(
        compare_within_clusters(members, threshold, all_links, LINK_SCHEMA)
    )
    attributes = sets.select(
        "set_id", F.struct(*sets.drop("items").columns).alias("about")
    ).hint("merge")
    for side in "ab":
        pairs = pairs.withColumnRenamed(side, "set_id").join(attributes, "set_id")
        pairs = pairs.drop("set_id").withColumnRenamed("about", side)
    return pairs.select("a", "b", "shared", "similarity")


def find_nearest_sets(
    sets: DataFrame, threshold: Fraction, top: int, tie_break: str
) -> DataFrame:
    """Return links (`a`, `b`, `similarity`) between set IDs, a superset of the `top` nearest neighbours of each `a`.

    See `find_similar_pairs` for the requirements on `sets`. Ties are broken by ascending `tie_break`.
    """
    links, members = _find_links_and_clusters(sets, threshold)
    summarize = partial(closest_partners, top, tie_break)
    cluster_links = compare_within_clusters(
        members, threshold, summarize, "a long, b long, similarity double"
    )
    return cluster_links.union(_symmetrize_links(links))


def build_connectivity_edges(
    sets: DataFrame, threshold: Fraction, weight: str
) -> DataFrame:
    """Build edges (`a`, `b`) between set IDs with the same connected components as the `find_similar_pairs` result.

    For each `a`, the `linked` column sums to the total `weight` of the sets similar to it.
    """
    links, members = _find_links_and_clusters(sets, threshold)
    edges = compare_within_clusters(
        members, threshold, partial(link_totals, weight), "a long, b long, linked long"
    )
    weights = sets.select(F.col("set_id").alias("b"), weight).hint("merge")
    return edges.union(
        _symmetrize_links(links).join(weights, "b").select("a", "b", weight)
    )


def find_interchangeable_sets(sets: DataFrame) -> DataFrame:
    """Return sets that share an equivalence class (`kind`) with another set, replacing `items` with `size` and `core`.

    `core` is the number of a set's items that also occur in another set. Items unique to one set contribute to no
    overlap. Sets in a class have the same size and the same non-unique items, so they are equally similar to every
    other set, and any two of them share exactly `core` items. A class is identified by its lowest `set_id`, which
    can serve as its representative.

    `sets` must meet the requirements of `find_similar_pairs` and contain no identical sets, so only sets with unique
    items need to be grouped.
    """
    exploded = repartition_small_input(sets).select(
        "set_id", F.explode("items").alias("item")
    )
    counts = exploded.groupBy("item").agg(
        F.count("*").alias("count"), F.min("set_id").alias("set_id")
    )
    unique_items = materialize(
        counts.filter("count = 1")
        .groupBy("set_id")
        .agg(F.collect_list("item").alias("own"))
    )
    cores = lookup_join(sets, unique_items, ["set_id"]).selectExpr(
        *sets.drop("items").columns,
        "size(items) AS size",
        "size(items) - size(own) AS core",
        "unhex(sha2(to_json(struct(size(items), sort_array(array_except(items, own)))), 256)) AS shape",
    )
    cores = materialize(cores)
    classes = cores.groupBy("shape").agg(
        F.count("*").alias("count"), F.min("set_id").alias("kind")
    )
    return lookup_join(
        cores, classes.filter("count > 1").drop("count"), ["shape"]
    ).drop("shape")


def _find_links_and_clusters(
    sets: DataFrame, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return distinct links between sets with no common cluster, and cluster members with their `crowds` and `codes`.

    A cluster is identified by its lowest set ID, so similar sets join only a few clusters even though they share
    many signatures.
    """
    if not Fraction(1, MIN_ITEMS_PER_CLASS) <= threshold <= 1:
        raise ValueError(
            f"the threshold must be from 1/{MIN_ITEMS_PER_CLASS} to 1, not {threshold}"
        )
    encoded = materialize(encode_by_rarity(sets)[1])
    results = materialize(_search(encoded, threshold).distinct())
    clusters = results.filter("shared IS NULL").groupBy(F.col("a").alias("set_id"))
    clusters = materialize(clusters.agg(F.collect_set("b").alias("crowds")))
    links = results.filter("shared IS NOT NULL")
    for side in "ab":
        links = lookup_join(
            links, clusters.toDF(side, f"{side}_crowds"), [side], "left"
        )
    links = links.filter("arrays_overlap(a_crowds, b_crowds) IS NOT TRUE").select(
        *results.columns
    )
    return links, lookup_join(encoded, clusters, ["set_id"]).join(
        sets.drop("items").hint("merge"), "set_id"
    )


def _search(encoded: DataFrame, threshold: Fraction) -> DataFrame:
    """Run `search_tile` on every tile. The result may contain duplicate links."""
    size = F.size("codes")
    min_match_size = F.ceil(size * threshold.numerator / threshold.denominator)
    # Prefix filter: a signature's rarer item always falls within a prefix of this length.
    prefix_len = (
        size
        - min_match_size
        + F.greatest(F.floor(size / MIN_ITEMS_PER_CLASS), F.lit(1))
    )
    n_buckets = (
        encoded.select(F.sum(prefix_len)).first()[0] or 0
    ) // SETS_PER_BUCKET + 1
    buckets = F.array_distinct(
        F.transform(
            F.slice("codes", 1, prefix_len.cast("int")), lambda code: code % n_buckets
        )
    )
    bucketed = (
        repartition_small_input(encoded)
        .withColumns({"size": size, "packed": F.arrow_udf(pack, "binary")("codes")})
        .select("set_id", "size", "packed", F.explode(buckets).alias("bucket"))
    )
    n_tasks = max(
        n_buckets // BUCKETS_PER_TASK,
        min(n_buckets, encoded.sparkSession.sparkContext.defaultParallelism),
    )
    keys = ["bucket", "low", "high"]
    search = partial(search_tile, threshold, n_buckets, SETS_PER_TASK)
    tiles = (
        assign_tiles(bucketed, "bucket", F.col("size"), CODES_PER_BLOCK)
        .repartition(n_tasks, *keys)
        .groupBy(*keys)
    )
    return tiles.applyInArrow(lambda tile: search(tile), LINK_SCHEMA)


def _symmetrize_links(links: DataFrame) -> DataFrame:
    return links.selectExpr("stack(2, a, b, b, a) AS (one, other)", "similarity").toDF(
        "a", "b", "similarity"
    )
