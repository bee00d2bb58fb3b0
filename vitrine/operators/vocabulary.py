"""Encode item sets as sorted integer arrays, least frequent item first."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.frames import repartition_small_input
from vitrine.operators.joins import fits_broadcast, lookup_join
from vitrine.storage.scratch import materialize

COMMONEST_ITEMS = 50_000


def encode_by_rarity(
    sets: DataFrame, min_count: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Return the vocabulary and the sorted `codes` per set, given rows of `set_id` and distinct `items`.

    Rows with the same `set_id` are merged. The vocabulary lists each `item` found in at least `min_count` rows, its
    `count`, and a `code` that increases with the count. Codes are unique but not consecutive, so each task can
    assign its own range.
    """
    set_items = repartition_small_input(sets).select(
        "set_id", F.explode("items").alias("item")
    )
    item_counts = set_items.groupBy("item").count().filter(F.col("count") >= min_count)
    vocabulary = materialize(
        item_counts.orderBy("count", "item").withColumn(
            "code", F.monotonically_increasing_id()
        )
    )
    codes_by_set = _with_codes(set_items, vocabulary).groupBy("set_id")
    return vocabulary, codes_by_set.agg(
        F.sort_array(F.collect_set("code")).alias("codes")
    )


def _with_codes(set_items: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Join items to codes. For a large vocabulary, broadcast just the most frequent items and shuffle the rest."""
    if fits_broadcast(vocabulary):
        return set_items.join(F.broadcast(vocabulary), "item")
    top_vocab = F.broadcast(
        materialize(vocabulary.orderBy(F.desc("code")).limit(COMMONEST_ITEMS))
    )
    if not fits_broadcast(top_vocab):
        return lookup_join(
            set_items, vocabulary, ["item"], counts=vocabulary.drop("code")
        )
    rare_items, rare_vocab = (
        df.join(top_vocab, "item", "left_anti") for df in (set_items, vocabulary)
    )
    return set_items.join(top_vocab, "item").unionByName(
        lookup_join(rare_items, rare_vocab, ["item"], counts=rare_vocab.drop("code"))
    )
