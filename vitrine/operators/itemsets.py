"""Frequent itemset mining with a maximum itemset size.

MLlib's FP-growth has no such limit, and a single frequent basket of thirty items has a billion frequent subsets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.frames import repartition_small_input, union_by_name
from vitrine.operators.joins import lookup_join
from vitrine.operators.vocabulary import encode_by_rarity
from vitrine.storage.scratch import materialize


def find_frequent_itemsets(
    baskets: DataFrame, min_count: int, max_size: int
) -> DataFrame:
    """Find all itemsets of 2 to `max_size` items that occur in at least `min_count` baskets.

    `baskets` has a unique `set_id` and distinct `items`. The result has each itemset's `count` and its
    `members`, an array of (`item`, `count`) structs sorted by item.

    Itemsets grow by one item per pass, rarest item first, and only frequent itemsets are extended. The cost of a
    large basket is therefore proportional to the frequent itemsets it contains. Identical baskets are processed once.
    """
    vocabulary, encoded = encode_by_rarity(baskets, min_count)
    distinct_baskets = materialize(
        encoded.groupBy("codes").agg(F.count("*").alias("copies"))
    )
    prefixes = repartition_small_input(distinct_baskets).selectExpr(
        "*", "posexplode(codes) AS (last, code_1)"
    )

    itemset_dfs = []
    for size in range(2, max_size + 1):
        keys = [f"code_{n}" for n in range(1, size + 1)]
        candidates = prefixes.selectExpr(
            "*",
            f"posexplode(slice(codes, last + 2, size(codes))) AS (step, {keys[-1]})",
        )
        candidates = candidates.selectExpr(
            "codes", "copies", "last + step + 1 AS last", *keys
        )
        support_counts = candidates.groupBy(*keys).agg(
            F.sum("copies").alias("together")
        )
        frequent = materialize(support_counts.filter(F.col("together") >= min_count))
        itemset_dfs.append(frequent.select(F.array(*keys).alias("itemset"), "together"))
        if size < max_size:
            prefixes = lookup_join(candidates, frequent, keys, "left_semi")

    return (
        lookup_join(
            union_by_name(itemset_dfs).withColumn("code", F.explode("itemset")),
            vocabulary,
            ["code"],
        )
        .groupBy("itemset", "together")
        .agg(F.sort_array(F.collect_list(F.struct("item", "count"))).alias("members"))
        .select("members", F.col("together").alias("count"))
    )
