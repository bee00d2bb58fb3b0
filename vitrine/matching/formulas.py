"""Formula similarity search and frequent ingredient combinations.

A product is identified by name, and its ingredients are the union over its rows. Products with identical ingredients
share one formula, and only distinct formulas are compared, so exact duplicates add no comparisons. Unless the output
is itself a list of pairs, formulas that differ only in ingredients unique to them are also merged, and edges within
a dense cluster of similar formulas are aggregated in the task that finds them.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.lists import distinct_items
from vitrine.models.ingredients import build_product_formulas
from vitrine.operators.components import connected_components
from vitrine.operators.itemsets import find_frequent_itemsets
from vitrine.operators.joins import lookup_join
from vitrine.operators.ranking import top_n_per_group
from vitrine.operators.set_similarity import (
    find_nearest_sets,
    find_interchangeable_sets,
    build_connectivity_edges,
    find_similar_pairs,
)
from vitrine.operators.vocabulary import encode_by_rarity
from vitrine.storage.scratch import materialize

NEAR_DUPLICATE_THRESHOLD = Fraction(4, 5)
ALTERNATIVE_THRESHOLD = Fraction(3, 5)
MIN_INGREDIENTS = 5
NAMES_PER_BLOCK = 200


@dataclass(frozen=True)
class _Formulas:
    """A `product_name` to `formula` mapping, and the distinct formulas with their `items`, `copies` and `first_name`.

    Items are integer-encoded up front to avoid shuffling full lists of ingredient names.
    """

    names: DataFrame
    distinct: DataFrame

    @classmethod
    def of(cls, products: DataFrame) -> "_Formulas":
        item_sets = products.filter("product_name IS NOT NULL").select(
            "product_name", distinct_items("ingredients_list")
        )
        encoded = encode_by_rarity(materialize(item_sets.toDF("set_id", "items")))[
            1
        ].toDF("product_name", "ingredients")
        eligible = encoded.filter(F.size("ingredients") >= MIN_INGREDIENTS)
        hashed = materialize(
            eligible.withColumn(
                "formula", F.unhex(F.sha2(F.to_json("ingredients"), 256))
            )
        )
        distinct = hashed.groupBy("formula", F.col("ingredients").alias("items")).agg(
            F.count("*").alias("copies"), F.min("product_name").alias("first_name")
        )
        distinct_with_ids = materialize(
            distinct.withColumn("set_id", F.monotonically_increasing_id())
        )
        return cls(hashed.drop("ingredients"), distinct_with_ids)

    def describe_products(self, formula_attrs: DataFrame) -> DataFrame:
        """Join products to the materialized `formula_attrs` on `formula`."""
        return lookup_join(
            self.names,
            formula_attrs,
            ["formula"],
            counts=self.distinct.select("formula", "copies"),
        )

    def with_own_pairs(self, pairs: DataFrame) -> DataFrame:
        """Append a self-pair to `pairs` for each formula shared by multiple products."""
        formula_struct = F.struct(*self.distinct.drop("items").columns)
        return pairs.union(
            self.distinct.filter("copies > 1").select(
                formula_struct, formula_struct, F.size("items"), F.lit(1.0)
            )
        )


@dataclass(frozen=True)
class _Kinds:
    """Equivalence classes of interchangeable formulas: each `formula`'s `kind`, and representative `items` per kind.

    Each kind also has its total `copies`, its `first_name`, and `inner`, the similarity between any two of its
    formulas, which is null if below the threshold.
    """

    members: DataFrame
    distinct: DataFrame

    @classmethod
    def of(cls, formulas: _Formulas, threshold: Fraction) -> "_Kinds":
        interchangeable = materialize(find_interchangeable_sets(formulas.distinct))
        intersection_size = F.col("core")
        union_size = 2 * F.col("size") - F.col("core")
        kind_stats = interchangeable.groupBy(
            F.col("kind").alias("set_id"), "size", "core"
        ).agg(
            F.sum("copies").alias("all_copies"),
            F.min("first_name").alias("least_name"),
            F.when(
                intersection_size * threshold.denominator
                >= union_size * threshold.numerator,
                intersection_size / union_size,
            ).alias("inner"),
        )
        kind_lookup = interchangeable.select("set_id", "kind").join(
            kind_stats, "set_id", "left"
        )
        members = lookup_join(formulas.distinct, kind_lookup, ["set_id"], "left")
        members = materialize(members.withColumn("kind", F.coalesce("kind", "set_id")))
        representatives = members.filter("kind = set_id").selectExpr(
            *("kind", "set_id", "items", "inner"),
            "coalesce(all_copies, copies) AS copies",
            "coalesce(least_name, first_name) AS first_name",
        )
        return cls(
            members.select("formula", "set_id", "kind", "copies", "first_name"),
            representatives,
        )

    def describe(self, df: DataFrame, kind_attrs: DataFrame) -> DataFrame:
        """Join formula or product rows to `kind_attrs` on `kind`."""
        return lookup_join(
            df,
            materialize(kind_attrs),
            ["kind"],
            counts=self.distinct.select("kind", "copies"),
        )


def find_near_duplicates(
    products: DataFrame,
    threshold: Fraction = NEAR_DUPLICATE_THRESHOLD,
    names_per_block: int = NAMES_PER_BLOCK,
) -> DataFrame:
    """Return every pair of products whose ingredient sets have a Jaccard similarity of at least `threshold`.

    The output includes all pairs of exact duplicates, so product pairs are expanded last, in blocks spread across
    many tasks. `group_into_families` summarizes the same matches in one row per product.
    """
    formulas = _Formulas.of(products)
    pairs = formulas.with_own_pairs(find_similar_pairs(formulas.distinct, threshold))
    skewed_formulas = formulas.distinct.filter(
        F.col("copies") >= names_per_block
    ).select("formula", "copies")
    last_block_expr = f"zeroifnull(copies) div {names_per_block}"
    salted_names = lookup_join(
        formulas.names, skewed_formulas, ["formula"], "left"
    ).selectExpr(
        "formula",
        f"pmod(xxhash64(product_name), {last_block_expr} + 1) AS block",
        "product_name",
    )
    # These joins expand a small input into a large output, so set the partition count instead of relying on AQE.
    n_partitions = int(products.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for side in "ab":
        pairs = (
            pairs.select("*", f"{side}.formula", f"{side}.copies")
            .withColumn("block", F.expr(f"explode(sequence(0, {last_block_expr}))"))
            .repartition(n_partitions, "formula", "block")
            .join(
                salted_names.withColumnRenamed("product_name", f"{side}_name"),
                ["formula", "block"],
            )
            .drop("formula", "copies", "block")
        )
    return pairs.filter("a.formula <> b.formula OR a_name < b_name").selectExpr(
        "least(a_name, b_name) AS product_a",
        "greatest(a_name, b_name) AS product_b",
        "shared",
        "similarity",
    )


def group_into_families(
    products: DataFrame, threshold: Fraction = NEAR_DUPLICATE_THRESHOLD
) -> DataFrame:
    """Group products into connected components of near duplicates, each labeled with its minimum product name."""
    formulas = _Formulas.of(products)
    kinds = _Kinds.of(formulas, threshold)
    edges = materialize(
        build_connectivity_edges(
            kinds.distinct.select("set_id", "items", "copies"), threshold, "copies"
        )
    )
    components = connected_components(edges.select("a", "b")).toDF(
        "set_id", "component"
    )
    link_counts = edges.groupBy(F.col("a").alias("set_id")).agg(
        F.sum("linked").alias("linked")
    )
    kind_attrs = (
        kinds.distinct.join(components, "set_id", "left")
        .join(link_counts, "set_id", "left")
        .selectExpr(
            "kind",
            "coalesce(component, if(inner IS NULL, NULL, set_id)) AS component",
            "if(inner IS NULL, NULL, copies) AS alike",
            "zeroifnull(linked) AS linked",
        )
    )
    # If a kind has no internal or external edges, each of its formulas forms a separate family.
    members = kinds.describe(kinds.members, kind_attrs).withColumn(
        "component", F.coalesce("component", "set_id")
    )
    members = materialize(members)
    families = members.groupBy("component").agg(
        F.min("first_name").alias("family"), F.sum("copies").alias("family_size")
    )
    formula_families = lookup_join(members, families, ["component"]).selectExpr(
        "formula",
        "family",
        "family_size",
        "coalesce(alike, copies) - 1 + linked AS direct_copies",
    )
    return formulas.describe_products(materialize(formula_families)).drop("formula")


def find_alternatives(
    products: DataFrame, top: int = 5, threshold: Fraction = ALTERNATIVE_THRESHOLD
) -> DataFrame:
    """Return each product's `top` most similar other products with a similarity of at least `threshold`.

    The search is exact. MinHash's occasional misses would be acceptable, but it is far slower when many products
    share a base formula because it does not distinguish common ingredients from discriminative ones.
    """
    formulas = _Formulas.of(products)
    kinds = _Kinds.of(formulas, threshold)
    product_kinds = materialize(
        formulas.describe_products(kinds.members.select("formula", "kind", "copies"))
    )
    sort_order = [F.desc("similarity"), "neighbour"]

    def select_candidate_names(df: DataFrame, group_col: str) -> DataFrame:
        """Keep the first `top` + 1 names per group: ties are broken by name, and one may be a self-match."""
        return top_n_per_group(df, [group_col], ["product_name"], top + 1).selectExpr(
            group_col, "product_name AS neighbour"
        )

    pairs = find_nearest_sets(
        kinds.distinct.select("set_id", "items", "first_name"),
        threshold,
        top,
        "first_name",
    )
    pairs = pairs.union(
        kinds.distinct.select("set_id", "set_id", "inner").dropna(subset="inner")
    )
    neighbours = (
        select_candidate_names(product_kinds, "kind")
        .toDF("b", "neighbour")
        .hint("merge")
    )
    candidates = pairs.join(neighbours, "b").withColumnRenamed("a", "kind")
    top_candidates = top_n_per_group(candidates, ["kind"], sort_order, top + 1).select(
        "kind", "neighbour", "similarity"
    )
    exact_duplicates = formulas.describe_products(
        materialize(
            select_candidate_names(product_kinds.filter("copies > 1"), "formula")
        )
    )
    alternatives = (
        kinds.describe(product_kinds, top_candidates)
        .unionByName(
            exact_duplicates.withColumn("similarity", F.lit(1.0)),
            allowMissingColumns=True,
        )
        .filter("product_name <> neighbour")
        .groupBy("product_name", "neighbour")
        .agg(F.max("similarity").alias("similarity"))
    )
    return top_n_per_group(alternatives, ["product_name"], sort_order, top)


def find_frequent_combinations(
    products: DataFrame,
    min_products: int = 20,
    min_support: Fraction = Fraction(1, 100),
    max_size: int = 4,
) -> DataFrame:
    """Return frequent itemsets of two or more ingredients, with their support and lift."""
    baskets = materialize(build_product_formulas(products).toDF("set_id", "items"))
    n_baskets = baskets.count()
    support = F.col("count") / n_baskets
    expected_support = F.aggregate(
        "members", F.lit(1.0), lambda acc, member: acc * member["count"] / n_baskets
    )
    return find_frequent_itemsets(
        baskets, max(min_products, math.ceil(n_baskets * min_support)), max_size
    ).select(
        F.array_join("members.item", ",").alias("ingredients"),
        F.size("members").alias("set_size"),
        F.col("count").alias("products"),
        support.alias("support"),
        (support / expected_support).alias("lift"),
    )
