"""Descriptive market models: per-ingredient price effects and segmentation by formula.

Both use only ingredients found in at least 1% of products. This bounds the vocabulary at 100 times the average
ingredient list length, so model size does not grow with the number of products.
"""

import math
from collections.abc import Iterable
from fractions import Fraction

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.lists import distinct_items
from vitrine.ml.learners import build_ridge_estimator
from vitrine.ml.metrics import ML, report
from vitrine.models.ingredients import build_product_formulas
from vitrine.operators.frames import literal_rows
from vitrine.operators.joins import lookup_join
from vitrine.operators.ranking import top_n_per_group
from vitrine.storage.scratch import materialize
from vitrine.storage.warehouse import Warehouse

MIN_INGREDIENT_SHARE = Fraction(1, 100)
MAX_FEATURES = 1 << 18
# K-means stops when no centroid moves further than this. A run at the iteration limit is reported as not converged.
CLUSTERING_TOLERANCE = 0.01
MAX_CLUSTERING_ITERATIONS = 300


def estimate_price_effects(
    cosmetics: DataFrame, min_products: int = 10, penalty: float = 0.001
) -> DataFrame:
    """Estimate each common ingredient's `price_factor` by ridge regression of ln(price), controlling for the others."""
    ingredients = distinct_items("ingredients_list").alias("ingredients")
    train_df = materialize(
        cosmetics.filter("price > 0").select(
            ingredients, F.log("price").alias("target")
        )
    )
    counts = _count_common_ingredients(
        train_df, max(min_products, train_df.count() * MIN_INGREDIENT_SHARE)
    )
    effects = []
    if counts:
        model = (
            build_ridge_estimator(train_df, penalty)
            .setTol(1e-12)
            .setMaxIter(1_000)
            .fit(_with_features(train_df, counts))
        )
        effects = zip(counts, counts.values(), map(math.exp, model.coefficients))
    return literal_rows(
        cosmetics.sparkSession,
        effects,
        "ingredient string, products bigint, price_factor double",
    )


def segment_formulas(
    products: DataFrame, warehouse: Warehouse, num_segments: int = 12, top_n: int = 10
) -> DataFrame:
    """Cluster products by their common ingredients, and store each segment's size and `top_n` typical ingredients.

    `squared_distance` is measured to the exact mean of the product's final segment, not to the fitted centroid.
    """
    formulas = materialize(build_product_formulas(products))
    total = formulas.count()
    shares = {
        name: count / total
        for name, count in _count_common_ingredients(
            formulas, total * MIN_INGREDIENT_SHARE
        ).items()
    }
    assignments, iterations = _cluster(formulas, shares, num_segments)
    report(
        warehouse,
        "formula_segments",
        steps=iterations,
        converged=iterations < MAX_CLUSTERING_ITERATIONS,
    )
    product_ingredients = assignments.select(
        "product_name", "segment", F.explode_outer("ingredients").alias("ingredient")
    )

    market_shares = literal_rows(
        products.sparkSession, shares.items(), "ingredient string, market_share double"
    )
    segment_means = materialize(
        lookup_join(product_ingredients, market_shares, ["ingredient"])
        .groupBy("segment", "ingredient", "market_share")
        .count()
        .join(
            assignments.groupBy("segment").agg(F.count("*").alias("products")),
            "segment",
            "right",
        )
        .withColumn("mean", F.zeroifnull("count") / F.col("products"))
    )
    warehouse.table(ML, "formula_segments").replace(
        _build_segment_profiles(segment_means, top_n)
    )
    return _compute_squared_distances(product_ingredients, segment_means)


def _count_common_ingredients(
    formulas: DataFrame, min_products: Fraction | int
) -> dict[str, int]:
    """Return the product count for each ingredient found in at least `min_products` products."""
    counts = (
        formulas.select(F.explode("ingredients").alias("ingredient"))
        .groupBy("ingredient")
        .count()
    )
    common_counts = counts.filter(F.col("count") >= math.ceil(min_products)).take(
        MAX_FEATURES + 1
    )
    if len(common_counts) > MAX_FEATURES:
        raise ValueError(
            f"over {MAX_FEATURES} ingredients are common, so these cannot be ingredient lists"
        )
    return dict(sorted(common_counts))


def _with_features(formulas: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    return CountVectorizerModel.from_vocabulary(
        list(vocabulary), "ingredients", "features"
    ).transform(formulas)


def _cluster(
    formulas: DataFrame, shares: dict[str, float], num_segments: int
) -> tuple[DataFrame, int]:
    """Assign a `segment` with k-means, and return the assignments and the iteration count.

    Vectors are IDF-weighted and L2-normalised. Otherwise a few very long lists would each get their own segment.
    """
    if not shares:
        return formulas.withColumn("segment", F.lit(0)), 0
    idf_weights = [math.log1p(1 / share) for share in shares.values()]
    vectors = _with_features(formulas, shares)
    vectors = ElementwiseProduct(
        scalingVec=idf_weights, inputCol="features", outputCol="weighted"
    ).transform(vectors)
    vectors = Normalizer(inputCol="weighted", outputCol="unit").transform(vectors)
    kmeans = KMeans(k=num_segments, featuresCol="unit", predictionCol="segment", seed=0)
    model = (
        kmeans.setTol(CLUSTERING_TOLERANCE)
        .setMaxIter(MAX_CLUSTERING_ITERATIONS)
        .fit(vectors)
    )
    vector_hash = F.xxhash64("features").alias("vector")
    assignments = materialize(
        model.transform(vectors).select(
            "product_name", "ingredients", "segment", vector_hash
        )
    )
    return fill_empty_segments(assignments, num_segments), model.summary.numIter


def fill_empty_segments(assignments: DataFrame, num_segments: int) -> DataFrame:
    """Reassign one distinct `vector` to each empty `segment`, where possible without emptying another segment."""
    pinned_vectors = dict(assignments.groupBy("segment").agg(F.min("vector")).collect())
    if not (empty_ids := sorted(set(range(num_segments)) - pinned_vectors.keys())):
        return assignments
    candidates = (
        assignments.select("vector")
        .filter(~F.col("vector").isin(list(pinned_vectors.values())))
        .distinct()
    )
    reassignments = (
        F.when(F.col("vector") == row.vector, segment)
        for row, segment in zip(
            candidates.sort("vector").take(len(empty_ids)), empty_ids
        )
    )
    return assignments.withColumn("segment", F.coalesce(*reassignments, "segment"))


def _compute_squared_distances(
    product_ingredients: DataFrame, segment_means: DataFrame
) -> DataFrame:
    """Compute |x - m|^2 for binary vector x and segment mean m, as |m|^2 plus the sum of 1 - 2m where x is 1."""
    squared_norms = segment_means.groupBy("segment").agg(
        F.sum(F.col("mean") ** 2).alias("norm")
    )
    overlaps = (
        lookup_join(
            product_ingredients, segment_means, ["segment", "ingredient"], "left"
        )
        .groupBy("product_name", "segment")
        .agg(
            F.count("mean").alias("ones"),
            F.zeroifnull(F.sum("count") / F.max("products")).alias("overlap"),
        )
    )
    return lookup_join(overlaps, squared_norms, ["segment"]).selectExpr(
        "product_name",
        "int(ones) AS common_ingredients",
        "segment",
        "greatest(norm + ones - 2 * overlap, 0d) AS squared_distance",
    )


def _build_segment_profiles(segment_means: DataFrame, top_n: int) -> DataFrame:
    """Return each segment's `top_n` ingredients, ranked by segment share minus market share."""
    excess_share = F.col("mean") - F.col("market_share")
    ranked_ingredients = F.sort_array(F.collect_list(F.struct("place", "ingredient")))[
        "ingredient"
    ]
    top_rows = top_n_per_group(
        segment_means, ["segment"], [excess_share.desc(), "ingredient"], top_n
    )
    return top_rows.groupBy("segment", "products").agg(
        F.array_compact(ranked_ingredients).alias("typical_ingredients")
    )
