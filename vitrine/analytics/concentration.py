"""Estimate ingredient concentrations from list order and regulatory limits.

Labels do not state percentages, so this is a screening model, not a measurement. It assumes power-law decay
by position: in a list of 25 ingredients, the first gets about 50% and the 1% threshold falls near the tenth.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.analytics.claims import is_advertised
from vitrine.analytics.regulation import PRODUCT_KEY_COLUMNS
from vitrine.functions.keys import surrogate_key
from vitrine.functions.lists import distinct_items
from vitrine.models.ingredients import (
    PROHIBITED_ANNEX,
    with_ingredient_key,
    estimate_max_ingredient_rows,
)
from vitrine.operators.frames import repartition_by_keys
from vitrine.operators.joins import lookup_join
from vitrine.storage.scratch import materialize

DECAY = 1.65
# Below this percentage, labelling rules allow ingredients to be listed in any order.
FREE_ORDER_PERCENT = 1.0


def estimate_concentrations(
    products: DataFrame, annexes: DataFrame, decay: float = DECAY
) -> DataFrame:
    """Return one row per ingredient and `formula_key`, which identifies a product's distinct ingredient list.

    `order_percent` is based on position only. `estimated_percent` also assumes regulatory compliance: a limit
    caps its ingredient and all later ones (their cap is floored at 1%), and the excess is redistributed
    proportionally. Both sum to 100. If no compliant formula fits the order, the two are equal.

    `token_claim` flags an advertised ingredient estimated below 1%.

    The other columns are independent of the model. `prohibited` comes from the annexes. `min_percent` and
    `max_percent` are bounds implied by the order: position k has at most 100/k percent, and the first position
    has at least an equal share. These bounds classify `limit_breach` as `certain`, `possible` or `excluded`;
    it is null if there is no limit.
    """
    rules = (
        with_ingredient_key(annexes)
        .groupBy("ingredient")
        .agg(
            F.expr(
                "min(max_percent) FILTER (WHERE max_percent BETWEEN 0 AND 100) AS limit_percent"
            ),
            F.bool_or(F.col("annex") == PROHIBITED_ANNEX).alias("prohibited"),
        )
    )
    formulas = materialize(products.select(*PRODUCT_KEY_COLUMNS, "ingredients_list"))
    keyed_formulas = formulas.withColumn(
        "formula_key", surrogate_key(*formulas.columns)
    )
    # Shuffle once, before exploding the lists. Every window below reuses this partitioning.
    ingredients = (
        repartition_by_keys(
            keyed_formulas, ["formula_key"], estimate_max_ingredient_rows(formulas)
        )
        .distinct()
        .select(
            *PRODUCT_KEY_COLUMNS,
            "formula_key",
            F.posexplode(distinct_items("ingredients_list")).alias(
                "offset", "ingredient"
            ),
        )
        .withColumn("position", F.col("offset") + 1)
        .withColumn("weight", F.pow("position", -decay))
    )
    estimates = _scale_to_100_percent(
        _with_ceilings(
            lookup_join(ingredients, materialize(rules), ["ingredient"], "left")
        )
    )
    ingredient_count = F.count("*").over(Window.partitionBy("formula_key"))
    return estimates.withColumns(
        {
            "advertised": is_advertised(F.lower("product_name")),
            "length": ingredient_count,
        }
    ).selectExpr(
        *PRODUCT_KEY_COLUMNS,
        "formula_key",
        "ingredient",
        "position",
        "order_percent",
        "limit_percent",
        "estimated_percent",
        "advertised",
        f"advertised AND estimated_percent < {FREE_ORDER_PERCENT} AS token_claim",
        "coalesce(prohibited, false) AS prohibited",
        f"if(position = 1 AND 100 / length > {FREE_ORDER_PERCENT}, 100 / length, 0) AS min_percent",
        f"greatest(100 / position, {FREE_ORDER_PERCENT}) AS max_percent",
        """CASE WHEN limit_percent = 0 OR limit_percent < min_percent THEN 'certain'
                WHEN limit_percent < max_percent THEN 'possible'
                WHEN limit_percent >= max_percent THEN 'excluded' END AS limit_breach""",
    )


def _with_ceilings(ingredients: DataFrame) -> DataFrame:
    limit = F.coalesce("limit_percent", F.lit(100.0))
    running_min_limit = F.min(limit).over(
        Window.partitionBy("formula_key").orderBy("position")
    )
    return ingredients.withColumn(
        "ceiling",
        F.least(limit, F.greatest(running_min_limit, F.lit(FREE_ORDER_PERCENT))),
    )


def _scale_to_100_percent(ingredients: DataFrame) -> DataFrame:
    """Solve for the scale at which min(scale * weight, ceiling) sums to 100 for each formula.

    As the scale increases, ingredients reach their ceilings in order of ceiling / weight. Capping any prefix
    of that order gives a lower bound on the scale. The correct prefix gives the exact value, so take the maximum.
    """
    formula_window = Window.partitionBy("formula_key")
    cap_order_window = formula_window.orderBy(
        F.col("ceiling") / F.col("weight"), "position"
    )
    preceding_window = cap_order_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded_window = cap_order_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = ingredients.withColumns(
        {
            "all_weight": F.sum("weight").over(unbounded_window),
            "feasible": F.sum("ceiling").over(unbounded_window) >= 100,
            "capped_weight": F.zeroifnull(F.sum("weight").over(preceding_window)),
            "capped_percent": F.zeroifnull(F.sum("ceiling").over(preceding_window)),
        }
    )
    scale = F.max(
        F.expr("try_divide(100 - capped_percent, all_weight - capped_weight)")
    ).over(formula_window)
    return sums.withColumns(
        {"scale": scale, "order_percent": F.expr("100 * weight / all_weight")}
    ).withColumn(
        "estimated_percent",
        F.expr("if(feasible, least(scale * weight, ceiling), order_percent)"),
    )
