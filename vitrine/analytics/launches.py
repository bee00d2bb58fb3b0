"""Ingredient trends and sales performance for new and reformulated products.

A catalog's initial load contains its existing products, so none of them count as new.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.dates import utc_day
from vitrine.functions.lists import parse_raw_ingredients
from vitrine.functions.numbers import REVENUE_TYPE
from vitrine.functions.text import normalize_join_key
from vitrine.models.sales import sale_month, sales_totals, rollup_sales_totals
from vitrine.operators.frames import union_by_name
from vitrine.operators.joins import lookup_join
from vitrine.storage.scratch import materialize


def compute_ingredient_trends(cosmetics: DataFrame, skincare: DataFrame) -> DataFrame:
    """Compute each ingredient's share of new products per catalog and half-year, and its period-over-period change."""
    new_formulas = materialize(_get_new_formulas(cosmetics, skincare))
    period_keys = ["source", "half_year"]
    # Emit each row twice: once for its own half-year and once as the baseline for the next.
    stack_expr = "stack(2, half_year, 1, 0, add_months(half_year, 6), 0, 1) AS (half_year, now, before)"
    stacked = new_formulas.selectExpr("source", "ingredients", stack_expr)
    totals = stacked.groupBy(*period_keys).agg(
        F.sum("now").alias("new_products"), F.sum("before").alias("new_before")
    )
    ingredient_counts = (
        stacked.withColumn("ingredient", F.explode("ingredients"))
        .groupBy(*period_keys, "ingredient")
        .agg(F.sum("now").alias("products"), F.sum("before").alias("before"))
    )
    sign_expr = "sign(CAST(products AS decimal(18)) * new_before - CAST(before AS decimal(18)) * new_products)"
    return lookup_join(
        ingredient_counts, totals.filter("new_products > 0"), period_keys
    ).selectExpr(
        *period_keys,
        "ingredient",
        "products",
        "new_products",
        "products / new_products AS share",
        "try_divide(before, new_before) AS previous_share",
        "share - previous_share AS share_change",
        f"if(new_before > 0, array('losing', 'steady', 'gaining')[int({sign_expr}) + 1], NULL) AS trend",
    )


def compute_cohort_sales(
    cosmetics: DataFrame, skincare: DataFrame, sales: DataFrame
) -> DataFrame:
    """Compute monthly sales and cumulative revenue per launched product for each monthly launch cohort."""
    listings = _prepare_listings(cosmetics, normalize_join_key("name")).union(
        _prepare_listings(skincare, normalize_join_key("product_name"))
    )
    launches = materialize(
        listings.groupBy("product")
        .agg(
            utc_day(F.min("loaded_at")).alias("launch"),
            F.bool_or("is_initial").alias("is_initial"),
        )
        .filter("NOT is_initial")
        .select("product", "launch", F.trunc("launch", "month").alias("cohort"))
    )
    daily_sales = materialize(
        sales.groupBy(normalize_join_key("product").alias("product"), "sale_date").agg(
            *sales_totals()
        )
    )
    cohort_sales = (
        daily_sales.join(launches, "product")
        .filter("sale_date >= launch")
        .groupBy("cohort", sale_month())
        .agg(F.count_distinct("product").alias("sold"), *rollup_sales_totals())
    )
    last_sale_date = daily_sales.select(F.max("sale_date")).scalar()
    months = F.expr(
        "explode(if(cohort <= last_day, sequence(cohort, last_day, INTERVAL 1 MONTH), NULL))"
    )
    cohorts = (
        launches.groupBy("cohort")
        .agg(F.count("*").alias("launched"))
        .withColumn("last_day", last_sale_date)
    )
    cumulative_revenue = F.zeroifnull(
        F.sum("revenue").over(Window.partitionBy("cohort").orderBy("month"))
    )
    return (
        cohorts.withColumn("month", months)
        .join(cohort_sales, ["cohort", "month"], "left")
        .select(
            "cohort",
            F.months_between("month", "cohort").cast("int").alias("age_months"),
            "launched",
            F.zeroifnull("sold").alias("products_sold"),
            F.zeroifnull("boxes").alias("boxes"),
            F.zeroifnull("revenue").cast(REVENUE_TYPE).alias("revenue"),
            (cumulative_revenue.cast("double") / F.col("launched")).alias(
                "earned_per_launch"
            ),
        )
    )


def compute_reformulation_impact(
    changes: DataFrame, sales: DataFrame, days: int = 56
) -> DataFrame:
    """Compute boxes sold in the `days` before and after each reformulation, and the `lift` over other products.

    `complete` flags whether both windows fall within the sales date range. If they do not, `lift` is null.
    """
    events = materialize(
        changes.groupBy("brand", "name", "loaded_at")
        .agg(
            *(
                F.count_if(F.col("change") == change_type)
                .cast("int")
                .alias(change_type)
                for change_type in ("added", "removed")
            )
        )
        .withColumns(
            {"product": normalize_join_key("name"), "day": utc_day("loaded_at")}
        )
    )
    daily_sales = sales.groupBy(
        normalize_join_key("product").alias("product"), "sale_date"
    ).agg(F.sum("boxes_shipped").alias("boxes"))
    daily_sales = materialize(daily_sales)
    market_totals = materialize(
        daily_sales.groupBy("sale_date").agg(F.sum("boxes").alias("boxes"))
    )

    def date_bucket(day: Column) -> Column:
        """Bucket dates for the range join, so an event's before and after windows span at most two buckets."""
        return F.floor(F.unix_date(day) / (2 * days + 1))

    def sum_event_windows(totals: DataFrame, keys: list[str], prefix: str) -> DataFrame:
        overlapping_buckets = F.explode(
            F.sequence(
                date_bucket(F.date_sub("day", days)),
                date_bucket(F.date_add("day", days)),
            )
        )
        # Materialize for accurate size statistics: the optimizer ignores rows added by explode and could broadcast too many.
        event_windows = materialize(
            events.select(*keys, "day")
            .distinct()
            .withColumn("period", overlapping_buckets)
        )
        return (
            lookup_join(
                totals.withColumn("period", date_bucket(F.col("sale_date"))),
                event_windows,
                [*keys, "period"],
            )
            .filter(F.abs(F.datediff("sale_date", "day")) <= days)
            .groupBy(*keys, "day")
            .agg(
                F.expr(f"sum(boxes) FILTER (WHERE sale_date < day) AS {prefix}_before"),
                F.expr(f"sum(boxes) FILTER (WHERE sale_date > day) AS {prefix}_after"),
            )
        )

    event_sales = lookup_join(
        events, sum_event_windows(market_totals, [], "all"), ["day"], "left"
    )
    event_sales = event_sales.join(
        sum_event_windows(daily_sales, ["product"], "boxes"), ["product", "day"], "left"
    ).fillna(0)
    date_range = market_totals.select(
        F.struct(F.min("sale_date").alias("first"), F.max("sale_date").alias("last"))
    ).scalar()
    return event_sales.withColumn("span", date_range).selectExpr(
        *(
            "brand",
            "name",
            "loaded_at",
            "added",
            "removed",
            "boxes_before",
            "boxes_after",
        ),
        "all_before - boxes_before AS market_before",
        "all_after - boxes_after AS market_after",
        f"coalesce(day - {days} >= span.first AND day + {days} <= span.last, false) AS complete",
        """CASE WHEN complete
                THEN try_divide(try_divide(boxes_after, boxes_before), try_divide(market_after, market_before))
           END AS lift""",
    )


def _prepare_listings(
    catalog: DataFrame, product_key: Column, *extra_columns: Column
) -> DataFrame:
    """Return rows with a non-null product key, flagging those from the catalog's initial load."""
    is_initial = F.col("loaded_at") == catalog.select(F.min("loaded_at")).scalar()
    listings = catalog.select(
        product_key.alias("product"),
        "loaded_at",
        is_initial.alias("is_initial"),
        *extra_columns,
    )
    return listings.filter("product IS NOT NULL")


def _get_new_formulas(cosmetics: DataFrame, skincare: DataFrame) -> DataFrame:
    """Return the `source`, `half_year` and `ingredients` from each new product's first listing."""
    cosmetics_key = F.when(
        F.isnotnull("brand") & F.isnotnull("name"), F.to_json(F.array("brand", "name"))
    )
    catalogs = [
        ("cosmetics", cosmetics, cosmetics_key, "ingredients"),
        ("skincare", skincare, F.col("product_url"), "clean_ingreds"),
    ]
    listings = union_by_name(
        _prepare_listings(
            catalog,
            product_key,
            F.lit(source).alias("source"),
            F.col(ingredients_column).alias("text"),
        )
        for source, catalog, product_key, ingredients_column in catalogs
    )
    first_loads = listings.groupBy("source", "product").agg(
        F.min("loaded_at").alias("loaded_at")
    )
    load_date = utc_day("loaded_at")
    half_year = F.make_date(
        F.year(load_date), F.when(F.month(load_date) <= 6, 1).otherwise(7), F.lit(1)
    )
    return (
        lookup_join(
            listings.filter("NOT is_initial"),
            first_loads,
            first_loads.columns,
            "left_semi",
        )
        .select(
            "source",
            "product",
            half_year.alias("half_year"),
            F.explode(parse_raw_ingredients("text")).alias("item"),
        )
        .groupBy("source", "product", "half_year")
        .agg(F.collect_set("item").alias("ingredients"))
        .filter("size(ingredients) >= 2")
        .drop("product")
    )
