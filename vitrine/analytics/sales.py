"""Sales reports for the dashboard. Each aggregates typed sales records before ranking or comparing them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.numbers import REVENUE_TYPE, magnitude_band
from vitrine.models.sales import (
    money_sum,
    sale_month,
    sales_totals,
    rollup_sales_totals,
)
from vitrine.operators.ranking import BAND_WIDTH, top_n_per_group, with_rank
from vitrine.operators.sequences import with_running_sum
from vitrine.storage.scratch import materialize


def rollup(sales: DataFrame) -> DataFrame:
    """Aggregate sales by country, product and month, with all subtotals."""
    level = F.expr(
        "decode(grouping_id(), 0, 'month', 1, 'product', 3, 'country', 'total') AS level"
    )
    monthly_sales = sales.groupBy("country", "product", sale_month()).agg(
        *sales_totals()
    )
    return (
        monthly_sales.rollup("country", "product", "month")
        .agg(level, *rollup_sales_totals())
        .selectExpr(
            "level",
            "country",
            "product",
            "month",
            "sale_count",
            "boxes",
            "revenue",
            "try_divide(double(revenue), boxes) AS price_per_box",
        )
    )


def compute_monthly_growth(sales: DataFrame) -> DataFrame:
    """Compute revenue per country for every month in the date range, with month-over-month and year-over-year ratios."""
    totals = materialize(
        sales.groupBy("country", sale_month()).agg(money_sum("amount").alias("revenue"))
    )
    month_range = totals.selectExpr(
        "sequence(min(month), max(month), INTERVAL 1 MONTH)"
    ).scalar()
    date_spine = (
        totals.select("country")
        .distinct()
        .withColumn("month", month_range)
        .withColumn("month", F.explode("month"))
    )
    monthly_revenue = date_spine.join(totals, ["country", "month"], "left").fillna(
        {"revenue": 0}
    )
    country_window = Window.partitionBy("country").orderBy("month")
    ytd_window = Window.partitionBy("country", F.year("month")).orderBy("month")
    revenue = F.col("revenue").cast("double")
    return monthly_revenue.withColumns(
        {
            "year_to_date": F.sum("revenue").over(ytd_window).cast(REVENUE_TYPE),
            "ratio_to_last_month": F.try_divide(
                revenue, F.lag(revenue, 1).over(country_window)
            ),
            "ratio_to_last_year": F.try_divide(
                revenue, F.lag(revenue, 12).over(country_window)
            ),
        }
    )


def get_top_products(sales: DataFrame, top: int = 10) -> DataFrame:
    """Return the best-selling products per country and year, with their revenue share."""
    market_keys = ["country", "year"]
    product_sales = materialize(
        sales.groupBy("country", F.year("sale_date").alias("year"), "product").agg(
            *sales_totals()
        )
    )
    market_totals = product_sales.groupBy(*market_keys).agg(
        F.sum("revenue").alias("market_revenue")
    )
    top_products = top_n_per_group(
        product_sales, market_keys, [F.desc("revenue"), F.desc("boxes"), "product"], top
    )
    return top_products.join(market_totals, market_keys).selectExpr(
        *market_keys,
        "place",
        "product",
        "revenue",
        "boxes",
        "try_divide(double(revenue), market_revenue) AS revenue_share",
    )


def classify_by_revenue(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign each product an ABC class per year, based on the cumulative revenue share of higher-revenue products."""
    year = F.year("sale_date").alias("year")
    revenue = F.col("revenue")
    product_revenue = materialize(
        sales.groupBy(year, "product").agg(money_sum("amount").alias("revenue"))
    )
    running_totals = with_running_sum(
        product_revenue,
        ["year"],
        magnitude_band(revenue, BAND_WIDTH),
        [revenue],
        revenue,
    )
    return running_totals.withColumn(
        "ahead", F.expr(f"cast(overall - running AS {REVENUE_TYPE})")
    ).selectExpr(
        *product_revenue.columns,
        "try_divide(double(ahead), overall) AS share_ahead",
        f"""CASE WHEN ahead * 100 < overall * {a_percent} THEN 'A'
                 WHEN ahead * 100 < overall * {b_percent} THEN 'B' ELSE 'C' END AS revenue_class""",
    )


def rank_sellers(sales: DataFrame) -> DataFrame:
    """Rank all sellers by quarterly revenue, with distinct product and country counts and the previous quarter's rank."""
    seller_totals = (
        sales.filter("sales_person IS NOT NULL")
        .groupBy(F.trunc("sale_date", "quarter").alias("quarter"), "sales_person")
        .agg(
            money_sum("amount").alias("revenue"),
            F.count_distinct("product").alias("products"),
            F.count_distinct("country").alias("countries"),
        )
    )
    quarter_index = F.year("quarter") * 4 + F.quarter("quarter")
    previous_quarter_window = (
        Window.partitionBy("sales_person").orderBy(quarter_index).rangeBetween(-1, -1)
    )
    ranked = with_rank(seller_totals, ["quarter"], F.col("revenue")).drop("group_size")
    return ranked.withColumn(
        "previous_place", F.max("place").over(previous_quarter_window)
    )


def elasticity(sales: DataFrame, min_sales: int = 20) -> DataFrame:
    """Fit a least-squares regression of ln(boxes) on ln(price per box) for each product.

    Products whose box price varies by 1% or less, or whose order size is constant, are excluded.
    """
    x, y = F.log("box_price"), F.log("boxes_shipped")
    fitted = (
        sales.filter("amount > 0 AND boxes_shipped > 0")
        .withColumn("box_price", F.expr("double(amount) / boxes_shipped"))
        .groupBy("product")
        .agg(
            F.count("*").alias("sale_count"),
            F.regr_slope(y, x).alias("elasticity"),
            F.regr_intercept(y, x).alias("intercept"),
            F.regr_r2(y, x).alias("r_squared"),
            F.expr("min(boxes_shipped) < max(boxes_shipped) AS sizes_vary"),
            # Compare min and max box prices by cross-multiplying, so rounding cannot push exactly 1% over the threshold.
            F.expr(
                """100 * max_by(amount, box_price) * min_by(boxes_shipped, box_price)
                 > 101 * min_by(amount, box_price) * max_by(boxes_shipped, box_price) AS prices_vary"""
            ),
        )
    )
    return fitted.filter(
        f"sale_count >= {min_sales} AND sizes_vary AND prices_vary"
    ).drop("sizes_vary", "prices_vary")
