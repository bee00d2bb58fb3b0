"""Daily demand forecasting (boxes shipped) per country."""

from dataclasses import asdict
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.ml.metrics import ML, report, evaluate_rmse
from vitrine.storage.scratch import materialize
from vitrine.storage.warehouse import Warehouse

HORIZON_DAYS = 28
LEVEL_WEEKS = 8
WEEKS_PER_YEAR = 52
HALF_LIFE_WEEKS = 13
# Recency-weighted number of sales days at which a country's weekday pattern gets the same weight as the market's.
PATTERN_PRIOR_DAYS = 200
# Damping exponent applied to last year's seasonal factor.
SEASONALITY_WEIGHT = 0.5
SPIKE_FACTOR = 3.0


def forecast_boxes(
    daily_sales: DataFrame,
    start: date,
    days: int = HORIZON_DAYS,
    spike_factor: float | None = SPIKE_FACTOR,
) -> DataFrame:
    """Forecast daily boxes per country from `start`, using earlier `boxes` per `country` and `sale_date`.

    Per-country daily sales are noisy, so level and seasonality are estimated for the whole market: recent weekly
    volume, scaled by last year's seasonal factor. The total is allocated to countries and weekdays by recent share.

    Daily values are capped at `spike_factor` times the country's 90th percentile, so that a single bulk order
    cannot skew the level. Pass None to disable the cap.
    """
    history = (
        _with_spike_cap(daily_sales, start, spike_factor)
        .withColumn("boxes", F.least("boxes", "ceiling"))
        .withColumn("age", F.datediff(F.lit(start), "sale_date") - 1)
        .withColumn("weight", F.expr(f"pow(0.5, (age div 7) / {HALF_LIFE_WEEKS})"))
    )
    by_weekday = F.array(
        *(
            F.expr(f"sum(if(weekday(sale_date) = {day}, weight * boxes, 0))")
            for day in range(7)
        )
    )
    volume_aggs = [
        by_weekday.alias("by_weekday"),
        F.expr("sum(weight * boxes) AS volume"),
    ]
    market = history.select(
        F.struct(*volume_aggs, _forecast_weekly_level(days).alias("weekly"))
    ).scalar()
    return (
        history.groupBy("country")
        .agg(
            *volume_aggs,
            F.expr(f"sum(weight) / (sum(weight) + {PATTERN_PRIOR_DAYS}) AS trust"),
        )
        .withColumn("market", market)
        .withColumn(
            "sale_date",
            F.explode(F.sequence(F.lit(start), F.lit(start + timedelta(days - 1)))),
        )
        .withColumns(
            {
                "own": F.expr(
                    "try_divide(by_weekday[weekday(sale_date)], market.volume)"
                ),
                "pooled": F.expr(
                    "try_divide(volume * market.by_weekday[weekday(sale_date)], pow(market.volume, 2))"
                ),
            }
        )
        .withColumn("share", F.expr("trust * own + (1 - trust) * pooled"))
        .selectExpr(
            "country",
            "sale_date",
            "zeroifnull(market.weekly * share) AS forecast_boxes",
        )
    )


def backtest(
    sales: DataFrame,
    warehouse: Warehouse,
    days: int = HORIZON_DAYS,
    spike_factor: float | None = SPIKE_FACTOR,
) -> DataFrame:
    """Backtest the forecast on the latest `days` of typed sales and report its RMSE against a flat baseline.

    Days clipped by the spike cap are written to `ml.demand_clipped_days`.
    """
    daily_sales = materialize(
        sales.groupBy("country", "sale_date").agg(F.sum("boxes_shipped").alias("boxes"))
    )
    start = (
        daily_sales.select(F.max("sale_date")).first()[0] or date.today()
    ) - timedelta(days - 1)
    prior_period = daily_sales.filter(
        F.datediff(F.lit(start), "sale_date").between(1, days)
    )
    comparison = (
        forecast_boxes(daily_sales, start, days, spike_factor)
        .join(
            daily_sales.filter(F.col("sale_date") >= start),
            ["country", "sale_date"],
            "left",
        )
        .join(
            prior_period.groupBy("country").agg(
                (F.sum("boxes") / days).alias("baseline")
            ),
            "country",
            "left",
        )
        .fillna(0)
    )
    stored = warehouse.table(ML, "demand").replace(comparison)
    predictions = stored.selectExpr(
        "boxes AS target", "forecast_boxes AS prediction", "baseline"
    )
    spikes = _with_spike_cap(daily_sales, start, spike_factor).filter("boxes > ceiling")
    clipped = warehouse.table(ML, "demand_clipped_days").replace(spikes)
    report(
        warehouse,
        "demand",
        **asdict(evaluate_rmse(predictions)),
        clipped_days=clipped.count(),
    )
    return stored.selectExpr(
        "country", "sale_date", "boxes AS actual_boxes", "forecast_boxes"
    )


def _with_spike_cap(
    daily_sales: DataFrame, start: date, spike_factor: float | None
) -> DataFrame:
    p90_boxes = F.percentile("boxes", 0.9).over(Window.partitionBy("country"))
    return daily_sales.filter(F.col("sale_date") < start).withColumn(
        "ceiling", p90_boxes * F.lit(spike_factor)
    )


def _forecast_weekly_level(days: int) -> Column:
    """Return the expected market-wide boxes per week over the next `days`."""

    def daily_avg(min_age: int, window_days: int) -> Column:
        covered_days = F.least(F.max("age") - min_age + 1, F.lit(window_days))
        in_window = F.col("age").between(min_age, min_age + window_days - 1)
        return F.try_divide(F.sum(F.when(in_window, F.col("boxes"))), covered_days)

    year = 7 * WEEKS_PER_YEAR
    lookback = 7 * LEVEL_WEEKS
    seasonality = F.when(
        F.max("age") >= year + lookback - 1,
        F.try_divide(daily_avg(year - days, days), daily_avg(year, lookback)),
    )
    return (
        7
        * daily_avg(0, lookback)
        * F.coalesce(seasonality**SEASONALITY_WEIGHT, F.lit(1.0))
    )
