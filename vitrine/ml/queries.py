"""Run ML models on a directory of source tables. Models, predictions and reports are written to a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from vitrine.ml import forecast, market, predictions
from vitrine.plans.inputs import load, load_named_lists, load_products, load_sales
from vitrine.storage.warehouse import Warehouse


def price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a price model on cosmetics formulas, and predict prices for held-out products."""
    return predictions.predict_prices(
        load(spark, data_dir, "int_cosmetics_enrichment"), Warehouse.scratch(spark)
    )


def rank_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a customer rating (`rank`) model on formulas, and predict missing ratings."""
    return predictions.predict_ranks(
        load_products(spark, data_dir), Warehouse.scratch(spark)
    )


def sensitive_skin_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a sensitive-skin suitability classifier on cosmetics, and score the skincare products."""
    return predictions.predict_sensitive_skin(
        load_products(spark, data_dir), Warehouse.scratch(spark)
    )


def product_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the standardised product type from ingredients, to impute missing types."""
    return predictions.predict_types(
        load(spark, data_dir, "int_cosmetics_pre_mart"), Warehouse.scratch(spark)
    )


def ingredient_price_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each common ingredient's price premium, controlling for the others."""
    return market.estimate_price_effects(
        load(spark, data_dir, "int_cosmetics_enrichment")
    )


def formula_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into twelve segments of similar formulas."""
    return market.segment_formulas(
        load_named_lists(spark, data_dir), Warehouse.scratch(spark)
    )


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecast of daily boxes per country on the latest four weeks of sales."""
    return forecast.backtest(load_sales(spark, data_dir), Warehouse.scratch(spark))
