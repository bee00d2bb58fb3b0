"""Predict a product's price, rank, skin suitability and type from its ingredients."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.lists import distinct_items
from vitrine.functions.text import normalize_join_key
from vitrine.ml.learners import BinaryClassifier, MulticlassClassifier, RidgeRegressor
from vitrine.ml.training import train_and_score
from vitrine.storage.warehouse import Warehouse

PRODUCT_KEY_COLUMNS = ("source", "brand", "product_name")


def predict_prices(cosmetics: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Regress ln(price) on ingredients, brand and type, and predict prices for held-out products."""
    # Ingredients never contain a comma, so these tokens cannot collide with ingredient tokens.
    attribute_tokens = F.array(
        *(
            F.concat_ws(",", F.lit(f",{name}"), normalize_join_key(name))
            for name in ("brand", "product_type")
        )
    )
    examples = cosmetics.filter("price > 0").select(
        "product_name",
        "brand",
        "price",
        F.concat(_formula(), attribute_tokens).alias("tokens"),
        F.log("price").alias("target"),
    )
    scored = train_and_score(
        "price", RidgeRegressor(math.log(0.01), math.log(1e8)), examples, warehouse
    )
    return scored.selectExpr(
        "product_name", "brand", "price", "exp(prediction) AS predicted_price"
    )


def predict_ranks(products: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Train a customer rating (`rank`) model on the product mart, and score held-out and unrated products."""
    rank = F.col("rank").try_cast("double")
    examples = products.select(
        *PRODUCT_KEY_COLUMNS,
        _formula().alias("tokens"),
        F.when(rank.between(1, 5), rank).alias("target"),
    )
    scored = train_and_score("rank", RidgeRegressor(1.0, 5.0), examples, warehouse)
    return scored.selectExpr(
        *PRODUCT_KEY_COLUMNS, "target AS known_rank", "prediction AS predicted_rank"
    )


def predict_sensitive_skin(products: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Train a sensitive-skin suitability classifier on the product mart, and score held-out and unlabelled products."""
    flag = F.col("sensitive").try_cast("int")
    examples = products.select(
        *PRODUCT_KEY_COLUMNS,
        _formula().alias("tokens"),
        F.when(flag.isin(0, 1), flag).alias("target"),
    )
    scored = train_and_score("sensitive_skin", BinaryClassifier(), examples, warehouse)
    return scored.selectExpr(
        *PRODUCT_KEY_COLUMNS, "target AS known_flag", "prediction AS probability"
    )


def predict_types(labelled: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Predict the standardised product type from ingredients alone, for held-out and unlabelled products."""
    examples = labelled.select(
        *PRODUCT_KEY_COLUMNS,
        _formula().alias("tokens"),
        F.col("label_mapped").alias("target"),
    )
    scored = train_and_score(
        "product_type", MulticlassClassifier(), examples, warehouse
    )
    return scored.selectExpr(
        "product_name",
        "brand",
        "target AS label_mapped",
        "prediction AS predicted_label",
        "confidence",
    )


def _formula() -> Column:
    return distinct_items("ingredients_list")
