"""Staging models: clean column values and drop listings without a valid ingredient list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.lists import clean_list, is_list
from vitrine.functions.numbers import parse_price
from vitrine.operators.frames import repartition_small_input


def stage_cosmetics(raw: DataFrame) -> DataFrame:
    """Return cosmetics listings with cleaned ingredient lists."""
    return repartition_small_input(raw.filter(is_list("ingredients"))).select(
        "label",
        "brand",
        "name",
        "price",
        "rank",
        clean_list("ingredients").alias("ingredients_list"),
        "combination",
        "dry",
        "normal",
        "oily",
        "sensitive",
    )


def stage_skincare(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Clean skincare ingredient lists and parse prices. If `strict`, an unparseable price fails the job."""
    return repartition_small_input(raw.filter(is_list("clean_ingreds"))).select(
        "product_name",
        "product_type",
        clean_list("clean_ingreds").alias("ingredients_skc_list"),
        parse_price(F.col("price"), strict).alias("price_numeric"),
        "product_url",
    )


def stage_sales(raw: DataFrame) -> DataFrame:
    """Drop lineage columns, rename `amount` to `price` and cast `date` to a string, keeping all rows."""
    return raw.selectExpr(
        "sales_person",
        "country",
        "product",
        "string(date) AS date",
        "amount AS price",
        "boxes_shipped",
    )
