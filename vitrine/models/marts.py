"""Data marts consumed by the dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.numbers import number_text
from vitrine.models.intermediate import SKIN_TYPES


def unify_products(cosmetics: DataFrame, skincare: DataFrame) -> DataFrame:
    """Union both catalogs, casting rank and skin flags to strings.

    The two sources use different currencies, so prices are only comparable within one `source`.
    """
    string_casts = {
        "rank": number_text(F.col("rank")),
        **{flag: F.col(flag).cast("string") for flag in SKIN_TYPES},
    }
    return cosmetics.withColumns(string_casts).unionByName(skincare)


def publish_sales(staged: DataFrame) -> DataFrame:
    """Return all staged sales without the `sales_person` column."""
    return staged.select("country", "product", "date", "price", "boxes_shipped")
