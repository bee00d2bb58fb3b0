"""Data quality check suites for the raw tables and marts."""

from datetime import date

from pyspark.sql.types import IntegralType, StringType

from vitrine.quality import checks
from vitrine.quality.checks import WARN, Suite

# Default reference date for date checks in the stored-table queries, fixed so that reruns are reproducible.
DEFAULT_RUN_DATE = date(2024, 2, 1)

# A GBP price with at most two decimal places.
GBP_PRICE_PATTERN = r"£[0-9]+(\.[0-9]{1,2})?"


def build_raw_suites(run_date: date) -> tuple[Suite, ...]:
    """Build the check suites for newly loaded raw tables."""
    cosmetics_checks = [
        checks.not_null("name_not_null", "name"),
        checks.accepted_range("price_min_0", "price", at_least=0),
        checks.column_exists("source_file_exists", "_source_file", "source_file"),
        checks.column_exists("loaded_at_exists", "_loaded_at", "loaded_at"),
    ]
    skincare_checks = [
        checks.column_is("clean_ingreds_is_text", "clean_ingreds", StringType),
        checks.matches("price_format", "price", GBP_PRICE_PATTERN),
    ]
    sales_checks = [
        checks.column_is("boxes_shipped_is_integer", "boxes_shipped", IntegralType),
        checks.latest_day_at_most("date_max_today", "date", run_date),
    ]
    return (
        Suite("cosmetics_products", cosmetics_checks),
        Suite("skincare_products", skincare_checks),
        Suite("sales_data", sales_checks),
    )


PRODUCT_MART_TESTS = Suite(
    "mart_unified_products",
    [
        checks.not_null("product_type_null", "product_type"),
        checks.not_null("brand_null", "brand"),
        checks.not_null_proportion(
            "brand_mostly_filled", "brand", at_least=0.95, severity=WARN
        ),
        checks.not_null("product_name_null", "product_name"),
        checks.not_null("price_null", "price"),
        checks.unique_combination("product_repeated", "product_name", "brand"),
        checks.expression_is_true("price_negative", "price", "price >= 0"),
    ],
)

SALES_MART_TESTS = Suite(
    "mart_sales",
    [
        checks.not_null("country_null", "country"),
        checks.not_null("product_null", "product"),
        checks.not_null("price_null", "price"),
        checks.accepted_range("price_negative", "price", at_least=0),
        checks.not_null("boxes_shipped_null", "boxes_shipped"),
        checks.accepted_range("boxes_shipped_negative", "boxes_shipped", at_least=0),
    ],
)

MODEL_TESTS = (
    Suite("cosmetics_products", [checks.not_null("label_null", "label")]),
    Suite("skincare_products", [checks.not_null("product_type_null", "product_type")]),
    PRODUCT_MART_TESTS,
    SALES_MART_TESTS,
)
