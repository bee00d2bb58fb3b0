"""Spark SQL versions of the cleaning functions, for use by analysts."""

from pyspark.sql import SparkSession

from vitrine.functions.lists import STRIP_CHARS_PATTERN, SEPARATOR_PATTERN
from vitrine.functions.numbers import NON_PRICE_CHARS_PATTERN, PRICE_TYPE

_DEFINITIONS = {
    "clean_price": (
        PRICE_TYPE,
        f'try_cast(regexp_replace(text, r"{NON_PRICE_CHARS_PATTERN}", "") AS {PRICE_TYPE})',
    ),
    "clean_list": (
        "string",
        f'regexp_replace(regexp_replace(text, r"{SEPARATOR_PATTERN}", ","), r"{STRIP_CHARS_PATTERN}", "")',
    ),
    "is_list": ("boolean", 'instr(text, ",") > 1'),
}


def register_sql_functions(spark: SparkSession) -> None:
    """Register `clean_price(text)`, `clean_list(text)` and `is_list(cleaned_text)` as temporary SQL functions.

    The optimizer inlines SQL functions, so there is no Python UDF overhead. Null input returns null.
    """
    for name, (return_type, body) in _DEFINITIONS.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(text STRING) RETURNS {return_type} RETURN {body}"
        )
