"""Surrogate keys and sort keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*columns: str) -> Column:
    """Hash the natural key columns into a deterministic, non-null surrogate key.

    Values are length-prefixed, so ("ab", "c") and ("a", "bc") hash differently, and null is distinct from any string.
    """
    string_values = [F.col(column).cast("string") for column in columns]
    parts = [
        F.coalesce(
            F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-")
        )
        for text in string_values
    ]
    return F.md5(F.concat(*parts))


def nulls_last(column: str) -> list[Column]:
    """Return struct fields that order `column` ascending with nulls last, for use with `min`."""
    return [F.isnull(column), F.col(column)]
