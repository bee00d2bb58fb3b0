"""Cleaning and parsing of ingredient lists, which arrive as comma-separated label text or as `['a', 'b']`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.text import normalize_join_key

# Formatting characters that are not part of an ingredient name: brackets, apostrophes, asterisks and periods.
STRIP_CHARS_PATTERN = r"[\[\]'*.]"
SEPARATOR_PATTERN = r",[\s\[\]'*.]+"


def clean_list(text: Column | str) -> Column:
    """Remove formatting characters and any whitespace left directly after a comma."""
    return F.regexp_replace(
        F.regexp_replace(text, SEPARATOR_PATTERN, ","), STRIP_CHARS_PATTERN, ""
    )


def is_list(text: Column | str) -> Column:
    """Check whether the cleaned text contains a comma and does not start with one.

    The regex gives the same result on raw text and stops at the first comma, so rows can be filtered before cleaning.
    """
    return F.regexp_like(text, F.lit(rf"\A{STRIP_CHARS_PATTERN}*+[^,]++,"))


def list_items(text: Column | str) -> Column:
    """Split comma-separated text into trimmed, lowercase, non-empty items, preserving order and duplicates."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[^,\s][^,]*(?<!\s)"), 0)


def distinct_items(text: Column | str) -> Column:
    """Split comma-separated text into normalized, deduplicated items."""
    return F.array_distinct(list_items(text))


def parse_raw_ingredients(text: Column | str) -> Column:
    """Parse a raw ingredient list into an array of distinct ingredients."""
    return distinct_items(F.regexp_replace(text, STRIP_CHARS_PATTERN, ""))


def normalize_substance_name(inci_name: Column | str) -> Column:
    """Normalize a regulatory (INCI) substance name to match the items of a cleaned ingredient list."""
    return normalize_join_key(F.regexp_replace(inci_name, STRIP_CHARS_PATTERN, ""))
