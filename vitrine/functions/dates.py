"""Strict date parsing and UTC calendar helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DAY_FIRST_PATTERN = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND


def parse_day(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format. Return null for malformed or invalid dates."""
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def parse_day_first(text: Column) -> Column:
    """Parse a date in strict dd/MM/yyyy format. Return null for malformed or invalid dates."""
    return F.when(
        text.rlike(DAY_FIRST_PATTERN),
        parse_day(F.regexp_replace(text, DAY_FIRST_PATTERN, "$3-$2-$1")),
    )


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86_400).cast("int"))


def half_year(instant: Column | str) -> Column:
    """Return the UTC half-year of a timestamp, such as `2023-H2`."""
    utc_date = utc_day(instant)
    return F.concat(
        F.year(utc_date).cast("string"),
        F.when(F.month(utc_date) <= 6, "-H1").otherwise("-H2"),
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of microseconds from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)
