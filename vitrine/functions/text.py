"""Column expressions for trimming, tokenizing and normalizing names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITE_SPACE = " \t\n\x0b\f\r"
LETTER_OR_DIGIT = r"\p{L}\p{Nd}"


def trim(text: Column | str) -> Column:
    """Strip leading and trailing ASCII whitespace. Non-breaking spaces are preserved."""
    return F.btrim(text, F.lit(ASCII_WHITE_SPACE))


def normalize_join_key(text: Column | str) -> Column:
    """Trim and lowercase text for use as a join key, such as between sales and catalog products."""
    return F.lower(trim(text))


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase sequences of Unicode letters, marks and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(rf"[{LETTER_OR_DIGIT}\pM]+"), 0)


def column_name(header_field: Column | str) -> Column:
    """Normalize a header such as `Amount ($)` to a snake_case column name such as `amount`."""
    return F.array_join(
        F.regexp_extract_all(F.lower(header_field), F.lit(f"[{LETTER_OR_DIGIT}]+"), 0),
        "_",
    )


def contains_phrase(text: Column | str, phrase: Column | str) -> Column:
    """Check whether `text` contains `phrase`, delimited on each side by a space or a string boundary."""
    space = F.lit(" ")
    return F.contains(F.concat(space, text, space), F.concat(space, phrase, space))
