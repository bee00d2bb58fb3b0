"""Column expressions for parsing RFC 4180 records.

Spark's CSV reader assumes one header for all files in a folder, supports one null marker, and silently repairs
malformed quoting. Schemas drift between source files, so records are read as text and parsed here.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType

# Field values that are parsed as null.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None")
BYTE_ORDER_MARK = "\ufeff"

QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_NUMBER_PATTERNS = {
    LongType(): r"\A-?[0-9]{1,18}\z",
    DoubleType(): r"\A-?[0-9]{1,18}(\.[0-9]+)?\z",
}


def strip_byte_order_mark(record: Column | str) -> Column:
    return F.ltrim(record, F.lit(BYTE_ORDER_MARK))


def split_record(record: Column) -> Column:
    """Split a record into fields, preserving their quotes. Return null if the quoting is malformed."""
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        record.rlike(_RECORD_PATTERN),
        F.regexp_extract_all(
            F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
        ),
    )


def mask_quoted_fields(record: Column) -> Column:
    """Replace each quoted field with one quote character, for counting fields and bytes. Return null if malformed."""
    return F.when(~record.contains('"'), record).when(
        record.rlike(_RECORD_PATTERN),
        F.regexp_replace(record, f'"{QUOTED_TEXT_PATTERN}"', '"'),
    )


def field_count(masked_record: Column) -> Column:
    return _count_occurrences(masked_record, ",") + 1


def field_bytes(record: Column, masked_record: Column) -> Column:
    """Return the total UTF-8 byte length of all fields, excluding enclosing quotes and escape quotes."""
    quote_bytes = F.shiftright(_count_occurrences(record, '"'), 1) + _count_occurrences(
        masked_record, '"'
    )
    return F.octet_length(record) - _count_occurrences(masked_record, ",") - quote_bytes


def unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def field_value(field: Column) -> Column:
    """Return a field's unquoted, untrimmed text, or null for a quoted or unquoted null marker."""
    markers = [*NULL_MARKERS, *(f'"{marker}"' for marker in NULL_MARKERS)]
    return F.when(~field.isin(markers), unquote(field))


def cast_values(values: Column, data_type: DataType) -> Column:
    """Cast each array element to `data_type`, or null if invalid. Numbers allow no spaces, plus signs or exponents."""
    valid_pattern = _NUMBER_PATTERNS.get(data_type, "")
    return F.transform(
        values,
        lambda value: F.when(value.rlike(valid_pattern), value.try_cast(data_type)),
    )


def _count_occurrences(text: Column, character: str) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))
