"""Column expressions for parsing, formatting, bucketing and sorting prices and other numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(10,2)"
AMOUNT_TYPE = "decimal(14,2)"
REVENUE_TYPE = "decimal(24,2)"

NON_PRICE_CHARS_PATTERN = "[^0-9.]"

# Formatting a double never needs more than 340 decimal places.
_PLAIN_FORMAT = "0." + "#" * 340


def parse_price(text: Column, strict: bool = False) -> Column:
    """Parse a price such as `£1,234.50`, keeping only digits and periods and rounding half-up to two decimal places.

    An unparseable or overflowing price becomes null, or fails the job if `strict` is set.
    """
    price = F.regexp_replace(text, NON_PRICE_CHARS_PATTERN, "").try_cast(PRICE_TYPE)
    if not strict:
        return price
    return F.coalesce(
        price,
        F.when(
            text.isNotNull(), F.raise_error(F.concat(F.lit("unreadable price: "), text))
        ),
    )


def to_price(number: Column) -> Column:
    """Cast a number to a price, rounding half-up to two decimal places. Return null if it is non-finite or overflows."""
    return number.try_cast(PRICE_TYPE)


def number_text(number: Column) -> Column:
    """Format a number as its shortest decimal string without scientific notation, such as `4` for 4.0."""
    text = number.cast("string")
    plain_decimal = F.call_function("format_number", number, F.lit(_PLAIN_FORMAT))
    return F.when(text.contains("E"), plain_decimal).otherwise(
        F.regexp_replace(text, r"\.0$", "")
    )


def magnitude_band(number: Column, relative_width: float) -> Column:
    """Assign an order-preserving, log-scale bucket about `relative_width` times the number wide, without sampling."""
    return F.floor(F.signum(number) * F.log1p(F.abs(number)) / relative_width)


def quotient_sort_key(numerator: Column, denominator: Column) -> Column:
    """Build a sort key for exact comparison of quotients of non-negative integers.

    The key is an array of the integer part and two blocks of 18 fractional digits. This distinguishes any two
    unequal quotients with denominators below 10^18, even if they would round to the same double.
    """
    digit_blocks = []
    dividend = numerator.cast("decimal(38,0)")
    for _ in range(3):
        digit_blocks.append(F.call_function("div", dividend, denominator))
        dividend = (dividend % denominator).cast("decimal(18,0)") * 10**18
    return F.array(*digit_blocks)
