from datetime import date
from decimal import Decimal
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from tests.support import utc
from vitrine.functions import dates, lists, numbers, text
from vitrine.functions.keys import surrogate_key
from vitrine.functions.registry import register_sql_functions
from vitrine.operators.frames import literal_rows

PRICES = {
    "£10.99": Decimal("10.99"),
    "£1,234.565": Decimal("1234.57"),
    "£4.": Decimal("4.00"),
    "-5": Decimal("5.00"),
    "99999999.994": Decimal("99999999.99"),
    **dict.fromkeys(["99999999.995", "9" * 60, "free", "1.2.3", ".", "", None]),
}
LISTS = {
    "['aqua',  'alcohol denat.', 'c*x']": "aqua,alcohol denat,cx",
    "a,\n\x0b. b": "a,b",
    "a , b": "a ,b",
    "a,\xa0b": "a,\xa0b",
    "*, a": ",a",
    "[]": "",
    None: None,
}


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(request, spark, configure):
    """Assert that a function maps each key to its value, with ANSI mode on and off in a non-UTC time zone."""
    configure(
        {
            "spark.sql.ansi.enabled": request.param,
            "spark.sql.session.timeZone": "America/Los_Angeles",
        }
    )

    def assert_outputs(column_fn, expected: dict, data_type: str = "string") -> None:
        input_df = literal_rows(
            spark, [(value,) for value in expected], f"x {data_type}"
        )
        assert [
            row[0] for row in input_df.select(column_fn(F.col("x"))).collect()
        ] == list(expected.values())

    return assert_outputs


def test_price_parsing_and_rounding(check):
    check(numbers.parse_price, PRICES)
    rounded = {
        1.005: Decimal("1.01"),
        -2.675: Decimal("-2.68"),
        1e8: None,
        nan: None,
        inf: None,
    }
    check(numbers.to_price, rounded, "double")


def test_list_cleaning_is_idempotent(check):
    check(lists.clean_list, LISTS)
    check(lambda x: lists.clean_list(lists.clean_list(x)), LISTS)


def test_is_list_is_consistent_for_raw_and_cleaned_text(check):
    valid_lists = ["a,", " ,a", "['a', 'b']"]
    invalid_lists = ["a", ",a", "*., a", ""]
    expected = {
        **dict.fromkeys(valid_lists, True),
        **dict.fromkeys(invalid_lists, False),
        None: None,
    }
    check(lists.is_list, expected)
    check(lambda x: lists.is_list(lists.clean_list(x)), expected)


def test_list_items(check):
    check(
        lists.list_items,
        {" A b\t,,a B, ,É ,\xa0c": ["a b", "a b", "é", "\xa0c"], ",": [], None: None},
    )


def test_sql_functions_match_column_functions(spark, check):
    register_sql_functions(spark)
    check(lambda _: F.expr("clean_price(x)"), PRICES)
    check(lambda _: F.expr("clean_list(x)"), LISTS)


def test_number_text_uses_plain_decimal_notation(check):
    expected = {
        4.0: "4",
        4.25: "4.25",
        100.0: "100",
        1e7: "10000000",
        -1.5e-5: "-0.000015",
        0.0: "0",
        None: None,
    }
    check(numbers.number_text, expected, "double")


def test_quotient_sort_key_exceeds_double_precision(spark):
    n = 10**12
    fractions_df = literal_rows(
        spark, [(n - 2, n - 1), (n - 1, n), (3 * n - 3, 3 * n)], "a long, b long"
    )
    lower, higher, equivalent = (
        row[0]
        for row in fractions_df.select(
            numbers.quotient_sort_key(F.col("a"), F.col("b"))
        ).collect()
    )
    assert (n - 2) / (n - 1) == (n - 1) / n
    assert lower < higher == equivalent


def test_date_parsing_is_strict(check):
    invalid_dates = [
        "2023-02-29",
        "2024-2-9",
        " 2024-02-09",
        "2024-02-09\n",
        "2024-02-09T00",
        "0000-01-01",
        None,
    ]
    check(
        dates.parse_day,
        {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid_dates)},
    )
    check(
        dates.parse_day_first,
        {"01/02/2020": date(2020, 2, 1), "31/02/2020": None, "2020-02-01": None},
    )


def test_calendar_units_use_utc(check):
    expected_dates = {
        utc("2022-07-01"): date(2022, 7, 1),
        utc("1969-12-31 23:59:59.5"): date(1969, 12, 31),
    }
    check(dates.utc_day, expected_dates, "timestamp")
    check(
        dates.half_year,
        {utc("2022-07-01"): "2022-H2", utc("2022-06-30 23:59"): "2022-H1"},
        "timestamp",
    )


def test_column_name_normalization(check):
    expected = {
        " Sales Person": "sales_person",
        "Amount ($)": "amount",
        "Preço (£)": "preço",
        "_a__b": "a_b",
    }
    check(text.column_name, expected)


def test_surrogate_keys_avoid_concatenation_collisions(spark):
    pairs = [
        ("ab", "c"),
        ("a", "bc"),
        ("", None),
        (None, ""),
        (None, None),
        ("-", "-"),
        ("1:a", ""),
        ("", ""),
    ]
    keys_df = literal_rows(spark, pairs, "a string, b string").select(
        surrogate_key("a", "b")
    )
    keys = {row[0] for row in keys_df.collect()}
    assert len(keys) == len(pairs) and None not in keys
