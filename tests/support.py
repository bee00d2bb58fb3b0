"""Shared test helpers."""

import math
import os
import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vitrine.operators.frames import literal_rows
from vitrine.sources.tables import SCHEMAS
from vitrine.storage.journal import CommitLog


def get_data_dir(scale: str) -> str:
    if not (root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(root) / scale)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def frame(spark: SparkSession, schema: str, records: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from dicts. `schema` is a source table name or a DDL string; omitted columns are null."""
    ddl = SCHEMAS.get(schema, schema)
    columns = StructType.fromDDL(ddl).names
    return literal_rows(
        spark, ([record.get(name) for name in columns] for record in records), ddl
    )


def sale(**overrides: object) -> dict:
    """Return a raw sales record with valid defaults and the given overrides."""
    defaults = {
        "sales_person": "Ann",
        "country": "UK",
        "product": "Gel",
        "date": "2023-01-01",
        "amount": 10.0,
    }
    return {
        **defaults,
        "boxes_shipped": 2,
        "source_file": "f.csv",
        "loaded_at": utc("2023-03-01"),
        **overrides,
    }


def landing_records(
    spark: SparkSession, files: dict[tuple[str, str], list[str]]
) -> DataFrame:
    """Create a landing records DataFrame from raw records keyed by (feed, file name)."""
    records = [
        (*file_key, record_no, text)
        for file_key, texts in files.items()
        for record_no, text in enumerate(texts, 1)
    ]
    return literal_rows(spark, records, SCHEMAS["landing_records"])


def collect_rows(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order, with timestamps in UTC."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by non-float values first, then rounded floats, so floating-point noise does not affect the order."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (0,) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]
        return exact_key, [
            f"{value:.9g}" if isinstance(value, float) else "" for value in row
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert (
            actual_row == expected_row
            or len(actual_row) == len(expected_row)
            and all(map(_values_match, actual_row, expected_row))
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the source tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def get_final_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def collect_plan_metrics(df: DataFrame, metric: str, operator: str = "") -> list[int]:
    """Execute `df` and return `metric` for each plan node that reports it and whose name contains `operator`."""
    df.collect()
    values = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        name, children = node.nodeName(), node.children()
        if operator in name and node.metrics().contains(metric):
            values.append(node.metrics().apply(metric).value())
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        stack.extend(children.apply(i) for i in range(children.size()))
    return values


def max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the largest partition."""
    return max(
        Counter(
            row[-1] for row in df.selectExpr("*", "spark_partition_id()").collect()
        ).values()
    )


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


def parse_ingredients(ingredients_list: str) -> set[str]:
    return {
        item.strip(string.whitespace).lower() for item in ingredients_list.split(",")
    } - {""}


def get_ingredients_by_product(products: DataFrame) -> dict[str, set[str]]:
    """Map each product name to its set of ingredients, computed in plain Python."""
    ingredients_by_product = defaultdict(set)
    for name, ingredients_list in (
        products.select("product_name", "ingredients_list").dropna().collect()
    ):
        ingredients_by_product[name] |= parse_ingredients(ingredients_list)
    return dict(ingredients_by_product)


@contextmanager
def crash_before_commit(table: str) -> Iterator[None]:
    """Simulate a crash after the data for `table` is written but before it is committed."""
    original_add = CommitLog.add

    def failing_add(commit_log: CommitLog, entry: dict) -> None:
        if f"/{table}/" in commit_log.folder.path:
            raise OSError("made-up crash")
        original_add(commit_log, entry)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(CommitLog, "add", failing_add)
        yield


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return (
            math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-10)
            or math.isnan(got)
            and math.isnan(wanted)
        )
    return got == wanted


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).partition("[")[0].removeprefix("large_"))
        for field in table.schema
    ]
