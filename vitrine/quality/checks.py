"""Data quality check types. Checks only declare rules; `vitrine.quality.runner` evaluates them."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from vitrine.functions.dates import parse_day

ERROR, WARN = "error", "warn"


@dataclass(frozen=True)
class Check:
    name: str
    kind: str
    columns: tuple[str, ...]
    severity: str


@dataclass(frozen=True)
class RowCheck(Check):
    """Fails for each row where `fails()` is true. Rows where it evaluates to null pass."""

    fails: Callable[[], Column]


@dataclass(frozen=True)
class MetricCheck(Check):
    """Validates a table-level aggregate. Passes if the aggregate is null."""

    metric: Callable[[], Column]
    accepts: Callable[[Column], Column]


@dataclass(frozen=True)
class SchemaCheck(Check):
    """Validates the table schema without reading any rows."""

    accepts: Callable[[StructType], bool]


@dataclass(frozen=True)
class UniqueCheck(Check):
    """Fails for each duplicated combination of values. Nulls are treated as equal."""


class Suite:
    """The checks for one table, keyed by name so that adding a check twice does not duplicate it."""

    def __init__(self, table: str, checks: Iterable[Check] = ()):
        self.table = table
        self._checks = {check.name: check for check in checks}

    def add(self, check: Check) -> None:
        self._checks[check.name] = check

    def __iter__(self) -> Iterator[Check]:
        return iter(self._checks.values())

    @property
    def row_checks(self) -> list[RowCheck]:
        return sorted(
            (check for check in self if isinstance(check, RowCheck)),
            key=lambda check: check.name,
        )


def not_null(name: str, column: str, severity: str = ERROR) -> Check:
    return RowCheck(name, "not_null", (column,), severity, lambda: F.isnull(column))


def accepted_range(
    name: str,
    column: str,
    at_least: float | None = None,
    at_most: float | None = None,
    severity: str = ERROR,
) -> Check:
    def is_out_of_range() -> Column:
        return (F.col(column) < F.lit(at_least)) | (F.col(column) > F.lit(at_most))

    return RowCheck(name, "accepted_range", (column,), severity, is_out_of_range)


def matches(name: str, column: str, pattern: str, severity: str = ERROR) -> Check:
    """Check that the entire value matches a regular expression, with no extra trailing newline."""
    return RowCheck(
        name,
        "matches",
        (column,),
        severity,
        lambda: ~F.col(column).rlike(rf"\A(?:{pattern})\z"),
    )


def expression_is_true(
    name: str, column: str, expression: str, severity: str = ERROR
) -> Check:
    return RowCheck(
        name, "expression_is_true", (column,), severity, lambda: ~F.expr(expression)
    )


def not_null_proportion(
    name: str, column: str, at_least: float, severity: str = ERROR
) -> Check:
    def not_null_ratio() -> Column:
        return F.try_divide(F.count(column), F.count("*"))

    return MetricCheck(
        name,
        "not_null_proportion",
        (column,),
        severity,
        not_null_ratio,
        lambda value: value >= at_least,
    )


def latest_day_at_most(
    name: str, column: str, cutoff: date, severity: str = ERROR
) -> Check:
    """Check that no date is after `cutoff`. Values that are not valid yyyy-MM-dd dates are ignored."""

    def max_date() -> Column:
        return F.max(parse_day(F.col(column)))

    return MetricCheck(
        name,
        "latest_day_at_most",
        (column,),
        severity,
        max_date,
        lambda value: value <= F.lit(cutoff),
    )


def column_exists(name: str, *aliases: str, severity: str = ERROR) -> Check:
    """Check that the schema contains at least one of the given column names."""
    return SchemaCheck(
        name,
        "column_exists",
        aliases,
        severity,
        lambda schema: bool({*aliases} & {*schema.names}),
    )


def column_is(
    name: str, column: str, expected_type: type[DataType], severity: str = ERROR
) -> Check:
    """Check the column against a concrete type, such as `IntegerType`, or a base type, such as `IntegralType`."""

    def has_expected_type(schema: StructType) -> bool:
        return column in schema.names and isinstance(
            schema[column].dataType, expected_type
        )

    return SchemaCheck(name, "column_is", (column,), severity, has_expected_type)


def unique_combination(name: str, *columns: str, severity: str = ERROR) -> Check:
    return UniqueCheck(name, "unique_combination", columns, severity)
