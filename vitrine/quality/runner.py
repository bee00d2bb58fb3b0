"""Evaluate suites of data quality checks."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from vitrine.operators.frames import union_by_name
from vitrine.quality.checks import (
    WARN,
    Check,
    MetricCheck,
    RowCheck,
    Suite,
    UniqueCheck,
)
from vitrine.sources.tables import Sources

PASS, FAIL = "pass", "fail"

_CHECK_RESULT_SCHEMA = (
    "struct<table_name string, check_name string, kind string, column_name string, severity string, "
    "failures bigint, element_count bigint, unexpected_count bigint, observed string>"
)


def evaluate(tables: Sources, suites: Iterable[Suite]) -> DataFrame:
    """Return one row per check, with its number of `failures` and its `status`: pass, warn or fail.

    A table's checks share one scan and one aggregation, except for uniqueness checks, which each need their own
    shuffle. Row checks also report `element_count` and `unexpected_count`, and metric checks their `observed` value.
    """
    result_dfs = []
    for suite in suites:
        df = tables(suite.table)
        agg_exprs = [
            _evaluate_check(df, suite, check)
            for check in suite
            if not isinstance(check, UniqueCheck)
        ]
        if agg_exprs:
            result_dfs.append(
                df.agg(F.array(*agg_exprs).alias("outcomes")).select(
                    F.inline("outcomes")
                )
            )
        result_dfs += [
            _count_duplicates(df, suite, check)
            for check in suite
            if isinstance(check, UniqueCheck)
        ]
    status = (
        F.when(F.col("failures") == 0, PASS)
        .when(F.col("severity") == WARN, WARN)
        .otherwise(FAIL)
    )
    return union_by_name(result_dfs).withColumn("status", status)


def failing_rows(df: DataFrame, suite: Suite) -> DataFrame:
    """Return the rows that fail any row-level check, adding the sorted check names as `failed_checks`."""
    failure_conditions = {check.name: check.fails() for check in suite.row_checks}
    check_names = F.array(
        *(F.when(condition, name) for name, condition in failure_conditions.items())
    ).cast("array<string>")
    return df.filter(
        reduce(operator.or_, failure_conditions.values(), F.lit(False))
    ).withColumn("failed_checks", F.array_compact(check_names))


def find_violations(tables: Sources, suites: Iterable[Suite]) -> DataFrame:
    """Return one row per raw row and failed row-level check, with the invalid value, lineage and row as JSON."""
    return union_by_name(
        _find_suite_violations(tables(suite.table), suite)
        for suite in suites
        if suite.row_checks
    )


def _find_suite_violations(df: DataFrame, suite: Suite) -> DataFrame:
    def get_invalid_value(type_class: type) -> Column:
        matching_checks = [
            check
            for check in suite.row_checks
            if isinstance(df.schema[check.columns[0]].dataType, type_class)
        ]
        values = (
            F.when(F.col("check_name") == check.name, F.col(check.columns[0]))
            for check in matching_checks
        )
        return F.coalesce(*values, F.lit(None))

    def get_first_existing_column(*names: str) -> Column:
        return next((F.col(name) for name in names if name in df.columns), F.lit(None))

    failures_df = failing_rows(df, suite).withColumn(
        "check_name", F.explode("failed_checks")
    )
    return failures_df.select(
        F.lit(suite.table).alias("table_name"),
        "check_name",
        get_first_existing_column("product_name", "name", "product")
        .cast("string")
        .alias("product_name"),
        get_invalid_value(NumericType).cast("double").alias("bad_number"),
        get_invalid_value(StringType).cast("string").alias("bad_text"),
        get_first_existing_column("_source_file", "source_file")
        .cast("string")
        .alias("source_file"),
        get_first_existing_column("_loaded_at", "loaded_at")
        .cast("timestamp")
        .alias("loaded_at"),
        F.to_json(
            F.struct(*df.columns), {"ignoreNullFields": "false", "timeZone": "UTC"}
        ).alias("row_json"),
    )


def _evaluate_check(df: DataFrame, suite: Suite, check: Check) -> Column:
    if isinstance(check, RowCheck):
        failure_count = F.count_if(check.fails())
        return _build_check_result(
            suite, check, failure_count, elements=F.count("*"), unexpected=failure_count
        )
    if isinstance(check, MetricCheck):
        metric = check.metric()
        return _build_check_result(
            suite,
            check,
            F.when(~check.accepts(metric), 1).otherwise(0),
            observed=metric,
        )
    return _build_check_result(
        suite, check, F.lit(0 if check.accepts(df.schema) else 1)
    )


def _count_duplicates(df: DataFrame, suite: Suite, check: UniqueCheck) -> DataFrame:
    duplicate_keys_df = (
        df.groupBy(*check.columns)
        .agg(F.count("*").alias("_copies"))
        .filter("_copies > 1")
    )
    return duplicate_keys_df.agg(
        _build_check_result(suite, check, F.count("*")).alias("outcome")
    ).select("outcome.*")


def _build_check_result(
    suite: Suite,
    check: Check,
    failure_count: Column,
    elements: Column | None = None,
    unexpected: Column | None = None,
    observed: Column | None = None,
) -> Column:
    metadata = (
        suite.table,
        check.name,
        check.kind,
        ",".join(check.columns),
        check.severity,
    )
    return F.struct(
        *map(F.lit, (*metadata, failure_count, elements, unexpected, observed))
    ).cast(_CHECK_RESULT_SCHEMA)
