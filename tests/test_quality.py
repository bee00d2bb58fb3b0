import json
from collections import Counter
from datetime import date

from pyspark.sql.types import IntegerType, IntegralType

from tests.support import get_final_plan, frame, max_partition_rows, collect_rows, utc
from vitrine.operators.frames import literal_rows
from vitrine.plans.inputs import load
from vitrine.quality import checks, queries, reports
from vitrine.quality.runner import evaluate, failing_rows
from vitrine.quality.sales_audits import find_double_counted_sales
from vitrine.quality.suites import SALES_MART_TESTS
from vitrine.sources.tables import parquet_sources

TODAY = date(2024, 2, 1)


def test_each_check_type_can_pass_and_fail(spark):
    records = [("a", 1, "2024-02-01"), ("a", None, "soon"), ("b\n", 7, None)]
    df = literal_rows(spark, records, "x string, n long, d string")
    passing = [
        checks.not_null("filled", "x"),
        checks.accepted_range("wide", "n", 1, 7),
        checks.matches("any", "x", r"[ab]\s?"),
        checks.expression_is_true("positive", "n", "n > 0"),
        checks.not_null_proportion("half", "n", 0.5),
        checks.latest_day_at_most("today", "d", TODAY),
        checks.column_exists("there", "_x", "x"),
        checks.column_is("family", "n", IntegralType),
        checks.unique_combination("pair", "x", "n"),
    ]
    failing = [
        checks.not_null("gap", "n"),
        checks.accepted_range("narrow", "n", at_most=6),
        checks.matches("whole", "x", "[ab]"),
        checks.expression_is_true("large", "n", "n > 1"),
        checks.latest_day_at_most("yesterday", "d", date(2024, 1, 31)),
        checks.column_exists("absent", "y"),
        checks.column_is("exact", "n", IntegerType),
        checks.unique_combination("single", "x"),
    ]
    suite = checks.Suite(
        "t",
        [
            *passing,
            *failing,
            checks.not_null_proportion("most", "n", 0.95, checks.WARN),
        ],
    )
    suite.add(passing[0])
    expected = (
        [(c.name, 0, "pass") for c in passing]
        + [(c.name, 1, "fail") for c in failing]
        + [("most", 1, "warn")]
    )
    assert collect_rows(
        evaluate(lambda _: df, [suite]).select("check_name", "failures", "status")
    ) == sorted(expected)
    failed_checks = [row.failed_checks for row in failing_rows(df, suite).collect()]
    assert sorted(failed_checks) == [["gap"], ["large"], ["narrow", "whole"]]


def test_checks_on_same_table_share_one_scan(spark, small_dir):
    plan = get_final_plan(
        evaluate(lambda name: load(spark, small_dir, name), [SALES_MART_TESTS])
    )
    assert plan.count("FileScan") == 1


def test_validation_appends_results_and_overwrites_report_and_violations(
    spark, odd_dir, warehouse
):
    for _ in range(2):
        run = reports.validate_raw(parquet_sources(spark, odd_dir), warehouse, TODAY)
    report = reports.get_report_log(warehouse, reports.RAW_GATE).latest()
    assert run.failed and report["failed"] and len(report["checks"]) == 8
    assert warehouse.table("quality", "raw_results").read().count() == 16
    violation_counts = Counter(
        row.check_name
        for row in warehouse.table("quality", "raw_violations").read().collect()
    )
    assert violation_counts == Counter(
        {
            check["check_name"]: check["unexpected_count"] or 0
            for check in report["checks"]
        }
    )
    assert (
        queries.raw_quality_violations(spark, odd_dir).count()
        == violation_counts.total()
    )


def test_violation_includes_full_source_row(spark, warehouse):
    lineage = {"source_file": "f.csv", "loaded_at": utc("2023-01-01")}
    tables = {
        "cosmetics_products": [
            {"price": -1.0, "brand": "Acme", **lineage},
            {"name": "", **lineage},
        ],
        "skincare_products": [
            {"product_name": "Gel", "price": "£5\n", **lineage},
            lineage,
        ],
    }
    violations_df = reports.store_raw_violations(
        lambda name: frame(spark, name, tables[name]), warehouse, TODAY
    )
    assert collect_rows(violations_df.drop("table_name", "row_json", "run_date")) == [
        ("name_not_null", None, None, None, *lineage.values()),
        ("price_format", "Gel", None, "£5\n", *lineage.values()),
        ("price_min_0", None, -1.0, None, *lineage.values()),
    ]
    row = json.loads(
        violations_df.filter("check_name = 'price_min_0'").first().row_json
    )
    assert (row["brand"], row["name"], len(row)) == ("Acme", None, 13)


def test_warning_does_not_fail_run():
    run = reports.QualityRun(None, [{"status": "pass"}, {"status": "warn"}])
    assert run.problems == 1 and not run.failed


def test_finds_double_counted_sales_with_bounded_partition_size(spark, small_tasks):
    delivered_df = spark.range(4_000).selectExpr(
        "double(nullif(id % 2000, 7)) AS amount"
    )
    result_df = find_double_counted_sales(
        delivered_df, spark.range(3_000).selectExpr("double(nullif(id, 7)) AS amount")
    )
    assert (
        collect_rows(result_df.drop("amount")) == [(1, 2)] * 2_000
        and max_partition_rows(result_df) < small_tasks
    )
