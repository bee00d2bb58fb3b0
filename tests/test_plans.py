from datetime import date

import pytest

from tests.support import assert_same_rows, crash_before_commit, collect_rows
from vitrine.ingest.catalog import VALIDATED_FEEDS
from vitrine.ingest.loader import load_feeds
from vitrine.plans import queries
from vitrine.plans.build import BuildError, Project
from vitrine.plans.graph import MODELS, build_model_plan, select
from vitrine.plans.refresh import DailyRefresh
from vitrine.sources.descriptions import UNDECLARED_COLUMN_DESCRIPTION
from vitrine.sources.tables import parquet_sources
from vitrine.storage.journal import CommitLog
from vitrine.storage.warehouse import MissingTableError, Warehouse


def test_selectors():
    assert (
        select("tag:BI_ready")
        == select("layer:marts")
        == {"mart_sales", "mart_unified_products"}
    )
    assert select("+mart_sales") == {"mart_sales", "stg_sales_data"}
    assert select("stg_sales_data+") == {
        "stg_sales_data",
        "int_sales_enrichment",
        "mart_sales",
    }
    with pytest.raises(ValueError, match="tag:lead"):
        select("tag:lead")


def test_build_raises_when_upstream_table_is_missing(spark, small_dir, warehouse):
    with pytest.raises(MissingTableError, match="stg_sales_data"):
        Project(parquet_sources(spark, small_dir), warehouse).build(
            select("mart_sales")
        )


def test_failed_model_keeps_its_table_and_skips_only_downstream_models(
    spark, small_dir, empty_dir, warehouse
):
    Project(parquet_sources(spark, small_dir), warehouse).build(
        select("+mart_unified_products")
    )
    project = Project(parquet_sources(spark, empty_dir), warehouse)
    with crash_before_commit("int_skincare_enrichment"), pytest.raises(
        BuildError
    ) as exc_info:
        project.build()
    outcome = exc_info.value.outcome
    assert (
        list(outcome.failed) == ["int_skincare_enrichment"] and len(outcome.built) == 7
    )
    assert sorted(outcome.skipped) == ["int_skincare_pre_mart", "mart_unified_products"]
    assert project.table("stg_sales_data").folder.names() == []

    project.build(select("mart_unified_products"))
    assert (
        project.read("mart_unified_products").count()
        == project.read("int_skincare_enrichment").count()
        > 0
    )


def test_refresh_resumes_after_crashes_and_skips_completed_stages(
    spark, small_dir, warehouse, monkeypatch
):
    sources = parquet_sources(spark, small_dir)
    reads = []

    def make_refresh() -> DailyRefresh:
        return DailyRefresh(
            lambda: reads.append(1) or sources("landing_records"),
            sources,
            warehouse,
            date(2024, 2, 1),
        )

    def crash_on_stage_finish(
        commit_log: CommitLog, entry: dict, original_add=CommitLog.add
    ) -> None:
        if entry.get("event") == "finished":
            raise OSError("made-up crash")
        original_add(commit_log, entry)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(CommitLog, "add", crash_on_stage_finish)
        make_refresh().run()
    with crash_before_commit("mart_unified_products"), pytest.raises(BuildError):
        make_refresh().run()
    assert not make_refresh().project.table("mart_unified_products").exists()
    make_refresh().run()
    make_refresh().run()

    attempts = [row[:3] for row in make_refresh().report().collect()]
    assert attempts == [
        ("ingest", 2, 2),
        ("validate", 2, 1),
        ("intermediate", 2, 1),
        ("marts", 3, 2),
        ("test", 3, 1),
    ]
    log_df = warehouse.table("raw", "ingestion_log").read()
    assert (
        len(reads) == 2
        and log_df.count()
        == log_df.select("table_name", "source_file").distinct().count()
    )
    raw_tables = load_feeds(
        sources("landing_records"), Warehouse.scratch(spark), VALIDATED_FEEDS
    )
    for name in MODELS:
        expected_df = build_model_plan(
            lambda table: raw_tables[table] if table in raw_tables else sources(table),
            name,
        )
        assert_same_rows(
            collect_rows(make_refresh().project.read(name)), collect_rows(expected_df)
        )


def test_data_dictionary_describes_every_published_column(spark, small_dir):
    dictionary_df = queries.warehouse_data_dictionary(spark, small_dir)
    entries = {(row.relation, row.column_name): row for row in dictionary_df.collect()}
    sources = parquet_sources(spark, small_dir)
    relations = {
        name: build_model_plan(sources, name)
        for name in [*MODELS, *(feed.name for feed in VALIDATED_FEEDS)]
    }
    assert entries.keys() == {
        (name, column) for name, df in relations.items() for column in df.columns
    }
    assert all(
        row.relation_description
        and row.column_description not in ("", UNDECLARED_COLUMN_DESCRIPTION)
        for row in entries.values()
    )
    assert (
        sum(row.tests for row in entries.values()) == 16
        and entries["mart_unified_products", "brand"].tests == 3
    )
    price_entry = entries["stg_sales_data", "price"]
    assert price_entry.layer == "staging"
    assert (price_entry.upstream, price_entry.downstream) == (
        "sales_data",
        "int_sales_enrichment,mart_sales",
    )
    assert price_entry.row_count == sources(
        "sales_data"
    ).count() and price_entry.column_description.startswith("Dollars")
