"""Test the tables and logs written by ingest runs. All input files, including malformed ones, are synthetic."""

from datetime import date

import pytest
from pyspark.sql import DataFrame

from tests.support import crash_before_commit, landing_records, collect_rows
from vitrine.ingest.catalog import (
    ANNEXES,
    INVENTORY,
    RISK_TABLE,
    SALES,
    VALIDATED_FEEDS,
)
from vitrine.ingest.drift import detect_schema_drift
from vitrine.ingest.files import read_landing
from vitrine.ingest.loader import (
    LOG_TABLE,
    RAW_LAYER,
    ingest,
    ingest_summaries,
    read_raw,
)
from vitrine.ingest.lookups import read_lookup
from vitrine.ingest.monitoring import compute_freshness, summarize_runs
from vitrine.plans.intake import run_ingest_and_validate
from vitrine.quality.reports import RAW_GATE, get_report_log

VALID_FILES = {
    ("sales_data", "a.csv"): [
        "Country,Amount ($),Boxes Shipped",
        "UK,1.5,2",
        "FR,much,some",
        "DE,NA",
    ]
}
INVENTORY_FILES = {("ingredient_inventory", "r.csv"): ["Ref. No", "1", "2,3", '"4']}


def collect_log_rows(attempts_df: DataFrame, *columns: str) -> list[tuple]:
    return collect_rows(attempts_df.select("source_file", "status", *columns))


def test_rerun_keeps_same_rows_and_appends_to_log(spark, warehouse):
    for _ in range(2):
        run = ingest(landing_records(spark, VALID_FILES), warehouse, [SALES])
    raw_df = read_raw(warehouse, SALES)
    log_df = warehouse.table(RAW_LAYER, LOG_TABLE).read()
    assert collect_rows(raw_df.select("country", "amount", "_source_file")) == [
        ("DE", None, "a.csv"),
        ("FR", None, "a.csv"),
        ("UK", 1.5, "a.csv"),
    ]
    assert raw_df.select("_loaded_at").distinct().count() == 1
    assert warehouse.table(RAW_LAYER, RISK_TABLE).read().count() == 6
    assert (
        log_df.count() == 4 and run.status_counts == {"SUCCESS": 2} and not run.failed
    )
    assert collect_rows(compute_freshness(log_df).select("last_rows", "stale")) == [
        (3, False),
        (6, False),
    ]
    assert not any(row.run_failed for row in summarize_runs(log_df).collect())


def test_unparseable_numbers_and_dropped_records_are_logged_per_file(spark, warehouse):
    run = ingest(
        landing_records(spark, VALID_FILES | INVENTORY_FILES),
        warehouse,
        [SALES, INVENTORY],
        with_risk_table=False,
    )
    assert collect_log_rows(
        run.attempts, "rows_loaded", "unreadable_numbers", "dropped_records"
    ) == [
        ("a.csv", "SUCCESS", 3, 2, 0),
        ("r.csv", "SUCCESS", 1, 0, 2),
    ]


def test_files_on_disk_are_loaded_or_skipped_with_reason(spark, warehouse, tmp_path):
    inventory_lines = [
        "Ref. No,Description",
        "0,x",
        '1,"never closed',
        *(f"{i},x" for i in range(1_000)),
    ]
    files = {
        "ingredient_inventory/open.csv": "\n".join(inventory_lines).encode(),
        "sales_data/UP.CSV": b'Country,Product\rUK,5" jar\rFR,"a ""b"""\r',
        "sales_data/latin.csv": "Product\nCrème\n".encode("latin-1"),
        "sales_data/semicolons.csv": b"Country;Product\nUK;Gel\n",
        "annex_ii/latin.csv": "Entry No.;INCI name\n1;Crème, thick\n".encode("latin-1"),
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    feeds = [INVENTORY, SALES, ANNEXES[0]]
    run = ingest(
        read_landing(spark, str(tmp_path), feeds),
        warehouse,
        feeds,
        with_risk_table=False,
    )
    assert collect_log_rows(
        run.attempts, "rows_loaded", "dropped_records", "text_bytes", "error_message"
    ) == [
        ("UP.CSV", "SUCCESS", 2, 0, 15, None),
        ("latin.csv", "SKIPPED", 0, 0, 0, "not valid utf-8"),
        ("latin.csv", "SUCCESS", 1, 0, 14, None),
        ("open.csv", "SUCCESS", 1_001, 1, 3_892, None),
        (
            "semicolons.csv",
            "SKIPPED",
            0,
            0,
            0,
            "no declared column among: country_product",
        ),
    ]
    assert collect_rows(run.rows(SALES).select("product")) == [('5" jar',), ('a "b"',)]
    assert run.rows(ANNEXES[0]).first().inci_name == "Crème, thick"


def test_undeclared_columns_are_preserved_and_logged(spark, warehouse):
    files = {
        ("sales_data", "a.csv"): [
            "Amount ($),Source File,?,Table Version",
            "0, x ,NA,v",
            "-0.0,y,,v",
        ],
        ("sales_data", "b.csv"): [
            "Country,Product,Date,Sales Person,Boxes Shipped",
            "UK",
        ],
    }
    run = ingest(
        landing_records(spark, files), warehouse, [SALES], with_risk_table=False
    )
    assert collect_rows(run.rows(SALES).select("source_file")) == [
        (None,),
        (" x ",),
        ("y",),
    ]
    assert collect_rows(
        run.attempts.selectExpr("unknown_columns", "size(absent_columns)")
    ) == [
        ([], 1),
        (["source_file", "", "table_version"], 5),
    ]
    drift_df = detect_schema_drift(run, [SALES]).filter(
        "source_file = 'a.csv' AND drift <> 'absent'"
    )
    assert collect_rows(drift_df.drop("table_name", "source_file")) == [
        ("", "unknown", 0, 0),
        ("amount", "none", 2, 1),
        ("source_file", "unknown", 2, 2),
        ("table_version", "unknown", 2, 1),
    ]


def test_feed_without_loadable_rows_keeps_existing_table(spark, warehouse):
    initial_files = {
        ("annex_ii", "old.csv"): ["Entry No.", "1"],
        ("annex_iii", "old.csv"): ["Entry No.", "2"],
    }
    ingest(
        landing_records(spark, initial_files),
        warehouse,
        ANNEXES[:2],
        with_risk_table=False,
    )
    malformed_records = landing_records(
        spark, {("annex_ii", "new.csv"): ["Entry No.", "1,2"]}
    )
    run = ingest(malformed_records, warehouse, ANNEXES[:2], with_risk_table=False)
    assert collect_log_rows(run.attempts) == [
        ("annex_iii", "SKIPPED"),
        ("new.csv", "SKIPPED"),
    ]
    assert not run.failed and run.files_not_loaded == 1
    assert [read_raw(warehouse, feed).first().entry_no for feed in ANNEXES[:2]] == [
        "1",
        "2",
    ]


def test_table_write_failure_fails_only_its_source_files(spark, warehouse):
    with crash_before_commit("sales_data"):
        run = ingest(
            landing_records(spark, VALID_FILES | INVENTORY_FILES),
            warehouse,
            [SALES, INVENTORY],
            with_risk_table=False,
        )
    assert run.failed
    with pytest.raises(OSError, match="sales_data"):
        run.require_stored()
    assert collect_log_rows(run.attempts, "rows_loaded", "error_message") == [
        ("a.csv", "FAILED", 0, "made-up crash"),
        ("r.csv", "SUCCESS", 1, None),
    ]


def test_failed_file_aborts_run_before_validation(spark, warehouse):
    records = landing_records(
        spark, VALID_FILES | {("cosmetics_products", "c.csv"): ["Name,NAME", "a,b"]}
    )
    result = run_ingest_and_validate(
        records, warehouse, date(2024, 1, 1), VALIDATED_FEEDS
    )
    assert collect_rows(result.summary()) == [
        ("cosmetics_products", 0, 0, 1, 0, None, None, None, 1),
        ("sales_data", 1, 0, 0, 3, None, None, None, 1),
        ("skincare_products", 0, 0, 0, 0, None, None, None, 1),
    ]
    assert (
        ingest_summaries(warehouse).latest()["failed"]
        and get_report_log(warehouse, RAW_GATE).latest() is None
    )


@pytest.mark.parametrize("unsplit_bytes", [0, 1_000], ids=["split", "whole"])
def test_read_lookup_preserves_all_characters(
    spark, tmp_path, configure, unsplit_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": "12"})
    path = tmp_path / "brands.csv"
    path.write_bytes(
        'Pattern,BRAND\r\n a ,NA\r\n"x,""y""\r\nz\\",""\r\n#é,\r\n'.encode()
    )
    lookup_df = read_lookup(
        spark, str(path), "pattern string, brand string", unsplit_bytes
    )
    assert collect_rows(lookup_df) == [
        (" a ", "NA"),
        ("#é", None),
        ('x,"y"\r\nz\\', None),
    ]


@pytest.mark.parametrize("unsplit_bytes", [0, 1_000], ids=["split", "whole"])
@pytest.mark.parametrize(
    "content",
    ["Price,Name\n1,2\n", "Name,Price\na,much\n", "Name,Price\na,1,2\n"],
    ids=["header", "number", "length"],
)
def test_read_lookup_raises_on_malformed_file(spark, tmp_path, content, unsplit_bytes):
    (tmp_path / "prices.csv").write_text(content)
    with pytest.raises(Exception, match="prices.csv"):
        read_lookup(
            spark,
            str(tmp_path / "prices.csv"),
            "name string, price double",
            unsplit_bytes,
        ).collect()
