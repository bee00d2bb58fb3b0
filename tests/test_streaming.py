"""Test streaming restarts, crash recovery and state. Full-table results are compared with reference SQL elsewhere."""

import uuid
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, DataFrameWriter

from tests.support import (
    assert_matches_sql,
    crash_before_commit,
    get_final_plan,
    frame,
    max_partition_rows,
    collect_rows,
    sale,
    utc,
)
from vitrine.sources.tables import read_table
from vitrine.specs import Specs
from vitrine.streaming.backfill import backfill
from vitrine.streaming.job import StreamJob
from vitrine.streaming.listings import PriceAlerts, ProhibitedAlerts
from vitrine.streaming.sales import (
    DailySales,
    DeliveryScorecard,
    SalesMart,
    DeduplicatedSales,
)

START = utc("2023-01-02")


def write_to_inbox(job: StreamJob, records: list[dict]) -> None:
    frame(job.warehouse.spark, job.source, records).write.parquet(
        (job.inbox / uuid.uuid4().hex).path
    )


def crash_in_second_batch(
    job: StreamJob, table_name: str, first_batch: list[dict], second_batch: list[dict]
) -> None:
    write_to_inbox(job, first_batch)
    job.catch_up()
    write_to_inbox(job, second_batch)
    with crash_before_commit(table_name), pytest.raises(StreamingQueryException):
        job.catch_up()
    job.catch_up()


def test_deduplication_does_not_depend_on_batch_boundaries(spark, odd_dir, warehouse):
    result_df = backfill(
        DeduplicatedSales(warehouse),
        read_table(spark, odd_dir, "sales_data"),
        batches=30,
    )
    assert_matches_sql(result_df, Specs().sql("stream_sales_dedup"), odd_dir)


def test_job_can_start_before_first_delivery(warehouse):
    job = SalesMart(warehouse)
    job.catch_up()
    write_to_inbox(job, [sale()])
    job.catch_up()
    warehouse.publish("live", "early_live")
    assert (
        job.table.read().count()
        == warehouse.spark.table("early_live.mart_sales").count()
        == 1
    )


def test_jobs_with_same_source_share_one_backfill(spark, warehouse):
    history_df = frame(spark, "sales_data", [sale(loaded_at=START), sale()])
    mart_job = SalesMart(warehouse)
    scorecard_job = DeliveryScorecard(warehouse)
    for job in (mart_job, scorecard_job, mart_job):
        backfill(job, history_df)
    assert mart_job.result().count() == scorecard_job.result().first().row_count == 2


def test_backfill_raises_after_live_deliveries_arrive(spark, warehouse):
    job = SalesMart(warehouse)
    write_to_inbox(job, [sale()])
    with pytest.raises(ValueError, match="out of order"):
        backfill(job, frame(spark, "sales_data", [sale(loaded_at=START)]))


def test_dropped_duplicate_extends_dedup_window_and_expired_state_is_evicted(warehouse):
    def make_sales(*hour_offsets: float, **overrides: str) -> list[dict]:
        return [
            sale(loaded_at=START + timedelta(hours=offset), **overrides)
            for offset in hour_offsets
        ]

    job = DeduplicatedSales(warehouse)
    other_sales = [
        sale(loaded_at=START, boxes_shipped=boxes) for boxes in range(10, 60)
    ]
    crash_in_second_batch(
        job, job.name, make_sales(0, 0, 720) + other_sales, make_sales(1440, 2160.001)
    )
    assert collect_rows(
        job.result().filter("boxes_shipped = 2").select("loaded_at")
    ) == [
        (START,),
        (START + timedelta(hours=2160.001),),
    ]
    write_to_inbox(job, make_sales(2200))
    job.catch_up()
    assert job.recent.read().count() == 2
    write_to_inbox(job, make_sales(2920.001))
    job.catch_up()
    assert (
        job.recent.read().count() == 1
        and job.result().filter("boxes_shipped = 2").count() == 3
    )


def test_daily_totals_and_late_sales_recover_from_crash_between_commits(warehouse):
    job = DailySales(warehouse)
    on_time = sale(loaded_at=utc("2023-01-08 23:59"))
    late = sale(loaded_at=utc("2023-01-09"), amount=1.0)
    crash_in_second_batch(job, "late_sales", [on_time], [late, late])
    assert collect_rows(job.result().drop("sale_date")) == [
        ("UK", 1, 2, Decimal(10), 2, Decimal(2))
    ]
    assert warehouse.table("live", "late_sales").read().count() == 2


def test_file_spanning_batches_has_one_scorecard_row(warehouse):
    job = DeliveryScorecard(warehouse)
    crash_in_second_batch(job, job.name, [sale(amount=-1.0, date=None)], [sale()] * 19)
    assert collect_rows(
        job.result().select("row_count", "negative_rows", "failing_rows", "passed")
    ) == [(20, 1, 1, True)]


def test_price_alert_is_emitted_once_if_job_crashes_before_state_commit(warehouse):
    job = PriceAlerts(warehouse)
    listings = [
        {"product_url": "u", "price": price, "loaded_at": START + timedelta(day)}
        for day, price in enumerate(["£10", "£10.99", "£9.89"])
    ]
    crash_in_second_batch(job, "last_prices", listings[:2], listings[2:])
    assert collect_rows(job.result().select("old_price", "new_price")) == [
        (Decimal("10.99"), Decimal("9.89"))
    ]


def test_price_state_is_written_incrementally_until_compaction(warehouse):
    job = PriceAlerts(warehouse)
    job.batches_per_compaction = 3
    state_counts = []
    for day, urls in enumerate(["abcdef", "a", "a", "b"]):
        write_to_inbox(
            job,
            [
                {
                    "product_url": url,
                    "price": str(2**day),
                    "loaded_at": START + timedelta(day),
                }
                for url in urls
            ],
        )
        job.catch_up()
        state_counts.append(
            (job.last_prices.read().count(), len(job.last_prices.superseded()))
        )
    assert state_counts == [(6, 0), (7, 0), (6, 2), (7, 2)]
    alerts_df = job.result().select("product_url", "old_price", "new_price")
    assert collect_rows(alerts_df) == [("a", 1, 2), ("a", 2, 4), ("b", 1, 8)]


def test_prohibited_substance_is_reported_once(spark, warehouse):
    entries = [{"annex": "II", "inci_name": name} for name in ("LEAD", "Lead.", "Tar")]
    annexes_df = frame(spark, "ingredient_annexes", entries)
    job = ProhibitedAlerts(warehouse, annexes_df)
    listings = [
        {
            "brand": "Acme",
            "name": "Gel",
            "ingredients": ingredients,
            "loaded_at": START + timedelta(day),
        }
        for day, ingredients in enumerate(["Lead", "lead, tar", "tar"])
    ]
    crash_in_second_batch(job, job.name, listings[:1], listings[1:])
    assert collect_rows(job.result().drop("brand", "name")) == [
        ("lead", START),
        ("tar", START + timedelta(1)),
    ]


def backfill_without_sorting(job: StreamJob, records: list[dict]) -> DataFrame:
    """Run a backfill and assert that no staging write sorts the history. Partitioned writes count as sorts."""
    sort_flags = []
    original_parquet = DataFrameWriter.parquet

    def spy_on_parquet(writer: DataFrameWriter, path: str, **options) -> None:
        if "/backfill/" in path:
            sort_flags.append(
                bool(options.get("partitionBy")) or "Sort" in get_final_plan(writer._df)
            )
        original_parquet(writer, path, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", spy_on_parquet)
        result_df = backfill(job, frame(job.warehouse.spark, job.source, records))
    assert sort_flags and not any(sort_flags)
    return result_df


def test_daily_totals_are_backfilled_without_sorting(warehouse):
    job = DailySales(warehouse)
    totals_df = backfill_without_sorting(
        job, [sale(), sale(loaded_at=START), sale(loaded_at=START)]
    )
    assert (
        collect_rows(totals_df.select("sale_count", "late_count")) == [(2, 1)]
        and len(job.inbox.names()) == 2
    )


def test_file_spanning_deliveries_is_scored_without_sorting(warehouse):
    history = [
        sale(amount=None),
        sale(loaded_at=utc("2023-02-01")),
        sale(loaded_at=START),
    ]
    scorecard_df = backfill_without_sorting(DeliveryScorecard(warehouse), history)
    assert collect_rows(scorecard_df.select("row_count", "failing_rows")) == [(3, 1)]


def test_large_delivery_is_deduplicated_with_bounded_partition_size(
    warehouse, monkeypatch, small_tasks
):
    job = DeduplicatedSales(warehouse)
    partition_sizes = []
    append = job.table.append
    monkeypatch.setattr(
        job.table,
        "append",
        lambda df, batch_id: partition_sizes.append(max_partition_rows(df))
        or append(df, batch_id),
    )
    deduplicated_df = backfill_without_sorting(
        job, [sale(boxes_shipped=i % 2_500) for i in range(3_000)]
    )
    assert deduplicated_df.count() == 2_500 and max(partition_sizes) < 2 * small_tasks


def test_mart_is_fully_backfilled_without_sorting(warehouse):
    history = [
        sale(boxes_shipped=day // 2, loaded_at=START + timedelta(day))
        for day in range(10)
    ]
    mart_df = backfill_without_sorting(SalesMart(warehouse), history)
    assert collect_rows(mart_df.select("boxes_shipped")) == [
        (day // 2,) for day in range(10)
    ]
