from datetime import date

import pytest

from tests.support import crash_before_commit, frame, collect_rows, sale, utc
from vitrine.incremental.merges import CurrentCatalog, MonthlySales

EARLY, LATE = utc("2023-01-01"), utc("2023-08-01")


@pytest.mark.parametrize("order", ["aba", "bab"])
def test_catalog_merge_is_independent_of_batch_order(spark, warehouse, order):
    gel = {"brand": "Acme", "name": "Gel"}
    balm = {"brand": "Acme", "name": "Balm"}
    batches = {
        "a": [
            {**row, "loaded_at": EARLY}
            for row in ({**gel, "price": 9.0, "label": "old"}, balm, {"name": "Gel"})
        ],
        "b": [{**gel, "price": price, "loaded_at": LATE} for price in (None, 5.0, 4.0)],
    }
    for batch_id in order:
        CurrentCatalog(warehouse).merge(
            frame(spark, "cosmetics_products", batches[batch_id]), batch_id
        )
    catalog = CurrentCatalog(warehouse)
    assert collect_rows(catalog.table.read().drop("brand", "rank", "ingredients")) == [
        ("Balm", None, None, EARLY, EARLY),
        ("Gel", None, 5.0, EARLY, LATE),
    ]
    assert catalog.quarantine.read().count() == 1


def test_late_sales_merge_is_idempotent_and_rewrites_only_affected_partition(
    spark, warehouse
):
    monthly_sales = MonthlySales(warehouse)
    monthly_sales.merge(
        frame(spark, "sales_data", [sale(date="2023-01-05"), sale(date="2023-02-05")]),
        "first",
    )
    files_before = set(monthly_sales.table.read().inputFiles())
    late_df = frame(
        spark,
        "sales_data",
        [sale(date="2023-01-09", loaded_at=LATE), sale(date="never")],
    )
    with crash_before_commit("monthly_sales"), pytest.raises(OSError):
        monthly_sales.merge(late_df, "late")
    assert set(monthly_sales.table.read().inputFiles()) == files_before
    for _ in range(2):
        MonthlySales(warehouse).merge(late_df, "late")
    monthly_sales.merge(frame(spark, "sales_data", []), "empty")

    totals_df = monthly_sales.table.read()
    assert collect_rows(totals_df.select("month", "sale_count", "batches")) == [
        (date(2023, 1, 1), 2, 2),
        (date(2023, 2, 1), 1, 1),
    ]
    (unchanged_file,) = files_before & set(totals_df.inputFiles())
    assert "month=2023-02-01" in unchanged_file
