from collections import Counter
from decimal import Decimal

import pytest

from tests.support import get_final_plan, frame, collect_rows
from vitrine.models.brands import select_best_brand, with_matching_brands
from vitrine.models.intermediate import map_labels
from vitrine.models.sales import reject_reason, split_sales, filter_valid_sales
from vitrine.models.staging import stage_skincare
from vitrine.operators.frames import literal_rows
from vitrine.plans.inputs import load, load_products, load_sales
from vitrine.plans.product_mart import build_product_mart


def test_strict_staging_raises_only_for_retained_rows(spark):
    dropped_row = {"clean_ingreds": "['a']", "price": "free"}
    retained_row = {"clean_ingreds": "['a', 'b']"}
    raw_df = frame(
        spark,
        "skincare_products",
        [dropped_row, retained_row, {**retained_row, "price": "£2"}],
    )
    assert collect_rows(
        stage_skincare(raw_df, strict=True).select("price_numeric")
    ) == [(None,), (Decimal(2),)]
    with pytest.raises(Exception, match="unreadable price: free"):
        stage_skincare(
            frame(spark, "skincare_products", [{**retained_row, "price": "free"}]),
            strict=True,
        ).collect()


def test_patterns_match_substrings_but_best_brand_requires_word_boundaries(spark):
    products_df = literal_rows(
        spark, [("Acme Combination Cream",), ("Vela Gel",)], "product_name string"
    )
    # The last pattern ends in a Cyrillic homoglyph of the Latin "a".
    patterns = {"acme": "Acme", "binat": "Binat", "vel\u0430": "Vela"}
    mapping_df = literal_rows(spark, patterns.items(), "pattern string, brand string")
    assert collect_rows(
        with_matching_brands(products_df, mapping_df).select("brand")
    ) == [("Acme",), ("Binat",), ("unknown",)]
    assert collect_rows(select_best_brand(products_df, mapping_df).select("brand")) == [
        ("Acme",),
        ("unknown",),
    ]


@pytest.mark.parametrize(
    ("one_per_label", "labels"),
    [(False, ["balm", "gel", "mist"]), (True, ["balm", "mist"])],
)
def test_duplicate_label_keys_fan_out_products_unless_deduplicated(
    spark, one_per_label, labels
):
    products_df = frame(
        spark,
        "product_type string",
        [{"product_type": "JELLY"}, {"product_type": "Mist"}],
    )
    pairs = [("Jelly", "Gel"), ("jelly", "Balm")]
    mapping_df = frame(
        spark,
        "label_mapping",
        [
            {"source": "skincare", "raw": raw, "standard": standard}
            for raw, standard in pairs
        ],
    )
    mapped_df = map_labels(products_df, mapping_df, "skincare", one_per_label)
    assert sorted(row.label_mapped for row in mapped_df.collect()) == labels


def test_product_mart_counts_unparseable_prices_in_retained_rows(spark, warehouse):
    tables = {
        "skincare_products": [
            {"clean_ingreds": items, "price": price}
            for items in ("a,b", "a")
            for price in ("free", "£1", None)
        ],
        "cosmetics_enrichment": [{"ingredients": "a,b", "price": 1e9}] * 2,
    }
    mart_df, unparseable_counts = build_product_mart(
        lambda name: frame(spark, name, tables.get(name, [])), warehouse
    )
    assert mart_df.count() == 5
    assert Counter(unparseable_counts) == Counter(
        skincare_products=1, cosmetics_enrichment=2
    )


def test_product_mart_plan_has_no_shuffle_or_nested_loop_join(spark, small_dir):
    plan = get_final_plan(load_products(spark, small_dir))
    assert (
        "Exchange hash" not in plan
        and "NestedLoop" not in plan
        and "Python" not in plan
    )
    assert "skincare" not in get_final_plan(
        load_products(spark, small_dir).filter("source = 'cosmetics'")
    )


def test_sales_scan_uses_predicate_pushdown_and_column_pruning(
    spark, small_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(load_sales(spark, small_dir).select("amount"))
    assert "GreaterThanOrEqual(boxes_shipped,0)" in plan and "sales_person" not in plan


def test_valid_and_quarantined_sales_counts_reconcile_after_rerun(
    spark, odd_dir, warehouse
):
    raw_df = load(spark, odd_dir, "sales_data")
    for _ in range(2):
        split_sales(raw_df, warehouse)
    quarantined_df = warehouse.table("quarantine", "sales").read()
    assert quarantined_df.drop("reject_reason").exceptAll(raw_df).isEmpty()
    valid_count = warehouse.table("intermediate", "sales_typed").read().count()
    assert (
        valid_count
        == filter_valid_sales(raw_df).count()
        == raw_df.filter(reject_reason().isNull()).count()
    )
    assert valid_count + quarantined_df.count() == raw_df.count()
