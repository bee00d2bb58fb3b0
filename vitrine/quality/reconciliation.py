"""Row count reconciliation from raw to mart: rows dropped by cleaning, lookup join fan-out and manual additions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.lists import is_list
from vitrine.models.brands import with_matching_brands
from vitrine.models.intermediate import map_labels
from vitrine.operators.frames import union_by_name
from vitrine.sources.tables import Sources
from vitrine.storage.scratch import materialize

_STAGES = ("raw", "staged", "branded", "added", "labelled", "mart")


def reconcile_layers(sources: Sources) -> DataFrame:
    """Reconcile row counts across layers, returning one row each for cosmetics, skincare and sales.

    Each catalog is read once and aggregated to counts by the few columns that the filters and joins use.
    The models' own lookups are then applied to those counts.
    """
    counts_df = materialize(_count_listings(sources))
    reconciliation_dfs = []
    for subject in ("cosmetics", "skincare"):
        listings_df = counts_df.filter(F.col("subject") == subject)
        raw_df = listings_df.filter("NOT by_hand")
        manual_df = listings_df.filter("by_hand AND kept")
        staged_df = raw_df.filter("kept")
        branded_df = (
            with_matching_brands(staged_df, sources("brand_mapping")).drop("brand")
            if subject == "skincare"
            else staged_df
        )
        enriched_df = branded_df.unionByName(manual_df)
        labelled_df = map_labels(enriched_df, sources("label_mapping"), subject)
        reconciliation_dfs.append(
            _reconcile_row_counts(
                subject,
                raw_df,
                staged_df,
                branded_df,
                manual_df,
                labelled_df,
                enriched_df,
            )
        )
    sales_df, manual_df = (
        sources(name).selectExpr("count(*) AS count")
        for name in ("sales_data", "sales_enrichment")
    )
    return union_by_name(
        [
            *reconciliation_dfs,
            _reconcile_row_counts(
                "sales",
                sales_df,
                sales_df,
                sales_df,
                manual_df,
                sales_df.union(manual_df),
                sales_df,
            ),
        ]
    )


def _count_listings(sources: Sources) -> DataFrame:
    grouping_columns = {
        "cosmetics": (is_list("ingredients"), "label", F.lit("")),
        "skincare": (is_list("clean_ingreds"), "product_type", "product_name"),
    }
    listings_df = union_by_name(
        sources(f"{subject}_{table}")
        .select(F.lit(subject), F.lit(table == "enrichment"), *columns)
        .toDF("subject", "by_hand", "kept", "product_type", "product_name")
        for subject, columns in grouping_columns.items()
        for table in ("products", "enrichment")
    )
    return listings_df.groupBy(*listings_df.columns).count()


def _reconcile_row_counts(subject: str, *stage_dfs: DataFrame) -> DataFrame:
    counts_df = union_by_name(
        df.select(F.lit(stage).alias("step"), "count")
        for stage, df in zip(_STAGES, stage_dfs, strict=True)
    )
    totals_df = counts_df.selectExpr(
        *(
            f"zeroifnull(sum(count) FILTER (WHERE step = '{stage}')) AS {stage}"
            for stage in _STAGES
        )
    )
    return totals_df.selectExpr(
        f"'{subject}' AS subject",
        "raw AS raw_rows",
        "raw - staged AS dropped_rows",
        "branded - staged AS brand_extra_rows",
        "added AS added_rows",
        "branded + added AS enriched_rows",
        "labelled - branded - added AS label_extra_rows",
        "mart AS mart_rows",
    )
