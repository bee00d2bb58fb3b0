"""Quality gates and audits over a folder of source tables. All writes go to a scratch warehouse."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.plans.inputs import load, load_named_lists, load_sales
from vitrine.quality import product_audits, reports, sales_audits
from vitrine.quality.profile import profile_columns
from vitrine.quality.reconciliation import reconcile_layers
from vitrine.quality.suites import DEFAULT_RUN_DATE
from vitrine.storage.warehouse import Warehouse


def raw_quality_checkpoint(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Run the declared checks on the three raw tables and publish a report. Failures are non-blocking."""
    run = reports.validate_raw(
        partial(load, spark, data_dir), Warehouse.scratch(spark), run_date
    )
    return run.results.select(
        "table_name",
        "check_name",
        (F.col("failures") == 0).alias("success"),
        "element_count",
        "unexpected_count",
        F.col("observed").try_cast("date").alias("observed"),
        F.lit(not run.problems).alias("run_success"),
    )


def raw_quality_violations(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Store every raw row that fails a row-level check, with its lineage, so it can be fixed at the source."""
    violations_df = reports.store_raw_violations(
        partial(load, spark, data_dir), Warehouse.scratch(spark), run_date
    )
    return violations_df.drop("run_date")


def model_test_suite(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Run the declared tests on the sources and marts."""
    run = reports.run_model_tests(
        partial(load, spark, data_dir), Warehouse.scratch(spark), run_date
    )
    return run.results.selectExpr(
        "table_name AS model",
        "kind AS test_name",
        "column_name",
        "severity",
        "failures",
        "status",
    )


def mart_test_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the mart rows that fail row-level tests, each with the names of its failed tests."""
    failures_by_mart = reports.store_mart_failures(
        partial(load, spark, data_dir), Warehouse.scratch(spark)
    )

    def select_failures(
        model: str, product_col: str, brand_or_country_col: str
    ) -> DataFrame:
        return failures_by_mart[model].select(
            F.lit(model).alias("model"),
            F.col(product_col).alias("product"),
            F.col(brand_or_country_col).alias("brand_or_country"),
            F.col("price").cast("double").alias("price"),
            F.array_join("failed_checks", ",").alias("failed_tests"),
        )

    return select_failures("mart_unified_products", "product_name", "brand").union(
        select_failures("mart_sales", "product", "country")
    )


def duplicate_product_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duplicate keys that fail the product mart's uniqueness test."""
    return product_audits.find_duplicate_keys(
        load(spark, data_dir, "mart_unified_products")
    )


def layer_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts from raw to mart: rows dropped by cleaning, lookup join fan-out and manual additions."""
    return reconcile_layers(partial(load, spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every data column of the three raw tables."""
    table_names = ("cosmetics_products", "skincare_products", "sales_data")
    tables = {
        name: load(spark, data_dir, name).drop("source_file", "loaded_at")
        for name in table_names
    }
    return profile_columns(tables).drop("total_chars")


def brand_pattern_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find brand patterns that never match, match only inside other words, or conflict with each other."""
    tables = partial(load, spark, data_dir)
    return product_audits.audit_brand_patterns(
        tables("skincare_products"), tables("brand_mapping")
    )


def unknown_brand_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new brand patterns from unmatched product titles."""
    tables = partial(load, spark, data_dir)
    return product_audits.suggest_brand_patterns(
        tables("skincare_products"), tables("brand_mapping")
    )


def label_mapping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmapped product types, and mappings that are unused, duplicated or conflicting."""
    return product_audits.audit_labels(partial(load, spark, data_dir))


def sales_orphan_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue for sold products that are missing from the product mart."""
    return sales_audits.find_orphan_products(
        load_sales(spark, data_dir), load_named_lists(spark, data_dir)
    )


def box_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely data entry errors: sales far from their product's median price per box."""
    return sales_audits.find_box_price_outliers(load_sales(spark, data_dir))


def sales_double_counted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find manually entered sales that also appear in the sales feed."""
    return sales_audits.find_double_counted_sales(
        load(spark, data_dir, "sales_data"), load(spark, data_dir, "sales_enrichment")
    )


def sales_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delay between sale date and load date for each country."""
    return sales_audits.compute_arrival_delays(load_sales(spark, data_dir))
