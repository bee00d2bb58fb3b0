"""End-to-end pipeline runs over a directory of source tables, each writing to its own scratch warehouse."""

import uuid
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.ingest.catalog import VALIDATED_FEEDS
from vitrine.ingest.loader import RAW_LAYER
from vitrine.operators.frames import union_by_name
from vitrine.plans.build import Project
from vitrine.plans.dictionary import publish_project, write_data_dictionary
from vitrine.plans.graph import select
from vitrine.plans.inputs import load
from vitrine.plans.intake import run_ingest_and_validate
from vitrine.quality.suites import DEFAULT_RUN_DATE
from vitrine.session import run_concurrently
from vitrine.storage.warehouse import Warehouse

SELECTIONS = ("+tag:gold", "tag:silver", "int_skincare_enrichment+")


def ingest_and_validate(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Ingest the product and sales files, validate the newly loaded raw tables, and return a summary per feed."""
    records = load(spark, data_dir, "landing_records")
    return run_ingest_and_validate(
        records, Warehouse.scratch(spark), run_date, VALIDATED_FEEDS
    ).summary()


def model_build_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all models and report their row and column counts."""
    project = Project(partial(load, spark, data_dir), Warehouse.scratch(spark))
    project.build()
    return project.describe().drop("depth")


def model_build_by_tag(
    spark: SparkSession, data_dir: str, selectors: tuple[str, ...] = SELECTIONS
) -> DataFrame:
    """Run a build for each selector in order and report the models built by each."""
    project = Project(partial(load, spark, data_dir), Warehouse.scratch(spark))
    reports = []
    for selector in selectors:
        model_stats = project.describe(project.build(select(selector)).built)
        reports.append(
            model_stats.select(
                F.lit(selector).alias("selection"), "model", "depth", "row_count"
            )
        )
    return union_by_name(reports)


def warehouse_data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sources and models with their descriptions, and list every column with its lineage and tests."""
    project = Project(partial(load, spark, data_dir), Warehouse.scratch(spark))
    raw_tables = {
        feed.name: project.warehouse.table(RAW_LAYER, feed.name)
        for feed in VALIDATED_FEEDS
    }
    copy_tasks = [
        partial(table.replace, project.read(name)) for name, table in raw_tables.items()
    ]
    run_concurrently(spark, [project.build, *copy_tasks])
    return write_data_dictionary(
        project, publish_project(project, prefix=f"scratch_{uuid.uuid4().hex}_")
    )
