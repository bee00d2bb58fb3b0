"""Publish warehouse tables and their descriptions to the Spark catalog, and generate a data dictionary from it."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.ingest.catalog import CATALOG
from vitrine.ingest.loader import RAW_LAYER
from vitrine.operators.frames import literal_rows, union_by_name
from vitrine.plans.build import Project
from vitrine.plans.graph import MODELS
from vitrine.quality.suites import MODEL_TESTS
from vitrine.session import run_concurrently
from vitrine.storage.journal import CommitLog

LAYERS = (RAW_LAYER, "lookups", "staging", "intermediate", "marts", "quality", "live")
DESCRIPTIONS = {
    relation.name: relation.description for relation in (*CATALOG, *MODELS.values())
}
DATA_DICTIONARY_SCHEMA = (
    "relation string, column_name string, layer string, data_type string, relation_description string, "
    "column_description string, upstream string, downstream string, tests int, row_count bigint"
)


def publish_project(project: Project, prefix: str = "") -> dict[str, str]:
    """Register the current tables in the Spark catalog, one database per layer. Return view names by source or model.

    Declared descriptions are reapplied on every publish, so they survive rebuilds. Catalog views cannot run
    DataFrame code, so the staging models are materialized as snapshots.
    """
    warehouse = project.warehouse
    built = [
        name
        for name in DESCRIPTIONS
        if warehouse.table(_get_layer_name(name), name).exists()
    ]
    view_models = [name for name in built if name in MODELS and MODELS[name].is_view]
    run_concurrently(
        warehouse.spark,
        [
            partial(project.table(name).replace, project.read(name))
            for name in view_models
        ],
    )
    for layer in LAYERS:
        warehouse.publish(layer, prefix + layer, DESCRIPTIONS)
    return {name: f"`{prefix}{_get_layer_name(name)}`.{name}" for name in built}


def write_data_dictionary(project: Project, views: dict[str, str]) -> DataFrame:
    """Return one row per column of `views`, with lineage and test counts, and write it as JSON under `docs`."""
    spark = project.warehouse.spark
    count_dfs = [
        spark.table(view).select(F.lit(name).alias("name"), F.count("*"))
        for name, view in views.items()
    ]
    row_counts = dict(union_by_name(count_dfs).collect()) if count_dfs else {}
    upstream = {name: _get_upstream_relations(name) & views.keys() for name in views}
    entries = []
    for name, view in views.items():
        description = spark.catalog.getTable(view).description
        lineage = _join_sorted_names(upstream[name]), _join_sorted_names(
            [other for other in views if name in upstream[other]]
        )
        for column in spark.table(view).schema:
            test_count = sum(
                column.name in check.columns
                for suite in MODEL_TESTS
                if suite.table == name
                for check in suite
            )
            metadata = (
                column.dataType.simpleString(),
                description,
                column.metadata["comment"],
            )
            entries.append(
                (
                    name,
                    column.name,
                    _get_layer_name(name),
                    *metadata,
                    *lineage,
                    test_count,
                    row_counts[name],
                )
            )
    dictionary = literal_rows(spark, entries, DATA_DICTIONARY_SCHEMA)
    get_dictionary_journal(project).add(
        {"columns": [dict(zip(dictionary.columns, entry)) for entry in entries]}
    )
    return dictionary


def get_dictionary_journal(project: Project) -> CommitLog:
    """Return the data dictionary's commit log, which holds one JSON file per published version."""
    return CommitLog(project.warehouse.root / "docs" / "dictionary")


def _get_layer_name(name: str) -> str:
    return MODELS[name].layer.name if name in MODELS else RAW_LAYER


def _get_upstream_relations(name: str) -> set[str]:
    inputs = set(MODELS[name].inputs if name in MODELS else ())
    return inputs.union(*map(_get_upstream_relations, inputs))


def _join_sorted_names(names: Iterable[str]) -> str:
    return ",".join(sorted(names))
