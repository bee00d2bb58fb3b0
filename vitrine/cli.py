"""Command-line interface: `python -m vitrine <command>`."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime, timezone
from functools import partial

from vitrine.ingest.catalog import CATALOG, VALIDATED_FEEDS
from vitrine.ingest.files import read_landing
from vitrine.ingest.lookups import load_lookups
from vitrine.plans.build import Project
from vitrine.plans.dictionary import publish_project, write_data_dictionary
from vitrine.plans.graph import MODELS, select
from vitrine.plans.inputs import warehouse_sources
from vitrine.plans.intake import run_ingest_and_validate
from vitrine.plans.refresh import DailyRefresh
from vitrine.quality.reports import run_model_tests, store_mart_failures
from vitrine.queries import discover_queries
from vitrine.session import get_session
from vitrine.storage.warehouse import Warehouse

MAX_DISPLAY_ROWS = 50


def ingest(warehouse: str, landing: str, run_date: date) -> int:
    """Ingest the landing files and validate the newly loaded raw tables. Exit non-zero only if a load fails."""
    target = _open_warehouse(warehouse)
    result = run_ingest_and_validate(
        read_landing(target.spark, landing, CATALOG), target, run_date
    )
    result.summary().orderBy("table_name").show(MAX_DISPLAY_ROWS, truncate=False)
    return result.exit_code


def lookups(warehouse: str, files: str) -> int:
    """Load the manually maintained mapping and enrichment CSV files."""
    load_lookups(files, _open_warehouse(warehouse))
    return 0


def build(warehouse: str, models: Sequence[str]) -> int:
    """Build all or selected models in dependency order."""
    project = _create_project(warehouse)
    built_models = project.build(set().union(*map(select, models))).built
    project.describe(built_models).orderBy("depth", "model").show(
        MAX_DISPLAY_ROWS, truncate=False
    )
    return 0


def test(warehouse: str, run_date: date) -> int:
    """Test the sources and marts, and store the failing rows. Exit non-zero if an error-severity test fails."""
    project = _create_project(warehouse)
    test_run = run_model_tests(project.read, project.warehouse, run_date)
    store_mart_failures(project.read, project.warehouse)
    test_run.results.select("table_name", "check_name", "failures", "status").show(
        MAX_DISPLAY_ROWS, truncate=False
    )
    return int(test_run.failed)


def refresh(warehouse: str, landing: str, run_date: date) -> int:
    """Run or resume the daily refresh for a date, from ingesting product and sales files to testing the marts."""
    target = _open_warehouse(warehouse)
    read_records = partial(read_landing, target.spark, landing, VALIDATED_FEEDS)
    daily_refresh = DailyRefresh(
        read_records, warehouse_sources(target), target, run_date
    )
    daily_refresh.run()
    daily_refresh.report().show()
    return 0


def publish(warehouse: str, prefix: str) -> int:
    """Register the current tables in the Spark catalog, one database per layer, and write the data dictionary."""
    project = _create_project(warehouse)
    write_data_dictionary(project, publish_project(project, prefix))
    return 0


def query(name: str, data: str, output: str | None, run_date: date) -> int:
    """Run a named query and write the result as Parquet, or show its first rows."""
    query_fn = discover_queries()[name]
    query_kwargs = (
        {"run_date": run_date}
        if "run_date" in inspect.signature(query_fn).parameters
        else {}
    )
    result_df = query_fn(get_session(), data, **query_kwargs)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(MAX_DISPLAY_ROWS)
    return 0


def queries() -> int:
    """List the named queries."""
    for name, query_fn in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query_fn)}")
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("vitrine").setLevel(logging.INFO)
    options = vars(_build_parser().parse_args(argv))
    return options.pop("command")(**options)


def _build_parser() -> argparse.ArgumentParser:
    today = datetime.now(timezone.utc).date()
    options = {
        "warehouse": {"required": True, "help": "root folder of the warehouse"},
        "landing": {
            "required": True,
            "help": "folder with a sub-folder of CSV files or workbooks per feed",
        },
        "files": {"required": True, "help": "folder with a <name>.csv per lookup"},
        "run_date": {
            "type": date.fromisoformat,
            "default": today,
            "help": "yyyy-mm-dd; today in UTC by default",
        },
        "models": {
            "nargs": "+",
            "default": list(MODELS),
            "help": "selectors such as +tag:gold or mart_sales",
        },
        "prefix": {"default": "", "help": "text to put before each database's name"},
        "name": {
            "required": True,
            "choices": discover_queries(),
            "metavar": "NAME",
            "help": "see the queries command",
        },
        "data": {
            "required": True,
            "help": "a warehouse, or a folder of source tables as <name>.parquet",
        },
        "output": {"help": "a new folder for the result"},
    }
    parser = argparse.ArgumentParser(
        prog="vitrine", description="A product and sales warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    for command in (ingest, lookups, build, test, refresh, publish, query, queries):
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in inspect.signature(command).parameters:
            subparser.add_argument("--" + name.replace("_", "-"), **options[name])
    return parser


def _open_warehouse(root: str) -> Warehouse:
    return Warehouse(get_session(), root)


def _create_project(root: str) -> Project:
    warehouse = _open_warehouse(root)
    return Project(warehouse_sources(warehouse), warehouse)
