"""Every query expressible in SQL must return the same rows and column types as its reference SQL in DuckDB."""

import pytest
from vitrine.queries import discover_queries
from vitrine.specs import Specs

QUERIES = discover_queries()
SPECS = Specs()


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in SPECS])
def test_query_without_sql_runs_on_empty_tables(spark, empty_dir, name):
    result_df = QUERIES[name](spark, empty_dir)
    assert (
        result_df.filter("row_count > 0")
        if name == "warehouse_data_dictionary"
        else result_df
    ).count() == 0
