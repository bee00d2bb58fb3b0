"""Column profiling, used to decide which data quality checks to define."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StructField

from vitrine.operators.frames import literal_rows, union_by_name


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact counts, lengths and min/max values for every column, scanning each table once.

    Values are pre-aggregated before the shuffle, so frequent values do not cause skew. Lengths apply
    to text columns, and min/max to the finite values of numeric columns.
    """
    columns, unpivoted_dfs = [], []
    for table, df in tables.items():
        indexed_fields = list(enumerate(df.schema, len(columns)))
        columns += [
            (i, table, field.name, not isinstance(field.dataType, NumericType))
            for i, field in indexed_fields
        ]
        unpivoted_dfs.append(
            df.select(
                F.inline(
                    F.array(*(_to_typed_cell(i, field) for i, field in indexed_fields))
                )
            )
        )
    cells_df = union_by_name(unpivoted_dfs)
    schema = "column_no int, table_name string, column_name string, is_text boolean"
    profiles_df = literal_rows(cells_df.sparkSession, columns, schema).join(
        _aggregate_column_stats(cells_df), "column_no", "left"
    )
    return profiles_df.selectExpr(
        "table_name",
        "column_name",
        "zeroifnull(rows) AS row_count",
        "zeroifnull(nulls) AS null_count",
        "zeroifnull(different) AS distinct_count",
        "if(is_text, zeroifnull(blanks), NULL) AS blank_count",
        "if(is_text, zeroifnull(chars), NULL) AS total_chars",
        "max_length",
        "min_value",
        "max_value",
    )


def _to_typed_cell(column_no: int, field: StructField) -> Column:
    """Store a value losslessly in a struct's string, bigint or double field, so all columns share one schema."""
    typed_values = dict.fromkeys(("text", "whole", "real"), F.lit(None))
    if isinstance(field.dataType, NumericType):
        typed_values[
            "whole" if isinstance(field.dataType, IntegralType) else "real"
        ] = F.col(field.name)
    else:
        typed_values["text"] = F.col(field.name)
    cell_schema = "struct<column_no int, text string, whole bigint, real double>"
    return F.struct(F.lit(column_no), *typed_values.values()).cast(cell_schema)


def _aggregate_column_stats(cells_df: DataFrame) -> DataFrame:
    value_counts_df = cells_df.groupBy(*cells_df.columns).count()
    value_counts_df = value_counts_df.selectExpr(
        "*",
        "text IS NULL AND whole IS NULL AND real IS NULL AS missing",
        "coalesce(double(whole), if(abs(real) < double('infinity'), real, NULL)) AS finite",
    )
    return value_counts_df.groupBy("column_no").agg(
        F.expr("sum(count) AS rows"),
        F.expr("sum(count) FILTER (WHERE missing) AS nulls"),
        F.expr("count_if(NOT missing) AS different"),
        F.expr(r"sum(count) FILTER (WHERE text RLIKE r'\A\s*\z') AS blanks"),
        F.expr("sum(count * length(text)) AS chars"),
        F.expr("max(length(text)) AS max_length"),
        F.expr("min(finite) AS min_value"),
        F.expr("max(finite) AS max_value"),
    )
