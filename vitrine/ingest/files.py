"""Validate landing files and parse their records into typed rows.

Both steps are plain scans. A file is never collected into a single task: its header and errors are computed as
aggregates, and only the resulting row per file is joined back to the records.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from vitrine.functions.text import column_name
from vitrine.ingest.catalog import Feed
from vitrine.operators.frames import repartition_small_input
from vitrine.operators.joins import lookup_join
from vitrine.sources.csv_records import (
    field_bytes,
    field_count,
    field_value,
    mask_quoted_fields,
    split_record,
    cast_values,
    unquote,
    strip_byte_order_mark,
)
from vitrine.sources.landing import FILE_KEY_COLUMNS, read_landing_folder
from vitrine.sources.workbooks import read_workbook_folder
from vitrine.storage.scratch import materialize

SUCCESS = "SUCCESS"
SKIPPED = "SKIPPED"
FAILED = "FAILED"

# Replacements for column names that are not allowed in a stored table.
_RESERVED_NAMES = {"": "_unnamed", "table_version": "_table_version"}


def read_landing(spark: SparkSession, root: str, catalog: Sequence[Feed]) -> DataFrame:
    """Read records from the CSV files and workbooks under `root`, which has one folder per feed."""
    workbooks_df = read_workbook_folder(spark, root, [feed.name for feed in catalog])
    return read_csv_files(spark, root, catalog).unionByName(
        workbooks_df, allowMissingColumns=True
    )


def read_csv_files(
    spark: SparkSession, root: str, catalog: Sequence[Feed]
) -> DataFrame:
    """Read records from the CSV files only, using each feed's encoding and delimiter."""
    return read_landing_folder(
        spark, root, {feed.name: feed.dialect for feed in catalog}
    )


def inspect_files(records_df: DataFrame, catalog: Sequence[Feed]) -> DataFrame:
    """Return one row per file of the catalog's feeds, with normalised `columns`, schema drift, `status` and counts.

    A record is malformed if its quoting is broken or it has more fields than the header. A file is skipped if it
    has no readable header, or has a malformed record and its feed does not drop those. It fails if two header
    fields normalise to the same column name.

    Records read from raw bytes have a `fault` column. Such a file is also skipped if `fault` is set, or if its
    header contains no declared column, which usually indicates a wrong encoding or delimiter.
    """
    from_bytes = "fault" in records_df.columns
    text = F.col("text")
    masked_text = F.col("outlined")
    field_count_stats_df = (
        _texts(records_df, catalog)
        .withColumn("outlined", mask_quoted_fields(text))
        .groupBy(*FILE_KEY_COLUMNS, field_count(masked_text).alias("width"))
        .agg(
            F.count(text).alias("records"),
            F.sum(field_bytes(text, masked_text)).alias("bytes"),
            F.min(F.struct(text.isNull(), "record_no", text)).alias("first"),
            F.max("fault" if from_bytes else F.lit(None).cast("string")).alias("fault"),
        )
    )
    files_df = field_count_stats_df.groupBy(*FILE_KEY_COLUMNS).agg(
        F.min("first").alias("header"),
        (F.sum("records") - 1).alias("records"),
        F.collect_list(F.struct("width", "records", "bytes")).alias("widths"),
        F.max("fault").alias("fault"),
    )
    declared = F.create_map(
        *(F.lit(item) for feed in catalog for item in (feed.name, feed.columns))
    )[F.col("feed")]
    files_df = (
        files_df.withColumn(
            "titles", F.transform(split_record(F.col("header.text")), unquote)
        )
        .withColumns(
            {"columns": F.transform("titles", column_name), "declared": declared}
        )
        .selectExpr(
            "*",
            "aggregate(widths, 0L, (sum, w) -> sum + if(w.width <= array_size(columns), 0, w.records)) AS bad",
            "aggregate(widths, 0L, (sum, w) -> sum + if(w.width <= array_size(columns), w.bytes, 0)) AS bytes",
        )
    )

    column_list = F.array_join("columns", ", ")
    is_header_unrecognized = F.lit(from_bytes) & ~F.arrays_overlap(
        "columns", "declared"
    )
    has_blocking_errors = (F.col("bad") > 0) & _is_in_feeds(
        [feed for feed in catalog if not feed.drops_bad_records]
    )
    skip_reason = (
        F.when(F.isnotnull("fault"), F.col("fault"))
        .when(
            F.isnull("columns"),
            F.concat_ws(": ", F.lit("no readable header"), "header.text"),
        )
        .when(
            is_header_unrecognized,
            F.concat(F.lit("no declared column among: "), column_list),
        )
        .when(
            has_blocking_errors,
            F.format_string(
                "%d record(s) with broken quoting or too many fields", "bad"
            ),
        )
    )
    has_duplicate_columns = F.size(F.array_distinct("columns")) < F.size("columns")
    status = (
        F.when(F.isnotnull("skip"), SKIPPED)
        .when(has_duplicate_columns, FAILED)
        .otherwise(SUCCESS)
    )
    is_loadable = F.col("status") == SUCCESS
    return (
        files_df.withColumn("skip", skip_reason)
        .withColumn("status", status)
        .select(
            *FILE_KEY_COLUMNS,
            F.col("header.record_no").alias("header_no"),
            "columns",
            F.array_except("columns", "declared").alias("unknown_columns"),
            F.array_except("declared", "columns").alias("absent_columns"),
            "status",
            F.coalesce(
                "skip",
                F.when(
                    has_duplicate_columns,
                    F.concat(F.lit("column names collide: "), column_list),
                ),
            ).alias("error_message"),
            F.when(is_loadable, F.col("records") - F.col("bad"))
            .otherwise(0)
            .alias("rows_loaded"),
            F.when(is_loadable, F.col("bad")).otherwise(0).alias("dropped_records"),
            F.when(
                is_loadable, F.col("bytes") - F.octet_length(F.array_join("titles", ""))
            )
            .otherwise(0)
            .alias("text_bytes"),
        )
    )


def to_stored_name(column: str) -> str:
    """Return the name under which a source column is stored."""
    return _RESERVED_NAMES.get(column, column)


def parse_typed_rows(
    records_df: DataFrame,
    files_df: DataFrame,
    feed: Feed,
    unknown_columns: Sequence[str] = (),
) -> DataFrame:
    """Parse a feed's loadable files into its declared schema, adding `_source_file` and an `_unreadable_numbers` count.

    Fields are mapped by each file's own header, and missing columns are null. `unknown_columns` are kept as strings.
    """
    schema = StructType.fromDDL(feed.schema)
    for name in unknown_columns:
        schema.add(name, StringType())
    field_indices = F.transform(
        F.lit(schema.names),
        lambda name: (F.array_position("columns", name) - 1).cast("int"),
    )
    data_df = _parse_data_records(
        records_df, files_df.withColumn("places", field_indices), [feed]
    )
    if feed.drops_bad_records:
        data_df = data_df.filter("good")
    # Process fields with higher-order array functions. With one expression per column, the generated code exceeds
    # the JVM's method size limit for JIT compilation and runs several times slower.
    parsed_df = data_df.withColumn("texts", F.transform("fields", field_value))

    column_exprs = {
        name: f"get(texts, places[{index}])" for index, name in enumerate(schema.names)
    }
    cast_failure_count = F.lit(0)
    for data_type in dict.fromkeys(
        column.dataType for column in schema if column.dataType != StringType()
    ):
        names = [column.name for column in schema if column.dataType == data_type]
        raw_values, typed_column = (
            F.array(*(F.expr(column_exprs[name]) for name in names)),
            f"typed_{len(parsed_df.columns)}",
        )
        parsed_df = parsed_df.withColumn(
            typed_column, cast_values(raw_values, data_type)
        )
        column_exprs |= {
            name: f"{typed_column}[{index}]" for index, name in enumerate(names)
        }
        cast_failure_count += F.size(F.array_compact(raw_values)) - F.size(
            F.array_compact(typed_column)
        )
    return parsed_df.select(
        *(
            F.expr(expr).alias(to_stored_name(name))
            for name, expr in column_exprs.items()
        ),
        F.col("file_name").alias("_source_file"),
        cast_failure_count.alias("_unreadable_numbers"),
    )


def infer_schemas(records_df: DataFrame, catalog: Sequence[Feed]) -> DataFrame:
    """Return each loadable file's column names, inferred types and null counts, and flag type drift within a feed.

    Integer columns with nulls are inferred as `double`, matching how DataFrame libraries read them.
    """
    files_df = materialize(
        inspect_files(records_df, catalog).filter(F.col("status") == SUCCESS)
    )
    value = F.col("value")
    counts_df = (
        _parse_data_records(records_df, files_df, catalog)
        .select(
            *FILE_KEY_COLUMNS,
            F.posexplode(F.when(F.col("good"), F.col("fields"))).alias(
                "offset", "field"
            ),
        )
        .withColumn("value", field_value(F.col("field")))
        .groupBy(*FILE_KEY_COLUMNS, "offset")
        .agg(
            F.count(value).alias("filled"),
            F.count_if(value.rlike(r"\A-?[0-9]+\z")).alias("integers"),
            F.count_if(value.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z")).alias("numbers"),
        )
    )
    columns_df = materialize(
        files_df.select(
            *FILE_KEY_COLUMNS,
            "rows_loaded",
            F.posexplode("columns").alias("offset", "column_name"),
        )
        .join(counts_df, [*FILE_KEY_COLUMNS, "offset"], "left")
        .selectExpr(
            *FILE_KEY_COLUMNS,
            "offset + 1 AS position",
            "column_name",
            """CASE WHEN rows_loaded = 0 OR numbers < filled THEN 'string'
                    WHEN integers = rows_loaded THEN 'bigint' ELSE 'double' END AS inferred_type""",
            "rows_loaded - coalesce(filled, 0) AS null_count",
        )
    )
    drift_df = columns_df.groupBy("feed", "column_name").agg(
        (F.min("inferred_type") != F.max("inferred_type")).alias("type_drift")
    )
    return lookup_join(columns_df, drift_df, ["feed", "column_name"])


def _parse_data_records(
    records_df: DataFrame, files_df: DataFrame, catalog: Sequence[Feed]
) -> DataFrame:
    """Join the data records of loadable files to `files_df`, split them into `fields` and flag valid ones as `good`."""
    loadable_files_df = files_df.filter(
        (F.col("status") == SUCCESS) & _is_in_feeds(catalog)
    )
    return (
        lookup_join(_texts(records_df, catalog), loadable_files_df, FILE_KEY_COLUMNS)
        .filter("record_no > header_no AND text IS NOT NULL")
        .withColumn("fields", split_record(F.col("text")))
        .withColumn("good", F.array_size("fields") <= F.array_size("columns"))
    )


def _texts(records_df: DataFrame, catalog: Sequence[Feed]) -> DataFrame:
    """Return the catalog's records with a BOM-stripped `text` column, which is null for empty records."""
    text = F.nullif(strip_byte_order_mark("record_text"), F.lit(""))
    return (
        repartition_small_input(records_df.filter(_is_in_feeds(catalog)))
        .withColumn("text", text)
        .drop("record_text")
    )


def _is_in_feeds(feeds: Sequence[Feed]) -> Column:
    return F.col("feed").isin([feed.name for feed in feeds])
