"""Load the manually maintained mapping and enrichment CSV files, preserving their text exactly."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrine.operators.frames import estimate_plan_bytes, union_by_name
from vitrine.session import run_concurrently
from vitrine.sources.csv_chunks import Dialect
from vitrine.sources.csv_records import split_record, unquote
from vitrine.sources.landing import parse_records
from vitrine.sources.tables import SCHEMAS
from vitrine.storage.warehouse import Warehouse

LOOKUP_LAYER = "lookups"
LABEL_FILES = {
    "cosmetics_label_mapping": "cosmetics",
    "skincare_label_mapping": "skincare",
}
LOOKUP_SCHEMAS = {
    "brand_mapping": SCHEMAS["brand_mapping"],
    "cosmetics_enrichment": SCHEMAS["cosmetics_enrichment"],
    "skincare_enrichment": SCHEMAS["skincare_enrichment"],
    "sales_enrichment": SCHEMAS["sales_enrichment"],
    **dict.fromkeys(LABEL_FILES, "raw string, standard string"),
}

# RFC 4180 quoting, preserving surrounding whitespace. Only empty strings are null here: `NA` may be a real value.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
MAX_UNSPLIT_BYTES = 1 << 30


def read_lookup(
    spark: SparkSession,
    path: str,
    schema: str,
    max_unsplit_bytes: int = MAX_UNSPLIT_BYTES,
) -> DataFrame:
    """Read a CSV file or folder. A header mismatch (ignoring case) or a malformed row fails the job.

    Spark's multiline reader uses one task per file. If a file exceeds `max_unsplit_bytes`, records are parsed in
    parallel instead, as with landing files. That costs far more overall, so prefer a folder of smaller files.
    """
    lines_df = spark.read.text(path, lineSep="\n")
    if (
        estimate_plan_bytes(lines_df) > max_unsplit_bytes
        and _get_max_file_size(spark, path) > max_unsplit_bytes
    ):
        return _parse_typed_rows(
            parse_records({LOOKUP_LAYER: lines_df}, {LOOKUP_LAYER: Dialect()}),
            StructType.fromDDL(schema),
        )
    # Without an explicit line separator, Spark rewrites line breaks inside quoted fields.
    header = lines_df.first()
    line_sep = "\r\n" if header and header.value.endswith("\r") else "\n"
    strict_options = {"enforceSchema": False, "mode": "FAILFAST"}
    return spark.read.csv(
        path, schema, multiLine=True, lineSep=line_sep, **strict_options, **CSV_DIALECT
    )


def load_lookups(folder: str, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Overwrite each lookup table from `<folder>/<name>.csv`, and return the stored tables."""

    def load_lookup(name: str) -> DataFrame:
        lookup_df = read_lookup(
            warehouse.spark, f"{folder}/{name}.csv", LOOKUP_SCHEMAS[name]
        )
        return warehouse.table(LOOKUP_LAYER, name).replace(lookup_df)

    return dict(
        zip(
            LOOKUP_SCHEMAS,
            run_concurrently(
                warehouse.spark, [partial(load_lookup, name) for name in LOOKUP_SCHEMAS]
            ),
        )
    )


def read_stored_lookup(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a stored lookup table in the form the models expect. `label_mapping` unions the two label tables."""
    if name != "label_mapping":
        return warehouse.table(LOOKUP_LAYER, name).read()
    return union_by_name(
        read_stored_lookup(warehouse, file).withColumn("source", F.lit(source))
        for file, source in LABEL_FILES.items()
    )


def _get_max_file_size(spark: SparkSession, path: str) -> int:
    return spark.read.format("binaryFile").load(path).agg(F.max("length")).first()[0]


def _parse_typed_rows(records_df: DataFrame, schema: StructType) -> DataFrame:
    fields = F.transform(
        split_record(F.col("record_text")),
        lambda field: F.nullif(unquote(field), F.lit("")),
    )
    fields_df = records_df.filter("record_text <> '' OR fault IS NOT NULL").withColumn(
        "fields", F.explode(F.array(fields))
    )
    raw_values = [F.get("fields", index) for index in range(len(schema))]
    typed_values = [
        raw.try_cast(column.dataType).alias(column.name)
        for raw, column in zip(raw_values, schema)
    ]

    is_header = F.col("record_no") == 1
    names_match = F.transform("fields", lambda name: F.lower(name)) == F.lit(
        schema.names
    )
    types_match = F.size(F.array_compact("fields")) == sum(
        value.isNotNull().cast("int") for value in typed_values
    )
    is_valid = (F.size("fields") == len(schema)) & F.when(
        is_header, names_match
    ).otherwise(types_match)
    parse_error = F.raise_error(
        F.format_string(
            "malformed CSV in %s: %s", "file_name", F.coalesce("fault", "record_text")
        )
    )
    return fields_df.filter(F.when(is_valid, ~is_header).otherwise(parse_error)).select(
        typed_values
    )
