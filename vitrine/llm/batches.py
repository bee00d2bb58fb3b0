"""Apply vectorised functions to the texts of a corpus in batches of a few megabytes.

A corpus is a DataFrame with the columns `doc_id` (an integer) and `text`. Operators read only those two and any
requested passthrough columns, so no other column can collide with a name they use.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vitrine.llm import ragged

BATCH_BYTES = 2 << 20
MAX_ID = 2**63 - 1
# The Bloom filter uses one 64-bit word per two keys, capped so that it can be broadcast.
MAX_BLOOM_FILTER_WORDS = 1 << 22

Columns = Mapping[str, Any]


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string, and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        column
    )


def document_key() -> Column:
    """Build a non-null key from the document id and text. It sorts by id, with null ids last."""
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        F.coalesce(doc_id, F.lit(MAX_ID)).alias("id"),
        F.xxhash64(doc_id, "text").alias("hash"),
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `document` key may be in the materialised `keys_df`, and all other rows.

    A size-bounded Bloom filter keeps texts that cannot match out of a later join, without shuffling `df`.
    """
    n_words = min(keys_df.count() // 2 + 1, MAX_BLOOM_FILTER_WORDS)
    word_index = F.pmod(F.shiftright("document.hash", 6), F.lit(n_words))
    bit_mask = F.expr("shiftleft(1L, int(document.hash & 63))")
    bloom_filter_df = F.broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
    )
    is_bit_set = (word_index == F.col("_word")) & (
        bit_mask.bitwiseAND(F.col("_bits")) != 0
    )
    return df.join(bloom_filter_df, is_bit_set, "left_semi"), df.join(
        bloom_filter_df, is_bit_set, "left_anti"
    )


def map_batches(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Pass each partition to `partition_fn` in batches of at most `batch_bytes` of `text`, or one oversized text.

    `partition_fn` yields mappings from the column names of `schema` to Arrow-convertible values.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in partition_fn(
            chunk for batch in batches for chunk in _cut(batch, batch_bytes)
        ):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def annotate(
    docs_df: DataFrame,
    annotate_fn: Callable[[pa.Array], Columns],
    ddl: str,
    passthrough_columns: Sequence[str] = ("doc_id",),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return one row per input row: `passthrough_columns`, then the `ddl` columns that `annotate_fn` computes per text.

    No shuffle is needed. `annotate_fn` receives null texts as empty, and its columns replace same-named input columns.
    """
    annotation_schema = StructType.fromDDL(ddl)
    passthrough_columns = [
        name
        for name in passthrough_columns
        if name.lower() not in annotation_schema.names
    ]
    non_text_columns = [name for name in passthrough_columns if name != "text"]
    input_df = docs_df.select(
        *non_text_columns, F.make_valid_utf8(F.col("text").cast("string")).alias("text")
    )

    def annotate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield {
                **{name: batch[name] for name in passthrough_columns},
                **annotate_fn(batch["text"].fill_null("")),
            }

    return map_batches(
        input_df,
        annotate_batches,
        StructType([*input_df.select(*passthrough_columns).schema, *annotation_schema]),
        batch_bytes,
    )


def _cut(batch: pa.RecordBatch, batch_bytes: int) -> Iterator[pa.RecordBatch]:
    sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
    for start, stop in ragged.iter_batch_bounds(
        ragged.lengths_to_offsets(sizes), batch_bytes
    ):
        yield batch.slice(start, stop - start)
