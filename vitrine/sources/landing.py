"""Read a landing folder of CSV files as one row per record.

Quoted fields may contain line breaks, which Spark's `multiLine` option handles by reading each file in a single
task. Here files are split as usual, and each split is divided into line-aligned chunks. The first pass computes
each chunk's quote state transitions, which determine every chunk's initial state. The second pass splits the
chunks into records. Only the few records that cross a chunk boundary are shuffled.
"""

from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.frames import literal_rows, union_by_name
from vitrine.sources.csv_chunks import Chunk, Dialect
from vitrine.sources.tables import SCHEMAS
from vitrine.storage.folder import Folder
from vitrine.storage.scratch import materialize

FILE_KEY_COLUMNS = ["feed", "file_name"]
CSV_FILE_GLOB = "*.[cC][sS][vV]{,.gz,.bz2}"
RECORDS_SCHEMA = f"{SCHEMAS['landing_records']}, fault string"

Dialects = Mapping[str, Dialect]

# `chunk_no` is twice the split's offset plus the chunk's offset in the split, which leaves room for record numbers.
_CHUNK_KEY_SCHEMA = "feed string, file_name string, chunk_no long"
_CHUNK_SUMMARY_SCHEMA = f"{_CHUNK_KEY_SCHEMA}, from_outside boolean, from_inside boolean, closes boolean, fault string"
_CHUNK_CONTEXT_SCHEMA = f"{_CHUNK_KEY_SCHEMA}, starts_open boolean, closes_later boolean, first_seam long, last_seam long, fault string"


def read_landing_folder(
    spark: SparkSession, root: str, dialects: Dialects
) -> DataFrame:
    """Read the records of all `<root>/<feed>/*.csv` files, case-insensitive and optionally compressed (`*.csv.gz`).

    Records are normalized to RFC 4180 regardless of dialect. `record_no` increases within a file but has gaps.
    An empty file yields one empty record. So does an undecodable file, with the error message in `fault`.
    """
    reader = spark.read.options(lineSep="\n", pathGlobFilter=CSV_FILE_GLOB)
    scans = {
        feed: reader.text(folder.path)
        for feed, folder in find_feed_folders(spark, root, dialects).items()
    }
    return (
        parse_records(scans, dialects)
        if scans
        else literal_rows(spark, [], RECORDS_SCHEMA)
    )


def parse_records(scans: Mapping[str, DataFrame], dialects: Dialects) -> DataFrame:
    """Parse each feed's text scan into records. Scans must use LF as their only line separator."""
    line_columns = [
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.col("value").cast("binary"),
    ]
    chunks_df = (
        union_by_name(
            scan_df.select(F.lit(feed).alias("feed"), *line_columns)
            for feed, scan_df in scans.items()
        )
        .mapInArrow(_build_chunks, f"{_CHUNK_KEY_SCHEMA}, content binary")
        .withColumn("file_name", file_name("file_name"))
    )
    summaries_df = chunks_df.mapInPandas(
        partial(_summarize_chunks, dialects), _CHUNK_SUMMARY_SCHEMA
    )
    contexts_df = materialize(
        summaries_df.groupBy(*FILE_KEY_COLUMNS).applyInPandas(
            _resolve_chunk_boundaries, _CHUNK_CONTEXT_SCHEMA
        )
    )

    non_default_contexts_df = materialize(
        contexts_df.where("starts_open OR closes_later OR fault IS NOT NULL")
    )
    chunks_with_context_df = (
        chunks_df.join(non_default_contexts_df, [*FILE_KEY_COLUMNS, "chunk_no"], "left")
        .where("fault IS NULL")
        .fillna(False)
        .fillna(0)
    )
    segments_df = materialize(
        chunks_with_context_df.mapInArrow(
            partial(_split_chunks, dialects), f"{SCHEMAS['landing_records']}, seam long"
        )
    )
    fragment_groups = segments_df.where("seam IS NOT NULL").groupBy(
        *FILE_KEY_COLUMNS, "seam"
    )
    merged_df = fragment_groups.applyInPandas(
        lambda fragments: _merge_record_fragments(dialects, fragments),
        SCHEMAS["landing_records"],
    )

    # Scans skip zero-byte files, but they should still appear in the ingestion log.
    input_files_df = union_by_name(
        _list_input_files(feed, scan_df) for feed, scan_df in scans.items()
    )
    file_status_df = contexts_df.select(
        *FILE_KEY_COLUMNS, "fault", F.isnull("fault").alias("was_read")
    ).distinct()
    unread_files_df = input_files_df.join(
        file_status_df, FILE_KEY_COLUMNS, "left"
    ).where("was_read IS NOT TRUE")
    unread_files_df = unread_files_df.selectExpr(
        *FILE_KEY_COLUMNS, "1L AS record_no", "'' AS record_text", "fault"
    )
    remaining_records_df = materialize(
        unread_files_df.unionByName(merged_df, allowMissingColumns=True)
    )
    return (
        segments_df.where("seam IS NULL")
        .drop("seam")
        .unionByName(remaining_records_df, allowMissingColumns=True)
    )


def find_feed_folders(
    spark: SparkSession, root: str, feeds: Iterable[str]
) -> dict[str, Folder]:
    """Return the feed folders that exist under `root`, keyed by feed."""
    return {
        feed: folder
        for feed in feeds
        if (folder := Folder(spark, root) / feed).exists()
    }


def file_name(url_col: str = "_metadata.file_path") -> Column:
    """Extract the decoded file name from a URL column. Defaults to the row's source file."""
    return F.url_decode(
        F.replace(F.substring_index(url_col, "/", -1), F.lit("+"), F.lit("%2B"))
    ).alias("file_name")


def _list_input_files(feed: str, scan_df: DataFrame) -> DataFrame:
    urls_df = literal_rows(
        scan_df.sparkSession, zip(scan_df.inputFiles()), "url string"
    )
    return urls_df.select(F.lit(feed).alias("feed"), file_name("url"))


def _build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate lines into one chunk per Arrow batch and file split."""
    previous_split, chunk_no = None, 0
    for batch in batches:
        path_ids = batch["file_path"].dictionary_encode().indices.to_numpy()
        split_offsets = batch["file_block_start"].to_numpy()
        for start, stop in pairwise(
            [
                0,
                *np.flatnonzero(np.diff(path_ids) | np.diff(split_offsets)) + 1,
                len(batch),
            ]
        ):
            feed, path, split_offset = split = [
                column[start].as_py() for column in batch.columns[:3]
            ]
            if split != previous_split:
                previous_split = split
                chunk_no = 2 * split_offset + 1
            lines = pa.ListArray.from_arrays([start, stop], batch["value"])
            content = (
                pc.binary_join(lines, pa.scalar(b"\n", lines.type.value_type))[
                    0
                ].as_py()
                + b"\n"
            )
            yield pa.record_batch(
                {
                    "feed": [feed],
                    "file_name": [path],
                    "chunk_no": [chunk_no],
                    "content": [content],
                }
            )
            chunk_no += len(content)


def _summarize_chunks(
    dialects: Dialects, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    def summarize_chunk(feed: str, content: bytes) -> tuple:
        try:
            chunk = Chunk(content, dialects[feed])
        except UnicodeDecodeError:
            return False, False, None, f"not valid {dialects[feed].encoding}"
        return chunk.ends_open(False), chunk.ends_open(True), chunk.closes_well(), None

    for batch in batches:
        yield pd.DataFrame(
            [
                (*row[:3], *summarize_chunk(row.feed, row.content))
                for row in batch.itertuples(index=False)
            ]
        )


def _resolve_chunk_boundaries(chunks: pd.DataFrame) -> pd.DataFrame:
    """Resolve boundary quote states from one file's chunk summaries. Fragments of a record share a `seam` ID."""
    chunks = chunks.sort_values("chunk_no")
    transitions = zip(chunks.from_outside, chunks.from_inside)
    states = np.array(
        list(
            accumulate(
                transitions,
                lambda in_quotes, transition: transition[in_quotes],
                initial=False,
            )
        )
    )
    closes = chunks.closes.astype("boolean")
    fragment_group_ids = closes.notna().cumsum()
    return chunks[[*FILE_KEY_COLUMNS, "chunk_no"]].assign(
        starts_open=states[:-1],
        closes_later=states[1:] & closes.shift(-1).bfill().fillna(False),
        first_seam=fragment_group_ids - closes.notna(),
        last_seam=fragment_group_ids,
        fault=next(iter(chunks.fault.dropna()), None),
    )


def _split_chunks(
    dialects: Dialects, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        chunk = Chunk(row["content"], dialects[row["feed"]])
        records, first_is_fragment, last_is_fragment = chunk.pieces(
            row["starts_open"], row["closes_later"]
        )
        fragment_group_ids = np.full(len(records), -1)
        if first_is_fragment:
            fragment_group_ids[0] = row["first_seam"]
        if last_is_fragment:
            fragment_group_ids[-1] = row["last_seam"]
        records = pc.replace_with_mask(
            records,
            fragment_group_ids < 0,
            chunk.standardized(records.filter(fragment_group_ids < 0)),
        )
        yield pa.record_batch(
            {
                **{
                    name: pa.repeat(row[name], len(records))
                    for name in FILE_KEY_COLUMNS
                },
                "record_no": row["chunk_no"] + np.arange(len(records)),
                "record_text": records.cast(pa.string()),
                "seam": pa.array(fragment_group_ids, mask=fragment_group_ids < 0),
            }
        )


def _merge_record_fragments(
    dialects: Dialects, fragments: pd.DataFrame
) -> pd.DataFrame:
    fragments = fragments.sort_values("record_no").drop(columns="seam")
    chunk = Chunk(
        "".join(fragments.record_text).encode(),
        Dialect(separator=dialects[fragments.feed.iloc[0]].separator),
    )
    return fragments.head(1).assign(
        record_text=chunk.standardized(chunk.pieces(False, False)[0]).to_pylist()
    )
