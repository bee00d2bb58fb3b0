"""Read and write directories of Zstandard-compressed web archives (`.warc.zst`)."""

import hashlib
import string
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vitrine.llm import warc_format
from vitrine.llm.batches import sanitize_text
from vitrine.llm.warc_format import MAX_RECORD_BYTES, Cursor, Record, WarcError
from vitrine.llm.warc_splits import open_archive, split_archives
from vitrine.operators.joins import lookup_join
from vitrine.storage.folder import Folder
from vitrine.storage.scratch import materialize

ARCHIVE_BYTES = 16 << 20
SPLIT_BYTES = 128 << 20
DICTIONARY_BYTES = 110 << 10
# Each task trains its compression dictionary on the leading bytes of its first records. This only affects file size.
DICTIONARY_RECORDS = 300
DICTIONARY_RECORD_BYTES = 16 << 10
BATCH_BYTES = 8 << 20

PAGE_ID_HEADER = "WARC-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = (
    "archive string, offset long, length long, headers map<string, string>, "
    "http_head string, payload binary, payload_digest string, error string"
)


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per row (`page_id`, `url`, `html`) to archives of about `archive_bytes` in a new directory.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the row with the highest page id is written
    as a response and the others as revisits of it. Null page ids sort lowest, and rows tied for the highest id are all
    responses. Null html becomes an empty payload and a null URL becomes `about:blank`. Empty input produces a
    directory with no archives.
    """
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    archives = _plan_revisits(pages, min_revisit_bytes).mapInArrow(
        partial(_pack_archives, date, archive_bytes), "content binary"
    )
    # Spark's text writer copies bytes unchanged and commits only successful tasks. Each row becomes a file.
    archives.select(F.col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    ).text(path, "none")
    folder = Folder(pages.sparkSession, path)
    for name in folder.names():
        (folder / name).move_to(folder / f"{name.removesuffix('.txt')}.warc.zst")


def read_archives(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read the `.warc.zst` files under `path` into one row per record, with common headers as columns.

    `archive`, `offset` and `length` locate the frame, and `payload_digest` is the base32 SHA-1 of the payload that
    was read. `http_status` and `content_type` are parsed from `http_head`, and are null if it is missing. A corrupt
    record fails the job if `strict` is set; otherwise it produces a row with an `error` and no content.

    Archives of up to `split_bytes` are read whole. Larger ones, of any size, are streamed with one task per
    `split_bytes` (see `warc_splits`) and produce the same rows; they must be on a file system that PyArrow can open.
    """
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.warc.zst", recursiveFileLookup=True)
        .load(path)
    )
    is_large = F.col("length") > split_bytes
    splits = files.where(~is_large).select("path", "content")
    if not (
        large_df := files.where(is_large).selectExpr(
            "path", "_metadata.file_path AS url", "length"
        )
    ).isEmpty():
        splits = splits.unionByName(
            split_archives(large_df, split_bytes, max_record_bytes),
            allowMissingColumns=True,
        )
    unpack = partial(
        _unpack_archives,
        to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA)),
        strict,
        max_record_bytes,
    )
    return splits.mapInArrow(unpack, RECORD_SCHEMA).select(
        _get_header("WARC-Record-ID").alias("record_id"),
        _get_header("WARC-Type").alias("record_type"),
        _get_header("WARC-Target-URI").alias("url"),
        _get_header("WARC-Date").try_cast("timestamp").alias("captured_at"),
        _get_header("WARC-Refers-To").alias("refers_to_record"),
        _get_header(PAGE_ID_HEADER).try_cast("long").alias("page_id"),
        _extract_from_http_head(r"^HTTP/\S+ +([0-9]{3})")
        .cast("int")
        .alias("http_status"),
        _extract_from_http_head(r"(?i)\ncontent-type:[ \t]*([^\r\n]*)").alias(
            "content_type"
        ),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        "*",
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's `payload*` columns from its original response, and add that page id as `refers_to`.

    These are null if the response is not in `records`. This materializes `records`, so drop unneeded columns first.
    """
    records = materialize(records)
    payload_cols = [name for name in records.columns if name.startswith("payload")]
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).drop(*payload_cols)
    revisit_counts = materialize(revisits.groupBy("refers_to_record").count())
    originals = (
        records.where(~is_revisit)
        .selectExpr(
            "record_id AS refers_to_record", "page_id AS refers_to", *payload_cols
        )
        .join(revisit_counts, "refers_to_record", "left_semi")
        .dropDuplicates(["refers_to_record"])
    )
    resolved = lookup_join(
        revisits,
        materialize(originals),
        ["refers_to_record"],
        "left",
        counts=revisit_counts,
    )
    return records.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _get_header(name: str) -> Column:
    return F.col("headers")[name.lower()]


def _extract_from_http_head(pattern: str) -> Column:
    return F.nullif(F.regexp_extract("http_head", pattern, 1), F.lit(""))


def _plan_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the `original` page to each revisit. Only digests are aggregated, and only duplicates are joined back."""
    page = F.struct(
        F.col("page_id").cast("long").alias("page_id"), sanitize_text("url")
    )
    payloads = pages.select(
        page.alias("page"), sanitize_text("html").cast("binary").alias("payload")
    )
    payloads = payloads.withColumns(
        {"sha1": F.unhex(F.sha1("payload")), "size": F.octet_length("payload")}
    )
    duplicates = materialize(
        payloads.where(F.col("size") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.count("*").alias("copies"), F.max("page").alias("original"))
        .where("copies > 1")
    )
    is_revisit = F.col("original").isNotNull() & ~F.col("original.page_id").eqNullSafe(
        F.col("page.page_id")
    )
    return lookup_join(
        payloads,
        duplicates,
        ["sha1"],
        "left",
        counts=duplicates.select("sha1", "copies"),
    ).select(
        "page",
        "sha1",
        "size",
        F.when(is_revisit, F.col("original")).alias("original"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )


def _pack_archives(
    date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for i in range(0, len(batch), 256)
        for row in batch.slice(i, 256).to_pylist()
    )
    records = (_format_page(date, **row) for row in rows)
    samples = list(islice(records, DICTIONARY_RECORDS))
    dictionary = _train_dictionary(samples)
    dictionary_frame = (
        warc_format.build_dictionary_frame(dictionary) if dictionary else b""
    )
    frames = map(
        zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True).compress,
        chain(samples, records),
    )
    for frame in frames:
        archive = bytearray(dictionary_frame + frame)
        while len(archive) < archive_bytes and (next_frame := next(frames, None)):
            archive += next_frame
        # The text writer appends a newline to each row, which completes this trailing skippable frame.
        archive += warc_format.build_skippable_frame(b"\n")[:-1]
        yield pa.record_batch({"content": pa.array([bytes(archive)], pa.binary())})


def _train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """Train a Zstandard dictionary. With too few records, return None so the archive has no dictionary frame."""
    samples = [record[:DICTIONARY_RECORD_BYTES] for record in records]
    try:
        return zstandard.train_dictionary(
            min(DICTIONARY_BYTES, sum(map(len, samples)) // 10), samples, k=200, d=8
        )
    except zstandard.ZstdError:
        return None


def _format_page(
    date: str,
    page: dict,
    sha1: bytes,
    size: int,
    original: dict | None,
    payload: bytes | None,
) -> bytes:
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, sha1),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": warc_format.format_digest(sha1),
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        headers[PAGE_ID_HEADER] = page["page_id"]
    if original:
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(original, sha1)
        headers["WARC-Refers-To-Target-URI"] = _target_uri(original)
        headers["WARC-Refers-To-Date"] = date
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    return warc_format.format_record(headers, http_head.encode() + (payload or b""))


def _record_id(page: dict, sha1: bytes) -> str:
    """Derive a deterministic id from the page and digest, so a revisit can reference its response without a lookup."""
    digest = hashlib.sha1(f"{page['page_id']} {page['url']}".encode() + sha1).digest()
    return f"<urn:uuid:{uuid.UUID(bytes=digest[:16], version=5)}>"


def _target_uri(page: dict) -> str:
    return quote(page["url"], safe=string.punctuation) or "about:blank"


def _read_part(split: dict, max_record_bytes: int) -> Iterator[Record]:
    """Yield the records of a whole archive loaded in `content`, or stream one split of a large archive."""
    if split["content"] is not None:
        yield from warc_format.read_records(split["content"], max_record_bytes)
    else:
        with open_archive(split["url"]) as archive:
            yield from warc_format.read_records(
                archive, max_record_bytes, Cursor(*split["start"]), split["stop"]
            )


def _unpack_archives(
    schema: pa.Schema,
    strict: bool,
    max_record_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for (split,) in (
        batch.slice(i, 1).to_pylist() for batch in batches for i in range(len(batch))
    ):
        path = split["path"]
        for record in _read_part(split, max_record_bytes):
            if record.error and strict:
                raise WarcError(f"{path} at byte {record.offset}: {record.error}")
            digest = (
                None
                if record.error
                else warc_format.format_digest(hashlib.sha1(record.payload).digest())
            )
            rows.append(
                {
                    "archive": path,
                    "payload_digest": digest and digest.partition(":")[2],
                    **record._asdict(),
                }
            )
            buffered_bytes += record.length + len(record.payload or b"")
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)
