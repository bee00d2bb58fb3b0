"""Tests for reading and writing WARC archives, using synthetic pages and corrupted archives."""

import base64
import hashlib
import random
import struct

import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.llm.corpus import generate_text, run_reference_query
from tests.support import sort_rows, collect_rows
from vitrine.llm import queries, warc_format, warc_splits
from vitrine.llm.warc import read_archives, resolve_revisits, write_archives
from vitrine.llm.warc_format import (
    DICTIONARY_MAGIC,
    FRAME_MAGIC,
    build_dictionary_frame,
    read_records,
    build_skippable_frame,
)
from vitrine.operators.frames import literal_rows

PAGES = "page_id long, url string, html string"
RECORD = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Date: 2024-01-01T00:00:00Z\r\n"
    b"WARC-Target-URI:\r\n http://example.com/\r\nWARC-Block-Digest: md5:5d41402abc4b2a76b9719d911017c592\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
)
FRAME = zstandard.ZstdCompressor(write_checksum=True).compress(RECORD)


@pytest.mark.parametrize(
    "pack", [bytes, zstandard.compress], ids=["plain", "compressed"]
)
def test_reads_dictionary_from_leading_frame(pack):
    dictionary = zstandard.train_dictionary(
        2_000, [RECORD + generate_text(seed, 40).encode() for seed in range(100)]
    )
    frame = zstandard.ZstdCompressor(dict_data=dictionary).compress(RECORD)
    dictionary_frame = build_skippable_frame(
        pack(dictionary.as_bytes()), DICTIONARY_MAGIC
    )
    records = list(
        read_records(
            dictionary_frame + frame + build_skippable_frame(FRAME_MAGIC) + frame
        )
    )
    assert [(record.length, record.payload) for record in records] == [
        (len(frame), b"hello")
    ] * 2
    assert (
        records[0].headers["warc-target-uri"] == "http://example.com/"
        and next(read_records(frame)).error
    )


@pytest.mark.parametrize(
    ("damaged", "error"),
    [
        (
            zstandard.compress(RECORD.replace(b"Length: 5", b"Length: 4")),
            "content-length",
        ),
        (zstandard.compress(RECORD + RECORD), "content-length"),
        (zstandard.compress(RECORD[:-2]), "content-length"),
        (zstandard.compress(RECORD.replace(b"hello", b"jello")), "warc-block-digest"),
        (
            zstandard.compress(RECORD.replace(b"WARC-Date", b"Date")),
            "missing header warc-date",
        ),
        (zstandard.compress(RECORD.replace(b"Type:", b"Type")), "malformed"),
        (zstandard.compress(RECORD.replace(b"WARC/1.0", b"HTTP/1.0")), "version"),
        (zstandard.compress(bytes(100_000)), "more than"),
        (FRAME[:-1] + b"?", "checksum"),
        (b"stray bytes", "zstd"),
    ],
    ids=range(10),
)
def test_reports_corrupt_record_and_reads_adjacent_records(damaged, error):
    before, corrupt, after = read_records(
        FRAME + damaged + FRAME, max_record_bytes=10_000
    )
    assert before.payload == after.payload == b"hello"
    assert (corrupt.offset, corrupt.length) == (
        len(FRAME),
        len(damaged),
    ) and error in corrupt.error


def test_truncated_archive_fails_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc.zst").write_bytes(FRAME + FRAME[:30])
    lenient_df = read_archives(spark, str(tmp_path), strict=False)
    assert collect_rows(lenient_df.select("record_type", "error")) == [
        (None, "truncated frame"),
        ("resource", None),
    ]
    with pytest.raises(PythonException, match="truncated frame"):
        read_archives(spark, str(tmp_path)).collect()


def test_parses_http_headers_with_crlf_or_lf_line_endings(spark, tmp_path):
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": "<urn:x:2>",
        "WARC-Date": "2024-01-01T00:00:00Z",
        "WARC-Target-URI": "http://example.com/",
        "Content-Type": "Application/HTTP; msgtype=response",
    }
    expected_by_block = {
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n\n\nhi": (
            200,
            "text/html",
            b"\n\nhi",
        ),
        b"HTTP/1.0 404 Gone\ncontent-type:text/plain\n\nno\r\n\r\npage": (
            404,
            "text/plain",
            b"no\r\n\r\npage",
        ),
        b"HTTP/2 304\r\nServer: caf\xe9\r\n": (304, None, b""),
    }
    frames = [
        zstandard.compress(warc_format.format_record(headers, block))
        for block in expected_by_block
    ]
    (tmp_path / "crawl.warc.zst").write_bytes(b"".join([*frames, FRAME]))
    records = read_archives(spark, str(tmp_path)).select(
        "http_status", "content_type", "payload"
    )
    assert collect_rows(records) == sort_rows(
        [*expected_by_block.values(), (None, None, b"hello")]
    )


def build_edge_case_archive() -> bytes:
    """Build two concatenated archives, each with its own dictionary, corrupt data and nested frames."""
    rng, archive = random.Random(5), b""
    for start_seed in (0, 100):
        samples = [
            RECORD + generate_text(seed, 40).encode()
            for seed in range(start_seed, start_seed + 100)
        ]
        dictionary = zstandard.train_dictionary(2_000, samples)
        frame = zstandard.ZstdCompressor(dict_data=dictionary).compress(RECORD)
        edge_cases = [
            build_skippable_frame(FRAME * 12),
            zstandard.compress(rng.randbytes(900) + FRAME),
            FRAME[:-1] + b"?",
            b"stray",
        ]
        archive += (
            build_dictionary_frame(dictionary)
            + b"".join(frame * rng.randint(1, 9) + chunk for chunk in edge_cases * 2)
            + frame
        )
    return archive + FRAME[:30]


@pytest.mark.parametrize("split_bytes", [700, 5_000])
def test_split_read_matches_whole_file_read(spark, tmp_path, split_bytes):
    archives = {
        "large [1] 100%.warc.zst": build_edge_case_archive(),
        "small.warc.zst": FRAME * 2,
    }
    for name, content in archives.items():
        (tmp_path / name).write_bytes(content)
    records = read_archives(spark, str(tmp_path), strict=False, split_bytes=split_bytes)
    actual = records.select(
        "archive", "offset", "length", "payload", "error", F.spark_partition_id()
    ).collect()
    assert sort_rows(row[:5] for row in actual) == sort_rows(
        (
            f"file:{tmp_path / name}",
            record.offset,
            record.length,
            record.payload,
            record.error,
        )
        for name, content in archives.items()
        for record in read_records(content)
    )
    assert len({row[5] for row in actual}) > 3


def test_small_buffer_read_matches_in_memory_read(tmp_path, monkeypatch):
    monkeypatch.setattr(warc_splits, "WINDOW_BYTES", 200)
    (path := tmp_path / "crawl.warc.zst").write_bytes(
        content := build_edge_case_archive()
    )
    with warc_splits.open_archive(path.as_uri()) as archive:
        assert list(read_records(archive)) == list(read_records(content))


def test_edge_case_pages_round_trip(spark, tmp_path):
    edge_case_html = "é\r\n\r\nWARC/1.1\r\n\x00"
    pages = [
        (1, None, None),
        (2, "a b\r\nX: y", ""),
        (3, "u", edge_case_html),
        (4, "u", edge_case_html),
        (4, "u", edge_case_html),
    ]
    pages += [
        (None, "v", edge_case_html),
        (None, "w", "alone"),
        (5, "x", generate_text(0, 200_000)),
    ]
    path = str(tmp_path / "crawl")
    write_archives(
        literal_rows(spark, pages, PAGES).withColumns(
            {"payload": F.lit(1), "original": F.lit(2)}
        ),
        path,
    )
    records = resolve_revisits(read_archives(spark, path))
    payloads = [(html or "").encode() for _, _, html in pages]
    digests = [
        base64.b32encode(hashlib.sha1(payload).digest()).decode()
        for payload in payloads
    ]
    expected = zip(
        [page[0] for page in pages],
        payloads,
        digests,
        [2, None, 4, None, None, 4, None, None],
    )
    assert collect_rows(
        records.select("page_id", "payload", "payload_digest", "refers_to")
    ) == sort_rows(expected)
    assert collect_rows(records.filter("page_id < 3").select("url")) == [
        ("a%20b%0D%0AX:%20y",),
        ("about:blank",),
    ]


def test_archives_have_bounded_size_and_are_readable_by_plain_zstandard(
    spark, tmp_path
):
    pages = literal_rows(
        spark,
        [
            (page_id, "u", "tiny" if page_id < 3 else generate_text(page_id, 300))
            for page_id in range(200)
        ],
        PAGES,
    )
    write_archives(
        pages.coalesce(1),
        str(tmp_path / "crawl"),
        min_revisit_bytes=5,
        archive_bytes=50_000,
    )
    archives = [path.read_bytes() for path in (tmp_path / "crawl").glob("*.warc.zst")]
    decompressed = b""
    for archive in archives:
        magic, size = struct.unpack_from("<II", archive)
        assert magic == DICTIONARY_MAGIC and len(archive) < 55_000
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(archive[8 : 8 + size])
        )
        decompressed += (
            zstandard.ZstdDecompressor(dictionary)
            .decompressobj(read_across_frames=True)
            .decompress(archive)
        )
    assert len(archives) > 2 and decompressed.count(b"WARC-Type: response") == 200


def test_empty_table_produces_no_records(spark, tmp_path):
    write_archives(literal_rows(spark, [], PAGES), str(tmp_path / "crawl"))
    assert resolve_revisits(read_archives(spark, str(tmp_path / "crawl"))).isEmpty()


def test_archived_pages_match_reference_sql(spark, medium_dir):
    assert collect_rows(queries.archived_pages(spark, medium_dir)) == collect_rows(
        run_reference_query("archived_pages", medium_dir)
    )
