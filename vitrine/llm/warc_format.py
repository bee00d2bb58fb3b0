"""Read and write WARC 1.1 (ISO 28500) records compressed with Zstandard, following the IIPC `.warc.zst` proposal.

An archive may start with a skippable frame containing a dictionary, which may itself be compressed. Every other
frame either contains exactly one record or is skippable and ignored.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from typing import NamedTuple, Protocol

import zstandard

# Magic numbers for a compressed frame, a dictionary frame, and the first of the 16 skippable frame types.
FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGIC = 0x184D2A50

VERSIONS = ("WARC/1.0", "WARC/1.1")
REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
REQUIRED_BY_TYPE = {
    "response": ("warc-target-uri",),
    "request": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}
BLANK_LINE = b"\r\n\r\n"
MAX_RECORD_BYTES = 1 << 30
# Decompress frames in chunks of this size so that a frame exceeding the size limit is detected early.
_DECOMPRESS_CHUNK_BYTES = 4096


class WarcError(ValueError):
    """Raised when an archive is malformed."""


class Archive(Protocol):
    """The subset of the `bytes` interface needed to read an archive from memory or from a file."""

    def __len__(self) -> int: ...

    def __getitem__(self, byte_range: slice, /) -> bytes: ...

    def find(self, pattern: bytes, start: int, /) -> int: ...


class Cursor(NamedTuple):
    """Resumable reader position: the offset of the next frame and the offset to check for a dictionary."""

    offset: int = 0
    dictionary_at: int = 0


class Frame(NamedTuple):
    """The result of reading one frame. Both `content` and `error` are None for a skippable frame."""

    offset: int
    after: Cursor
    content: bytes | None
    error: str | None


class Record(NamedTuple):
    """The record at `offset`, with lowercase header names. A corrupt byte range has an `error` and no parsed fields.

    `http_head` holds the start line and headers that precede the payload of an HTTP message.
    """

    offset: int
    length: int
    headers: Mapping[str, str] | None
    http_head: str | None
    payload: bytes | None
    error: str | None


def build_skippable_frame(content: bytes, magic: int = SKIPPABLE_MAGIC) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def build_dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    return build_skippable_frame(
        zstandard.compress(dictionary.as_bytes()), DICTIONARY_MAGIC
    )


def format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a WARC record, appending the block digest and content length to the given headers."""
    headers = {
        **headers,
        "WARC-Block-Digest": format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    head = "\r\n".join(
        [VERSIONS[-1], *(f"{name}: {value}" for name, value in headers.items())]
    )
    return b"".join([head.encode(), BLANK_LINE, block, BLANK_LINE])


def read_records(
    archive: Archive,
    max_record_bytes: int = MAX_RECORD_BYTES,
    start: Cursor = Cursor(),
    stop: int | None = None,
) -> Iterator[Record]:
    """Decode and validate the records that begin in [`start`, `stop`), by default the whole archive."""
    for offset, next_cursor, content, error in read_frames(
        archive, max_record_bytes, start, stop
    ):
        if content is None and error is None:
            continue
        try:
            parts = (None, None, None) if error else _parse_record(content)
        except WarcError as exc:
            parts, error = (None, None, None), str(exc)
        yield Record(offset, next_cursor.offset - offset, *parts, error)


def read_frames(
    archive: Archive, max_bytes: int, start: Cursor, stop: int | None
) -> Iterator[Frame]:
    """Decompress frames sequentially. After a corrupt frame, resume at the next frame's magic number."""
    offset, dictionary_offset = start
    try:
        decompressor = _create_decompressor(archive, dictionary_offset, max_bytes)
    except (WarcError, zstandard.ZstdError):
        # The error is reported by the reader whose range contains the corrupt frame.
        decompressor = zstandard.ZstdDecompressor()
    while offset < (len(archive) if stop is None else stop):
        end = content = error = None
        try:
            magic, end = _read_frame_header(archive, offset)
            if end is None:
                content, end = _decompress_frame(
                    decompressor, archive, offset, max_bytes
                )
            elif magic == DICTIONARY_MAGIC:
                decompressor, dictionary_offset = (
                    _create_decompressor(archive, offset, max_bytes),
                    offset,
                )
        except (WarcError, zstandard.ZstdError) as exc:
            error = str(exc)
            if end is None:
                end = (
                    next_offset
                    if (next_offset := archive.find(FRAME_MAGIC, offset + 1)) > 0
                    else len(archive)
                )
        yield Frame(offset, Cursor(end, dictionary_offset), content, error)
        offset = end


def _read_frame_header(archive: Archive, offset: int) -> tuple[int, int | None]:
    """Return the magic number of the frame at `offset` and, if the frame is skippable, its end offset."""
    if len(archive) < offset + 8:
        raise WarcError("truncated frame")
    magic, size = struct.unpack("<II", archive[offset : offset + 8])
    if magic & ~0xF != SKIPPABLE_MAGIC:
        return magic, None
    if len(archive) < offset + 8 + size:
        raise WarcError("truncated skippable frame")
    return magic, offset + 8 + size


def _create_decompressor(
    archive: Archive, offset: int, max_bytes: int
) -> zstandard.ZstdDecompressor:
    """Create a decompressor, using the dictionary in the frame at `offset` if there is one."""
    magic, end = _read_frame_header(archive, offset)
    if magic != DICTIONARY_MAGIC:
        return zstandard.ZstdDecompressor()
    if end - offset - 8 > max_bytes:
        raise WarcError(f"dictionary holds more than {max_bytes} bytes")
    content = archive[offset + 8 : end]
    if content.startswith(FRAME_MAGIC):
        content, _ = _decompress_frame(
            zstandard.ZstdDecompressor(), content, 0, max_bytes
        )
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content))


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor, data: Archive, offset: int, max_bytes: int
) -> tuple[bytes, int]:
    """Decompress the frame at `offset` and return its content and end offset."""
    stream = decompressor.decompressobj()
    parts = []
    size = 0
    while not stream.eof:
        if not (chunk := data[offset : offset + _DECOMPRESS_CHUNK_BYTES]):
            raise WarcError("truncated frame")
        parts.append(stream.decompress(chunk))
        offset = offset + len(chunk)
        size = size + len(parts[-1])
        if size > max_bytes:
            raise WarcError(f"frame holds more than {max_bytes} bytes")
    return b"".join(parts), offset - len(stream.unused_data)


def _parse_record(record: bytes) -> tuple[dict[str, str], str | None, bytes]:
    """Validate a record and return its headers, HTTP head (if any) and payload (the rest of the block)."""
    head, _, rest = record.partition(BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split(
        "\r\n"
    )
    if version not in VERSIONS:
        raise WarcError("unknown version line")
    fields = [line.partition(":") for line in lines]
    if not all(name and colon for name, colon, _ in fields):
        raise WarcError("malformed header line")
    headers = {name.lower(): value.strip() for name, _, value in fields}
    for name in REQUIRED_HEADERS + REQUIRED_BY_TYPE.get(headers.get("warc-type"), ()):
        if not headers.get(name):
            raise WarcError(f"missing header {name}")
    block = rest[: -len(BLANK_LINE)]
    length = headers["content-length"]
    if (
        not rest.endswith(BLANK_LINE)
        or not re.fullmatch(r"[0-9]{1,18}", length)
        or int(length) != len(block)
    ):
        raise WarcError("content-length does not match the block")
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    http_head, payload = _split_http(block) if is_http else (None, block)
    _verify(headers, "warc-block-digest", block)
    if (
        headers["warc-type"] != "revisit"
        and not {"warc-truncated", "warc-segment-number"} & headers.keys()
    ):
        _verify(headers, "warc-payload-digest", payload)
    return headers, http_head, payload


def _split_http(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into head and payload. Accept bare LFs, which some servers send and crawlers preserve."""
    head, *payload = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
    return head.decode("latin-1"), b"".join(payload)


def _verify(headers: Mapping[str, str], header_name: str, content: bytes) -> None:
    algorithm, _, expected_digest = headers.get(header_name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if expected_digest.rstrip("=") not in (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        ):
            raise WarcError(f"{header_name} does not match")
