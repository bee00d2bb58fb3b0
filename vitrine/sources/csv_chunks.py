"""Split a line-aligned chunk of a CSV file into records, given the quote state at its boundaries.

Lines end with LF, CRLF or CR, which are treated as data inside quotes. A quote opens a quoted field only as the
field's first character. If the field is unterminated, or its closing quote is not followed by a separator or line
ending, only the record's first line is treated as malformed and parsing resumes on the next line. This prevents
a malformed record from consuming valid ones.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vitrine.sources.csv_records import BYTE_ORDER_MARK

_QUOTED_TEXT_PATTERN = r'(?:[^"]|"")*'


@dataclass(frozen=True)
class Dialect:
    """A feed's CSV format options. The encoding must have ASCII-compatible line endings, which excludes UTF-16."""

    encoding: str = "utf-8"
    separator: str = ","


class Chunk:
    """A line-aligned CSV chunk. Raises `UnicodeDecodeError` if the bytes are invalid in the dialect's encoding."""

    def __init__(self, content: bytes, dialect: Dialect):
        self._dialect = dialect
        self._data = np.frombuffer(content.decode(dialect.encoding).encode(), np.uint8)
        is_line_feed = self._data == ord("\n")
        is_line_end = is_line_feed | (self._data == ord("\r")) & ~np.append(
            is_line_feed[1:], False
        )
        self._offsets = np.append(0, np.flatnonzero(is_line_end) + 1)

        separator = re.escape(dialect.separator)
        self._field = (
            rf'(?:"{_QUOTED_TEXT_PATTERN}"|[^"{separator}\r\n][^{separator}\r\n]*|)'
        )
        open_quote_pattern = rf'(?:{self._field}{separator})*"{_QUOTED_TEXT_PATTERN}'
        lines = self._cut(self._offsets)
        # Each line's quote state transition, both when it starts a record and when it starts inside quotes.
        self._opens = _matches(lines, f"{BYTE_ORDER_MARK}*{open_quote_pattern}")
        self._stays_open = _matches(
            lines, f'{_QUOTED_TEXT_PATTERN}(?:"{separator}{open_quote_pattern})?'
        )
        self._closes = _matches(
            lines, rf'{_QUOTED_TEXT_PATTERN}"(?:{separator}{self._field})*[\r\n]*'
        )

    def ends_open(self, starts_in_quotes: bool) -> bool:
        return bool(self._states(starts_in_quotes)[-1])

    def closes_well(self) -> bool | None:
        """Return whether quotes open at the chunk's start end in a valid record, or None if they stay open."""
        stop_indices = np.flatnonzero(~self._stays_open)
        return bool(self._closes[stop_indices[0]]) if len(stop_indices) else None

    def pieces(
        self, starts_in_quotes: bool, closes_later: bool
    ) -> tuple[pa.Array, bool, bool]:
        """Return the records with their line endings, and whether the first and the last cross a chunk boundary."""
        stop_indices = np.flatnonzero(~self._stays_open)
        next_stop = np.searchsorted(stop_indices, np.arange(len(self._offsets)))
        is_boundary = ~(
            self._states(starts_in_quotes)
            & np.append(self._closes[stop_indices], closes_later)[next_stop]
        )
        return (
            self._cut(self._offsets[np.r_[True, is_boundary[1:-1], True]]),
            not is_boundary[0],
            not is_boundary[-1],
        )

    def standardized(self, records: pa.Array) -> pa.Array:
        """Normalize complete records to RFC 4180, without line endings. Malformed records stay malformed."""
        records = pc.utf8_rtrim(pc.utf8_ltrim(records, BYTE_ORDER_MARK), "\r\n")
        strict_field_pattern = f'(?:"{_QUOTED_TEXT_PATTERN}"|[^",]*)'
        needs_rewrite = ~_matches(
            records, f"{strict_field_pattern}(?:,{strict_field_pattern})*"
        ) | (self._dialect.separator != ",")
        rewritten = pa.array(
            map(self._rewrite, records.filter(needs_rewrite).to_pylist()), records.type
        )
        return pc.replace_with_mask(records, needs_rewrite, rewritten)

    def _rewrite(self, record: str) -> str:
        separator = self._dialect.separator
        fields = re.findall(
            f"{re.escape(separator)}({self._field})", separator + record
        )
        if separator.join(fields) != record:
            return record if separator == "," else _quote(record)[:-1]
        return ",".join(
            field if field[:1] in '"' else _quote(field) for field in fields
        )

    def _states(self, starts_in_quotes: bool) -> np.ndarray:
        """Return whether the parser is inside quotes before each line and after the last.

        Each line preserves the state, toggles it, or resets it to a fixed value. The current state is therefore
        the value at the last reset, inverted once for each toggle since.
        """
        stays_in_quotes = self._stays_open | ~self._closes & self._opens
        is_reset = np.append(True, self._opens == stays_in_quotes)
        reset_states = np.append(starts_in_quotes, self._opens)
        toggle_counts = np.cumsum(np.append(False, self._opens & ~stays_in_quotes))
        last_reset = np.maximum.accumulate(np.arange(len(is_reset)) * is_reset)
        return reset_states[last_reset] ^ (
            (toggle_counts - toggle_counts[last_reset]) % 2 == 1
        )

    def _cut(self, offsets: np.ndarray) -> pa.Array:
        return pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self._data)
        )


def _matches(strings: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(strings, rf"\A{pattern}\z").to_numpy(
        zero_copy_only=False
    )


def _quote(field: str) -> str:
    return '"' + field.replace('"', '""') + '"'
