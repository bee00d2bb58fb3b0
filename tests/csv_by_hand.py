"""Character-by-character reference CSV parser used to validate the distributed reader."""

import re

LINE_END = re.compile(r"\r\n|\r|\n|\Z")


def parse_csv(text: str, separator: str = ",") -> list[list[str] | None]:
    """Return the fields of each non-empty record, or None for a line that starts a record with malformed quoting."""
    records, pos = [], 0
    while pos < len(text):
        while text.startswith("\ufeff", pos):
            pos += 1
        fields, end = _read_record(text, pos, separator)
        if end > pos or fields is None:
            records.append(fields)
        pos = LINE_END.search(text, end).end()
    return records


def _read_record(text: str, start: int, separator: str) -> tuple[list[str] | None, int]:
    fields = []
    pos = start
    terminators = (separator, "\r", "\n", "")
    while True:
        field = ""
        if text.startswith('"', pos):
            pos += 1
            while pos < len(text) and (text[pos] != '"' or text.startswith('""', pos)):
                field += text[pos]
                pos += 1 + (text[pos] == '"')
            pos += 1
            if pos > len(text) or text[pos : pos + 1] not in terminators:
                return None, start
        while text[pos : pos + 1] not in terminators:
            field += text[pos]
            pos += 1
        fields.append(field)
        if not text.startswith(separator, pos):
            return fields, pos
        pos += 1
