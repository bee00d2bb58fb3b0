"""Read Excel workbooks as landing records, so that they share the ingestion path of CSV files.

Spark has no built-in Excel data source. Workbooks are not splittable and the format limits the rows per sheet, so
each is streamed by a single task. `.xlsx` needs only the standard library; legacy `.xls` requires `xlrd`.
"""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator
from decimal import Decimal
from itertools import islice
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.frames import literal_rows, union_by_name
from vitrine.sources.landing import find_feed_folders, file_name
from vitrine.sources.tables import SCHEMAS
from vitrine.storage.scratch import materialize

RECORDS_PER_BATCH = 10_000


def read_workbook_folder(
    spark: SparkSession, root: str, feeds: Iterable[str]
) -> DataFrame:
    """Read the first sheet of every `<root>/<feed>/*.xlsx` and `*.xls` file as CSV records."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.{xlsx,xls}")
    workbook_dfs = [
        reader.load(folder.path).select(
            F.lit(feed).alias("feed"), file_name(), "content"
        )
        for feed, folder in find_feed_folders(spark, root, feeds).items()
    ]
    return (
        extract_workbook_records(union_by_name(workbook_dfs))
        if workbook_dfs
        else literal_rows(spark, [], SCHEMAS["landing_records"])
    )


def extract_workbook_records(workbooks_df: DataFrame) -> DataFrame:
    """Parse rows of `feed`, `file_name` and binary `content` once, into materialized landing records.

    An unreadable workbook ends with a malformed record, so that ingestion skips the file, logs it and continues.
    A missing dependency is not a data error, so it fails the job.
    """
    records_df = workbooks_df.select("feed", "file_name", "content").mapInPandas(
        _to_records, SCHEMAS["landing_records"]
    )
    return materialize(records_df)


def _to_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for feed, name, content in batch.itertuples(index=False):
            records = (
                (feed, name, record_no, text)
                for record_no, text in enumerate(_iter_csv_records(content), 1)
            )
            while chunk := list(islice(records, RECORDS_PER_BATCH)):
                yield pd.DataFrame(chunk)


def _iter_csv_records(content: bytes) -> Iterator[str]:
    try:
        for cells in (
            _read_xlsx_rows(content)
            if content.startswith(b"PK")
            else _read_xls_rows(content)
        ):
            # Only non-empty cells are quoted, so stripping commas removes just the trailing empty cells.
            yield ",".join(
                cell and '"' + cell.replace('"', '""') + '"' for cell in cells
            ).rstrip(",")
    except ImportError:
        raise
    except Exception as error:
        yield f'"unreadable workbook: {type(error).__name__}'


def _read_xls_rows(content: bytes) -> Iterator[list[str]]:
    sheet = pd.read_excel(
        io.BytesIO(content), header=None, dtype=object, na_filter=False, engine="xlrd"
    )
    for row in sheet.itertuples(index=False):
        yield [
            _format_number(cell) if isinstance(cell, float) else str(cell)
            for cell in row
        ]


def _read_xlsx_rows(content: bytes) -> Iterator[list[str]]:
    with zipfile.ZipFile(io.BytesIO(content)) as workbook:
        shared_strings = []
        if "xl/sharedStrings.xml" in workbook.namelist():
            shared_strings = [
                _text(item)
                for item in _iter_xml_elements(workbook, "xl/sharedStrings.xml", "si")
            ]
        for row in _iter_xml_elements(workbook, _get_first_sheet_path(workbook), "row"):
            cells = []
            for cell in row.iterfind("{*}c"):
                cells += [""] * (_column_number(cell.get("r", "")) - 1 - len(cells))
                cells.append(_cell_text(cell, shared_strings))
            yield cells


def _get_first_sheet_path(workbook: zipfile.ZipFile) -> str:
    sheet = ElementTree.fromstring(workbook.read("xl/workbook.xml")).find(
        "{*}sheets/{*}sheet"
    )
    rel_id = next(value for key, value in sheet.attrib.items() if key.endswith("}id"))
    target = (
        ElementTree.fromstring(workbook.read("xl/_rels/workbook.xml.rels"))
        .find(f"*[@Id='{rel_id}']")
        .get("Target")
    )
    return posixpath.join("/xl", target).lstrip("/")


def _iter_xml_elements(
    workbook: zipfile.ZipFile, part_path: str, tag: str
) -> Iterator[ElementTree.Element]:
    with workbook.open(part_path) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _cell_text(cell: ElementTree.Element, shared_strings: list[str]) -> str:
    cell_type = cell.get("t", "n")
    value = cell.findtext("{*}v", "")
    if cell_type == "inlineStr":
        return "".join(map(_text, cell.iterfind("{*}is")))
    if cell_type == "s":
        return shared_strings[int(value)]
    return _format_number(float(value)) if cell_type == "n" and value else value


def _text(item: ElementTree.Element) -> str:
    """Concatenate a string item's plain or rich text runs, decoding control character escapes such as `_x000D_`."""
    text = "".join(
        run.text or "" for run in [*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t")]
    )
    return re.sub("_x(00[0-9A-Fa-f]{2})_", lambda match: chr(int(match[1], 16)), text)


def _column_number(cell_ref: str) -> int:
    letters = reversed(cell_ref.rstrip("0123456789"))
    return sum(
        (ord(letter) - ord("A") + 1) * 26**position
        for position, letter in enumerate(letters)
    )


def _format_number(number: float) -> str:
    return format(Decimal(repr(number)).normalize(), "f")
