"""Test the source readers against files on disk. All file contents, including malformed records, are synthetic."""

import gzip
import random
import sys
import zipfile
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tests.csv_by_hand import parse_csv
from vitrine.sources import workbooks
from vitrine.sources.csv_chunks import Dialect
from vitrine.sources.landing import read_landing_folder
from vitrine.sources.workbooks import read_workbook_folder

FEED = {"feed": Dialect(), "absent": Dialect()}


def records_by_file(records_df: DataFrame) -> dict[str, list[str]]:
    files = defaultdict(list)
    for row in records_df.orderBy("record_no").collect():
        files[row.file_name].append(row.record_text)
    return files


def write_landing_files(root: Path, files: dict[str, bytes]) -> str:
    (root / "feed").mkdir()
    for name, content in files.items():
        (root / "feed" / name).write_bytes(content)
    return str(root)


def test_preserves_multiline_records_across_input_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    rng = random.Random(5)

    def make_field() -> str:
        quoted = (
            '"'
            + "".join(rng.choices(["é", ",", '""', "\n", "\r\n"], k=rng.randint(0, 5)))
            + '"'
        )
        return rng.choice(["", "plain", quoted])

    records = [f"{make_field()},{make_field()},{make_field()}" for _ in range(400)] + [
        'long,"' + "line\n" * 300 + '"',
        "last",
    ]
    root = write_landing_files(
        tmp_path,
        {
            "unix.csv": "\n".join(records).encode(),
            "dos.csv": "\r\n".join([*records, ""]).encode(),
        },
    )
    assert records_by_file(read_landing_folder(spark, root, FEED)) == {
        "unix.csv": records,
        "dos.csv": records,
    }


@pytest.mark.parametrize(
    "dialect", [Dialect(), Dialect("latin-1", ";")], ids=["commas", "semicolons"]
)
def test_reader_matches_reference_parser_on_random_input(
    spark, tmp_path, configure, dialect
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "900",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(6)
    texts = {
        f"{quote_weight}.csv": "".join(
            rng.choices(
                ['"', ",", ";", "é", "\n", "\r"], [quote_weight, 4, 4, 2, 6, 2], k=2_000
            )
        )
        for quote_weight in (0.1, 0.5, 2, 8)
    }
    root = write_landing_files(
        tmp_path, {name: text.encode(dialect.encoding) for name, text in texts.items()}
    )
    actual = records_by_file(read_landing_folder(spark, root, {"feed": dialect}))
    for name, text in texts.items():
        assert [
            fields for record in actual[name] for fields in parse_csv(record)
        ] == parse_csv(text, dialect.separator)


def test_landing_file_edge_cases(spark, tmp_path):
    files = {
        "a b+é%.csv": b'name\n5" jar\n"two\nlines"\n',
        "marked.csv": '\ufeff"a\nb",c\n1,2\n'.encode(),
        "cut.csv": b'name\n"fine\nhere"\n"never\nclosed\nat all\n',
        "packed.csv.gz": gzip.compress(b"name\nx\n"),
        "UP.CSV": b'name\rx\r"y\rz"\r',
        "latin.csv": "name\nCrème\n".encode("latin-1"),
        "empty.csv": b"",
        "notes.txt": b"not a delivery",
        "upload.csv.part": b"not complete yet",
    }
    assert records_by_file(
        read_landing_folder(spark, write_landing_files(tmp_path, files), FEED)
    ) == {
        "a b+é%.csv": ["name", '"5"" jar"', '"two\nlines"'],
        "marked.csv": ['"a\nb",c', "1,2"],
        "cut.csv": ["name", '"fine\nhere"', '"never', "closed", "at all"],
        "UP.CSV": ["name", "x", '"y\rz"'],
        "latin.csv": [""],
        "packed.csv.gz": ["name", "x"],
        "empty.csv": [""],
    }


def test_missing_or_empty_folders_return_no_records(spark, tmp_path):
    for reader in (read_landing_folder, read_workbook_folder):
        assert reader(spark, str(tmp_path), FEED).count() == 0
    root = write_landing_files(tmp_path, {})
    for reader in (read_landing_folder, read_workbook_folder):
        assert reader(spark, root, FEED).count() == 0


def test_reads_valid_and_corrupt_workbooks(spark, tmp_path):
    root = write_landing_files(tmp_path, {"damaged.xlsx": b"PK not a workbook"})
    xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    parts = {
        "xl/workbook.xml": f'<workbook {xmlns} xmlns:r="urn:links"><sheets><sheet r:id="b"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<all><link Id="a" Target="no.xml"/><link Id="b" Target="/xl/s/1.xml"/></all>',
        "xl/sharedStrings.xml": f'<sst {xmlns}><si><t>Name</t></si><si><r><t>a, </t></r><r><t>"é"</t></r></si></sst>',
        "xl/s/1.xml": f"""<worksheet {xmlns}><sheetData>
            <row><c r="A1" t="s"><v>0</v></c><c r="C1" t="inlineStr"><is><t>x_x000D_y</t></is></c></row>
            <row><c r="A2"/></row>
            <row><c r="A3" t="s"><v>1</v></c><c r="B3"><v>1200</v></c><c r="C3"><v>1E-5</v></c><c r="D3"/></row>
        </sheetData></worksheet>""",
    }
    with zipfile.ZipFile(tmp_path / "feed" / "annex.xlsx", "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    assert records_by_file(read_workbook_folder(spark, root, ["feed"])) == {
        "annex.xlsx": ['"Name",,"x\ry"', "", '"a, ""é""","1200","0.00001"'],
        "damaged.xlsx": ['"unreadable workbook: BadZipFile'],
    }


def test_missing_dependency_is_not_reported_as_corrupt_workbook(monkeypatch):
    monkeypatch.setitem(sys.modules, "xlrd", None)
    with pytest.raises(ImportError):
        list(workbooks._iter_csv_records(b"an old workbook"))
