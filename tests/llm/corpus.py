"""Small test corpora. All text is synthetic."""

import random
import re
import string
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.tables import SCHEMAS
from vitrine.operators.frames import literal_rows
from vitrine.specs import Specs

CLASHING_COLUMNS = (
    "score",
    "n_words",
    "document",
    "label",
    "key",
    "row",
    "first",
    "clean",
    "spans",
    "start",
    "keys",
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = "ba ne ti lo ru sa mé ki do fü".split()
    words = (
        "".join(rng.choices(syllables, k=rng.choice([1, 2, 3, 3, 4])))
        for _ in range(n_words)
    )
    return (
        " ".join(
            word + rng.choice([""] * 12 + [",", ".", ".\n"]) for word in words
        ).rstrip("\n,.")
        + "."
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "One"),
    (5, "Two  WORDS"),
    (5, "Two  WORDS"),
    (5, "the same id with another text"),
    (None, "a text without an id"),
    (None, None),
    (
        -6,
        "no\u00a0break\u00a0  İstanbul ǅ 数据 🧴\x00 \x1c\u2028 a▁b <s> <|endoftext|>  it's\r\n\r\n end ",
    ),
    (7, "x" * 20_000),
    (8, "la " * 30_000),
    (2**62, generate_text(0, 40_000)),
]


def corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build documents from (id, text) rows, adding columns whose names collide with those the operators use."""
    docs = literal_rows(spark, rows, "doc_id long, text string").coalesce(2)
    return docs.withColumns({name: F.lit("other") for name in CLASHING_COLUMNS})


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    """Run the named query's reference SQL in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(Specs().sql(name)))
