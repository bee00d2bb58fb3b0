"""Tests for the corpus pipeline. All documents, including the insults and the password, are synthetic."""

import corpus_pipeline
from tests.llm.corpus import generate_text
from tests.support import sort_rows, collect_rows
from vitrine.llm.tables import SCHEMAS, read_table
from vitrine.operators.frames import literal_rows
from vitrine.storage.scratch import materialize


def write_tables(spark, data_dir, **tables: list[tuple]) -> str:
    for name, schema in SCHEMAS.items():
        literal_rows(spark, tables.get(name, []), schema).coalesce(1).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_only_affects_targeted_documents(spark, tmp_path):
    benchmark_item = generate_text(99, 30)
    clean = [
        (1, generate_text(1, 200)),
        (2, None),
        (3, ""),
        (None, generate_text(4, 50)),
        (5, generate_text(5, 20_000)),
    ]
    toxic = [(10, f"{generate_text(10, 40)} You worthless idiot.")]
    duplicates = [clean[0], (11, clean[0][1]), (12, f"{clean[0][1]} The end.")]
    contaminated = [(13, f"{generate_text(13, 300)} {benchmark_item.upper()}")]
    secret = (14, "Set password=made-up-value today.")
    masked = (14, "Set password=[REDACTED] today.")

    def build_doc_rows(*rows: tuple) -> list[tuple]:
        return sort_rows(
            (doc_id, text, None, "web", text and len(text) or None)
            for doc_id, text in rows
        )

    rows = build_doc_rows(*clean, *toxic, *duplicates, *contaminated, secret)
    data_dir = write_tables(
        spark,
        tmp_path,
        documents=rows,
        benchmark=[(1, benchmark_item)],
        labels=[(1, 1, 0), (10, 1, 1)],
    )
    expected = [
        (*duplicates, *contaminated, secret),
        (*contaminated, secret),
        (secret,),
        (masked,),
    ]
    docs = read_table(spark, data_dir, "documents").selectExpr(
        "*", "1 AS score", "2 AS document", "3 AS clean"
    )
    for (_, stage), remaining in zip(corpus_pipeline.STAGES, expected):
        input_docs = docs
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_docs.dtypes and collect_rows(
            docs.select(docs.columns[:5])
        ) == build_doc_rows(*clean, *remaining)
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert collect_rows(pieces.select("doc_id").distinct()) == collect_rows(
        docs.select("doc_id")
    )


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path)).isEmpty()
