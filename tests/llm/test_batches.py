import pyarrow as pa
import pyarrow.compute as pc

from tests.llm.corpus import EDGE_CASE_ROWS, corpus, words_of
from tests.support import sort_rows, collect_rows
from vitrine.llm.batches import annotate
from vitrine.llm.labels import sample_labelled_docs
from vitrine.llm.words import split_terms, split_words
from vitrine.operators.frames import literal_rows


def test_split_words_matches_regex_on_sliced_array():
    texts = pa.array([text or "" for _, text in EDGE_CASE_ROWS])[1:]
    words = split_words(texts)
    assert words.vocabulary.take(words.ids).to_pylist() == [
        w for text in texts.to_pylist() for w in words_of(text)
    ]
    assert words.counts().tolist() == [
        len(words_of(text)) for text in texts.to_pylist()
    ]


def test_split_terms_ignores_case_and_punctuation():
    terms = split_terms(pa.array(["«ÉTÉ»—2024, l'été!"]))
    assert terms.vocabulary.take(terms.ids).to_pylist() == ["été", "2024", "l", "été"]


def test_annotate_preserves_rows_in_small_batches_and_overwrites_passthrough_columns(
    spark,
):
    annotated_df = annotate(
        corpus(spark, EDGE_CASE_ROWS),
        lambda texts: {"score": pc.utf8_length(texts)},
        "score long",
        ["score", "text"],
        10,
    )
    assert collect_rows(annotated_df) == sort_rows(
        (text, len(text or "")) for _, text in EDGE_CASE_ROWS
    )


def test_annotate_replaces_invalid_utf8_bytes(spark):
    docs = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS string) AS text")
    assert collect_rows(
        annotate(docs, lambda texts: {"upper": pc.utf8_upper(texts)}, "upper string")
    ) == [(1, "A�B")]


def test_labelled_sample_respects_limit_and_skips_invalid_labels(spark):
    docs = corpus(spark, [(doc_id, None) for doc_id in range(20)])
    label_rows = [
        (0, 0),
        (0, 1),
        (1, None),
        (2, 7),
        (None, 1),
        (3, 1),
        (3, 1),
        (4, 0),
        (5, 0),
    ]
    labels = literal_rows(spark, label_rows, "doc_id long, label int")
    assert collect_rows(sample_labelled_docs(docs, labels, 10)) == [
        (3, 1, ""),
        (4, 0, ""),
        (5, 0, ""),
    ]
    assert sample_labelled_docs(docs, labels, 2).count() == 2
