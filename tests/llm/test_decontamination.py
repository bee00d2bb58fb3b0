"""Tests for benchmark decontamination. The benchmark items defined here are synthetic."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, corpus, generate_text
from tests.support import assert_same_rows, sort_rows, collect_rows
from vitrine.llm import queries, ragged, wand
from vitrine.llm.decontamination import (
    LeakSearchConfig,
    build_contamination_report,
    decontaminate,
    find_leaks,
    split_items,
)
from vitrine.llm.tables import read_table
from vitrine.operators.frames import literal_rows

ITEMS = "item_id long, question string, answer string"
QUESTION = "Which of the seven rivers of Valdoria freezes first when the north wind blows in early winter?"
ANSWER = "The slow Emberlin river"


def extract_terms(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


@pytest.mark.parametrize("block_items", [1, 8, 500])
def test_wand_retrieves_exactly_the_items_meeting_threshold(monkeypatch, block_items):
    monkeypatch.setattr(wand, "BOUNDS_PER_STEP", 3_000)
    rng = np.random.default_rng(4)
    impacts = rng.integers(1, 40, (150, 120)) * (
        rng.random((150, 120)) < 2 / np.arange(2, 152)[:, None]
    )
    impacts = impacts[impacts.any(axis=1)]
    query_terms = rng.random((200, len(impacts))) < rng.random((200, 1))
    index = wand.BlockMaxIndex(*impacts.nonzero(), impacts[impacts > 0], block_items)
    hits = index.search(
        query_terms.nonzero()[1],
        ragged.lengths_to_offsets(query_terms.sum(axis=1)),
        150,
    )
    scores = query_terms @ impacts
    expected = [
        (query, item, scores[query, item]) for query, item in np.argwhere(scores >= 150)
    ]
    assert (
        150 in scores
        and sorted(hit for batch in hits for hit in zip(*batch)) == expected
    )


def test_finds_leaks_at_any_offset_and_scores_question_and_answer_separately(spark):
    distractors = [
        (item_id, generate_text(item_id, 30), generate_text(-item_id, 5))
        for item_id in range(2, 12)
    ]
    items = literal_rows(spark, [(1, QUESTION, ANSWER), *distractors], ITEMS)
    offset_rows = [
        (100 + offset, f"{generate_text(99, offset)} {QUESTION.upper()} - {ANSWER}!")
        for offset in range(1, 90, 4)
    ]
    rows = [
        (1, f"{generate_text(50, 5_000)} {QUESTION} Nobody knows."),
        (2, f"{QUESTION.replace('freezes', 'ices')} Answer: {ANSWER}"),
        (3, " ".join(sorted(f"{QUESTION} {ANSWER}".split()))),
        (4, f"{ANSWER} {generate_text(51, 50)}"),
    ]
    docs = corpus(spark, rows + offset_rows)
    leaks = find_leaks(docs, items)
    expected = [
        (1, 1, 1.0, 0.0),
        (2, 1, 16 / 17, 1.0),
        *((doc_id, 1, 1.0, 1.0) for doc_id, _ in offset_rows),
    ]
    assert_same_rows(collect_rows(leaks.drop("bm25", "overlap")), expected)
    assert_same_rows(
        collect_rows(find_leaks(docs, items, shard_words=150)), collect_rows(leaks)
    )

    term_counts = [
        Counter(extract_terms(f"{question} {answer}"))
        for _, question, answer in items.collect()
    ]
    norm = 1.2 * (
        0.25
        + 0.75
        * term_counts[0].total()
        * 11
        / sum(terms.total() for terms in term_counts)
    )
    idf = {
        term: math.log(12 / (sum(term in terms for terms in term_counts) + 0.5))
        for term in term_counts[0]
    }
    weights = {
        term: idf[term] * count / (count + norm)
        for term, count in term_counts[0].items()
    }
    assert leaks.filter("doc_id = 2").first().bm25 == pytest.approx(
        1 - weights["freezes"] / sum(weights.values()), 1e-5
    )


def test_long_item_does_not_cause_false_positives_for_short_items(spark):
    long_item = generate_text(7, 3_000)
    words = QUESTION.split()
    scattered_text = " ".join(
        f"{' '.join(words[i : i + 4])} {generate_text(i, 200)}" for i in range(0, 16, 4)
    )
    docs = corpus(
        spark,
        [
            (1, scattered_text),
            (
                2,
                f"{generate_text(20, 9_000)} {long_item} {QUESTION} {generate_text(21, 9_000)}",
            ),
        ],
    )
    items = literal_rows(spark, [(1, QUESTION, None), (2, long_item, None)], ITEMS)
    assert collect_rows(
        find_leaks(docs, items).select("doc_id", "item_id", "overlap")
    ) == [(2, 1, 1.0), (2, 2, 1.0)]


def test_ignores_items_shorter_than_min_words(spark):
    docs = corpus(spark, [(1, "Why, yes, it is.")])
    items = literal_rows(spark, [(1, "Why?", "Yes")], ITEMS)
    assert (
        find_leaks(docs, items).isEmpty()
        and find_leaks(docs, items, LeakSearchConfig(min_words=1)).count() == 1
    )


def test_finds_item_without_spaces_inside_sentence(spark):
    items = literal_rows(spark, [(1, "冬天哪条河最先结冰？", "北方的慢河")], ITEMS)
    docs = corpus(
        spark,
        [(1, "老师问冬天哪条河最先结冰答案是北方的慢河吧"), (2, "冬天北方的河很冷")],
    )
    assert collect_rows(find_leaks(docs, items).select("doc_id", "overlap")) == [
        (1, 1.0)
    ]


def test_handles_edge_case_rows_and_items(spark):
    edge_case_items = [
        (None, QUESTION, None),
        (2, None, None),
        (3, "?!", ""),
        (4, "the same id with", "another text"),
    ]
    items = literal_rows(spark, edge_case_items * 2, ITEMS)
    rows = [*EDGE_CASE_ROWS, (None, QUESTION), (None, QUESTION)]
    docs = corpus(spark, rows)
    contaminated_texts = (QUESTION, "the same id with another text")
    expected = [
        (doc_id, text in contaminated_texts, int(text in contaminated_texts))
        for doc_id, text in rows
    ]
    assert collect_rows(
        build_contamination_report(docs, items).select(
            "doc_id", "contaminated", "n_items"
        )
    ) == sort_rows(expected)
    assert collect_rows(decontaminate(docs, items)) == [
        row for row in collect_rows(docs) if row[1] not in contaminated_texts
    ]


def test_handles_empty_tables(spark):
    assert (
        decontaminate(
            corpus(spark, [(1, QUESTION)]), literal_rows(spark, [], ITEMS)
        ).count()
        == 1
    )
    assert find_leaks(
        corpus(spark, []), literal_rows(spark, [(1, QUESTION, ANSWER)], ITEMS)
    ).isEmpty()


def test_splits_item_text_into_question_and_answer(spark):
    texts = ["Is it? Yes. It is.", "First. Second. Third.", "Only one.", None]
    assert collect_rows(
        split_items(literal_rows(spark, enumerate(texts), "item_id long, text string"))
    ) == [
        (0, "Is it?", " Yes. It is."),
        (1, "First. Second.", " Third."),
        (2, "Only one.", ""),
        (3, "", ""),
    ]


def test_report_flags_documents_containing_benchmark_items(spark, medium_dir):
    items = [
        " ".join(extract_terms(row.text))
        for row in read_table(spark, medium_dir, "benchmark").collect()
    ]
    texts = {
        row.doc_id: " ".join(extract_terms(row.text))
        for row in read_table(spark, medium_dir, "documents").collect()
    }
    expected = sorted(
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    )
    assert (
        collect_rows(
            queries.benchmark_contamination(spark, medium_dir).select(
                "doc_id", "contaminated"
            )
        )
        == expected
    )
