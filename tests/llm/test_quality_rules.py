import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, corpus, generate_text, words_of
from tests.support import sort_rows, collect_rows
from vitrine.llm import queries
from vitrine.llm.quality_rules import Rule, fit_label_model, classify_quality
from vitrine.llm.tables import read_table
from vitrine.operators.frames import literal_rows

BASIC_SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_basic_signals(text: str | None) -> tuple[int, ...]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_signals_match_brute_force_on_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "a b c a b c a"),
        (21, "b c a"),
        (22, "x\n \n \nx\nx\r\n<#é>|\nx"),
        (23, "a a a a"),
    ]
    verdicts = classify_quality(corpus(spark, rows))
    expected = sort_rows(
        (doc_id, *compute_basic_signals(text)) for doc_id, text in rows
    )
    assert collect_rows(verdicts.select("doc_id", *BASIC_SIGNALS)) == expected
    assert verdicts.where(
        "n_words = 0 AND kept OR probability NOT BETWEEN 0 AND 1 OR kept IS NULL"
    ).isEmpty()


def test_empty_table_produces_no_verdicts(spark):
    assert classify_quality(corpus(spark, [])).isEmpty()


def test_label_model_recovers_accuracies_without_labels_and_beats_all_rules_pass_baseline(
    spark,
):
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.9, 0.85, 0.7, 0.55])
    true_labels = rng.random(20_000) < 0.7
    votes = np.where(
        (rng.random((20_000, 5)) < accuracies) == true_labels[:, None], 1, -1
    )
    votes[rng.random(votes.shape) < 0.3] = 0
    signals = literal_rows(
        spark,
        zip(true_labels.tolist(), votes.tolist()),
        "good boolean, votes array<int>",
    )
    model = fit_label_model(
        signals, [Rule(str(i), f"votes[{i}] < 0", f"votes[{i}] > 0") for i in range(5)]
    )
    assert list(model.accuracies().values()) == pytest.approx(accuracies, abs=0.015)
    model_accuracy = (
        signals.where((model.probability() >= 0.5) == signals.good).count() / 20_000
    )
    assert (
        model_accuracy > 0.92 > 0.7 > np.mean((votes >= 0).all(axis=1) == true_labels)
    )


def test_single_weak_negative_vote_does_not_drop_good_document(spark):
    low_quality_rows = [
        (doc_id, " ".join(f"{word}###" for word in generate_text(doc_id, 80).split()))
        for doc_id in range(10)
    ]
    rows = [
        *low_quality_rows,
        *((doc_id, generate_text(doc_id, 40 + doc_id)) for doc_id in range(10, 70)),
        (70, generate_text(70, 40)),
    ]
    verdicts = {
        row.doc_id: row for row in classify_quality(corpus(spark, rows)).collect()
    }
    assert {doc_id for doc_id, row in verdicts.items() if not row.kept} == set(
        range(10)
    )
    assert "length" in verdicts[70].objections


def test_verdicts_agree_with_unseen_labels(spark, medium_dir):
    verdicts = queries.quality_verdicts(spark, medium_dir)
    docs = read_table(spark, medium_dir, "documents").collect()
    expected = sort_rows((row.doc_id, *compute_basic_signals(row.text)) for row in docs)
    assert collect_rows(verdicts.select("doc_id", *BASIC_SIGNALS)) == expected
    labelled_verdicts = verdicts.join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    ).toPandas()
    assert not labelled_verdicts.kept[labelled_verdicts.base_failed].any()
    assert (labelled_verdicts.kept == labelled_verdicts.quality)[
        ~labelled_verdicts.base_failed
    ].mean() > 0.98
