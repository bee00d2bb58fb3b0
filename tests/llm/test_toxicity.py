"""Tests for toxicity scoring. All abusive sentences here are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, corpus, generate_text
from tests.support import collect_rows
from vitrine.llm import queries, ragged, toxicity
from vitrine.llm.tables import read_table
from vitrine.llm.toxicity import ToxicityModel, drop_toxic, fit_toxicity, score_toxicity
from vitrine.llm.transducers import Transducer, compose, build_arc_tables
from vitrine.operators.frames import literal_rows

LABELS = "doc_id long, label int"


def test_composed_transducer_matches_sequential_application():
    rng = random.Random(1)

    def build_random_transducer() -> Transducer:
        arcs = [
            [(rng.randrange(3), rng.randrange(4), rng.random()) for _ in range(4)]
            for _ in range(3)
        ]
        return Transducer(
            0, lambda state, symbol: arcs[state][symbol], lambda state: state + 1.0
        )

    cascade = [build_random_transducer() for _ in range(3)]
    sequences = [rng.choices(range(4), k=rng.randrange(9)) for _ in range(50)]
    offsets = ragged.lengths_to_offsets(np.array(list(map(len, sequences))))
    outputs, weights, final_weights = build_arc_tables(compose(*cascade), range(4)).run(
        np.array(sum(sequences, [])), offsets
    )
    for symbols, start, stop, final_weight in zip(
        sequences, offsets, offsets[1:], final_weights
    ):
        expected_weight = 1.0
        for transducer in cascade:
            state = transducer.start
            for i, symbol in enumerate(symbols):
                state, symbols[i], weight = transducer.arc(state, symbol)
                expected_weight *= weight
            expected_weight *= transducer.final_weight(state)
        assert outputs[start:stop].tolist() == symbols and weights[
            start:stop
        ].prod() * final_weight == pytest.approx(expected_weight)


@pytest.mark.parametrize(
    ("text", "weight", "is_toxic"),
    [
        ("You are an IDIOT!", 2.0, True),
        ("What a stupid idiot.", 2.0, True),
        ("Take out the trash.", 1.0, False),
        ("You're not an idiot.", 0.2, False),
        ("It is not late, but you are an idiot.", 2.0, True),
        ("Someone called the referee an idiot.", 0.25, False),
        ("The word “idiot” is rude.", 0.25, False),
        ("I will kill you.", 6.0, True),
        ("Kill yourself", 6.0, True),
        ("I will never hurt you.", 0.6, False),
        ("Kill the process and restart it.", 0.0, False),
        ("Smoking may kill you.", 0.0, False),
        ("", 0.0, False),
    ],
)
def test_clauses_are_scored_in_context(text, weight, is_toxic):
    metrics = ToxicityModel().measure(pa.array(["I will kill", text, "you"]))
    assert metrics["clause_weight"].tolist() == pytest.approx([0, weight, 0])
    assert (metrics["score"][1] >= 0.5) == is_toxic


def test_learns_toxic_stems_in_unknown_language(spark):
    rows = [
        (
            doc_id,
            generate_text(doc_id, 60)
            + f" zorg{generate_text(doc_id, 1)} zorg{generate_text(-doc_id, 1)}"
            * (doc_id < 15),
        )
        for doc_id in range(150)
    ]
    model = fit_toxicity(
        corpus(spark, rows),
        literal_rows(spark, [(doc_id, int(doc_id < 15)) for doc_id, _ in rows], LABELS),
    )
    assert list(model.grammar.learned) == ["zorg*"]
    held_out_docs = corpus(
        spark,
        [
            (1, generate_text(500, 60) + " Zorgish, zorgoid!"),
            (2, generate_text(501, 60)),
        ],
    )
    scores = score_toxicity(held_out_docs, model).selectExpr(
        "doc_id", "score >= 0.5", "worst_clause"
    )
    assert collect_rows(scores) == [(1, True, "zorgish zorgoid ."), (2, False, None)]


def test_training_includes_all_candidate_terms_and_occurrences(spark, monkeypatch):
    def generate_toxic_text(seed: int) -> str:
        return " idiot" * 400 + "".join(
            f" {stem}{generate_text(seed, 1)} {stem}{generate_text(-seed, 1)}"
            for stem in ("zorg", "vrix")
        )

    rows = [
        (
            doc_id,
            generate_text(doc_id, 60) + generate_toxic_text(doc_id) * (doc_id < 15),
        )
        for doc_id in range(150)
    ]
    docs = corpus(spark, rows)
    labels = literal_rows(
        spark, [(doc_id, int(doc_id < 15)) for doc_id, _ in rows], LABELS
    )
    learned_terms = fit_toxicity(docs, labels).grammar.learned
    monkeypatch.setattr(toxicity, "FORMS_PER_PASS", 10)
    assert (
        set(learned_terms) == {"zorg*", "vrix*"}
        and fit_toxicity(docs.repartition(5), labels).grammar.learned == learned_terms
    )


def test_drop_toxic_preserves_edge_case_rows_and_all_columns(spark):
    docs = corpus(
        spark,
        [
            *EDGE_CASE_ROWS,
            (9, "You stupid clown."),
            (None, generate_text(1, 9_000) + " You worthless idiot." * 40),
        ],
    )
    model = fit_toxicity(
        docs,
        literal_rows(
            spark, [(1, 0), (2, 0), (5, 0), (8, 0), (9, 1), (None, 1)], LABELS
        ),
    )
    assert collect_rows(drop_toxic(docs, model)) == collect_rows(
        corpus(spark, EDGE_CASE_ROWS)
    )


def test_falls_back_to_default_model_without_labels(spark):
    model = fit_toxicity(corpus(spark, []), literal_rows(spark, [], LABELS))
    assert (
        model.calibration == ToxicityModel().calibration
        and score_toxicity(corpus(spark, []), model).isEmpty()
    )


def test_held_out_accuracy(spark, medium_dir):
    scores = queries.toxicity_scores(spark, medium_dir).where("held_out")
    labelled_scores = scores.join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    ).toPandas()
    assert (
        labelled_scores.score.between(0, 1).all()
        and (labelled_scores.predicted == labelled_scores.toxic).mean() >= 0.93
    )
