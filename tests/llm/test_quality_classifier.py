import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, corpus, generate_text
from tests.support import collect_rows
from vitrine.llm import attention, queries
from vitrine.llm.quality_classifier import fit_quality, score_quality
from vitrine.llm.tables import read_table
from vitrine.operators.frames import literal_rows

LABELS = "doc_id long, label int"


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = attention.Weights(
        *(
            rng.normal(0, 0.5, param.shape)
            for param in attention.initialize_weights(5, rng)
        )
    )
    bags = rng.normal(size=(9, 5)), np.array([0, 1, 5, 9]), np.array([1, 0, 1])
    loss, gradient = attention.loss_and_gradient(weights, *bags)
    for name, param, param_grad in zip(weights._fields, weights, gradient):
        delta = rng.normal(0, 1e-7, param.shape)
        perturbed_loss, _ = attention.loss_and_gradient(
            weights._replace(**{name: param + delta}), *bags
        )
        assert perturbed_loss - loss == pytest.approx(
            (param_grad * delta).sum(), rel=1e-3
        )


def test_attention_locates_low_quality_passage_using_only_document_labels(spark):
    def build_document(doc_id: int) -> tuple[int, str]:
        passages = [generate_text(100 * doc_id + i, 16) for i in range(30)]
        if doc_id % 2 == 0:
            passages[doc_id % 30] = "CLICK!! " * 8 + generate_text(doc_id, 8)
        return doc_id, " ".join(passages)

    labels = literal_rows(
        spark, [(doc_id, doc_id % 2) for doc_id in range(200)], LABELS
    )
    model = fit_quality(
        corpus(spark, map(build_document, range(200))), labels, passage_words=16
    )
    for row in score_quality(
        corpus(spark, map(build_document, range(200, 260))), model
    ).collect():
        assert (row.score >= 0.5) == row.doc_id % 2
        assert (
            row.doc_id % 2
            or row.key_passage == row.doc_id % 30
            and row.key_attention > 0.3
        )


def test_scores_all_edge_case_rows_and_training_respects_max_passages(spark):
    labels = literal_rows(
        spark, [(1, 0), (2, 0), (4, 1), (5, 1), (8, 0), (2**62, 1), (None, 1)], LABELS
    )
    model = fit_quality(corpus(spark, EDGE_CASE_ROWS), labels, max_passages=500)
    scores = score_quality(corpus(spark, EDGE_CASE_ROWS), model).toPandas()
    assert (
        model.training_passages == 473
        and len(scores) == len(EDGE_CASE_ROWS)
        and scores.score.between(0, 1).all()
    )
    assert (
        scores.n_passages.max() == 625
        and np.ptp(scores.score[scores.doc_id.isin([1, 2, 3])]) < 1e-12
    )


def test_score_defaults_to_one_half_without_labels(spark):
    model = fit_quality(corpus(spark, []), literal_rows(spark, [], LABELS))
    assert collect_rows(
        score_quality(corpus(spark, [(1, "text")]), model).select("score")
    ) == [(0.5,)]
    assert score_quality(corpus(spark, []), model).isEmpty()


def test_held_out_accuracy(spark, medium_dir):
    scores = queries.quality_scores(spark, medium_dir).where("held_out")
    labelled_scores = scores.join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    ).toPandas()
    assert (labelled_scores.predicted == labelled_scores.quality).mean() >= 0.97
