"""Evaluation metrics that compare `prediction` with `target`, alongside a baseline."""

import logging
from dataclasses import dataclass

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame

from vitrine.storage.journal import CommitLog
from vitrine.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

ML = "ml"


@dataclass(frozen=True)
class EvaluationResult:
    """Metric values for a model and its baseline; None where the metric could not be computed."""

    metric: str
    model: float | None
    baseline: float | None
    rows: int


def evaluate_rmse(predictions: DataFrame) -> EvaluationResult:
    """Compute the root mean squared error of the `prediction` and `baseline` columns."""
    rmse_exprs = (
        f"sqrt(avg(pow({column} - target, 2)))" for column in ("prediction", "baseline")
    )
    return EvaluationResult(
        "rmse", *predictions.selectExpr(*rmse_exprs, "count(*)").first()
    )


def accuracy(predictions: DataFrame) -> EvaluationResult:
    """Compute the accuracy of the `prediction` and `baseline` columns."""
    accuracy_exprs = (
        f"avg(int({column} = target))" for column in ("prediction", "baseline")
    )
    return EvaluationResult(
        "accuracy", *predictions.selectExpr(*accuracy_exprs, "count(*)").first()
    )


def evaluate_roc_auc(predictions: DataFrame) -> EvaluationResult:
    """Compute the area under the ROC curve. The baseline is 0.5, the AUC of any constant prediction."""
    row_count, has_both_classes = predictions.selectExpr(
        "count(*)", "min(target) < max(target)"
    ).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="prediction", labelCol="target"
    )
    return EvaluationResult(
        "auc",
        evaluator.evaluate(predictions) if has_both_classes else None,
        0.5,
        row_count,
    )


def reports(warehouse: Warehouse, name: str) -> CommitLog:
    """Return the log of a model's evaluation reports, one per training run."""
    return CommitLog(warehouse.root / ML / "reports" / name)


def report(warehouse: Warehouse, name: str, **fields: object) -> None:
    log.log(
        logging.INFO if fields.get("converged", True) else logging.WARNING,
        "%s: %s",
        name,
        fields,
    )
    reports(warehouse, name).add(fields)
