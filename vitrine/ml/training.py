"""Shared training workflow for the formula models: split, fit, save, reload, score and report."""

import uuid
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.ml.learners import Learner
from vitrine.ml.metrics import ML, report
from vitrine.storage.scratch import materialize
from vitrine.storage.warehouse import Warehouse


def held_out() -> Column:
    """Hold out a deterministic 3/16 of product names, so no duplicate or version of one leaks into training."""
    return F.md5("product_name") < "3"


def train_and_score(
    name: str, learner: Learner, examples: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Train on the examples that have a `target` and are not held out; store and return predictions for the rest.

    Scoring reloads the model from the warehouse. The model path is recorded in the evaluation report under `name`.
    """
    # Append the empty token so that every row has at least one token, even if its list is empty.
    named_examples = examples.filter("product_name IS NOT NULL")
    examples = materialize(
        named_examples.withColumn("tokens", F.array_append("tokens", ""))
    )
    is_train = F.isnotnull("target") & ~held_out()
    train_df = examples.filter(is_train)
    scoring_df = examples.filter(~is_train)
    path, fit_stats = None, {}
    if row_count := train_df.count():
        path = (warehouse.root / ML / "models" / name / uuid.uuid4().hex).path
        fit_stats = learner.fit(train_df, row_count, path)
        scored = learner.score(scoring_df, path)
    else:
        scored = scoring_df.withColumns(learner.uninformed())
    stored = warehouse.table(ML, name).replace(
        scored.select(*scoring_df.drop("tokens").columns, *learner.uninformed())
    )
    evaluation = learner.quality(train_df, stored.filter("target IS NOT NULL"))
    report(warehouse, name, **asdict(evaluation), model_path=path, **fit_stats)
    return stored
