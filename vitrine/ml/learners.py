"""Linear models that predict `target` from the `tokens` array column. No tokens or labels are pruned."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.ml import metrics
from vitrine.operators.joins import lookup_join
from vitrine.storage.scratch import materialize

# Minimum hash buckets per distinct token. Once MAX_BUCKETS is reached, hash collisions increase.
BUCKETS_PER_TOKEN = 4
MAX_BUCKETS = 1 << 22
# Regularisation strength: coefficients shrink towards zero as if each token had about this many extra neutral rows.
PRIOR_ROWS = 20
# Relative convergence tolerance on the loss. A fit that reaches the iteration limit is reported as not converged.
TOLERANCE = 1e-4
MAX_ITERATIONS = 1_000


class Learner(ABC):
    @abstractmethod
    def fit(self, train_df: DataFrame, row_count: int, path: str) -> dict:
        """Fit a model on `train_df` (`row_count` rows, at least one), save it and return statistics for the report."""

    @abstractmethod
    def score(self, df: DataFrame, path: str) -> DataFrame:
        """Add `prediction` and any other output columns using the saved model."""

    @abstractmethod
    def uninformed(self) -> dict[str, Column]:
        """Return defaults for the output columns of `score`, used when there is no training data."""

    @abstractmethod
    def quality(
        self, train_df: DataFrame, predictions: DataFrame
    ) -> metrics.EvaluationResult:
        """Evaluate held-out predictions against a baseline that ignores the tokens."""


@dataclass(frozen=True)
class RidgeRegressor(Learner):
    """Ridge regression, with predictions clipped to the range [`lowest`, `highest`]."""

    lowest: float
    highest: float

    def fit(self, train_df: DataFrame, row_count: int, path: str) -> dict:
        return _fit_hashed(
            train_df,
            build_ridge_estimator(train_df, PRIOR_ROWS / row_count).setSolver("l-bfgs"),
            path,
        )

    def score(self, df: DataFrame, path: str) -> DataFrame:
        clipped = F.least(
            F.greatest("prediction", F.lit(self.lowest)), F.lit(self.highest)
        )
        return PipelineModel.load(path).transform(df).withColumn("prediction", clipped)

    def uninformed(self) -> dict[str, Column]:
        return {"prediction": F.lit((self.lowest + self.highest) / 2)}

    def quality(
        self, train_df: DataFrame, predictions: DataFrame
    ) -> metrics.EvaluationResult:
        return metrics.evaluate_rmse(
            predictions.withColumn(
                "baseline", train_df.select(F.avg("target")).scalar()
            )
        )


class BinaryClassifier(Learner):
    """Logistic regression that predicts the probability of the positive class."""

    def fit(self, train_df: DataFrame, row_count: int, path: str) -> dict:
        estimator = LogisticRegression(
            labelCol="target", family="binomial", standardization=False
        )
        return _fit_hashed(
            train_df, estimator.setRegParam(PRIOR_ROWS / row_count), path
        )

    def score(self, df: DataFrame, path: str) -> DataFrame:
        scored = PipelineModel.load(path).transform(df)
        return scored.withColumn("prediction", vector_to_array(F.col("probability"))[1])

    def uninformed(self) -> dict[str, Column]:
        return {"prediction": F.lit(0.5)}

    def quality(
        self, train_df: DataFrame, predictions: DataFrame
    ) -> metrics.EvaluationResult:
        return metrics.evaluate_roc_auc(predictions)


@dataclass(frozen=True)
class MulticlassClassifier(Learner):
    """Naive Bayes classifier that predicts a string label, with its posterior probability as `confidence`.

    The model is a table with one weight per observed (token, label) pair and scoring is a join, so it scales to any
    number of tokens and labels. Per-label token frequencies are smoothed with the global frequencies, which get
    weight `blend`. Every row must contain the empty token, whose weights encode the class priors.
    """

    blend: float = 0.7

    def fit(self, train_df: DataFrame, row_count: int, path: str) -> dict:
        pairs = train_df.select(
            F.col("target").alias("label"), F.explode("tokens").alias("token")
        )
        counts = materialize(pairs.groupBy("label", "token").count())
        total = counts.select(F.sum("count")).first()[0]
        weights = counts
        for key in ("label", "token"):
            marginal_counts = materialize(
                counts.groupBy(key).agg(F.sum("count").alias(f"of_{key}"))
            )
            weights = lookup_join(
                weights, marginal_counts, [key], counts=marginal_counts
            )
        lift = F.col("count") / F.col("of_label") / (F.col("of_token") / total)
        weight = F.when(F.col("token") == "", F.log("count")).otherwise(
            F.log1p(lift * (1 - self.blend) / self.blend)
        )
        # Decimal sums are order-independent, so identical token lists get identical predictions.
        weights.select(
            "token", "label", weight.cast("decimal(12,6)").alias("weight")
        ).write.parquet(path)
        return {"weights": counts.count()}

    def score(self, df: DataFrame, path: str) -> DataFrame:
        df = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
        tokens = df.select("_row", F.explode("tokens").alias("token"))
        weights = lookup_join(tokens, df.sparkSession.read.parquet(path), ["token"])
        scores = materialize(
            weights.groupBy("_row", "label").agg((-F.sum("weight")).alias("cost"))
        )
        best_labels = scores.groupBy("_row").agg(
            F.min(F.struct("cost", "label")).alias("best")
        )
        odds = F.exp(F.col("best.cost") - F.col("cost")).cast("decimal(13,12)")
        scores_by_row = scores.join(best_labels, "_row").groupBy(
            "_row", F.col("best.label").alias("prediction")
        )
        return df.join(
            scores_by_row.agg((1 / F.sum(odds).cast("double")).alias("confidence")),
            "_row",
        )

    def uninformed(self) -> dict[str, Column]:
        return {"prediction": F.lit(None).cast("string"), "confidence": F.lit(0.0)}

    def quality(
        self, train_df: DataFrame, predictions: DataFrame
    ) -> metrics.EvaluationResult:
        majority_class = (
            train_df.groupBy("target")
            .count()
            .select(F.min(F.struct(-F.col("count"), "target"))["target"])
        )
        return metrics.accuracy(
            predictions.withColumn("baseline", majority_class.scalar())
        )


class ActiveBucketExtractor(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage that extracts the active indices of the sparse vector `hashed` into the string array `buckets`."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            "buckets", F.unwrap_udt("hashed")["indices"].cast("array<string>")
        ).drop("hashed")


def build_ridge_estimator(train_df: DataFrame, penalty: float) -> LinearRegression:
    """Build an estimator that minimises mean squared error plus `penalty` times the sum of squared coefficients."""
    # MLlib divides the penalty by the target's standard deviation, so multiply by it to compensate.
    target_stddev = train_df.select(F.stddev_pop("target")).first()[0]
    return LinearRegression(
        labelCol="target", regParam=penalty * target_stddev, standardization=False
    )


def _fit_hashed(
    train_df: DataFrame, estimator: LinearRegression | LogisticRegression, path: str
) -> dict:
    """Fit and save a model on active hash buckets only, as each iteration collects a dense gradient from executors."""
    vocab_size = (
        train_df.select(F.explode("tokens").alias("token"))
        .select(F.approx_count_distinct("token"))
        .first()[0]
    )
    num_buckets = min(1 << (BUCKETS_PER_TOKEN * vocab_size).bit_length(), MAX_BUCKETS)
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="hashed", numFeatures=num_buckets, binary=True
    )
    vectorizer = CountVectorizer(
        inputCol="buckets", outputCol="features", vocabSize=num_buckets, binary=True
    )
    estimator = estimator.setTol(TOLERANCE).setMaxIter(MAX_ITERATIONS)
    model = Pipeline(
        stages=[hashing_tf, ActiveBucketExtractor(), vectorizer, estimator]
    ).fit(train_df)
    model.save(path)
    iterations = model.stages[-1].summary.totalIterations
    return {
        "buckets": num_buckets,
        "steps": iterations,
        "converged": iterations < MAX_ITERATIONS,
    }
