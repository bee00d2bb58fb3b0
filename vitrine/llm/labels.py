"""Fold assignment and bounded sampling for labelled documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.batches import sanitize_text


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. Null ids are in no fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == fold, F.lit(False)
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return `doc_id`, `label` and `text` for at most `max_rows` labelled ids, sampled by a hash of the id.

    `labels` must have `doc_id` and `label`. Labels other than 0 and 1 are ignored, as are ids with conflicting
    labels. If an id has several texts, the lexicographically smallest is used. The sampled ids are broadcast, so
    only their texts are shuffled.
    """
    consistent_labels = (
        labels.select("doc_id", F.col("label").cast("int"))
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
    )
    sampled_labels = (
        consistent_labels.orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
        .select("doc_id", "label")
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    return texts.groupBy("doc_id", "label").agg(F.min(sanitize_text()).alias("text"))
