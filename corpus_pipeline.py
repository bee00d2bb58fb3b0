"""Pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the documents returned by the previous stage, and the directory containing the
other corpus tables. Every stage except the last returns documents with the same columns as its input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.credentials import PLACEHOLDER, redact_secrets
from vitrine.llm.decontamination import decontaminate, split_items
from vitrine.llm.jaccard_join import JaccardJoin
from vitrine.llm.queries import pack_for_training, train_toxicity_model
from vitrine.llm.tables import read_table
from vitrine.llm.toxicity import drop_toxic
from vitrine.session import get_session
from vitrine.storage.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled corpus and drop documents it scores as more likely toxic than not."""
    return drop_toxic(
        docs,
        train_toxicity_model(spark, sf_dir, read_table(spark, sf_dir, "documents")),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return JaccardJoin(docs, n_words=5, threshold=0.8).one_per_class()


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate(docs, split_items(read_table(spark, sf_dir, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets and access identifiers with a placeholder and recompute `n_chars` for redacted documents."""
    n_chars = F.when(
        F.contains("text", F.lit(PLACEHOLDER)), F.length("text")
    ).otherwise(F.col("n_chars"))
    return redact_secrets(docs).withColumn("n_chars", n_chars)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its token IDs and position in a sequence."""
    return pack_for_training(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="folder with documents, labels and benchmark as <name>.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(get_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
