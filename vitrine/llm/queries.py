"""Queries that run each corpus operator with its production settings over a full table in a data directory."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.count_models import score_texts
from vitrine.llm.decontamination import build_contamination_report, split_items
from vitrine.llm.jaccard_join import JaccardJoin
from vitrine.llm.labels import in_fold
from vitrine.llm.language_models import PpmModel, UnigramModel
from vitrine.llm.packing import pack_documents
from vitrine.llm.quality_classifier import fit_quality, score_quality
from vitrine.llm.quality_rules import classify_quality
from vitrine.llm.tables import read_table
from vitrine.llm.token_counts import count_tokens
from vitrine.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from vitrine.llm.vocabularies import load_vocabulary
from vitrine.llm.warc import read_archives, resolve_revisits, write_archives
from vitrine.storage.scratch import new_scratch_folder

# Held-out fold for each model, as (fold index, number of folds).
TOXICITY_FOLD = (0, 5)
LANGUAGE_FOLD = (1, 5)
QUALITY_FOLD = (1, 3)
PACKING_VOCABULARY = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0
COUNTING_VOCABULARY = "piece_bpe_32k.model"
CONTEXT_LIMIT = 4096


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify documents with weakly supervised rules, rejecting any with under 50 words or over 50% repetition."""
    base_failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return classify_quality(read_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~base_failed & F.col("kept")).alias("kept"),
        "probability",
        F.array_join("objections", ",").alias("objections"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents linked by a Jaccard similarity of at least 0.9 on three-word shingles."""
    return JaccardJoin(
        read_table(spark, data_dir, "documents"), n_words=3, threshold=0.9
    ).classes()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated by a benchmark item."""
    items = split_items(read_table(spark, data_dir, "benchmark"))
    return build_contamination_report(read_table(spark, data_dir, "documents"), items)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, with a fifth of the labels held out."""
    docs = read_table(spark, data_dir, "documents")
    return _select_predictions(
        score_toxicity(docs, train_toxicity_model(spark, data_dir, docs)),
        in_fold(*TOXICITY_FOLD),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with payload deduplication, then read back the record metadata."""
    path = new_scratch_folder(spark, "archives").path
    write_archives(read_table(spark, data_dir, "pages"), path)
    output_cols = ("page_id", "payload_bytes", "payload_digest", "record_type")
    records_df = read_archives(spark, path).select(
        *output_cols, "record_id", "refers_to_record"
    )
    return resolve_revisits(records_df).select(*output_cols, "refers_to")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under PPM and a unigram baseline, with a fifth held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(*LANGUAGE_FOLD)
    baseline = UnigramModel(docs.filter(~held_out))
    ppm = PpmModel(docs.filter(~held_out))
    return score_texts(docs, [baseline, ppm]).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(baseline.n_tokens).cast("long").alias("train_tokens"),
        F.col("log10_probability").alias("base_score"),
        (F.col("bits") * -math.log10(2)).alias("score"),
        (F.col("bits") / F.col("n_symbols")).alias("bits_per_byte"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality by attention over its passages, with a third of the labels held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(*QUALITY_FOLD)
    model = fit_quality(
        docs, _load_training_labels(spark, data_dir, "quality", held_out)
    )
    return _select_predictions(score_quality(docs, model), held_out)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 256, 512 and 1,024 tokens, with a checksum of each piece's token ids."""
    return pack_for_training(read_table(spark, data_dir, "documents")).drop("token_ids")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context limit."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"), load_vocabulary(COUNTING_VOCABULARY)
    )
    over_limit = (F.col("n_tokens") > CONTEXT_LIMIT).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_shortcut")


def train_toxicity_model(
    spark: SparkSession, data_dir: str, docs: DataFrame
) -> ToxicityModel:
    """Train the toxicity model on the `docs` that have labels in `data_dir`, excluding the held-out fold."""
    return fit_toxicity(
        docs, _load_training_labels(spark, data_dir, "toxic", in_fold(*TOXICITY_FOLD))
    )


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack `docs` using the production vocabulary and add a CRC-32 checksum of each piece's token ids."""
    pieces_df = pack_documents(
        docs, load_vocabulary(PACKING_VOCABULARY), END_OF_DOCUMENT
    )
    return pieces_df.select(
        *pieces_df.columns[:3],
        F.crc32("token_ids").alias("ids_crc32"),
        *pieces_df.columns[3:],
    )


def _load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _select_predictions(scored_df: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *scored_df.columns[2:]
    )
