"""Counting and scoring for language models whose count tables grow with the corpus.

Each model maps a text to integer keys and scores it by summing per-key values. Values for the most frequent keys
are sent to the executors, so nearly all lookups happen during the scan. The remaining keys are resolved with a
join that salts any key that was rare in training but is frequent now. Keys are never pruned, regardless of scale.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm import ragged
from vitrine.llm.batches import Columns, annotate, map_batches, sanitize_text
from vitrine.operators.joins import lookup_join
from vitrine.storage.scratch import materialize, releasing_shuffles

MAX_BROADCAST_KEYS = 250_000
KEYS_PER_TASK = 2_000_000

KeyFunction = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
"""Maps a batch of texts to a flat array of int64 keys and per-text offsets."""


class CountModel(Protocol):
    keys_of: KeyFunction
    counts: DataFrame
    """Key frequencies in the training corpus, with columns `key` and `count`."""

    def values(self, keys: DataFrame) -> DataFrame:
        """Return `key` and the value columns to sum, given distinct keys and their training `count`."""


def count_keys(docs: DataFrame, keys_of: KeyFunction) -> DataFrame:
    """Materialize the corpus-wide `count` of each `key`, using map-side pre-aggregation with bounded memory."""
    partial_counts = map_batches(
        docs.select(sanitize_text()), partial(_count, keys_of), "key long, count long"
    )
    with releasing_shuffles(docs.sparkSession):
        return materialize(
            partial_counts.repartition("key")
            .groupBy("key")
            .agg(F.sum("count").alias("count"))
        )


def score_texts(
    docs: DataFrame,
    models: Sequence[CountModel],
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return `doc_id` and each model's summed values for every row, in a single pass over the corpus.

    At most `max_broadcast_keys` keys per model are sent to the executors. Null texts are treated as empty. Rows are
    scored independently, including those with null or duplicate ids.
    """
    with releasing_shuffles(docs.sparkSession):
        tables = [
            model.values(
                _get_most_frequent_keys(model.counts, max_broadcast_keys)
            ).toArrow()
            for model in models
        ]
        scorers = [
            _Scorer(model.keys_of, table, f"rare_{i}")
            for i, (model, table) in enumerate(zip(models, tables))
        ]
        ddl = ", ".join(scorer.ddl() for scorer in scorers)
        scanned = annotate(
            docs,
            lambda texts: reduce(dict.__or__, (scorer(texts) for scorer in scorers)),
            ddl,
        )
        scanned = materialize(
            scanned.withColumn("row", F.monotonically_increasing_id())
        )
        partial_sums = [
            materialize(_sum_rare_key_values(scanned, scorer.rare, model))
            for scorer, model in zip(scorers, models)
        ]
    partial_sums = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), partial_sums, scanned
    )
    totals = (F.sum(name).alias(name) for scorer in scorers for name in scorer.values)
    return (
        partial_sums.groupBy("row")
        .agg(F.max("doc_id").alias("doc_id"), *totals)
        .drop("row")
    )


def _count(
    keys_of: KeyFunction, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    keys = counts = empty = np.zeros(0, np.int64)
    for batch in batches:
        batch_keys, batch_counts = ragged.count_by_key(keys_of(batch["text"])[0])
        keys, counts = ragged.sum_by_key(
            np.append(keys, batch_keys), np.append(counts, batch_counts)
        )
        if len(keys) >= KEYS_PER_TASK:
            yield {"key": keys, "count": counts}
            keys = counts = empty
    yield {"key": keys, "count": counts}


def _get_most_frequent_keys(counts: DataFrame, max_keys: int) -> DataFrame:
    """Return the keys above the lowest count cutoff that retains at most `max_keys` keys.

    The cutoff comes from a log-scale histogram, which avoids a global sort and collects at most 1,000 rows.
    """
    bucket = F.floor(F.log2("count") * 16)
    histogram = counts.groupBy(bucket).agg(F.max("count"), F.count("*")).collect()
    for _, max_count, n_keys in sorted(histogram, reverse=True):
        if (max_keys := max_keys - n_keys) < 0:
            return counts.where(F.col("count") > max_count)
    return counts


def _sum_rare_key_values(
    scanned: DataFrame, rare_column: str, model: CountModel
) -> DataFrame:
    """For each `row`, sum the values of the keys that were not sent to the executors."""
    occurrences = scanned.select("row", F.explode(rare_column).alias("key"))
    keys = (
        occurrences.groupBy("key")
        .agg(F.count("*").alias("uses"))
        .join(model.counts, "key", "left")
    )
    keys = materialize(keys.fillna(0))
    values = materialize(model.values(keys.drop("uses")))
    joined = lookup_join(
        occurrences, values, ["key"], counts=keys.select("key", "uses")
    )
    return joined.groupBy("row").agg(
        *(F.sum(name).alias(name) for name in values.columns[1:])
    )


class _Scorer:
    """Sums the values of each text's frequent keys and emits its remaining keys in `rare_column`."""

    def __init__(self, keys_of: KeyFunction, table: pa.Table, rare_column: str):
        self._keys_of, self.rare = keys_of, rare_column
        self._index = pd.Index(table["key"].to_numpy())
        self.values = {
            name: np.append(table[name].to_numpy(), 0)
            for name in table.column_names[1:]
        }

    def ddl(self) -> str:
        fields = (
            f"{name} {'double' if values.dtype == float else 'long'}"
            for name, values in self.values.items()
        )
        return ", ".join([*fields, f"{self.rare} array<long>"])

    def __call__(self, texts: pa.Array) -> dict:
        keys, offsets = self._keys_of(texts)
        idx = self._index.get_indexer(keys)
        missing = np.flatnonzero(idx < 0)
        totals = {
            name: ragged.segment_sums(values[idx], offsets, values.dtype)
            for name, values in self.values.items()
        }
        return {
            **totals,
            self.rare: ragged.to_list_array(
                keys[missing], np.searchsorted(missing, offsets)
            ),
        }
