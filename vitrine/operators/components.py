"""Connected components by iterative graph contraction, based on Łącki, Mirrokni and Włodarczyk (2018)."""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.joins import lookup_join
from vitrine.storage.scratch import materialize

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with a `component`, identified by one of its nodes.

    In each iteration, every task finds the components of a bounded partition of the edges, and the graph is
    contracted to the merged nodes. New pseudo-random priorities per iteration collapse long chains in a logarithmic
    number of iterations. Edges are partitioned by both endpoints, so high-degree nodes do not cause skew.
    """
    labels = None
    for seed in count():
        edges = materialize(edges)
        num_partitions = math.ceil(edges.count() / edges_per_task)
        mapping = materialize(
            _merge_within_partitions(edges, max(num_partitions, 1), seed)
        )
        labels = (
            mapping
            if labels is None
            else materialize(_relabel(labels, "component", mapping))
        )
        if num_partitions <= 1:
            return labels
        contracted = _relabel(_relabel(edges, "a", mapping), "b", mapping).where(
            "a <> b"
        )
        edges = contracted.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        ).distinct()


def merge_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return `roots` updated with the edges (`a`, `b`). A node's root is the smallest node in its component."""
    roots = roots.copy()
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _merge_within_partitions(
    edges: DataFrame, num_partitions: int, seed: int
) -> DataFrame:
    node_type = edges.schema["a"].dataType.simpleString()
    return (
        edges.repartition(num_partitions, "a", "b")
        .select(
            "a",
            "b",
            *(
                F.xxhash64(F.lit(seed), endpoint).alias(f"{endpoint}_priority")
                for endpoint in "ab"
            ),
        )
        .mapInPandas(_local_components, f"node {node_type}, root {node_type}")
        .groupBy("node")
        .agg(F.min_by("root", F.xxhash64(F.lit(seed), "root")).alias("component"))
    )


def _local_components(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Map each node in a partition to the node with the lowest priority in its partition-local component."""
    if not (pdfs := list(batches)):
        return
    edges = pd.concat(pdfs)
    endpoints = pd.concat([edges["a"], edges["b"]])
    priorities = pd.concat([edges["a_priority"], edges["b_priority"]])
    nodes = pd.Index(endpoints.iloc[priorities.to_numpy().argsort()].unique())
    a = nodes.get_indexer(edges["a"])
    b = nodes.get_indexer(edges["b"])
    yield pd.DataFrame(
        {"node": nodes, "root": nodes[merge_roots(np.arange(len(nodes)), a, b)]}
    )


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = lookup_join(df, mapping.toDF(column, "_merged"), [column], "left")
    return joined.withColumn(column, F.coalesce("_merged", column)).drop("_merged")
