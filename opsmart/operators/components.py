"""Distributed connected components for graphs of any size and shape.

Large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014)
alternate until every component is a star centered on its smallest node. Between iterations, each task
contracts the edges in its own partition, which resolves most components immediately.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from opsmart.operators.joins import join_skewed
from opsmart.sources.scratch import materialize, scratch_table

_BATCHES_PER_CHUNK = 100


def connected_components(graph_df: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, the smallest reachable node. These root nodes are omitted.

    `graph_df` is an edge list with two integer columns. Edge direction, duplicates, self-loops and edges
    with a null endpoint are ignored.
    """
    pairs_df = graph_df.toDF("a", "b").filter("a <> b")
    edges_df = pairs_df.selectExpr(
        "bigint(greatest(a, b)) AS node", "bigint(least(a, b)) AS parent"
    )
    with ExitStack() as stack:
        while True:
            with stack.pop_all():
                edges_df = stack.enter_context(
                    scratch_table(_contract_edges(edges_df.distinct()).distinct())
                )
            if _is_star_forest(edges_df):
                return materialize(edges_df.withColumnRenamed("parent", "component"))
            edges_df = _small_star(_large_star(edges_df))


def _contract_edges(edges_df: DataFrame) -> DataFrame:
    # Nested so that it is serialized with the task and executors don't need this package installed.
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            endpoints = np.stack(
                [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
            )
            nodes, endpoints = np.unique(endpoints, return_inverse=True)
            root = np.arange(len(nodes))
            while np.any(np.not_equal(*(endpoints := root[endpoints.reshape(2, -1)]))):
                np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
                while np.any(root != root[root]):
                    root = root[root]
            is_child = root != np.arange(len(nodes))
            yield pa.record_batch(
                [nodes[is_child], nodes[root[is_child]]], ["node", "parent"]
            )

    # Sorting makes the chunks deterministic, so a retried task produces the same edges.
    return edges_df.sortWithinPartitions("parent", "node").mapInArrow(
        contract_partition, "node long, parent long"
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check that no node has multiple parents, or both a parent and children."""
    roles_df = edges_df.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (node, is_child, is_parent)"
    )
    return (
        roles_df.groupBy("node")
        .agg((F.sum("is_child") + F.max("is_parent")).alias("n"))
        .filter("n > 1")
        .isEmpty()
    )


def _min_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's children to its minimum parent."""
    grandparents_df = _min_parents(edges_df).withColumnRenamed("node", "parent")
    return join_skewed(edges_df, grandparents_df, ["parent"]).select(
        "node", coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return join_skewed(edges_df, _min_parents(edges_df), ["node"]).select(
        child.alias("node"), col("lowest").alias("parent")
    )
