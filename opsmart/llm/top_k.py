"""Exact maximum inner product search using branch and bound on ball trees.

Vectors are hash-partitioned into shards of bounded size, each indexed by a ball tree (Ram and Gray, "Maximum
Inner-Product Search using Cone Trees", 2012). Query blocks search a growing number of shards per round. After
each round, every query's k-th best score becomes its lower bound, so later shards prune nodes that cannot
reach it and return only the few rows that do.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from opsmart.llm.ball_tree import BallTree
from opsmart.llm.workers import ship_library
from opsmart.sources.scratch import materialize

_WAVE_GROWTH = 8
_HITS_SCHEMA = "query_id long, vec_id long, score long"


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component x to floor(scale * x) so that scores are exact. Non-finite components become null."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantize_component)


def top_inner_products(
    queries_df: DataFrame,
    vectors_df: DataFrame,
    k: int,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    skip_own: bool = False,
    shard_rows: int = 65_536,
    block_rows: int = 8192,
    leaf_rows: int = 128,
) -> DataFrame:
    """Return each query's top `k` inner products as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need an integer `key` column and an integer array `vector` column; see `quantize`. Other columns
    are ignored. Ties are broken by the smaller key, and all vectors are returned if there are fewer than `k`.
    `skip_own` excludes the vector with the query's key. A task holds one shard and one query block at a time,
    so reduce `shard_rows` and `block_rows` for vectors with many hundreds of dimensions.

    A row is dropped if its key, its vector or any component is null, or if its squared norm is at least
    2**63, which would overflow the scores. Shorter vectors are zero-padded. Rows are deduplicated by key,
    keeping the lexicographically greatest vector.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    ship_library(vectors_df.sparkSession)
    valid_queries_df, valid_vectors_df = (
        materialize(_usable(df, key, vector)) for df in (queries_df, vectors_df)
    )
    n_vectors = valid_vectors_df.count()
    parallelism = vectors_df.sparkSession.sparkContext.defaultParallelism
    # Queries are replicated to every shard, so use the largest allowed shards that still give each core one.
    n_shards = max(
        1, math.ceil(n_vectors / shard_rows), min(parallelism, n_vectors // leaf_rows)
    )
    n_blocks = max(1, math.ceil(valid_queries_df.count() / block_rows))

    def build_tree(shard: pa.Table) -> pa.Table:
        tree = BallTree.build(
            shard["id"].to_numpy(),
            _to_matrix(shard["vector"].combine_chunks()),
            leaf_rows,
        )
        return pa.table({"shard": shard["shard"][:1], "tree": [tree.to_bytes()]})

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, block in zip(batch["tree"], batch["queries"]):
                query_ids, query_vectors, min_scores = block.values.flatten()
                min_scores = min_scores.fill_null(np.iinfo(np.int64).min).to_numpy()
                excluded_ids = query_ids.to_numpy() if skip_own else None
                query_indices, vec_ids, scores = BallTree.from_bytes(
                    tree.as_py()
                ).search(_to_matrix(query_vectors), k, min_scores, excluded_ids)
                yield pa.record_batch(
                    [query_ids.take(query_indices), vec_ids, scores],
                    ["query_id", "vec_id", "score"],
                )

    sharded_df = valid_vectors_df.withColumn(
        "shard", pmod(xxhash64("id"), lit(n_shards))
    )
    trees_df = materialize(
        sharded_df.groupBy("shard").applyInArrow(build_tree, "shard long, tree binary")
    )
    top_k_df = None
    bounded_queries_df = valid_queries_df.withColumn("floor", lit(None).cast("long"))
    n_searched = 0
    while n_searched < n_shards:
        shard_offsets = range(
            n_searched, min(max(1, n_searched * _WAVE_GROWTH), n_shards)
        )
        hits_df = (
            _assign_blocks_to_shards(
                bounded_queries_df, n_blocks, n_shards, shard_offsets
            )
            .join(trees_df.hint("merge"), "shard")
            .mapInArrow(search_shards, _HITS_SCHEMA)
        )
        top_k_df = materialize(
            _rank_top_k(
                (
                    hits_df
                    if top_k_df is None
                    else hits_df.unionByName(top_k_df.drop("rank"))
                ),
                k,
            )
        )
        min_scores_df = top_k_df.filter(col("rank") == k).select(
            col("query_id").alias("id"), col("score").alias("floor")
        )
        bounded_queries_df = valid_queries_df.join(min_scores_df, "id", "left")
        n_searched = shard_offsets.stop
    return top_k_df


def _usable(df: DataFrame, key: str, vector: str) -> DataFrame:
    if df.select(vector).dtypes[0][1] not in {
        f"array<{int_type}>" for int_type in ("tinyint", "smallint", "int", "bigint")
    }:
        raise TypeError(f"{vector} must hold whole numbers; quantize it first.")
    projected_df = df.select(
        col(key).cast("long").alias("id"),
        col(vector).cast("array<long>").alias("vector"),
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_df = projected_df.filter(col("id").isNotNull() & (squared_norm < 2.0**63))
    return valid_df.groupBy("id").agg(F.max("vector").alias("vector"))


def _assign_blocks_to_shards(
    queries_df: DataFrame, n_blocks: int, n_shards: int, shard_offsets: range
) -> DataFrame:
    """Return one row per query block and shard to search in this round. Blocks start at different shards."""
    queries_by_block = queries_df.groupBy(
        pmod(xxhash64("id"), lit(n_blocks)).alias("block")
    )
    return (
        queries_by_block.agg(
            collect_list(struct("id", "vector", "floor")).alias("queries")
        )
        .withColumn(
            "step",
            explode(sequence(lit(shard_offsets.start), lit(shard_offsets.stop - 1))),
        )
        .select(
            pmod(col("block") + col("step"), lit(n_shards)).alias("shard"), "queries"
        )
    )


def _rank_top_k(hits_df: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
