"""Tests for top-k search against a brute-force reference."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from opsmart.llm.ball_tree import BallTree
from opsmart.llm.top_k import quantize, top_inner_products
from tests.support.spark import to_multiset, to_tuples

VECTORS_SCHEMA = "vec_id long, embedding array<long>"


def brute_force_top_k(queries, vectors, k, exclude_self=True):
    result = []
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, v)), vec_id)
            for vec_id, v in vectors
            if vec_id != query_id or not exclude_self
        ]
        result += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return to_multiset(result)


@pytest.mark.parametrize("width, largest", [(2, 2), (16, 100), (3, 10**9)])
def test_matches_brute_force_across_shards_and_blocks(spark, width, largest):
    rng = np.random.default_rng(0)
    vectors = list(
        zip(
            rng.permutation(900).tolist(),
            rng.integers(-largest, largest, (900, width)).tolist(),
        )
    )
    queries_df, vectors_df = (
        spark.createDataFrame(rows, VECTORS_SCHEMA) for rows in (vectors[:60], vectors)
    )
    result_df = top_inner_products(
        queries_df,
        vectors_df,
        5,
        skip_own=True,
        shard_rows=80,
        block_rows=25,
        leaf_rows=7,
    )
    assert to_multiset(result_df) == brute_force_top_k(vectors[:60], vectors, 5)


@pytest.mark.parametrize("skip_own", [False, True])
def test_handles_ragged_duplicate_and_invalid_vectors(spark, skip_own):
    valid_rows = [(1, [1, 2]), (2, [3]), (3, []), (4, [0, 0, 7]), (5, [-4, 1])]
    rows = [
        *valid_rows,
        (1, [1, 2]),
        (2, [-9]),
        (None, [1]),
        (6, None),
        (7, [1, None]),
        (8, [2**32]),
    ]
    df = spark.createDataFrame(rows, VECTORS_SCHEMA).withColumns(
        dict.fromkeys(["id", "score", "vector"], lit("mine"))
    )
    result_df = top_inner_products(df, df, 9, skip_own=skip_own, shard_rows=2)
    assert to_multiset(result_df) == brute_force_top_k(
        valid_rows, valid_rows, 9, skip_own
    )


def test_returns_no_rows_for_empty_input_or_excluded_self_match(spark):
    df = spark.createDataFrame([(1, [1])], VECTORS_SCHEMA)
    assert (
        top_inner_products(df, df.limit(0), 5).isEmpty()
        and top_inner_products(df.limit(0), df, 5).isEmpty()
    )
    assert top_inner_products(df, df, 5, skip_own=True).isEmpty()


def test_float_embeddings_require_quantization(spark):
    vector = [0.5, -0.001, float("nan"), float("-inf"), None]
    df = spark.createDataFrame([(1, vector)], "vec_id long, embedding array<float>")
    assert to_tuples(df.select(quantize(col("embedding"), 256))) == [
        ([128, -1, None, None, None],)
    ]
    with pytest.raises(TypeError, match="quantize"):
        top_inner_products(df, df, 5)


def test_bounds_and_score_thresholds_prune_clustered_vectors(monkeypatch):
    rng = np.random.default_rng(0)
    vectors = rng.integers(-200, 200, (32, 16)).repeat(128, axis=0) + rng.integers(
        -5, 5, (4096, 16)
    )
    tree = BallTree.build(np.arange(4096), vectors, 16)
    original_scan = BallTree._scan
    scans = []
    monkeypatch.setattr(
        BallTree, "_scan", lambda *args: scans.extend(args[2]) or original_scan(*args)
    )
    *_, scores = tree.search(vectors[::64], 5, np.full(64, -(2**62)))
    assert np.array_equal(
        scores.reshape(64, 5), -np.sort(-vectors[::64] @ vectors.T)[:, :5]
    )
    baseline_count = len(scans)
    tree.search(vectors[::64], 5, 2 * scores[::5])
    assert (
        baseline_count < 0.25 * 64 * 256
        and len(scans) - baseline_count < baseline_count / 2
    )
