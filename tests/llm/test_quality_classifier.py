"""Test the quality classifier's FTRL updates, held-out accuracy and edge case handling."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, xxhash64

from opsmart.llm import queries
from opsmart.llm.corpus import read_table
from opsmart.llm.quality_classifier import (
    FtrlParams,
    HashedNgrams,
    score_quality,
    train_quality_model,
)
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted_by_id, create_documents_df

LABELS_SCHEMA = "doc_id long, label int"


def test_single_shard_matches_reference_ftrl(spark):
    texts = ["good fine text", "bad bad bad spam", "fine words", "spam spam"]
    targets = [1, 0, 1, 0]
    documents = create_documents_df(spark, texts)
    labels = spark.createDataFrame(list(enumerate(targets)), LABELS_SCHEMA)
    training_order = [
        row.doc_id for row in labels.orderBy(xxhash64("doc_id")).collect()
    ]
    ftrl = FtrlParams(l1=0.05)
    vectors = list(HashedNgrams().vectors(pa.array(texts)))
    z = {}
    n = {}

    def compute_weight(i):
        if abs(z.get(i, 0)) <= ftrl.l1:
            return 0
        return -(z[i] - math.copysign(ftrl.l1, z[i])) / (
            (ftrl.beta + math.sqrt(n[i])) / ftrl.alpha + ftrl.l2
        )

    for doc_id in training_order * 2:
        weights = {i: compute_weight(i) for i in vectors[doc_id][0]}
        probability = 1 / (
            1 + math.exp(-sum(weights[i] * x for i, x in zip(*vectors[doc_id])))
        )
        for i, x in zip(*vectors[doc_id]):
            g = (probability - targets[doc_id]) * x
            z[i] = (
                z.get(i, 0)
                + g
                - (math.sqrt(n.get(i, 0) + g * g) - math.sqrt(n.get(i, 0)))
                / ftrl.alpha
                * weights[i]
            )
            n[i] = n.get(i, 0) + g * g

    model = train_quality_model(documents, labels, epochs=2, ftrl=ftrl)
    assert dict(zip(model.features, model.weights)) == pytest.approx(
        {i: compute_weight(i) for i in z if compute_weight(i)}, abs=1e-6
    )


def test_high_per_class_recall_on_held_out_documents(spark, sample_lake):
    scored_df = queries.quality_scores(spark, sample_lake).join(
        read_table(spark, sample_lake, "labels"), "doc_id"
    )
    accuracy = avg((col("predicted") == col("quality")).cast("int"))
    recall = dict(
        scored_df.filter("held_out").groupBy("quality").agg(accuracy).collect()
    )
    assert recall[1] >= 0.98 and recall[0] >= 0.9


def test_sharded_training_is_accurate_and_independent_of_partitioning(
    spark, large_sample_lake
):
    documents, labels = (
        read_table(spark, large_sample_lake, name) for name in ("documents", "labels")
    )
    options = {"label": "quality", "max_examples": 1200, "shard_examples": 200}
    train_labels = labels.filter("doc_id % 2 = 0")
    model = train_quality_model(documents, train_labels, **options)
    retrained = train_quality_model(
        documents.repartition(5), train_labels.repartition(3), **options
    )
    assert np.array_equal(model.features, retrained.features) and np.array_equal(
        model.weights, retrained.weights
    )
    held_out_df = score_quality(
        documents.join(labels.filter("doc_id % 2 = 1"), "doc_id"), model
    )
    assert (
        held_out_df.agg(avg((col("predicted") == col("quality")).cast("int"))).first()[
            0
        ]
        >= 0.98
    )


def test_handles_edge_case_texts_and_labels(spark):
    documents = create_documents_df(spark, [*EDGE_CASE_TEXTS, "word " * 300_000, "one"])
    labels = spark.createDataFrame(
        [(0, 1), (3, 0), (3, 1), (4, None), (None, 1), (5, 7), (9, 0), (99, 1)],
        LABELS_SCHEMA,
    )
    rows = collect_sorted_by_id(
        score_quality(documents, train_quality_model(documents, labels))
    )
    assert all(
        0 < row["score"] < 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in rows
    )
    assert (
        rows[0]["score"] == rows[1]["score"] == rows[2]["score"]
        and rows[3]["score"] == rows[-1]["score"]
    )


def test_scores_are_one_half_without_training_data(spark):
    documents = create_documents_df(spark, ["a", None])
    model = train_quality_model(
        documents.limit(0), spark.createDataFrame([], LABELS_SCHEMA), epochs=1
    )
    assert [
        row["score"] for row in collect_sorted_by_id(score_quality(documents, model))
    ] == [0.5, 0.5]
