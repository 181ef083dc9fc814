"""Tests for behavior shared by all operators that derive columns from text."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from opsmart.llm import corpus
from opsmart.llm.piece_encoding import encode_pieces
from opsmart.llm.pii import find_personal_data
from opsmart.llm.quality_classifier import HashedNgrams, QualityModel, score_quality
from opsmart.llm.quality_rules import apply_quality_rules
from opsmart.llm.secret_scans import find_secrets
from opsmart.llm.token_counts import count_tokens
from opsmart.llm.vocabularies import Vocabulary
from tests.support.spark import get_physical_plan, to_tuples

JVM_ONLY_OPERATORS = ["rules", "personal data"]


@pytest.fixture(
    params=[*JVM_ONLY_OPERATORS, "classifier", "secrets", "pieces", "tokens"]
)
def name(request):
    return request.param


@pytest.fixture
def operator(name, request):
    return {
        "rules": apply_quality_rules,
        "personal data": lambda df: find_personal_data(
            df, request.getfixturevalue("span_model")
        ),
        "classifier": lambda df: score_quality(
            df, QualityModel(HashedNgrams(), np.arange(2), np.ones(2))
        ),
        "secrets": lambda df: find_secrets(df, Vocabulary.load(corpus.BYTE_TOKENIZER)),
        "pieces": lambda df: encode_pieces(df, Vocabulary.load(corpus.PIECE_TOKENIZER)),
        "tokens": lambda df: count_tokens(df, [Vocabulary.load(corpus.BYTE_TOKENIZER)]),
    }[name]


def test_handles_duplicates_nulls_and_column_name_collisions(spark, operator):
    rows = [(1, "some words", 7, 8)] * 2 + [(None, None, None, None)]
    documents_df = spark.createDataFrame(
        rows, "doc_id long, text string, col int, `odd.na``me` int"
    ).coalesce(1)
    baseline_df = operator(documents_df)
    collision_df = operator(
        documents_df.withColumns(
            {column.upper(): lit("mine") for column in baseline_df.columns[4:]}
        )
    )
    result = to_tuples(collision_df)
    assert collision_df.columns == baseline_df.columns and result == to_tuples(
        baseline_df
    )
    assert [row[:4] for row in result] == rows and result[0] == result[1]
    assert operator(documents_df.where("doc_id < 0")).toArrow().num_rows == 0


def test_filtering_result_allows_pushdown_without_recomputation_or_shuffle(
    spark, sample_lake, name, operator
):
    result_df = operator(corpus.read_table(spark, sample_lake, "documents"))
    last_column = result_df.columns[-1]
    plan = get_physical_plan(
        result_df.where(col(last_column).isNotNull() & (col("doc_id") > 5)).select(
            "doc_id", last_column
        )
    )
    assert len(re.findall("EvalPython|InPandas|InArrow", plan)) == (
        name not in JVM_ONLY_OPERATORS
    )
    assert (
        "Exchange" not in plan
        and "GreaterThan(doc_id,5)" in plan
        and "struct<doc_id:bigint,text:string>" in plan
    )
