"""Tests for the corpus queries against their reference SQL and expected checksums."""

import hashlib
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pytest

from opsmart.llm import corpus, queries
from opsmart.llm.__main__ import main
from opsmart.statements import get_sql_statement
from tests.llm import test_pii
from tests.llm.support import collect_sorted_by_id, sample_texts
from tests.llm.test_packing import count_sequences, reference_token_ids
from tests.support.spark import to_multiset


@pytest.mark.parametrize(
    "query",
    [queries.url_verdicts, queries.near_duplicate_groups, queries.nearest_embeddings],
)
def test_query_matches_reference_sql(spark, sample_lake, query):
    connection = duckdb.connect()
    for table in ("documents", "pages", "embeddings"):
        connection.read_parquet(
            str(Path(sample_lake) / f"{table}.parquet")
        ).create_view(table)
    expected = connection.sql(get_sql_statement(query))
    result_df = query(spark, sample_lake)
    assert result_df.columns == expected.columns and to_multiset(
        result_df
    ) == to_multiset(expected.fetchall())


@pytest.mark.parametrize("query, plain", [(queries.personal_data_spans, test_pii)])
def test_strict_format_span_counts_and_hashes_match_reference(
    spark, sample_lake, query, plain
):
    for text, row in zip(
        sample_texts(sample_lake),
        collect_sorted_by_id(query(spark, sample_lake)),
        strict=True,
    ):
        base_spans = [
            f"{kind}:{start}:{end}" for kind, start, end in plain.by_format(text)
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in base_spans)
            for kind in plain.FORMATS
        )
        assert [
            span for span in row["spans"].split(",") if span in base_spans
        ] == base_spans


def test_packed_pieces_have_correct_checksums_and_bounded_padding(spark, sample_lake):
    documents = [
        np.array([*ids, 1], "<u4")
        for ids in reference_token_ids(corpus.WORD_TOKENIZER, sample_texts(sample_lake))
    ]
    piece_offsets = [
        (doc_id, offset)
        for doc_id, ids in enumerate(documents)
        for offset in range(0, len(ids), 4096)
    ]
    expected = [
        (doc_id, offset, zlib.crc32(documents[doc_id][offset : offset + 4096]))
        for doc_id, offset in piece_offsets
    ]
    packed_df = queries.packed_pieces(spark, sample_lake)
    assert to_multiset(packed_df.select("doc_id", "start", "ids_crc32")) == to_multiset(
        expected
    )
    assert count_sequences(packed_df, 4096) < sum(map(len, documents)) / 4096 + 2


def test_cli_saves_query_result(spark, sample_lake, tmp_path):
    main(["quality_verdicts", sample_lake, str(tmp_path / "verdicts")])
    assert spark.read.parquet(str(tmp_path / "verdicts")).count() == len(
        sample_texts(sample_lake)
    )
