"""Test chunking and sequence packing against the reference tokenizer and naive best-fit packing."""

import math
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from opsmart.llm import vocabularies
from opsmart.llm.corpus import WORD_TOKENIZER
from opsmart.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    chunk_documents,
    pack_pieces,
)
from opsmart.llm.vocabularies import Vocabulary, text_encoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_texts,
    sample_texts,
)
from tests.support.spark import MULTI_PARTITION_SETTINGS, to_multiset, configured


def reference_token_ids(tokenizer_name, texts):
    tokenizer = Tokenizer.from_buffer(Vocabulary.load(tokenizer_name).content)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def unpack_token_ids(row):
    return np.frombuffer(row.ids, "<u4")


def count_sequences(packed_df, capacity):
    """Assert that every sequence is contiguous and within `capacity`, then return the sequence count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        map(tuple, packed_df.select("sequence_id", "offset", "length").collect())
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


def create_pieces_df(spark, lengths):
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    return spark.createDataFrame(rows, "doc_id long, piece int, length long")


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_cached_encoding_matches_reference_tokenizer(monkeypatch, name):
    monkeypatch.setattr(vocabularies, "CACHE_BYTES", 50_000)
    texts = EDGE_CASE_TEXTS + generate_random_texts(
        [*"aAéΣ's1.^ \n\t\u00a0\u0301😀", "<|endoftext|>", "the"], 2000, 30
    )
    for batch in (texts[:1000], texts[500:], [None], [""], texts[:50]):
        ids, offsets = text_encoder(Vocabulary.load(name))(pa.array(batch, pa.string()))
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == reference_token_ids(name, batch)


def test_sequences_preserve_document_tokens_exactly(spark, sample_lake, many_ranges):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 511,
        "a " * 512,
        "a " * 1023,
        *sample_texts(sample_lake)[:200],
    ]
    pieces = chunk_documents(
        create_documents_df(spark, texts),
        Vocabulary.load(WORD_TOKENIZER),
        end_id=1,
        capacity=512,
    )
    packed_df = pack_pieces(pieces, capacity=512)
    doc_tokens = [[*ids, 1] for ids in reference_token_ids(WORD_TOKENIZER, texts)]
    chunk_starts = [
        (doc_id, start)
        for doc_id, ids in enumerate(doc_tokens)
        for start in range(0, len(ids), 512)
    ]
    expected = [
        (doc_id, start // 512, start, tuple(doc_tokens[doc_id][start : start + 512]))
        for doc_id, start in chunk_starts
    ]
    assert to_multiset(
        [
            (row.doc_id, row.piece, row.start, tuple(unpack_token_ids(row)))
            for row in packed_df.collect()
        ]
    ) == to_multiset(expected)

    sequences = assemble_sequences(packed_df).collect()
    assert len(sequences) == count_sequences(packed_df, 512)
    chunks = [
        chunk
        for row in sequences
        for chunk in zip(row["keys"], np.split(unpack_token_ids(row), row.offsets[1:]))
    ]
    assert to_multiset([(doc_id, tuple(ids)) for doc_id, ids in chunks]) == to_multiset(
        [(doc_id, ids) for doc_id, *_, ids in expected]
    )


def test_best_fit_decreasing_matches_naive_search():
    sizes = np.array(random.Random(0).choices(range(1, 101), k=500))
    expected_loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max(
            (load for load in expected_loads if load + size <= 100), default=0
        )
        if best_load:
            expected_loads.remove(best_load)
        expected_loads.append(best_load + size)
    actual_loads = np.bincount(best_fit_decreasing(sizes, 100)[0], sizes)
    assert sorted(actual_loads[actual_loads > 0]) == sorted(expected_loads)


def test_underfilled_bins_are_merged_hierarchically_across_partitions(spark):
    lengths = random.Random(0).choices(range(1, 40), k=1500)
    with configured(
        spark, {**MULTI_PARTITION_SETTINGS, "spark.sql.shuffle.partitions": 12}
    ):
        packed_df = pack_pieces(
            create_pieces_df(spark, lengths), capacity=4096, group_items=8
        )
    assert packed_df.count() == len(lengths)
    assert count_sequences(packed_df, 4096) <= 1.25 * math.ceil(sum(lengths) / 4096)


def test_length_sorted_input_packs_efficiently(spark, many_ranges):
    lengths = sorted(random.Random(0).choices(range(1, 3000), k=20_000))
    assert (
        count_sequences(pack_pieces(create_pieces_df(spark, lengths)), 4096)
        <= 1.005 * sum(lengths) / 4096
    )


def test_duplicate_keys_do_not_cause_partition_skew(spark, many_ranges):
    pieces = spark.range(0, 6000, 1, 40).selectExpr(
        "CAST(NULL AS long) doc_id", "0 piece", "1 + id % 3000 length"
    )
    packed_df = pack_pieces(pieces)
    assert max(to_multiset(packed_df.select(spark_partition_id())).values()) < 2000
    assert count_sequences(packed_df, 4096) <= 1.02 * 3000 * 3001 / 4096


def test_merging_terminates_when_no_bins_can_be_combined(spark):
    assert (
        count_sequences(
            pack_pieces(
                create_pieces_df(spark, [60] * 100), capacity=100, group_items=30
            ),
            100,
        )
        == 100
    )


def test_handles_duplicates_nulls_invalid_lengths_and_column_collisions(spark):
    rows = [(1, 0, 4, "a", 7, 7)] * 2 + [(None, None, 2, None, 7, 7)]
    rows += [(2, 0, None, "b", 7, 7), (3, 0, 11, "c", 7, 7), (4, 0, 0, "d", 7, 7)]
    pieces = spark.createDataFrame(
        rows, "doc_id long, piece int, length int, bin string, OFFSET int, size int"
    )
    packed_df = pack_pieces(pieces, capacity=10)
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "length",
        "bin",
        "size",
        "sequence_id",
        "offset",
    ]
    assert to_multiset(packed_df.drop("sequence_id", "offset")) == to_multiset(
        pieces.drop("offset")
    )
    assert to_multiset(
        packed_df.filter("sequence_id IS NULL AND offset IS NULL").select("doc_id")
    ) == to_multiset([(2,), (3,), (4,)])
    assert count_sequences(packed_df.dropna(subset="sequence_id"), 10) == 1


def test_empty_input_produces_no_sequences(spark):
    pieces = chunk_documents(
        create_documents_df(spark, []), Vocabulary.load(WORD_TOKENIZER), end_id=1
    )
    assert assemble_sequences(pack_pieces(pieces)).isEmpty()
