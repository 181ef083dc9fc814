"""Test SentencePiece encoding and decoding against the reference SentencePiece library."""

import random
import struct

import pyarrow as pa
import pytest
import sentencepiece

from opsmart.llm.corpus import PIECE_TOKENIZER
from opsmart.llm.piece_encoding import PieceCodec, decode_pieces, encode_pieces
from opsmart.llm.vocabularies import Vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_random_texts,
    sample_texts,
)

UNIGRAM, BPE = 1, 2


def encode_protobuf_field(field_number, payload):
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def build_small_model(model_type, pieces, seed):
    """Build a model with random scores and no byte fallback pieces or normalization table."""
    rng = random.Random(seed)
    scores = [
        -rng.randint(1, 8) if model_type == BPE else -rng.uniform(1, 9) for _ in pieces
    ]
    entries = [encode_protobuf_field(1, b"<unk>") + b"\x18\x02"]
    entries += [
        encode_protobuf_field(1, piece.encode()) + b"\x15" + struct.pack("<f", score)
        for piece, score in zip(pieces, scores)
    ]
    settings = encode_protobuf_field(
        2, bytes([0x18, model_type])
    ) + encode_protobuf_field(3, b"\x20\x00")
    model_proto = (
        b"".join(encode_protobuf_field(1, entry) for entry in entries) + settings
    )
    return Vocabulary("small.model", model_proto)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(PIECE_TOKENIZER)


@pytest.fixture(scope="module")
def library(vocabulary):
    return sentencepiece.SentencePieceProcessor(model_proto=vocabulary.content)


def test_encoding_matches_reference_and_round_trips(
    spark, sample_lake, vocabulary, library
):
    pieces = [
        library.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, library.vocab_size())
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a▁b",
        " " * 100,
        "=" * 999,
        *sample_texts(sample_lake)[:300],
    ]
    texts += generate_random_texts(pieces, 2000, 12) + generate_random_texts(
        [*"aeln  .\n", "😀", "\U000e0100"], 2000, 25
    )
    rows = collect_sorted_by_id(
        decode_pieces(
            encode_pieces(create_documents_df(spark, texts), vocabulary), vocabulary
        )
    )
    assert rows[0] == {
        "doc_id": 0,
        **dict.fromkeys(["text", "ids", "n_pieces", "lossless", "decoded"]),
    }
    for text, row in zip(texts[1:], rows[1:], strict=True):
        assert row["ids"] == library.encode(text) and row["n_pieces"] == len(
            row["ids"]
        ), text
        assert row["decoded"] == text.replace("▁", " ") and row["lossless"] == (
            "▁" not in text
        )


def test_decoding_arbitrary_ids_matches_reference(spark, vocabulary, library):
    rng = random.Random(0)
    id_lists = [rng.choices(range(300), k=rng.randint(0, 6)) for _ in range(3000)]
    edge_cases = {None: None, (None, -1, 10**6, 272): "the"}
    df = spark.createDataFrame(
        list(enumerate([*id_lists, *edge_cases])), "doc_id long, ids array<int>"
    )
    decoded = [
        row["decoded"] for row in collect_sorted_by_id(decode_pieces(df, vocabulary))
    ]
    assert decoded == [*map(library.decode_ids, id_lists), *edge_cases.values()]


@pytest.mark.parametrize("model_type", [UNIGRAM, BPE])
@pytest.mark.parametrize("seed", range(8))
def test_small_unigram_and_bpe_models_match_reference(model_type, seed):
    multi_char_pieces = {
        prefix + subword
        for subword in generate_random_texts("abcd", 60, 4, seed)
        if len(subword) > 1
        for prefix in ("", "▁")
    }
    vocabulary = build_small_model(
        model_type, [*"▁abc", "▁▁", *sorted(multi_char_pieces)], seed
    )
    reference = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.content)
    texts = generate_random_texts("aabbccd ?", 500, 14, seed)
    ids, offsets = PieceCodec(vocabulary).encode(pa.array(texts))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        # Ignore order for unigram models, where permutations of the same pieces have equal scores.
        normalize = list if model_type == BPE else sorted
        assert normalize(ids[start:end].tolist()) == normalize(
            reference.encode(text)
        ), text


def test_rejects_model_with_pieces_crossing_word_boundaries():
    with pytest.raises(ValueError, match="unigram or BPE"):
        PieceCodec(build_small_model(UNIGRAM, ["a", "▁", "a▁a"], 0))
