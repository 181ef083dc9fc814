"""Encode text to SentencePiece ids and decode it back, row by row and without a shuffle."""

import codecs
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from opsmart.llm.frames import with_fields
from opsmart.llm.piece_model import SPACE, PieceModel
from opsmart.llm.vocabularies import Tokens, Vocabulary, WordCache
from opsmart.llm.words import to_list_array, split_words, text_slices
from opsmart.llm.workers import ship_library

_DECODE_ROWS = 1024
# SentencePiece emits one replacement character per invalid UTF-8 byte.
_DECODE_ERROR_HANDLER = "opsmart.replace_each_byte"
codecs.register_error(
    _DECODE_ERROR_HANDLER, lambda error: ("\N{REPLACEMENT CHARACTER}", error.start + 1)
)


def encode_pieces(
    documents: DataFrame, vocabulary: Vocabulary, *, text: str = "text"
) -> DataFrame:
    """Encode each full text, adding its piece `ids`, their count `n_pieces`, and a `lossless` flag.

    `lossless` is true if the ids decode back to the original text. It is false if the model normalizes or
    cannot represent a character, or if the text contains the model's whitespace marker, U+2581.

    Null text yields nulls in all three columns, and empty text yields no ids. Returns one row per input row,
    including duplicates. The new columns replace existing columns with the same names.
    """
    ship_library(documents.sparkSession)

    @arrow_udf("struct<ids:array<int>,n_pieces:long,lossless:boolean>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = piece_codec(vocabulary)
        for texts in text_slices(batches):
            tokens = codec.encode(texts)
            ids = to_list_array(tokens.ids.astype(np.int32), tokens.offsets)
            fields = [ids, np.diff(tokens.offsets), pc.equal(codec.decode(ids), texts)]
            yield pa.StructArray.from_arrays(
                fields, ["ids", "n_pieces", "lossless"], mask=texts.is_null()
            )

    return with_fields(documents, encode(col(text)))


def decode_pieces(
    encoded: DataFrame, vocabulary: Vocabulary, *, ids: str = "ids"
) -> DataFrame:
    """Decode each row's `ids` into a `decoded` column, replacing any existing column with that name.

    A null array decodes to null. Control pieces, null ids and out-of-vocabulary ids produce no text, and
    each invalid UTF-8 byte becomes U+FFFD.
    """
    ship_library(encoded.sparkSession)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = piece_codec(vocabulary)
        for id_lists in batches:
            for start in range(0, len(id_lists), _DECODE_ROWS):
                yield codec.decode(id_lists[start : start + _DECODE_ROWS])

    return with_fields(encoded, F.struct(decode(col(ids)).alias("decoded")))


class PieceCodec:
    """Per-worker SentencePiece encoder and decoder for Arrow batches."""

    def __init__(self, vocabulary: Vocabulary):
        self._model = PieceModel(vocabulary.content)
        self._normalize = sentencepiece.SentencePieceProcessor(
            model_proto=vocabulary.content
        ).normalize
        self._cache = WordCache(self._encode_words)
        # Append an empty sentinel piece for null and out-of-vocabulary ids.
        self._surfaces = pa.array([*self._model.surfaces, b""], pa.large_binary())
        self._has_text = pc.binary_length(self._surfaces).to_numpy() > 0
        self._prefix = (
            np.array([*self._model.starts_word, False]) & self._model.adds_prefix
        )

    def encode(self, texts: pa.Array) -> Tokens:
        """Encode each text to piece ids. Null text yields no ids."""
        # Pieces never extend past the end of a word, so split the text before each run of spaces.
        normalized = (self._normalize(text or "") for text in texts.to_pylist())
        delimited = [
            text.replace(SPACE, f" {SPACE}").replace(f"{SPACE} ", SPACE)
            for text in normalized
        ]
        return self._cache.encode(split_words(pa.array(delimited, pa.string()), " "))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, stripping the prefix space added during encoding."""
        sentinel_id = len(self._surfaces) - 1
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < sentinel_id), ids, sentinel_id)
        _, offsets, data = self._surfaces.take(ids).buffers()
        offsets, data, texts, first = (
            np.frombuffer(offsets, np.int64),
            memoryview(data),
            [],
            0,
        )
        # A multi-byte character never spans an empty piece.
        empty_idx = np.flatnonzero(~self._has_text[ids])
        for count in id_lists.value_lengths().to_pylist():
            last = first + (count or 0)
            while first < last and not self._has_text[ids[first]]:
                first += 1
            start = offsets[first] + (first < last and self._prefix[ids[first]])
            boundaries = [
                start,
                *offsets[empty_idx[slice(*empty_idx.searchsorted([first, last]))]],
                offsets[last],
            ]
            parts = (
                str(data[start:end], "utf-8", _DECODE_ERROR_HANDLER)
                for start, end in pairwise(boundaries)
            )
            texts.append(None if count is None else "".join(parts))
            first = last
        return pa.array(texts, pa.string())

    def _encode_words(self, words: list[str]) -> list[bytes]:
        return [
            struct.pack(f"<{len(ids)}I", *ids)
            for ids in map(self._model.segment, words)
        ]


@lru_cache(maxsize=1)
def piece_codec(vocabulary: Vocabulary) -> PieceCodec:
    """Return the codec for a .model file, cached on each worker across tasks."""
    return PieceCodec(vocabulary)
