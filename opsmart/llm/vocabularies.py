"""Public tokenizer files, shipped to the executors and loaded once per worker."""

import base64
import hashlib
import os
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from opsmart.llm.words import Words, sizes_to_offsets, split_words

# Pre-tokenization pattern for byte-level BPE vocabularies in the .tiktoken format.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

TOKEN_ID = np.dtype("<u4")
CACHE_BYTES = 52 << 20

_WORDS_PER_CALL = 256
_SEPARATOR = "^"
# Match a long whitespace run, excluding its last character if that belongs to the next word. Only Python
# treats the four separators U+001C to U+001F as whitespace, so they are excluded.
_WHITESPACE = r"[^\S\x1c-\x1f]"
_LONG_WHITESPACE_CHARS = 100_000
_LONG_WHITESPACE = re.compile(
    rf"(?<!{_WHITESPACE})({_WHITESPACE}{{{_LONG_WHITESPACE_CHARS},}})(?={_WHITESPACE}|\Z)"
)
_PROBE = " It's a\tprobe,  of 12.5 wörds.\n\n(Two) lines "


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, serialized with each task so executors do not need a local copy."""

    name: str
    content: bytes = field(repr=False)

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Read a tokenizer file from `folder`, which defaults to the TOKENIZER_DIR environment variable."""
        folder = folder or os.environ.get("TOKENIZER_DIR")
        if not folder:
            raise ValueError(
                f"Name the folder that holds {name}, or set TOKENIZER_DIR."
            )
        return cls(name, Path(folder, name).read_bytes())

    @property
    def version(self) -> str:
        """The file name plus a content hash, so changing the file produces a new version."""
        return f"{self.name}@{hashlib.sha256(self.content).hexdigest()[:8]}"


class Tokens(NamedTuple):
    """Flattened token ids for a batch of texts. The ids of text `i` are `ids[offsets[i]:offsets[i + 1]]`."""

    ids: np.ndarray
    offsets: np.ndarray


class WordCache:
    """Tokenizes texts word by word, caching up to `CACHE_BYTES` of words and their token ids.

    Flat arrays use a third of the memory of a dictionary. Lookups find a word's index by its hash and then
    compare the stored word, so a hash collision only causes a cache miss.
    """

    def __init__(self, encode_words: Callable[[list[str]], list[bytes]]):
        self._encode_words = encode_words
        self._forget()

    def encode(self, words: Words) -> Tokens:
        """Return the token ids of each text's words, concatenated in order."""
        if (
            sum(
                array.nbytes
                for array in (self._hashes, self._places, self._words, self._ids)
            )
            > CACHE_BYTES
        ):
            self._forget()
        cache_indices = self._look_up(words.vocabulary)
        _, offsets_buffer, data_buffer = (
            self._ids.take(cache_indices).take(words.codes).buffers()
        )
        offsets = (
            np.frombuffer(offsets_buffer, np.int64)[words.offsets] // TOKEN_ID.itemsize
        )
        return Tokens(np.frombuffer(data_buffer, TOKEN_ID, offsets[-1]), offsets)

    def _look_up(self, words: list[bytes]) -> np.ndarray:
        """Return the cache index of each word, encoding and inserting any cache misses."""
        word_array = pa.array(words, pa.large_binary())
        hashes = np.fromiter(map(hash, words), np.int64, len(words))
        cache_indices = self._places.take(
            self._hashes.searchsorted(hashes), mode="clip"
        )
        misses = np.flatnonzero(
            pc.not_equal(self._words.take(cache_indices), word_array).to_numpy(
                zero_copy_only=False
            )
        )
        misses = misses[np.argsort(hashes[misses])]
        ids = pa.array(
            self._encode_words([words[i].decode() for i in misses]), pa.large_binary()
        )
        cache_indices[misses], insert_at = len(self._words) + np.arange(
            len(misses)
        ), self._hashes.searchsorted(hashes[misses])
        self._hashes, self._places = np.insert(
            self._hashes, insert_at, hashes[misses]
        ), np.insert(self._places, insert_at, cache_indices[misses])
        self._words = pa.concat_arrays([self._words, word_array.take(misses)])
        self._ids = pa.concat_arrays([self._ids, ids])
        return cache_indices

    def _forget(self) -> None:
        """Reset the cache to contain only the empty word, which has no token ids."""
        self._words = self._ids = pa.array([b""], pa.large_binary())
        self._hashes, self._places = np.array([hash(b"")], np.int64), np.zeros(
            1, np.int32
        )


@lru_cache(maxsize=4)
def rank_encoder(
    vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    """Build an encoder from a .tiktoken file. BPE merges apply within each match of `pattern`."""
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocabulary.content.splitlines())
    }
    return tiktoken.Encoding(
        vocabulary.name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def load_tiktoken_counter(vocabulary: Vocabulary) -> Callable[[str], int]:
    """Return a function that counts the tokens in a full text using a .tiktoken vocabulary.

    The split pattern overflows tiktoken's stack on a million consecutive whitespace characters. To avoid this,
    long runs are split at the pattern's own boundaries and encoded separately, which yields the same tokens.
    """
    encode = rank_encoder(vocabulary).encode_to_numpy

    def count_tokens(text: str) -> int:
        if len(text) < _LONG_WHITESPACE_CHARS:
            return len(encode(text, disallowed_special=()))
        parts = _LONG_WHITESPACE.split(text)
        n_whitespace_tokens = sum(
            len(rank_encoder(vocabulary, r"\s+").encode_to_numpy(whitespace))
            for whitespace in parts[1::2]
        )
        return n_whitespace_tokens + sum(
            len(encode(part, disallowed_special=())) for part in parts[::2] if part
        )

    return count_tokens


@lru_cache(maxsize=2)
def text_encoder(vocabulary: Vocabulary) -> Callable[[pa.Array], Tokens]:
    """Return a function that encodes full texts using a `tokenizers` file, without adding special tokens.

    A tokenizer that discards whitespace gives a word the same ids regardless of context, so its output is
    cached per word. Other tokenizers encode each text directly.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(vocabulary.content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_batch(texts: list[str]) -> list[np.ndarray]:
        return [
            np.array(encoding.ids, TOKEN_ID)
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def encode_texts(texts: pa.Array) -> Tokens:
        ids_per_text = [encode_batch([text or ""])[0] for text in texts.to_pylist()]
        return Tokens(
            np.concatenate(ids_per_text),
            sizes_to_offsets([len(ids) for ids in ids_per_text]),
        )

    def encode_words(words: list[str]) -> list[bytes]:
        encoded_words = []
        for batch_start in range(0, len(words), _WORDS_PER_CALL):
            # Joining words into one call halves the cost, but only works if none contains the separator token.
            batch = words[batch_start : batch_start + _WORDS_PER_CALL]
            [ids] = encode_batch([f" {_SEPARATOR} ".join(batch)])
            separator_offsets = (
                np.flatnonzero(ids == separator_ids[0]) * ids.itemsize
            ).tolist()
            if len(separator_offsets) == len(batch) - 1:
                id_bytes, starts = ids.tobytes(), [
                    0,
                    *(offset + ids.itemsize for offset in separator_offsets),
                ]
                encoded_words += [
                    id_bytes[start:end]
                    for start, end in zip(starts, [*separator_offsets, None])
                ]
            else:
                encoded_words += [
                    word_ids.tobytes() for word_ids in encode_batch(batch)
                ]
        return encoded_words

    separator_ids, probe_ids, *probe_word_ids = encode_batch(
        [_SEPARATOR, _PROBE, *_PROBE.split()]
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    can_cache_words = np.array_equal(probe_ids, np.concatenate(probe_word_ids)) and all(
        t.content.split() == [t.content] for t in added_tokens
    )
    if not can_cache_words or len(separator_ids) != 1:
        return encode_texts
    cache = WordCache(encode_words)
    return lambda texts: cache.encode(split_words(texts))
