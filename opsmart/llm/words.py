"""Vectorized word tokenization and n-gram hashing for batches of texts within a task.

A word is a sequence of characters other than ASCII whitespace. Batches are dictionary-encoded, so each
distinct word is hashed or tokenized once and its occurrences are resolved by array lookups.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Dictionary-encoded words. Text `i` consists of `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: list[bytes]
    codes: np.ndarray
    offsets: np.ndarray


def slice_bounds(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of about `SLICE_BYTES` to bound memory usage. Individual texts are never split.

    Unused Arrow memory is released to the OS after each slice; otherwise idle workers would retain it.
    """
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    slice_ids = sizes_to_offsets(sizes)[:-1] // SLICE_BYTES
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield slice(start, end)
        pa.default_memory_pool().release_unused()


def text_slices(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Split text arrays into slices of bounded size, preserving order."""
    return (texts[bounds] for texts in batches for bounds in slice_bounds(texts))


def record_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices bounded by the size of their `text` column, preserving order."""
    return (
        batch[bounds] for batch in batches for bounds in slice_bounds(batch["text"])
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array whose row `i` is `values[offsets[i]:offsets[i + 1]]`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_words(texts: pa.Array, separator: str | None = None) -> Words:
    """Split texts into words on whitespace, or on `separator` if given. Null texts produce no words."""
    texts = texts.fill_null("")
    token_lists = (
        pc.split_pattern(texts, separator)
        if separator
        else pc.ascii_split_whitespace(texts)
    )
    encoded = token_lists.flatten().cast(pa.binary()).dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    offsets = sizes_to_offsets(is_word)[
        sizes_to_offsets(token_lists.value_lengths().to_numpy())
    ]
    return Words(
        encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
        codes[is_word],
        offsets,
    )


def word_hashes(words: Words) -> list[np.ndarray]:
    """Return the 64-bit hashes of each text's words, in order."""
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.vocabulary),
        np.uint64,
        len(words.vocabulary),
    )
    return np.split(vocab_hashes[words.codes], words.offsets[1:])[:-1]


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every word n-gram of one text. The result is empty if it has fewer than `n` words."""
    count = max(len(hashes) - n + 1, 0)
    ngrams = hashes[:count]
    for shift in range(1, n):
        ngrams = ngrams * _HASH_MULTIPLIER + hashes[shift : shift + count]
    return ngrams


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. Faster than `np.unique` on short per-text arrays."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]
