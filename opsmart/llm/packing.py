"""Pack tokenized documents into fixed-capacity training sequences with little padding.

Only documents longer than a sequence are split. Each partition packs its pieces with best-fit decreasing
and finalizes its nearly full bins. Underfull bins become the items of the next level, which packs them in
fewer partitions, and so on up to a single root. Token ids are not shuffled in those merge levels.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from opsmart.llm.frames import broadcast_if_small, columns_except
from opsmart.llm.vocabularies import TOKEN_ID, Vocabulary, text_encoder
from opsmart.llm.words import sizes_to_offsets, record_slices
from opsmart.llm.workers import ship_library
from opsmart.sources.scratch import materialize, scratch_table

WINDOW_BYTES = 64 << 20

# Stop merging when a level reduces the item count by less than this fraction: the rest do not fit together.
_MIN_PROGRESS = 0.02


def chunk_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    *,
    end_id: int,
    capacity: int = 4096,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and split it into pieces of at most `capacity` tokens.

    Each row has the document key, a zero-based `piece` index, the `start` and `length` of its tokens in the
    document, and their `ids` as little-endian uint32 values. Null or empty text yields one piece containing
    only `end_id`. Duplicate rows yield duplicate pieces, and other columns are dropped.
    """
    ship_library(documents.sparkSession)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(vocabulary)
        for batch in record_slices(batches):
            ids, offsets = encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            sizes = np.diff(offsets) + 1
            piece_counts = -(-sizes // capacity)
            doc_idx = np.repeat(np.arange(len(sizes)), piece_counts)
            piece_idx = (
                np.arange(len(doc_idx)) - sizes_to_offsets(piece_counts)[doc_idx]
            )
            length = np.minimum(sizes[doc_idx] - piece_idx * capacity, capacity)
            ends = (sizes_to_offsets(length) * TOKEN_ID.itemsize).astype(np.int32)
            packed = pa.Array.from_buffers(
                pa.binary(), len(doc_idx), [None, pa.py_buffer(ends), pa.py_buffer(ids)]
            )
            columns = [
                batch["key"].take(doc_idx),
                piece_idx.astype(np.int32),
                piece_idx * capacity,
                length,
                packed,
            ]
            yield pa.record_batch(columns, ["key", "piece", "start", "length", "ids"])

    texts = documents.select(col(key).alias("key"), col(text).alias("text"))
    schema = f"key {texts.dtypes[0][1]}, piece int, start long, length long, ids binary"
    return texts.mapInArrow(chunk_batches, schema).withColumnRenamed("key", key)


def pack_pieces(
    pieces: DataFrame,
    *,
    capacity: int = 4096,
    keys: Sequence[str] = ("doc_id", "piece"),
    nearly_full: float = 0.99,
    group_items: int = 200_000,
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`. Pieces in a sequence are contiguous from 0.

    Pieces are first repartitioned by a hash of `keys`, so every partition gets a mix of lengths regardless
    of input order; the hash also breaks ties in length. It is salted with the length and the input
    partition id to avoid skew from hot keys. Bins whose fill ratio reaches `nearly_full` are final, and no
    task holds more than about `group_items` items at once. Sequence ids are unique but not consecutive.

    Returns one row per input row, including duplicates. Both new columns are null if `length` is null,
    below 1 or above `capacity`. They replace existing columns with the same names.
    """
    ship_library(pieces.sparkSession)
    length = col("length").cast("long")
    salted = pieces.select(
        struct(*columns_except(pieces, ["sequence_id", "offset"])).alias("row"),
        when(length.between(1, capacity), length).alias("size"),
        xxhash64(*keys).alias("mix"),
        spark_partition_id().alias("salt"),
    )
    shuffled = salted.repartition("mix", "size", "salt").sortWithinPartitions("mix")
    # Checkpoint the item ids and bin assignments, which could otherwise change on a task retry.
    items = shuffled.select("row", "size", monotonically_increasing_id().alias("item"))
    packed = materialize(_pack_partitions(items, capacity, group_items))
    moves, num_moves = _merge_underfull(
        packed, capacity, math.ceil(nearly_full * capacity), group_items
    )
    merged = _apply_bin_moves(packed, broadcast_if_small(moves, num_moves))
    return merged.select("row.*", col("bin").alias("sequence_id"), "offset")


def assemble_sequences(packed: DataFrame, *, key: str = "doc_id") -> DataFrame:
    """Return one row per sequence with its `length`, token `ids`, and the `keys` and `offsets` of its pieces.

    The offsets mark where attention masks reset. A sequence's piece count is bounded by its token count.
    """
    parts = sort_array(collect_list(struct("offset", col(key).alias("key"), "ids")))
    sequences = packed.filter(col("sequence_id").isNotNull()).groupBy("sequence_id")
    return sequences.agg(F.sum("length").alias("length"), parts.alias("parts")).select(
        "sequence_id",
        "length",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.key").alias("keys"),
        col("parts.offset").alias("offsets"),
    )


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id (the index of the bin's first item) and its offset in that bin.

    Items are processed largest first, and each goes into the fullest bin with enough free space.
    """
    bin_ids = np.empty(len(sizes), np.int64)
    offsets = np.empty(len(sizes), np.int64)
    free_spaces: list[int] = []
    bins_by_free_space: dict[int, list[int]] = {}
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        idx = bisect_left(free_spaces, size)
        free_space, bin_id = capacity, item
        if idx < len(free_spaces):
            free_space = free_spaces[idx]
            bin_id = bins_by_free_space[free_spaces[idx]].pop()
            if not bins_by_free_space[free_space]:
                del bins_by_free_space[free_space], free_spaces[idx]
        bin_ids[item], offsets[item] = bin_id, capacity - free_space
        if free_space - size not in bins_by_free_space:
            insort(free_spaces, free_space - size)
        bins_by_free_space.setdefault(free_space - size, []).append(bin_id)
    return bin_ids, offsets


def _pack_partitions(items: DataFrame, capacity: int, window_rows: int) -> DataFrame:
    """Pack each partition, adding `bin` and `offset`. A bin's first item provides its id and stores its `fill`."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for window in _iter_windows(batches, window_rows):
            is_invalid = window["size"].is_null().to_numpy()
            sizes = window["size"].fill_null(capacity).to_numpy()
            bin_ids, offsets = best_fit_decreasing(sizes, capacity)
            bin_sizes = np.bincount(bin_ids, sizes, len(sizes)).astype(np.int64)
            yield from (
                window.append_column(
                    "bin", pa.array(window["item"].to_numpy()[bin_ids], mask=is_invalid)
                )
                .append_column("offset", pa.array(offsets, mask=is_invalid))
                .append_column(
                    "fill", pa.array(bin_sizes, mask=bin_ids != np.arange(len(sizes)))
                )
                .to_batches()
            )

    new_columns = dict.fromkeys(["bin", "offset", "fill"], lit(None).cast("long"))
    return items.mapInArrow(pack_batches, items.withColumns(new_columns).schema)


def _iter_windows(
    batches: Iterable[pa.RecordBatch], window_rows: int
) -> Iterator[pa.Table]:
    buffer, num_rows, num_bytes = [], 0, 0
    for part in (
        batch[start : start + window_rows]
        for batch in batches
        for start in range(0, len(batch), window_rows)
    ):
        buffer.append(part)
        num_rows = num_rows + len(part)
        num_bytes = num_bytes + part.nbytes
        if num_rows >= window_rows or num_bytes >= WINDOW_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows, num_bytes = [], 0, 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _merge_underfull(
    packed: DataFrame, capacity: int, min_fill: int, group_items: int
) -> tuple[DataFrame, int]:
    """Merge the underfull bins of `packed`, returning their final (`item`, `bin`, `offset`) and their count."""

    def select_underfull(level: DataFrame) -> DataFrame:
        return level.filter(col("fill") < min_fill).select(
            col("fill").alias("size"), "item"
        )

    with ExitStack() as stack:
        levels, items = [], select_underfull(packed)
        initial_count = count = items.count()
        while True:
            num_groups = max(1, math.ceil(count / group_items))
            shuffled = items.repartitionById(
                num_groups, pmod(F.hash("item", lit(len(levels))), lit(num_groups))
            )
            level = _pack_partitions(
                shuffled.sortWithinPartitions("item"), capacity, 2 * group_items
            )
            levels.append(stack.enter_context(scratch_table(level)))
            if num_groups == 1:
                break
            items, previous_count = select_underfull(levels[-1]), count
            count = items.count()
            if count > (1 - _MIN_PROGRESS) * previous_count:
                break
        moves = levels.pop()
        for level in reversed(levels):
            moves = _apply_bin_moves(level, moves)
        return materialize(moves.select("item", "bin", "offset")), initial_count


def _apply_bin_moves(packed: DataFrame, moves: DataFrame) -> DataFrame:
    """Update `bin` and `offset` for items whose bin was merged into another."""
    mapping = moves.select(
        col("item").alias("bin"), col("bin").alias("into"), col("offset").alias("shift")
    )
    updates = {
        "bin": coalesce("into", "bin"),
        "offset": col("offset") + coalesce("shift", lit(0)),
    }
    return (
        packed.join(mapping, "bin", "left").withColumns(updates).drop("into", "shift")
    )
