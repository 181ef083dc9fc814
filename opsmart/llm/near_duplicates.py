"""Group near-duplicate documents by the similarity of their word shingle sets, using MinHash LSH.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Select representatives that share a MinHash band as candidates. Only their full sets are materialized.
3. Compare each candidate with a pivot, a central member of its buckets. This resolves even a very large
   group of near duplicates with one comparison per member.
4. In large buckets, use an exact similarity bound to skip pairs that only share boilerplate.
5. Split buckets that still contain several groups into tiles of bounded size. Prune most pairs with odd
   sketches, verify the rest on full sets, and emit only the edges that merge groups.
6. Compute the connected components of the edges.

Buckets are never truncated or collected whole, and their full pair lists are never materialized.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    bit_count,
    ceil,
    coalesce,
    collect_set,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
    zip_with,
)

from opsmart.llm.frames import broadcast_if_small
from opsmart.llm.sketches import MinHash
from opsmart.llm.words import to_list_array, sizes_to_offsets, record_slices
from opsmart.llm.workers import ship_library
from opsmart.operators.components import connected_components
from opsmart.operators.joins import join_skewed
from opsmart.sources.scratch import materialize, scratch_table

# When sizing tile blocks, a document takes one slot per this many shingles, rounded up.
_SHINGLES_PER_PLACE = 1000
_TILE_KEYS = ["bucket", "row_block", "column_block"]

_Materializer = Callable[[DataFrame], DataFrame]


def group_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    key: str = "doc_id",
    text: str = "text",
    block_documents: int = 1000,
) -> DataFrame:
    """Return `n_shingles`, `component_id` and a `kept` flag for each integer `key`.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. `component_id` is the smallest
    key in a connected component of similar pairs, and that document is kept. The similarity threshold is
    inclusive. A task compares two blocks of about `block_documents` at a time, fewer for long documents.

    Text that is null or has no words has no shingles and matches nothing. Rows with the same key count as
    one document; if their texts differ, one is chosen by hash. Rows with a null key and all other columns
    are dropped.
    """
    ship_library(documents.sparkSession)
    texts = documents.select(
        F.col(key).cast("long").alias("id"), F.col(text).alias("text")
    ).filter("id IS NOT NULL")
    with ExitStack() as stack:

        def persist(df: DataFrame) -> DataFrame:
            return stack.enter_context(scratch_table(df))

        hashed = persist(_compute_signatures(texts, minhash, in_full=False))
        digests = persist(
            hashed.groupBy("id")
            .agg(F.max(struct("digest", "size")).alias("set"))
            .select("id", "set.*")
        )
        dupes = persist(_find_exact_duplicates(digests))
        representatives = hashed.filter("size > 0").join(
            broadcast_if_small(dupes, dupes.count()), "id", "left_anti"
        )
        collisions = persist(_find_bucket_collisions(representatives))
        candidates = persist(_build_candidates(texts, collisions, minhash))
        groups = persist(_follow_pivots(candidates, minhash))
        edges = _link_groups(candidates, groups, minhash, block_documents, persist)
        components = connected_components(
            dupes.union(groups).union(edges)
        ).withColumnRenamed("node", "id")
        component = coalesce("component", "id")
        return materialize(
            digests.join(components, "id", "left").select(
                F.col("id").alias(key),
                F.col("size").alias("n_shingles"),
                component.alias("component_id"),
                (component == F.col("id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the smallest key in each near-duplicate group, preserving all columns.

    Rows with the same key are deduplicated. Rows with a null key or no words are never near duplicates.
    """
    dropped = (
        group_near_duplicates(documents, minhash, key=key, text=text)
        .filter("NOT kept")
        .select(key)
    )
    remaining = documents.join(
        broadcast_if_small(dropped, dropped.count()), key, "left_anti"
    ).to(documents.schema)
    keys = documents.select(F.col(key).alias("key")).dropna()
    if keys.groupBy("key").count().filter("count > 1").isEmpty():
        return remaining
    is_null_key = F.col(key).isNull()
    return (
        remaining.filter(~is_null_key)
        .dropDuplicates([key])
        .union(remaining.filter(is_null_key))
    )


def _compute_signatures(texts: DataFrame, minhash: MinHash, in_full: bool) -> DataFrame:
    """Compute each shingle set's `size`, `digest` and `bands`, plus its odd `sketch` and `shingles` if `in_full`."""

    def to_lists(matrix: np.ndarray) -> pa.Array:
        return to_list_array(
            matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
        )

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in record_slices(batches):
            sets = minhash.shingle_sets(batch["text"])
            sizes = np.array([len(shingles) for shingles in sets], np.int64)
            digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
            columns = {
                "id": batch["id"],
                "size": sizes,
                "digest": digests,
                "bands": to_lists(minhash.band_keys(sets)),
            }
            if in_full:
                columns["sketch"] = to_lists(minhash.odd_sketches(sets))
                columns["shingles"] = to_list_array(
                    np.concatenate(sets).view(np.int64), sizes_to_offsets(sizes)
                )
            yield pa.record_batch(columns)

    schema = "id long, size long, digest binary, bands array<long>"
    return texts.mapInArrow(
        hash_batches,
        f"{schema}, sketch array<long>, shingles array<long>" if in_full else schema,
    )


def _find_exact_duplicates(digests: DataFrame) -> DataFrame:
    """Map each exact duplicate to the smallest id with the same shingle set."""
    min_ids = (
        digests.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("id").alias("first"), F.count("*").alias("n"))
    )
    return (
        join_skewed(digests, min_ids.filter("n > 1"), ["digest"], "inner")
        .filter("id <> first")
        .select("id", "first")
    )


def _find_bucket_collisions(representatives: DataFrame) -> DataFrame:
    """Return documents that share LSH `buckets`, with the summed bucket sizes (`neighbours`) as a centrality score."""
    entries = representatives.select("id", explode("bands").alias("bucket"))
    shared_buckets = materialize(entries.groupBy("bucket").count().filter("count > 1"))
    return (
        entries.join(
            broadcast_if_small(shared_buckets, shared_buckets.count()), "bucket"
        )
        .groupBy("id")
        .agg(collect_set("bucket").alias("buckets"), F.sum("count").alias("neighbours"))
    )


def _build_candidates(
    texts: DataFrame, collisions: DataFrame, minhash: MinHash
) -> DataFrame:
    matched = texts.join(
        broadcast_if_small(collisions.select("id"), collisions.count()),
        "id",
        "left_semi",
    )
    row_num = row_number().over(Window.partitionBy("id").orderBy(desc("digest")))
    hashed = (
        _compute_signatures(matched, minhash, in_full=True)
        .withColumn("choice", row_num)
        .filter("choice = 1")
    )
    return (
        hashed.join(collisions, "id")
        .withColumn("buckets", array_intersect("buckets", "bands"))
        .drop("choice")
    )


def _follow_pivots(candidates: DataFrame, minhash: MinHash) -> DataFrame:
    """Assign each candidate a `group`: the smallest id reachable through verified edges to pivot documents."""

    def join_sides(pairs: DataFrame, column: str) -> DataFrame:
        pivot_values = candidates.select(
            F.col("id").alias("pivot"), F.col(column).alias("theirs")
        )
        return join_skewed(
            pairs.join(candidates.select("id", column), "id"),
            pivot_values,
            ["pivot"],
            "inner",
        )

    entries = candidates.select("id", "neighbours", explode("buckets").alias("bucket"))
    pivots = entries.groupBy("bucket").agg(
        F.max(struct("neighbours", F.col("id").alias("pivot"))).alias("best")
    )
    edges = (
        join_skewed(entries, pivots, ["bucket"], "inner")
        .select("id", "best.*")
        .filter("id <> pivot")
        .distinct()
    )
    scored = join_sides(edges, "sketch").withColumn(
        "distance", _hamming_distance(F.col("sketch"), F.col("theirs"))
    )
    rank = struct(F.col("distance") <= minhash.median_distance, "neighbours", "pivot")
    best = (
        scored.filter(F.col("distance") <= minhash.max_distance)
        .groupBy("id")
        .agg(F.max(rank).pivot.alias("pivot"))
    )
    sizes = (
        F.size(col).cast("long")
        for col in (array_intersect("shingles", "theirs"), "shingles", "theirs")
    )
    verified = (
        join_sides(best, "shingles")
        .filter(minhash.is_similar(*sizes))
        .select("id", "pivot")
    )
    groups = candidates.select("id").join(
        connected_components(verified).toDF("id", "group"), "id", "left"
    )
    return groups.withColumn("group", coalesce("group", "id"))


def _hamming_distance(sketch: Column, other: Column) -> Column:
    bit_counts = zip_with(
        sketch, other, lambda left, right: bit_count(left.bitwiseXOR(right))
    )
    return aggregate(bit_counts, lit(0), lambda acc, count: acc + count)


def _link_groups(
    candidates: DataFrame,
    groups: DataFrame,
    minhash: MinHash,
    block_documents: int,
    persist: _Materializer,
) -> DataFrame:
    """Return enough edges to connect all groups that have a similar pair of documents in a shared bucket."""

    def prune_tile(tile: pa.Table) -> pa.Table:
        rows, pair_mask = _find_candidate_pairs(tile, minhash)
        has_pair = pair_mask.any(axis=0)
        has_pair[rows] |= pair_mask.any(axis=1)
        return tile.select([*_TILE_KEYS, "block", "id", "group"]).filter(has_pair)

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_pairs(tile, minhash)

    entries = candidates.join(groups, "id").select(
        "id", "size", "group", explode("buckets").alias("bucket")
    )
    entries = entries.withColumn("side", F.col("group"))
    oversized = persist(
        _compute_bucket_layouts(entries, block_documents)
        .filter("stray_blocks > 1")
        .select("bucket")
    )
    tiled = _seat_in_tiles(
        _group_isolated_entries(entries, oversized, candidates, minhash, persist),
        block_documents,
    )
    sketches = candidates.select("id", "bands", "sketch")
    filtered = persist(
        tiled.join(sketches, "id")
        .groupBy(*_TILE_KEYS)
        .applyInArrow(prune_tile, tiled.schema)
    )
    ids = broadcast_if_small(filtered.select("id"), filtered.count())
    sets = candidates.select("id", "bands", "sketch", "shingles").join(
        ids, "id", "left_semi"
    )
    return (
        join_skewed(filtered, sets, ["id"], "inner")
        .groupBy(*_TILE_KEYS)
        .applyInArrow(verify, "group long, other long")
    )


def _group_isolated_entries(
    entries: DataFrame,
    buckets: DataFrame,
    candidates: DataFrame,
    minhash: MinHash,
    persist: _Materializer,
) -> DataFrame:
    """Set `side` to null for isolated entries in `buckets`, since they need not be compared with each other.

    Only shingles found in several groups (`shared`) can overlap across groups; the rest only enlarge the union.
    An entry is isolated if it misses the threshold even against an equal-sized set with all its shared shingles.
    For two isolated entries, that bound holds for the one with fewer unshared shingles. Entries that cannot
    reach the threshold against any set are dropped. Counting is linear, whereas pairwise comparison is quadratic.
    """
    num_buckets = buckets.count()
    if not num_buckets:
        return entries
    buckets = broadcast_if_small(buckets, num_buckets)
    members = persist(entries.join(buckets, "bucket", "left_semi"))
    sets = candidates.join(
        broadcast_if_small(members.select("id", "group").distinct(), members.count()),
        "id",
    )
    exploded = sets.select("id", "group", explode("shingles").alias("shingle"))
    shingle_flags = exploded.groupBy("shingle").agg(
        (F.min("group") < F.max("group")).alias("in_several")
    )
    common = persist(shingle_flags.filter("in_several").select("shingle"))
    shared_by_id = exploded.join(
        broadcast_if_small(common, common.count()), "shingle", "left_semi"
    ).groupBy("id")
    shared_counts = persist(
        members.join(shared_by_id.agg(F.count("*").alias("shared")), "id")
    )
    size, shared = F.col("size"), F.col("shared")
    side = when(minhash.is_similar(shared, size, size), F.col("group"))
    eligible = (
        shared_counts.filter(minhash.is_similar(shared, size, shared))
        .withColumn("side", side)
        .drop("shared")
    )
    return entries.join(buckets, "bucket", "left_anti").unionByName(eligible)


def _compute_bucket_layouts(entries: DataFrame, block_documents: int) -> DataFrame:
    """Return each bucket's `largest` side and the block counts for that side and for the remaining entries."""
    slots = ceil(F.col("size") / _SHINGLES_PER_PLACE)
    by_side = entries.groupBy("bucket", "side").agg(F.sum(slots).alias("places"))
    return by_side.groupBy("bucket").agg(
        F.max(struct("places", "side")).side.alias("largest"),
        ceil((F.sum("places") - F.max("places")) / block_documents).alias(
            "stray_blocks"
        ),
        ceil(F.max("places") / block_documents).alias("group_blocks"),
    )


def _seat_in_tiles(entries: DataFrame, block_documents: int) -> DataFrame:
    """Assign documents to tiles within their buckets, returning one row per document and tile.

    A `side` is one group, or all isolated entries. Entries outside a bucket's largest side are hashed into the
    first `stray_blocks` blocks, and the largest side into the rest. Each of those first blocks forms a tile with
    every later block. The largest side is never compared with itself, so a single-sided bucket yields no tiles.
    """
    n_minor = F.col("stray_blocks")
    n_major = F.col("group_blocks")
    block = F.col("block")
    is_minor = ~F.col("side").eqNullSafe(F.col("largest"))
    id_hash = xxhash64("id")
    return (
        join_skewed(
            entries,
            _compute_bucket_layouts(entries, block_documents).filter(n_minor > 0),
            ["bucket"],
            "inner",
        )
        .withColumn(
            "block",
            when(is_minor, pmod(id_hash, n_minor)).otherwise(
                n_minor + pmod(id_hash, n_major)
            ),
        )
        .withColumn(
            "opposite",
            explode(
                sequence(lit(0), n_minor - 1 + when(is_minor, n_major).otherwise(0))
            ),
        )
        .filter(block != F.col("opposite"))
        .withColumns(
            {
                "row_block": least(block, "opposite"),
                "column_block": greatest(block, "opposite"),
            }
        )
        .select(*_TILE_KEYS, "block", "id", "group")
    )


def _find_candidate_pairs(
    tile: pa.Table, minhash: MinHash
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of a tile's row block and a boolean mask of each row's candidate matches.

    A pair is checked only in its first shared band, and a pair within a block only in that block's first tile.
    """

    def to_matrix(name: str) -> np.ndarray:
        return (
            tile[name]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(tile), -1)
            .T.copy()
        )

    bucket, row_block, column_block = (tile[name][0].as_py() for name in _TILE_KEYS)
    ids = tile["id"].to_numpy()
    groups = tile["group"].to_numpy()
    in_row_block = tile["block"].to_numpy() == row_block
    rows = np.flatnonzero(in_row_block)
    bands = to_matrix("bands")
    pair_mask = ~in_row_block | (
        (column_block == row_block + 1) & (ids[rows, None] < ids)
    )
    pair_mask &= groups[rows, None] != groups
    for keys in bands[: np.argmax(bands[:, 0] == bucket)]:
        pair_mask &= keys[rows, None] != keys
    left, right = np.nonzero(pair_mask)
    if len(left):
        distance = np.zeros(len(left), np.int32)
        left_rows = rows[left]
        for words in to_matrix("sketch").view(np.uint64):
            distance += np.bitwise_count(words[left_rows] ^ words[right])
        pair_mask[left, right] = distance <= minhash.max_distance
    return rows, pair_mask


def _verify_pairs(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Verify a tile's candidate pairs on full shingle sets, and link each group to the smallest it merges with."""
    rows, pair_mask = _find_candidate_pairs(tile, minhash)
    shingles = tile["shingles"].combine_chunks()
    sizes = shingles.value_lengths().to_numpy().astype(np.int64)
    encoded = shingles.flatten().dictionary_encode()
    sets = np.split(encoded.indices.to_numpy(), np.cumsum(sizes))
    groups = tile["group"].to_numpy()
    labels = groups.copy()
    in_row_set = np.zeros(len(encoded.dictionary), bool)
    for row, is_candidate in zip(rows, pair_mask):
        candidates = np.flatnonzero(is_candidate & (labels != labels[row]))
        if len(candidates):
            in_row_set[sets[row]] = True
            hits = in_row_set.take(
                np.concatenate([sets[candidate] for candidate in candidates])
            )
            in_row_set[sets[row]] = False
            overlap = np.add.reduceat(
                hits, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            merged = labels[
                [
                    row,
                    *candidates[
                        minhash.is_similar(overlap, sizes[row], sizes[candidates])
                    ],
                ]
            ]
            labels[np.isin(labels, merged)] = merged.min()
    changed = labels != groups
    return (
        pa.table({"group": groups[changed], "other": labels[changed]})
        .group_by(["group", "other"])
        .aggregate([])
    )
