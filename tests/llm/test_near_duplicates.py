"""Test near-duplicate detection against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from opsmart.llm import frames, near_duplicates
from opsmart.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from opsmart.llm.sketches import MinHash
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_words,
)
from tests.support.one_at_a_time import find_connected_components
from tests.support.spark import to_multiset, configured


def brute_force_near_duplicates(texts, threshold_pct):
    shingles = []
    for text in texts:
        words = (text or "").encode().lower().split()
        shingles.append(
            {
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, bool(words)))
            }
        )
    pairs = combinations(
        [doc_id for doc_id, doc_shingles in enumerate(shingles) if doc_shingles], 2
    )
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b])
        >= threshold_pct * len(shingles[a] | shingles[b])
    ]
    components = find_connected_components(range(len(texts)), edges)
    return [
        (doc_id, len(shingles[doc_id]), root_id, doc_id == root_id)
        for doc_id, root_id in components.items()
    ]


def generate_near_duplicate_texts():
    """Generate a large near-threshold cluster, a long chain, shared boilerplate, duplicates and edge cases."""
    rng = random.Random(0)
    word_pool = iter(generate_random_words(20_000))
    base, chain, footer = (
        [next(word_pool) for _ in range(size)] for size in (150, 700, 60)
    )
    texts = []
    for _ in range(250):
        words = rng.choice([base, *(text.split() for text in texts[-2:])]).copy()
        for _ in range(rng.randint(1, 4)):
            words[rng.randrange(len(words))] = next(word_pool)
        texts.append(" ".join(words))
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 600, 6)]
    texts += [
        " ".join([next(word_pool) for _ in range(rng.randint(3, 40))] + footer)
        for _ in range(100)
    ]
    texts += (
        [" ".join(base), "\n".join(base).upper()] * 20
        + EDGE_CASE_TEXTS * 2
        + ["One", "é", "É", "a b", "b a"]
    )
    rng.shuffle(texts)
    return texts


@pytest.fixture
def seated(monkeypatch):
    """Record the number of rows assigned to tiles by each call to `_seat_in_tiles`."""
    row_counts = []
    assign_tiles = near_duplicates._seat_in_tiles
    monkeypatch.setattr(
        near_duplicates,
        "_seat_in_tiles",
        lambda *args: row_counts.append(assign_tiles(*args).count())
        or assign_tiles(*args),
    )
    return row_counts


def test_groups_match_brute_force(spark):
    texts = generate_near_duplicate_texts()
    assert to_multiset(
        group_near_duplicates(create_documents_df(spark, texts))
    ) == to_multiset(brute_force_near_duplicates(texts, 80))


def test_groups_match_brute_force_with_small_tiles_and_shuffle_joins(
    spark, many_ranges, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", -1)
    texts = generate_near_duplicate_texts()
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        groups = group_near_duplicates(
            create_documents_df(spark, texts), MinHash(0.85), block_documents=12
        )
    assert to_multiset(groups) == to_multiset(brute_force_near_duplicates(texts, 85))


def test_similarity_threshold_is_inclusive(spark):
    texts = []
    for seed in range(200):
        words = generate_random_words(104, seed)
        texts += [" ".join(words), " ".join(words[: 89 - seed % 2])]
    duplicates = group_near_duplicates(
        create_documents_df(spark, texts), MinHash(0.85)
    ).filter("NOT kept")
    assert to_multiset(duplicates.select("doc_id", "component_id")) == to_multiset(
        [(doc_id + 1, doc_id) for doc_id in range(0, 400, 4)]
    )


def test_large_cluster_around_one_base_text_skips_tiling(spark, seated):
    base = generate_random_words(200)
    texts = [
        " ".join([*base[: n % 200], f"edit{n}", *base[n % 200 + 1 :]])
        for n in range(3000)
    ]
    assert to_multiset(
        group_near_duplicates(create_documents_df(spark, texts)).select("component_id")
    ) == {(0,): 3000}
    assert seated == [0]


def test_documents_sharing_only_a_template_scale_linearly(spark, seated):
    template = generate_random_words(204)
    texts = [
        " ".join(template + generate_random_words(26 + n % 10, seed=n + 1))
        for n in range(2000)
    ]
    texts += [f"{text} again" for text in texts[:10]]
    groups = group_near_duplicates(
        create_documents_df(spark, texts), block_documents=50
    )
    assert to_multiset(
        groups.filter("NOT kept").select("doc_id", "component_id")
    ) == to_multiset([(2000 + n, n) for n in range(10)])
    assert seated[0] < len(texts) * MinHash().bands


def test_similarity_threshold_is_inclusive_for_templated_documents(spark, monkeypatch):
    monkeypatch.setattr(
        near_duplicates,
        "_follow_pivots",
        lambda candidates, _: candidates.selectExpr("id", "id group"),
    )
    template = generate_random_words(164)
    texts = [
        " ".join(template + generate_random_words(20 + n % 4, seed=n + 1))
        for n in range(160)
    ]
    assert to_multiset(
        group_near_duplicates(create_documents_df(spark, texts), block_documents=10)
    ) == to_multiset(brute_force_near_duplicates(texts, 80))


def test_odd_sketches_estimate_high_similarities():
    minhash, rng = MinHash(), np.random.default_rng(0)
    for overlap, tolerance in ((800, 0.025), (950, 0.012), (1000, 1e-12)):
        unions = [rng.integers(0, 2**64, 1000, np.uint64) for _ in range(100)]
        differing_bits = minhash.odd_sketches(unions) ^ minhash.odd_sketches(
            [union[:overlap] for union in unions]
        )
        distances = np.bitwise_count(differing_bits.view(np.uint64)).sum(axis=1)
        assert (
            np.sqrt(np.mean((minhash.estimate(distances) - overlap / 1000) ** 2))
            < tolerance
        )
        assert distances.max() <= minhash.max_distance


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    long_text = " ".join(generate_random_words(100_000))
    rows = [
        ("x", 5, long_text + " end", 0),
        ("y", 2, long_text, 0),
        ("y", 2, long_text, 0),
        ("z", None, long_text, 0),
    ]
    rows += [(None, 7, None, 0), (None, 8, "", 0)]
    documents = spark.createDataFrame(
        rows, "kept string, doc_id long, text string, id int"
    )
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns and to_multiset(
        deduplicated_df
    ) == to_multiset(rows[2:])
    assert drop_near_duplicates(documents.limit(0)).isEmpty()
