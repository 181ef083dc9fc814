"""Tests comparing order-dependent operators with sequential reference implementations on generated input.

Tiny blocks, batches and ranges let small inputs exercise the code paths that hot keys take on a cluster.
"""

import random
from collections import Counter
from decimal import Decimal
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from opsmart.operators import folds, occupancy
from opsmart.operators.admission import allocate_slots_in_order, debit_in_order
from opsmart.operators.components import connected_components
from opsmart.operators.occupancy import apply_moves_in_order
from opsmart.operators.sequences import add_row_numbers, add_running_aggregates
from tests.support import one_at_a_time
from tests.support.spark import to_multiset, to_tuples

SKEWED_KEYS = st.sampled_from([1, 1, 1, 1, 2, 3, None])


def create_reversed_df(spark, schema, rows):
    """Create a DataFrame with the rows reversed so that operators cannot rely on input order."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows[::-1]], arrow_schema
        )
    )


def group_by_key(rows):
    """Group (seq, key, ...) rows by key, sorting each group by seq."""
    sorted_rows = sorted(rows, key=lambda row: (str(row[1]), row[0]))
    return [
        (key, list(group)) for key, group in groupby(sorted_rows, lambda row: row[1])
    ]


@settings(max_examples=6)
@given(st.lists(st.integers(-(2**63), 2**63 - 1), unique=True, max_size=60))
def test_row_numbers_follow_sort_order_regardless_of_key_gaps(spark, many_ranges, keys):
    numbered_df = add_row_numbers(
        create_reversed_df(spark, "key bigint", [(key,) for key in keys]),
        [desc("key")],
        "n",
    )
    assert dict(to_tuples(numbered_df)) == {
        key: n for n, key in enumerate(sorted(keys, reverse=True), start=1)
    }


@settings(max_examples=8)
@given(
    st.lists(
        st.tuples(SKEWED_KEYS, st.none() | st.integers(-9, 9)), min_size=10, max_size=60
    )
)
def test_running_aggregates_accumulate_per_key_across_range_partitions(
    spark, many_ranges, values
):
    rows = [(seq, *value) for seq, value in enumerate(values)]
    expected = []
    for _, group in group_by_key(rows):
        for index, row in enumerate(group):
            preceding = [value for _, _, value in group[:index] if value is not None]
            expected.append((*row, sum(preceding), max(preceding, default=None)))
    df = create_reversed_df(spark, "seq int, key int, value int", rows)
    value_col = col("value")
    totals_df = add_running_aggregates(
        df, ["key"], ["seq"], sums={"sum": value_col}, maxima={"max": value_col}
    )
    assert to_multiset(totals_df) == to_multiset(expected)


def check_spending(spark, calls, balances, block_rows):
    rows = [
        (seq, key, charge, balances.get(key)) for seq, (key, charge) in enumerate(calls)
    ]
    expected = [
        (row[0], *outcome)
        for key, group in group_by_key(rows)
        for row, outcome in zip(
            group, one_at_a_time.spend(balances.get(key), [row[2] for row in group])
        )
    ]
    schema = "seq bigint, key bigint, charge decimal(19,2), balance decimal(19,2)"
    result_df = debit_in_order(
        create_reversed_df(spark, schema, rows), "key", block_rows
    )
    assert to_multiset(result_df.select("seq", "paid", "balance")) == to_multiset(
        expected
    )
    return [paid for _, paid, _ in sorted(expected)]


def test_smaller_debit_succeeds_after_rejected_debit(spark):
    assert check_spending(
        spark, [(1, 80), (1, 50), (1, 20)], {1: 100}, block_rows=100
    ) == [True, False, True]


@settings(max_examples=6)
@given(
    st.lists(
        st.tuples(SKEWED_KEYS, st.none() | st.integers(-20, 50)),
        min_size=20,
        max_size=40,
    ),
    st.integers(-10, 300),
)
def test_blockwise_debits_match_sequential_reference(spark, calls, balance):
    check_spending(spark, calls, {1: balance, 2: 40}, block_rows=5)


@pytest.mark.parametrize("refunds", [0, 0.01])
def test_hot_account_converges_in_far_fewer_passes_than_blocks(
    spark, monkeypatch, refunds
):
    checkpoints = []
    monkeypatch.setattr(
        folds, "materialize", lambda df: checkpoints.append(df) or df.checkpoint()
    )
    rng = random.Random(0)
    calls = [
        (1, Decimal(rng.randrange(20, 200) * (-1 if rng.random() < refunds else 1)))
        for _ in range(60_000)
    ]
    check_spending(spark, calls, {1: Decimal("2000000.55")}, block_rows=1_000)
    assert len(checkpoints) < 20


@pytest.mark.parametrize(
    ("balance", "dear"),
    [
        (500_000, lambda _: 900_000),
        (100, lambda _: 900_000),
        (500_000, lambda i: 500_000 - i // 10),
    ],
    ids=["never dry", "runs dry", "always just too dear"],
)
def test_pass_count_is_independent_of_block_count_for_mixed_debit_outcomes(
    spark, caplog, balance, dear
):
    pass_counts = []
    for num_blocks in (80, 240):
        caplog.clear()
        with caplog.at_level("INFO", folds.log.name):
            check_spending(
                spark,
                [(1, dear(i) if i % 10 else 1) for i in range(20 * num_blocks)],
                {1: balance},
                20,
            )
        pass_counts.append(len(caplog.records))
    assert pass_counts[0] == pass_counts[1] <= 3


def check_slot_admission(spark, calls, occupied_slots, slots, block_rows):
    expected = {}
    for key, group in group_by_key(calls):
        release_seqs = [until for slot_key, until in occupied_slots if slot_key == key]
        outcomes = one_at_a_time.simulate_slot_admission(
            release_seqs, [(seq, until) for seq, _, until in group], slots
        )
        expected |= {
            row[0]: admitted or key is None for row, admitted in zip(group, outcomes)
        }
    calls, occupied_slots = create_reversed_df(
        spark, "seq bigint, key int, until bigint", calls
    ), create_reversed_df(spark, "key int, until bigint", occupied_slots)
    result_df = allocate_slots_in_order(calls, occupied_slots, "key", slots, block_rows)
    assert dict(to_tuples(result_df.select("seq", "admitted"))) == expected


def test_pass_count_is_independent_of_block_count_when_last_free_slot_is_reused(
    spark, caplog
):
    pass_counts = []
    for num_blocks in (80, 240):
        caplog.clear()
        calls = [
            (2 * i, 1, None if i < 2 else 20 * (i // 10) + 19)
            for i in range(20 * num_blocks)
        ]
        with caplog.at_level("INFO", folds.log.name):
            check_slot_admission(spark, calls, [], slots=3, block_rows=20)
        pass_counts.append(len(caplog.records))
    assert pass_counts[0] == pass_counts[1] <= 3


@settings(max_examples=6)
@given(
    st.lists(
        st.tuples(SKEWED_KEYS, st.sampled_from([0, 1, 2, 4, 9, 20, None])),
        min_size=20,
        max_size=40,
    ),
    st.lists(
        st.tuples(SKEWED_KEYS, st.sampled_from([-1, 5, 15, 31, None])), max_size=8
    ),
    st.integers(1, 3),
)
def test_blockwise_slot_allocation_matches_sequential_reference(
    spark, lifetimes, occupied_slots, slots
):
    calls = [
        (2 * i, key, None if lifetime is None else 2 * (i + lifetime) + 1)
        for i, (key, lifetime) in enumerate(lifetimes)
    ]
    check_slot_admission(spark, calls, occupied_slots, slots, block_rows=5)


def test_connected_components_handles_chains_stars_and_degenerate_edges(
    spark, many_ranges
):
    rng = random.Random(0)
    chain = rng.sample(range(-200, 200), 400)
    edges = [*zip(chain, chain[1:]), *((2**40, leaf) for leaf in range(1000, 1300))]
    edges += [
        (rng.randrange(2000, 2500), rng.randrange(2000, 2500)) for _ in range(300)
    ]
    expected = one_at_a_time.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    edges_df = create_reversed_df(
        spark,
        "x long, y long",
        [*edges, *edges[:9], (9000, 9000), (None, 1), (None, None)],
    )
    assert to_multiset(connected_components(edges_df)) == to_multiset(
        [pair for pair in expected.items() if pair[0] != pair[1]]
    )


def check_moves(spark, locations, capacities, moves, block_rows):
    counts = Counter(locations.values())
    free_capacity = {
        location: None if capacity is None else capacity - counts[location]
        for location, capacity in capacities.items()
    }
    rows = [
        (seq, item, locations[item], target, free_capacity[target])
        for seq, (item, target) in enumerate(moves)
    ]
    schema = "seq bigint, item bigint, start bigint, target bigint, room bigint"
    result_df = apply_moves_in_order(
        create_reversed_df(spark, schema, rows), block_rows
    )
    expected = list(one_at_a_time.simulate_moves(dict(locations), capacities, moves))
    assert sorted(to_tuples(result_df.select("seq", "accepted"))) == list(
        enumerate(expected)
    )
    return expected


def check_chains(spark, num_chains, length, block_rows):
    """Assert that all moves succeed in chains where each item takes the capacity-1 location its predecessor vacated."""
    items = [
        chain * 10**6 + position
        for position in range(1, length + 1)
        for chain in range(num_chains)
    ]
    moves = [(item, item - 1) for item in items]
    assert all(
        check_moves(
            spark,
            {item: item for item in items},
            {target: 1 for _, target in moves},
            moves,
            block_rows,
        )
    )


@pytest.fixture
def passes(monkeypatch):
    """Record the number of moves processed in each pass over large groups."""
    move_counts = []
    original_improve = occupancy._improve
    monkeypatch.setattr(
        occupancy,
        "_improve",
        lambda df: move_counts.append(df.count()) or original_improve(df),
    )
    return move_counts


@pytest.mark.parametrize(("seed", "block_rows"), [(1, 1_000), (2, 40), (3, 15), (4, 1)])
def test_moves_match_sequential_reference(spark, seed, block_rows):
    rng = random.Random(seed)
    capacities = {location: rng.choice([None, 0, 2, 3, 3, 4]) for location in range(10)}
    locations = {item: rng.choice([None, 99, *capacities]) for item in range(30)}
    moves = [
        (rng.choice([0, *locations]), rng.choice([1, *capacities]))
        for _ in range(100 if block_rows > 1 else 30)
    ]
    assert set(check_moves(spark, locations, capacities, moves, block_rows)) == {
        True,
        False,
    }


def test_long_chain_of_dependent_moves_matches_sequential_reference(spark):
    length = 3_000
    locations = {item: item for item in range(1, length)}
    capacities = dict.fromkeys(range(length), 1)
    moves = [(item, item - 1) for item in locations]
    outcomes = check_moves(
        spark, locations, capacities, [*moves[:2_000], *moves[2_001:]], block_rows=1_500
    )
    assert outcomes == [True] * 2_000 + [False] * 998


def test_passes_per_move_grow_logarithmically_with_chain_length(spark, passes):
    passes_per_move = []
    for length in (200, 800):
        passes.clear()
        check_chains(spark, 1, length, block_rows=100)
        passes_per_move.append(sum(passes) / length)
    assert passes_per_move[0] <= 2 and passes_per_move[1] <= 2 * 3


def test_independent_chains_are_folded_in_parallel(
    spark, many_ranges, passes, monkeypatch
):
    fold_results, original_fold = [], occupancy._fold
    monkeypatch.setattr(
        occupancy,
        "_fold",
        lambda df: fold_results.append(original_fold(df).checkpoint())
        or fold_results[-1],
    )
    check_chains(spark, 200, 10, block_rows=10)
    [outcomes_df] = fold_results
    assert (
        not passes
        and max(to_multiset(outcomes_df.select(spark_partition_id())).values())
        < 2_000 / 4
    )


def test_many_passes_do_not_stall_query_planning(spark):
    check_chains(spark, 1, 13, block_rows=1)


def test_hot_location_converges_in_few_passes_and_skips_resolved_moves(
    spark, many_ranges, passes
):
    rng = random.Random(0)
    capacities = {location: rng.randrange(3, 10) for location in range(1, 6_000)} | {
        0: 500
    }
    locations = {item: item % 6_000 for item in range(28_000)}
    moves = [
        (rng.randrange(28_000), 0 if seq % 3 == 0 else rng.randrange(6_000))
        for seq in range(20_000)
    ]
    check_moves(spark, locations, capacities, moves, block_rows=10)
    assert 1 < len(passes) < 10 and passes == sorted(set(passes), reverse=True)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_single_fold_resolves_interdependent_moves_over_few_items_and_locations(
    spark, passes, seed
):
    rng = random.Random(seed)
    capacities = {0: 1, 1: 2, 2: 1, 3: None, 4: 3}
    locations = dict(enumerate([0, 0, 0, 1, 4, 4, None, 99]))
    moves = [
        (rng.randrange(8), rng.choice([0, 0, 1, 1, 2, 2, 3, 4, 4]))
        for _ in range(2_000)
    ]
    check_moves(spark, locations, capacities, moves, block_rows=2_000)
    assert not passes
