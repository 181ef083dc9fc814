"""Tests for join, ranking, DML and constraint operators on small hand-written tables."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from opsmart.operators import changes, joins, ranking
from opsmart.operators.constraints import Table, reject_duplicates, validate_rows
from opsmart.sources.literals import create_literal_df
from tests.support.spark import to_multiset, to_tuples


@pytest.fixture
def table(spark):
    return lambda schema, *rows: create_literal_df(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )


@pytest.mark.parametrize(
    ("others", "kept"), [([1], [2]), ([1, None], []), ([], [1, 2, None])]
)
def test_anti_join_follows_not_in_null_semantics(table, others, kept):
    unmatched_df = joins.anti_join_not_in(
        table("key int", 1, 2, None), table("key int", *others), "key"
    )
    assert to_multiset(unmatched_df) == to_multiset([(key,) for key in kept])


@pytest.mark.parametrize(("nulls_match", "found"), [(False, None), (True, "none")])
def test_skewed_join_is_null_safe_only_when_requested(table, nulls_match, found):
    facts_df = table("key int, fact string", (0, "zero"), (None, "none"))
    joined_df = joins.join_skewed(
        table("key int", 0, None), facts_df, ["key"], nulls_match=nulls_match
    )
    assert to_multiset(joined_df) == to_multiset([(0, "zero"), (None, found)])


def test_period_join_includes_both_bounds_across_buckets(table):
    dates = [date(1969, 11, 1) + timedelta(offset) for offset in range(150)]
    periods = [
        (1, dates[3], dates[100]),
        (1, dates[9], dates[6]),
        (2, dates[60], dates[60]),
        (1, date.min, date.max),
    ]
    day_rows = [(key, day) for key in (1, 2) for day in dates[::3]]
    joined_df = joins.join_periods_to_days(
        table("key int, first date, last date", *periods, (1, None, dates[9])),
        table("key int, day date", *day_rows, (1, None)),
        "key",
        "day",
        "first",
        "last",
    )
    candidates = [
        (*period, day)
        for period in periods
        for key, day in day_rows
        if key == period[0]
    ]
    assert to_multiset(joined_df) == to_multiset(
        [row for row in candidates if row[1] <= row[3] <= row[2]]
    )


def test_top_n_includes_ties_and_ranks_nulls_last(table):
    bills = [
        ("a", 90),
        ("a", 90),
        ("a", 80),
        ("a", 70),
        ("a", None),
        (None, 5),
        (None, None),
        ("b", None),
    ]
    df = table("town string, bill int", *bills)
    assert to_multiset(ranking.top_n_with_ties(df, ["town"], "bill", 2)) == to_multiset(
        bills[:3] + bills[5:]
    )
    assert to_multiset(ranking.top_n_with_ties(df, ["town"], "bill")) == to_multiset(
        [("a", 90), ("a", 90), (None, 5), ("b", None)]
    )
    assert to_multiset(ranking.top_n_with_ties(df, [], "bill")) == to_multiset(
        bills[:2]
    )


def test_dense_ranks_have_no_gaps(table, many_ranges):
    ranked_df = ranking.add_dense_ranks(
        table("days int", 7, -2, 7, 30, None), "days", "up", "down"
    )
    assert to_multiset(ranked_df) == to_multiset(
        [(None, 1, 4), (-2, 2, 3), (7, 3, 2), (7, 3, 2), (30, 4, 1)]
    )


def test_insert_applies_defaults_to_omitted_columns_but_not_explicit_nulls(table):
    target_df = table(
        "key int, stock int, status string, note string", (1, 4, "Finished", "x")
    )
    result_df = changes.insert_rows(
        target_df,
        table("status string, key int", (None, 2)),
        {"stock": 0, "status": "New"},
    )
    assert to_multiset(result_df) == to_multiset(
        [(1, 4, "Finished", "x"), (2, 0, None, None)]
    )


@pytest.mark.parametrize(
    ("used", "first"), [([], 1), ([3, 2**40], 2**40 + 1), ([-9], -8)]
)
def test_generated_keys_continue_from_max_key_without_gaps(
    table, many_ranges, used, first
):
    new_df = table(
        "seq int, wanted boolean",
        (30, True),
        (10, True),
        (20, False),
        (15, None),
        (40, True),
    )
    keyed_df = changes.generate_keys(
        new_df, table("key bigint", *used), "key", ["seq"], only=col("wanted")
    )
    assert dict(to_tuples(keyed_df.select("seq", "key"))) == {
        10: first,
        15: None,
        20: None,
        30: first + 1,
        40: first + 2,
    }


def test_update_preserves_column_type_and_skips_null_conditions(table):
    rooms_df = table(
        "hotel int, price decimal(15,2)", (5, "10.25"), (5, "-10.25"), (None, "10.25")
    )
    updated_df = changes.update_where(
        rooms_df, col("hotel") == 5, price=col("price") * lit(Decimal("1.14"))
    )
    assert updated_df.dtypes == rooms_df.dtypes
    assert [str(price) for _, price in to_tuples(updated_df)] == [
        "11.69",
        "-11.69",
        "10.25",
    ]


def test_update_from_source_can_set_null(table):
    target_df = table("key int, bill int", (1, 10), (2, 20), (3, 30))
    updated_df = changes.update_from(
        target_df, table("key int, bill int", (1, None), (2, 5), (9, 9)), "key"
    )
    assert to_multiset(updated_df) == to_multiset([(1, None), (2, 5), (3, 30)])


def test_update_members_updates_once_despite_duplicate_keys(table):
    target_df = table("key int, n int", (1, 0), (2, 0))
    updated_df = changes.update_members(
        target_df, table("key int", 1, 1, None), "key", n=col("n") + 1
    )
    assert to_multiset(updated_df) == to_multiset([(1, 1), (2, 0)])


def test_delete_keeps_rows_where_condition_is_null(table):
    assert to_multiset(
        changes.delete_where(table("key int", 47, 1, None), col("key") == 47)
    ) == to_multiset([(1,), (None,)])


def test_upsert_merges_only_keys_present_in_source(table):
    target_df = table(
        "key string, n int", ("a", 1), ("a", None), ("b", 1), ("b", 1), (None, 7)
    )
    merged_df = changes.upsert_sums(
        target_df,
        table("key string, n int", ("a", 2), ("a", 3), ("c", 4)),
        ["key"],
        "n",
    )
    assert to_multiset(merged_df) == to_multiset(
        [("a", 6), ("b", 1), ("b", 1), (None, 7), ("c", 4)]
    )


def test_reports_first_violation_and_excludes_rejected_rows_from_unique_check(table):
    table_spec = Table(
        "things",
        "thing",
        "key int, name string, size int, owner int",
        required=["size"],
        checks=["size > 0"],
        references={"owner": "owners"},
    )
    cases = {
        (1, "a", None, 9): "not_null",
        (2, "a", 0, 9): "check",
        (3, "a", 1, 9): "foreign_key",
        (4, "a", 1, None): None,
        (5, "a", 1, 1): "unique",
        (6, None, 1, 1): None,
        (7, None, 1, 1): "unique",
        (8, "taken", 1, 1): "unique",
    }
    validated_df = validate_rows(
        table(table_spec.columns, *cases),
        table_spec,
        {"owners": table("owner_id int", 1)},
    )
    validated_df = reject_duplicates(
        validated_df, ["name"], "key", "unique", taken=table("name string", "taken")
    )
    assert {row[:-1]: row[-1] for row in to_tuples(validated_df)} == cases
