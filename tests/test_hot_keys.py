"""Tests for full jobs on a single hot key at production block sizes, and for recovery from lost shuffle output."""

import random
from datetime import date
from decimal import Decimal

from pyspark.sql.functions import col, xxhash64

from opsmart.airline.changes import purchase_tickets
from opsmart.bakery.changes import apply_journal
from opsmart.hotel.search import available_room
from opsmart.operators.folds import BLOCK_ROWS
from opsmart.operators.sequences import add_row_numbers, add_running_aggregates
from tests.support import one_at_a_time
from tests.support.lakes import asset, call, person, read_lake
from tests.support.spark import to_multiset, to_tuples

NUM_CALLS = 2 * BLOCK_ROWS + 1_000


def test_single_customer_purchases_across_multiple_blocks(spark, make_lake):
    rng = random.Random(0)
    balance = Decimal("5000000.50")
    prices = [Decimal(rng.randrange(1, 10_000)) / 100 for _ in range(NUM_CALLS)]
    calls = [
        call("buy_ticket", seq, person_id=1, amount=price, seat="1-A")
        for seq, price in enumerate(prices)
    ]
    sales_df = purchase_tickets(
        spark,
        make_lake(people=[person("customer", 1, balance=balance)], requests=calls),
    )
    outcomes_df = sales_df.orderBy("seq").select(
        col("outcome") == "accepted", "balance"
    )
    assert to_tuples(outcomes_df) == list(one_at_a_time.spend(balance, prices))


def test_single_customer_feedback_across_multiple_blocks_with_interleaved_deletes(
    spark, make_lake
):
    def make_request(seq):
        product_id, offset = divmod(seq, 500)
        if offset == 499:
            return call("delete_product", seq, asset_id=product_id)
        return call(
            "send_feedback",
            seq,
            person_id=1,
            asset_id=product_id + rng.randrange(4),
            amount=Decimal(seq % 11),
        )

    rng = random.Random(0)
    products = [asset("product", key) for key in range(NUM_CALLS // 500 + 4)]
    lake = make_lake(
        people=[person("customer", 1)],
        assets=products,
        requests=list(map(make_request, range(NUM_CALLS))),
    )
    expected = one_at_a_time.replay_bakery_journal(read_lake(lake))
    assert sum(added for _, _, added, _ in expected) == 3
    assert to_multiset(apply_journal(spark, lake)) == to_multiset(expected)


def test_single_hotel_room_search_avoids_join_explosion(spark, make_lake):
    count, start_date = 40_000, date(2017, 5, 1)
    days = [
        date.fromordinal(start_date.toordinal() + offset) for offset in range(count)
    ]
    lake = make_lake(
        assets=[
            asset("room", key, site_id=-1, beds=2, price=Decimal(key))
            for key in range(count)
        ],
        trips=[
            {
                "trip_id": n,
                "room_id": n,
                "arrival_date": start_date,
                "return_date": start_date,
            }
            for n in range(9, count)
        ],
        requests=[
            call("find_room", seq, site_id=-1, on_date=day, quantity=1)
            for seq, day in enumerate(days)
        ],
    )
    assert to_multiset(available_room(spark, lake).select("room_id")) == {
        (8,): 1,
        (count - 1,): count - 1,
    }


def test_row_numbers_and_running_totals_are_stable_after_shuffle_output_loss(
    spark, many_ranges
):
    df = spark.range(5_000).select(
        xxhash64("id").alias("seq"), (col("id") % 3).alias("key")
    )
    totals_df = add_running_aggregates(
        add_row_numbers(df, ["seq"], "number"),
        ["key"],
        ["seq"],
        sums={"total": col("number")},
    )
    expected = to_multiset(totals_df)
    for executor in spark._jsc.sc().env().blockManager().master().getStorageStatus():
        spark._jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
            executor.blockManagerId().executorId()
        )
    assert to_multiset(totals_df) == expected
