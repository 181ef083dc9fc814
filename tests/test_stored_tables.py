"""Tests for the tables that write jobs persist, in addition to the rows they return."""

from collections import Counter
from decimal import Decimal
from importlib import import_module

import pytest
from pyspark.sql.functions import col, explode, inline

from opsmart import Lake, Version
from opsmart.airline import changes as airline
from opsmart.bakery import changes as bakery
from opsmart.hotel import changes as hotel
from opsmart.hotel.database import create_database
from opsmart.jobs import all_jobs
from opsmart.plans.publishing import REPORTS_BY_BUSINESS
from opsmart.quality.checks import check_foreign_key, check_primary_key, check_row_rules
from opsmart.rental import changes as rental
from opsmart.repair import changes as repair
from opsmart.repair.costs import job_cost
from opsmart.sources.versions import quarantine_table_name
from tests.support import one_at_a_time
from tests.support.lakes import asset, call, person, read_lake, spares
from tests.support.spark import to_multiset, to_tuples


def column(df, name):
    return [value for (value,) in to_tuples(df.select(name))]


@pytest.mark.parametrize("business", REPORTS_BY_BUSINESS)
def test_create_database_ensures_schema_completeness_and_referential_integrity(
    spark, dirty_lake, tmp_path, business
):
    database = import_module(f"opsmart.{business}.database")
    lake = Lake(spark, dirty_lake)
    database.create_database(spark, lake, tmp_path)
    version = Version(spark, tmp_path)

    def get_keys(table_name):
        df = (
            version.read(table_name)
            if table_name in version.roles()
            else lake[table_name]
        )
        return set(column(df, df.columns[0]))

    for table in database.TABLES:
        stored_df = spark.read.parquet(version.path(table.name))
        assert stored_df.schema == table.schema
        assert get_keys(table.name) == set(
            column(lake[table.name], table.key)
        ) - get_keys(quarantine_table_name(table.name))
        assert stored_df.count() == len(get_keys(table.name))
        for foreign_key, parent in table.references.items():
            assert set(column(stored_df, foreign_key)) <= get_keys(parent) | {None}
    for link in getattr(database, "LINKS", ()):
        pairs = to_tuples(
            version.read(link.name).select(link.owner.key, link.target.key)
        )
        assert len(set(pairs)) == len(pairs) > 0
        assert {owner for owner, _ in pairs} <= get_keys(link.owner.name)
        assert {target for _, target in pairs} <= get_keys(link.target.name)


@pytest.mark.parametrize(
    ("business", "table"),
    [("hotel", "trips"), ("repair", "repair_jobs"), ("bakery", "feedbacks")],
)
def test_lake_contains_only_accepted_rows_after_build(
    spark, dirty_lake, tmp_path, business, table
):
    database = import_module(f"opsmart.{business}.database")
    raw = Lake(spark, dirty_lake)
    database.create_database(spark, raw, tmp_path)
    clean = raw.after(tmp_path)
    version = Version(spark, tmp_path)
    for check in (check_foreign_key, check_row_rules):
        before, after = (
            check(spark, lake).filter(col("table_name") == table).count()
            for lake in (raw, clean)
        )
        assert before > 0 == after
    for link in database.LINKS:
        owner_df = clean[link.owner.name]
        assert owner_df.dtypes == raw[link.owner.name].dtypes
        entries_df = (
            owner_df.select(explode(link.entries)) if link.entries else clean[link.name]
        )
        assert entries_df.count() == version.read(link.name).count()


def test_orders_and_order_lines_pass_quality_checks_after_build(
    spark, dirty_lake, tmp_path
):
    raw = Lake(spark, dirty_lake)
    all_jobs()["repair.create_database"](spark, raw, tmp_path)
    clean = raw.after(tmp_path)
    version = Version(spark, tmp_path)
    for check in (check_foreign_key, check_primary_key, check_row_rules):
        violations = (check(spark, lake) for lake in (raw, clean))
        before, after = (
            df.filter(df[0].isin("repair_orders", "order_lines")).count()
            for df in violations
        )
        assert before > 0 == after
    assert clean["repair_orders"].dtypes == raw["repair_orders"].dtypes
    assert clean["repair_orders"].count() == version.read("orders").count()
    assert to_multiset(
        clean["repair_orders"].select("order_id", inline("order_lines"))
    ) == to_multiset(clean["order_lines"])


def test_stores_only_first_valid_entry_per_guest(
    spark, dirty_lake, make_lake, tmp_path
):
    tables = read_lake(dirty_lake)
    trip = next(
        row
        for row in tables["trips"]
        if row["book_date"] < row["arrival_date"] < row["return_date"]
    )
    account = person(
        "customer", 1, first_name="A", last_name="B", birth_date=trip["book_date"]
    )
    guests = [
        {"email": account["email"], "luggage": luggage} for luggage in (None, -1, 4, 2)
    ]
    create_database(
        spark,
        make_lake(people=[account], trips=[trip | {"room_id": None, "guests": guests}]),
        tmp_path,
    )
    version = Version(spark, tmp_path)
    assert column(version.read("guests"), "luggage") == [4]
    rejected_df = version.read(quarantine_table_name("guests")).select(
        "luggage", "outcome"
    )
    assert dict(to_tuples(rejected_df)) == {
        None: "not_null",
        -1: "check",
        2: "primary_key",
    }


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("bakery.load_customers", "customers"),
        ("repair.load_spares", "spares"),
        ("rental.load_rentals", "rentals"),
        ("airline.load_flights", "flights"),
    ],
)
def test_load_appends_accepted_rows_and_quarantines_rejected_payloads(
    spark, dirty_lake, tmp_path, job, table
):
    lake = Lake(spark, dirty_lake)
    outcomes = to_tuples(all_jobs()[job](spark, lake, tmp_path))
    key = lake[table].columns[0]
    payloads = {row["seq"]: row["payload"] for row in read_lake(dirty_lake)["requests"]}
    new_keys = [row[2] for row in outcomes if row[1] == "accepted"]
    rejected = [
        (seq, payloads[seq], outcome)
        for seq, outcome, *_ in outcomes
        if outcome != "accepted"
    ]

    assert {"accepted", "malformed", "type", "check", "foreign_key"} <= {
        row[1] for row in outcomes
    }
    assert Counter(column(lake.after(tmp_path)[table], key)) == Counter(
        column(lake[table], key) + new_keys
    )
    assert to_multiset(
        Version(spark, tmp_path).read(quarantine_table_name(table))
    ) == to_multiset(rejected)


def test_submit_feedback_enforces_limit_and_truncates_text(spark, make_lake, tmp_path):
    existing = [{"feedback_id": key, "customer_id": 1} for key in (4, 6, 6)]
    requests = [
        call("send_feedback", seq, person_id=1, amount=Decimal(9), note="é" * 300)
        for seq in (2, 1)
    ]
    lake = Lake(
        spark,
        make_lake(
            people=[person("customer", 1)], feedbacks=existing, requests=requests
        ),
    )
    assert to_multiset(bakery.submit_feedback(spark, lake, tmp_path)) == to_multiset(
        [(1, "accepted", 7), (2, bakery.OVER_LIMIT, None)]
    )
    inserted_df = lake.after(tmp_path)["feedbacks"].exceptAll(lake["feedbacks"])
    assert to_tuples(inserted_df) == [(7, None, 1, Decimal(9), "é" * 255)]


def test_product_delete_cascades_only_to_its_links_and_feedback(
    spark, make_lake, tmp_path
):
    lake = make_lake(
        assets=[
            asset("product", 1, ingredients=["a"]),
            asset("product", 2, ingredients=["a", "a", None]),
        ],
        feedbacks=[
            {"feedback_id": key, "product_id": product}
            for key, product in enumerate([1, 2, 9, None])
        ],
        requests=[
            call("delete_product", seq, asset_id=product)
            for seq, product in enumerate([1, 1, 9, None])
        ],
    )
    bakery.delete_products(spark, lake, tmp_path)
    version = Version(spark, tmp_path)
    assert column(version.read("products"), "product_id") == [2]
    assert to_multiset(version.read("product_ingredients")) == to_multiset(
        [(2, "a"), (2, "a"), (2, None)]
    )
    assert Counter(column(version.read("feedbacks"), "product_id")) == Counter(
        [2, 9, None]
    )


def test_bakery_journal_matches_sequential_replay(spark, any_lake):
    assert to_multiset(bakery.apply_journal(spark, any_lake)) == to_multiset(
        one_at_a_time.replay_bakery_journal(read_lake(any_lake))
    )


def test_product_delete_frees_quota_only_for_later_feedback(spark, make_lake):
    lake = make_lake(
        people=[person("customer", 1)],
        assets=[asset("product", 1), asset("product", 2)],
        feedbacks=[
            {"feedback_id": key, "customer_id": 1, "product_id": 1 + key // 2}
            for key in range(4)
        ],
        requests=[
            call("delete_product", 2, asset_id=1),
            *(
                call("send_feedback", seq, person_id=1, asset_id=2, amount=Decimal(seq))
                for seq in (1, 3, 4)
            ),
        ],
    )
    assert to_tuples(bakery.apply_journal(spark, lake)) == [(2, 3, 1, Decimal(3))]


def test_ordered_vehicle_moves_match_sequential_replay(spark, any_lake, tmp_path):
    outcomes, offices = one_at_a_time.move_vehicles_in_order(read_lake(any_lake))
    assert to_multiset(
        rental.move_vehicles_in_order(spark, any_lake, tmp_path)
    ) == to_multiset(outcomes)
    assert (
        dict(
            to_tuples(
                Version(spark, tmp_path)
                .read("vehicles")
                .select("vehicle_id", "office_id")
            )
        )
        == offices
    )


def test_batch_vehicle_moves_respect_office_capacity(spark, dirty_lake, tmp_path):
    lake = Lake(spark, dirty_lake)
    rental.move_vehicles(spark, lake, tmp_path)
    before, after = (
        Counter(column(state["vehicles"], "office_id"))
        for state in (lake, lake.after(tmp_path))
    )
    assert before != after and before.total() == after.total()
    for office_id, capacity in to_tuples(
        lake["offices"].select("office_id", "parking_places").dropna()
    ):
        assert after[office_id] <= max(capacity, before[office_id])


def test_rental_updates_with_negative_mileage_are_quarantined(
    spark, dirty_lake, tmp_path
):
    lake = Lake(spark, dirty_lake)
    rental.merge_updates(spark, lake, tmp_path)
    requests = one_at_a_time.calls_in_order(read_lake(dirty_lake), "update_rental")
    invalid_seqs = [
        row["seq"]
        for row in requests
        if ((row["new_row"] or {}).get("total_mileage") or 0) < 0
    ]
    assert (
        sorted(
            column(
                Version(spark, tmp_path).read(quarantine_table_name("rentals")), "seq"
            )
        )
        == invalid_seqs
    )
    unchanged_dfs = [
        state["rentals"].drop("bill", "total_mileage")
        for state in (lake, lake.after(tmp_path))
    ]
    assert to_multiset(unchanged_dfs[0]) == to_multiset(unchanged_dfs[1])


def test_balance_debits_reconcile_with_new_ticket_prices(spark, dirty_lake, tmp_path):
    def sum_balance_and_tickets(state):
        balances_df = state["customers"].select(
            "customer_id", col("balance").alias("price")
        )
        return (
            balances_df.union(state["tickets"].select("customer_id", "price"))
            .groupBy("customer_id")
            .sum("price")
        )

    lake = Lake(spark, dirty_lake)
    sold_count = (
        airline.purchase_tickets(spark, lake, tmp_path)
        .filter("outcome = 'accepted'")
        .count()
    )
    assert (
        lake.after(tmp_path)["tickets"].count() - lake["tickets"].count()
        == sold_count
        > 0
    )
    assert to_multiset(sum_balance_and_tickets(lake.after(tmp_path))) == to_multiset(
        sum_balance_and_tickets(lake)
    )


@pytest.mark.parametrize("job", [repair.place_orders, repair.apply_journal])
def test_placing_orders_updates_orders_lines_and_job_cost(
    spark, make_lake, tmp_path, job
):
    lake = make_lake(
        assets=[
            asset("spare", 1, price=Decimal(10)),
            asset("spare", 2, price=Decimal(1)),
        ],
        repair_jobs=[{"job_id": 1}, {"job_id": 2}],
        repair_orders=[
            {
                "order_id": 5,
                "job_id": 1,
                "order_lines": spares(("C1", 1), ("C1", None), ("C2", 1)),
            }
        ],
        requests=[
            *(
                call("place_order", seq, job_id=key, name="C1", quantity=3)
                for seq, key in enumerate([1, 2, 2])
            ),
            call("get_cost", 9, job_id=2),
        ],
    )
    job(spark, lake, tmp_path)
    updated_lake = Lake(spark, lake).after(tmp_path)
    assert to_multiset(updated_lake["orders"]) == to_multiset(
        [(5, 1, None, None), (6, 2, None, False)]
    )
    assert to_multiset(updated_lake["order_lines"]) == to_multiset(
        [(5, "C1", 4), (5, "C2", 1), (6, "C1", 6)]
    )
    assert to_tuples(job_cost(spark, updated_lake)) == [(9, 2, Decimal(10))]


def test_hotel_journal_matches_switch_rooms_then_cancel_trips(
    spark, dirty_lake, tmp_path
):
    lake = Lake(spark, dirty_lake)
    hotel.apply_journal(spark, lake, tmp_path / "both")
    hotel.switch_rooms(spark, lake, tmp_path / "switched")
    hotel.cancel_trips(spark, lake.after(tmp_path / "switched"), tmp_path / "cancelled")
    combined_df, sequential_df = (
        lake.after(tmp_path / name)["trips"] for name in ("both", "cancelled")
    )
    assert to_tuples(combined_df.orderBy("trip_id")) == to_tuples(
        sequential_df.orderBy("trip_id")
    )
    unchanged_dfs = [
        df.drop("room_id", "cancel_date").orderBy("trip_id")
        for df in (combined_df, lake["trips"])
    ]
    assert to_tuples(unchanged_dfs[0]) == to_tuples(unchanged_dfs[1])
