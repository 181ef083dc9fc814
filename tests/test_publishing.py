"""Tests for report publishing, and expected tables for each business's end-to-end run."""

import json
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from opsmart import Lake, Version
from opsmart.jobs import all_jobs
from opsmart.plans.publishing import (
    ROWS_TABLE,
    publish_reports,
    get_reports,
    store_reports,
)
from opsmart.statements import get_sql_statement
from tests.support.lakes import asset, lookup, person, read_lake, run_sql, spares
from tests.support.spark import to_multiset, configured, get_physical_plan, to_tuples


def fail_on_report_commit(patch, report_name):
    original_commit = Version.commit

    def failing_commit(version, **tables):
        if version.folder.path.endswith(report_name):
            raise InterruptedError
        original_commit(version, **tables)

    patch.setattr(Version, "commit", failing_commit)


def test_restart_keeps_committed_reports_and_writes_manifest_last(
    spark, dirty_lake, tmp_path
):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        fail_on_report_commit(patch, "airline_top_carriers")
        publish_reports(spark, dirty_lake, tmp_path, businesses=["airline"])
    committed_path = Version(spark, tmp_path / "airline_delayed_flights").path(
        ROWS_TABLE
    )
    assert not list(tmp_path.glob("manifest*"))

    resumed = publish_reports(spark, dirty_lake, tmp_path, businesses=["airline"])
    assert to_multiset(resumed) == to_multiset(
        publish_reports(spark, dirty_lake, businesses=["airline"])
    )
    assert (
        Version(spark, tmp_path / "airline_delayed_flights").path(ROWS_TABLE)
        == committed_path
    )


@pytest.mark.parametrize(
    ("business", "column", "scans"),
    [
        ("bakery", "rate", 3),
        ("hotel", "guests", 3),
        ("repair", "order_lines", 5),
        ("rental", "card_validity", 1),
    ],
)
def test_shared_report_step_is_computed_once(
    spark, dirty_lake, monkeypatch, business, column, scans
):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    with configured(spark, {"spark.sql.maxMetadataStringLength": 2_000}):
        publish_reports(spark, dirty_lake, businesses=[business])
    assert (
        len(
            re.findall(
                rf"{re.escape(dirty_lake)}/.*ReadSchema: .*\b{column}:",
                "\n".join(plans),
            )
        )
        == scans
    )


def test_interrupted_run_leaves_only_reports_and_restart_preserves_row_order(
    spark, dirty_lake, tmp_path, many_ranges
):
    reports = get_reports(["bakery"])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        fail_on_report_commit(patch, "bakery_frequent_reviewers")
        publish_reports(spark, dirty_lake, tmp_path, businesses=["bakery"])
    assert {path.name for path in tmp_path.iterdir()} == reports.keys() - {
        "bakery_frequent_reviewers"
    }

    publish_reports(spark, dirty_lake, tmp_path, businesses=["bakery"])
    stored = pq.read_table(
        Version(spark, tmp_path / "bakery_frequent_reviewers").path(ROWS_TABLE)
    )
    assert to_tuples(stored) == to_tuples(
        run_sql(dirty_lake, get_sql_statement(reports["bakery_frequent_reviewers"]))
    )


def test_publishing_uses_shuffled_hash_join_for_small_partitions_and_restores_config(
    spark, tmp_path
):
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

    def build_report(session, lake):
        joined_df = session.range(100).join(session.range(50, 200), "id")
        assert len(
            to_tuples(joined_df)
        ) == 50 and "ShuffledHashJoin" in get_physical_plan(joined_df)
        assert session.conf.get(advisory_size_key) == "1m"
        return joined_df

    session = spark.newSession()
    with configured(
        session, {"spark.sql.autoBroadcastJoinThreshold": -1, advisory_size_key: "1m"}
    ):
        original_conf = session.conf.getAll
        store_reports(Lake(session, {}), {"overlap": build_report}, str(tmp_path))
        assert session.conf.getAll == original_conf


@pytest.mark.parametrize("businesses", [[], ["florist"]])
def test_publishing_rejects_empty_or_unknown_businesses(spark, dirty_lake, businesses):
    with pytest.raises(ValueError):
        publish_reports(spark, dirty_lake, businesses=businesses)


def run_reference_sql(lake, job_name):
    return run_sql(lake, get_sql_statement(all_jobs()[job_name])).to_pylist()


def expected_loaded_rows(lake, job_name, *id_fields, journal="requests"):
    """Yield (row, payload) for each row the load's reference SQL accepts, adding `id_fields` from the payload."""
    payloads = {row["seq"]: row["payload"] for row in read_lake(lake)[journal]}
    for row in run_reference_sql(lake, job_name):
        if row.pop("outcome") == "accepted":
            payload = json.loads(payloads[row.pop("seq")])
            yield row | {
                name: payload.get(name) and int(payload[name]) for name in id_fields
            }, payload


def expected_hotel_tables(lake, tables):
    removed_emails = {
        row["email"]
        for row in tables["people"]
        if (row["kind"], row["person_id"]) == ("customer", 47)
    }

    def reprice(row):
        if (
            row["kind"] != "room"
            or row["site_id"] not in (5, 7, 9)
            or row["price"] is None
        ):
            return row
        return row | {
            "price": (row["price"] * Decimal("1.14")).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
        }

    def remove_guests(trip):
        guests = [
            guest
            for guest in trip["guests"] or []
            if not guest or guest["email"] not in removed_emails
        ]
        return trip | {"guests": guests}

    return {
        "assets": list(map(reprice, tables["assets"])),
        "trips": list(map(remove_guests, tables["trips"])),
    }


def expected_bakery_tables(lake, tables):
    other_lookups = [row for row in tables["lookups"] if row["kind"] != "distributor"]
    distributors = [
        lookup(
            "distributor",
            row["distributor_id"],
            row["name"],
            parent_id=row["country_id"],
        )
        for row in run_reference_sql(lake, "bakery.add_distributors")
    ]
    customers = [
        person(
            "customer",
            row.pop("person_id"),
            **row,
            last_name=payload.get("last_name"),
            gender=payload.get("gender"),
        )
        for row, payload in expected_loaded_rows(
            lake, "bakery.load_customers", "country_id"
        )
    ]
    # No ingredient references an imported distributor, so any unused key works.
    distributors += [
        lookup("distributor", 2**50 + index, row["name"], parent_id=row["country_id"])
        for index, (row, _) in enumerate(
            expected_loaded_rows(lake, "bakery.load_distributors", journal="imports")
        )
    ]
    return {
        "lookups": other_lookups + distributors,
        "people": tables["people"] + customers,
    }


def expected_repair_tables(lake, tables):
    renames = {"serial_number": "code", "vendor_id": "supplier_id"}
    new_spares = [
        asset("spare", 0, description=payload.get("description"))
        | {renames.get(key, key): row[key] for key in row}
        for row, payload in expected_loaded_rows(
            lake, "repair.load_spares", "vendor_id"
        )
    ]
    clients = expected_loaded_rows(lake, "repair.load_clients", journal="imports")
    lines = [
        row
        for row, _ in expected_loaded_rows(lake, "repair.load_lines", journal="imports")
    ]

    def append_lines(parent, kind, key, column):
        child_lines = [
            line
            for line in lines
            if (line["kind"], line["parent_id"]) == (kind, parent[key])
        ]
        new_entries = [
            (line["serial_number"], line["quantity"]) for line in child_lines
        ]
        return parent | {column: (parent[column] or []) + spares(*new_entries)}

    return {
        "assets": tables["assets"] + new_spares,
        "people": tables["people"]
        + [person("customer", row.pop("person_id"), **row) for row, _ in clients],
        "repair_jobs": [
            append_lines(job, "insert_need", "job_id", "spares_needed")
            for job in tables["repair_jobs"]
        ],
        "repair_orders": [
            append_lines(order, "insert_order_line", "order_id", "order_lines")
            for order in tables["repair_orders"]
        ],
    }


def expected_rental_tables(lake, tables):
    fields = (
        "client_id",
        "town_id",
        "vehicle_id",
        "collection_office_id",
        "return_office_id",
        "total_mileage",
    )
    models = expected_loaded_rows(lake, "rental.load_models", journal="imports")
    columns = ("name", "manufacturer", "seats", "car_class", "consumption")
    new_models = [
        lookup("car_model", row["model_id"], **{name: row[name] for name in columns})
        for row, _ in models
    ]
    return {
        "rentals": tables["rentals"]
        + [
            row for row, _ in expected_loaded_rows(lake, "rental.load_rentals", *fields)
        ],
        "lookups": [
            row | {"car_class": "Luxury"} if (row["consumption"] or 0) > 20 else row
            for row in tables["lookups"] + new_models
        ],
    }


def expected_airline_tables(lake, tables):
    fields = ("origin_airport_id", "destination_airport_id", "airline_id")
    return {
        "flights": tables["flights"]
        + [
            row
            for row, _ in expected_loaded_rows(lake, "airline.load_flights", *fields)
        ],
        "tickets": tables["tickets"]
        + [
            row
            for row, _ in expected_loaded_rows(
                lake, "airline.load_tickets", journal="imports"
            )
        ],
    }
