"""Tests for loading imported rows, using synthetic payloads and hand-computed expected outcomes."""

import json
from datetime import datetime
from decimal import Decimal

import pytest

from opsmart import Lake, Version
from opsmart.airline.database import load_tickets
from opsmart.bakery.database import load_distributors
from opsmart.jobs import all_jobs
from opsmart.rental.database import load_models
from opsmart.repair.database import load_clients, load_lines
from opsmart.sources.schemas import IMPORT_KINDS
from opsmart.sources.versions import quarantine_table_name
from tests.support.lakes import asset, call, lookup, person, spares
from tests.support.spark import to_multiset, to_tuples


def make_import_rows(kind, cases, start_seq=0):
    """Build journal rows from (payload, expected outcome) pairs."""
    return [
        call(kind, seq, payload=json.dumps(payload))
        for seq, (payload, _) in enumerate(cases, start_seq)
    ]


def assert_outcomes(result_df, cases):
    assert to_tuples(result_df.orderBy("seq").select("outcome")) == [
        (outcome,) for _, outcome in cases
    ]


@pytest.mark.parametrize(
    ("job", "kind"),
    [
        ("bakery.load_customers", "insert_customer"),
        ("repair.load_spares", "insert_spare"),
        ("rental.load_rentals", "insert_rental"),
        ("airline.load_flights", "insert_flight"),
        ("repair.load_clients", "insert_client"),
    ],
)
def test_rejects_trailing_content_after_json_object(spark, make_lake, job, kind):
    suffixes = [",{}]", ",{}] junk", ",null]", ',{"seal":"0"}]', "]", ",{}"]
    calls = [
        call(kind, seq, payload='{"first_name":"B"}' + suffix)
        for seq, suffix in enumerate(suffixes)
    ]
    lake = make_lake(**{"imports" if kind in IMPORT_KINDS else "requests": calls})
    assert to_multiset(all_jobs()[job](spark, lake).select("outcome")) == {
        ("malformed",): len(suffixes)
    }


def test_tickets_can_reference_flights_from_the_same_load(spark, make_lake, tmp_path):
    valid_payload = {
        "ticket_id": "007",
        "price": "-1.005",
        "seat": "1A",
        "customer_id": 1,
        "flight_id": "5",
    }
    cases = [
        (valid_payload | {"price": "1000000"}, "type"),
        (valid_payload | {"seat": None}, "not_null"),
        (valid_payload | {"seat_class": "first"}, "check"),
        (valid_payload | {"flight_id": "6"}, "foreign_key"),
        (valid_payload | {"ticket_id": "1"}, "primary_key"),
        (valid_payload, "accepted"),
        (valid_payload | {"ticket_id": "7"}, "primary_key"),
        ([valid_payload], "malformed"),
    ]
    flights = [
        (
            {"flight_id": 5, "departure_time": "20170501", "arrival_time": "20170502"},
            "",
        ),
        ({"flight_id": 6}, ""),
    ]
    tables = {
        "people": [person("customer", 1, balance=Decimal(9))],
        "tickets": [{"ticket_id": 1}],
    }
    lake = make_lake(
        **tables,
        requests=make_import_rows("insert_flight", flights, 5),
        imports=make_import_rows("insert_ticket", cases)
    )
    assert_outcomes(load_tickets(spark, lake, tmp_path), cases)
    updated_lake = Lake(spark, lake).after(tmp_path)
    assert to_tuples(updated_lake["tickets"].filter("ticket_id > 1")) == [
        (7, Decimal("-1.01"), None, "1A", 1, 5)
    ]
    assert to_tuples(updated_lake["flights"].select("flight_id")) == [(5,)]
    assert to_tuples(updated_lake["customers"].select("balance")) == [(9,)]
    assert updated_lake.pending("insert_ticket").isEmpty()


def test_existing_car_models_have_null_production_year(spark, make_lake, tmp_path):
    valid_payload = {
        "manufacturer": "Aro",
        "name": "Mini",
        "production_year": "2005-07-27  1:05 PM",
    }
    cases = [
        (valid_payload | {"production_year": "2005"}, "type"),
        ({"manufacturer": "Aro", "model_name": "Mini"}, "not_null"),
        (valid_payload | {"seats": "-1"}, "check"),
        (valid_payload, "accepted"),
        (valid_payload, "accepted"),
        (None, "malformed"),
    ]
    existing_lookups = [lookup("car_model", 1, "Old"), lookup("town", 8)]
    lake = make_lake(
        lookups=existing_lookups, imports=make_import_rows("insert_car_model", cases)
    )
    assert_outcomes(load_models(spark, lake, tmp_path), cases)
    updated_lake = Lake(spark, lake).after(tmp_path)
    produced_at = datetime(2005, 7, 27, 13, 5)
    models_df = updated_lake["car_models"].select(
        "model_id", "model_name", "production_year"
    )
    assert to_multiset(models_df) == to_multiset(
        [(1, "Old", None), (9, "Mini", produced_at), (10, "Mini", produced_at)]
    )
    assert to_multiset(updated_lake["lookups"].select("lookup_id")) == to_multiset(
        [(1,), (8,), (9,), (10,)]
    )


def test_load_clients_preserves_phones_and_generates_unique_emails(
    spark, make_lake, tmp_path
):
    cases = [
        ({"phone": "012-345-6789"}, "accepted"),
        ({"phone": "012-345-6789 "}, "type"),
        ({}, "accepted"),
    ]
    lake = make_lake(
        people=[person("mechanic", 4)], imports=make_import_rows("insert_client", cases)
    )
    assert_outcomes(load_clients(spark, lake, tmp_path), cases)
    clients_df = Lake(spark, lake).after(tmp_path)["customers"].select("phone", "email")
    assert to_multiset(clients_df) == to_multiset(
        [
            ("012-345-6789", "person-5@unknown.invalid"),
            (None, "person-6@unknown.invalid"),
        ]
    )


def test_load_distributors_rejects_duplicate_names_treating_nulls_as_equal(
    spark, make_lake, tmp_path
):
    cases = [
        ({"name": "Mill", "country_id": "2"}, "foreign_key"),
        ({"name": "Mill", "country_id": "1", "summary": "Flour"}, "accepted"),
        ({"name": "Mill"}, "unique"),
        ({"name": ""}, "accepted"),
        ({}, "unique"),
        ({"name": "Farm", "address_text": "x" * 31}, "type"),
        ("Mill", "malformed"),
    ]
    existing_lookups = [lookup("country", 1), lookup("distributor", 2)]
    lake = make_lake(
        lookups=existing_lookups, imports=make_import_rows("insert_distributor", cases)
    )
    assert_outcomes(load_distributors(spark, lake, tmp_path), cases)
    expected = [
        (2, None, None, None, None),
        (3, "Mill", 1, None, "Flour"),
        (4, "", None, None, None),
    ]
    assert to_multiset(
        Lake(spark, lake).after(tmp_path)["distributors"]
    ) == to_multiset(expected)


def test_load_lines_appends_spares_needed_and_order_lines_with_default_quantity(
    spark, make_lake, tmp_path
):
    need_cases = [
        ({"job_id": 1, "serial_number": "C1"}, "primary_key"),
        ({"job_id": 1, "serial_number": "C2", "quantity": "0"}, "check"),
        ({"job_id": 1, "serial_number": "C2"}, "accepted"),
        ({"job_id": 1, "serial_number": "C2", "quantity": 3}, "primary_key"),
        ({"job_id": 2, "serial_number": "C2", "quantity": 3}, "accepted"),
        ({"order_id": 1, "serial_number": "C2"}, "not_null"),
    ]
    line_cases = [
        ({"order_id": 1, "serial_number": "C2", "quantity": None}, "accepted"),
        ({"order_id": 1, "serial_number": "c1"}, "foreign_key"),
        ({"order_id": 2, "serial_number": "C1"}, "foreign_key"),
        ({"order_id": 1, "serial_number": "C1", "quantity": "1.0"}, "type"),
        (7, "malformed"),
    ]
    lake = make_lake(
        assets=[asset("spare", 1), asset("spare", 2)],
        repair_jobs=[
            {"job_id": 1, "spares_needed": spares(("C1", None))},
            {"job_id": 2},
            {"job_id": 3},
        ],
        repair_orders=[{"order_id": 1}],
        imports=make_import_rows("insert_need", need_cases)
        + make_import_rows("insert_order_line", line_cases, len(need_cases)),
    )
    assert_outcomes(load_lines(spark, lake, tmp_path), need_cases + line_cases)
    updated_lake = Lake(spark, lake).after(tmp_path)
    spares_by_job = dict(
        to_tuples(updated_lake["repair_jobs"].select("job_id", "spares_needed"))
    )
    assert spares_by_job == {
        1: spares(("C1", None), ("C2", 1)),
        2: spares(("C2", 3)),
        3: None,
    }
    assert to_tuples(updated_lake["repair_orders"].select("order_lines")) == [
        (spares(("C2", None)),)
    ]
    assert (
        Version(spark, tmp_path).read(quarantine_table_name("order_lines")).count() == 4
    )
