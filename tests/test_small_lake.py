"""Test every analysis and housekeeping job on a small synthetic lake against hand-computed results.

ID 99 is a dangling reference wherever it appears, and two statuses share the name 'completed'.
"""

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from opsmart import Lake, Version
from opsmart.analyses.connections import closed_not_completed
from opsmart.housekeeping.stand_ins import add_missing_customers
from opsmart.jobs import all_jobs
from opsmart.sources.versions import quarantine_table_name
from tests.support.ahead import run_ahead
from tests.support.lakes import asset, call, lookup, person, spares, write_lake
from tests.support.spark import to_multiset, to_tuples


def apr(day, hour=None):
    """Return a date in April 2017, or a datetime if `hour` is given. The as-of date is Monday the 24th."""
    return date(2017, 4, day) if hour is None else datetime(2017, 4, day, hour)


def rows(columns, *values):
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def guests(*person_ids):
    return [{"email": f"{person_id}@example.test"} for person_id in person_ids]


PREVIOUS_YEAR_END = datetime(2016, 12, 31, 23)

TABLES = {
    "lookups": [
        lookup("town", 1, country_code="BG"),
        lookup("town", 2, country_code="DE"),
        lookup("vendor", 3, "Bolts"),
        lookup("car_model", 4, "Mini", manufacturer="Aro", seats=4, car_class="Small"),
        lookup("car_model", 5, "Maxi", manufacturer="Aro", seats=7, car_class="Van"),
        lookup("airport", 6, "North"),
        lookup("airport", 7, "South"),
        lookup("airline", 8),
        lookup("category", 9),
        lookup("status", 10, "waiting"),
        lookup("status", 11, "completed"),
        lookup("status", 12, "completed"),
    ],
    "people": [
        person(
            "customer",
            1,
            first_name="Ann",
            last_name="Lee",
            phone="0012345",
            username="1ann",
            town_id=1,
        )
        | {"birth_date": date(1990, 12, 31), "age": 26, "card_validity": apr(23, 23)},
        person("customer", 2, last_name="Oz", phone="n/a", username="o2z", town_id=2)
        | {"birth_date": date(1990, 1, 1), "age": 25, "card_validity": apr(24, 0)},
        person("employee", 3),
        person("employee", 4),
    ],
    "assets": [
        asset(
            "product",
            1,
            name="Sourdough",
            price=D("2.5"),
            ingredients=["C4", "C4", None],
        ),
        asset("product", 2, name="Bun", price=D(1)),
        asset("product", 3),
        asset("ingredient", 4, name="Rye"),
        asset("ingredient", 5, name="Oat"),
        asset("spare", 6, price=D("10.10"), supplier_id=3, stock_qty=21),
        asset("spare", 7, price=D(2), supplier_id=99, stock_qty=5),
        asset("spare", 8, price=D(7), stock_qty=-1),
        asset("office", 9, town_id=1, parking_places=5),
        asset("office", 10, town_id=99),
        asset("vehicle", 11, site_id=9, model_id=4),
        asset("vehicle", 12, site_id=9, model_id=4),
        asset("vehicle", 13, site_id=9, model_id=5),
        asset("vehicle", 14, model_id=5),
        asset("vehicle", 15, site_id=99, model_id=99),
        asset("hotel", 16, town_id=2, base_rate=D(5)),
        asset("room", 17, site_id=16, beds=2, price=D(30)),
        asset("room", 18, site_id=16, beds=2, price=D(20)),
        asset("room", 19, site_id=16, beds=3, price=D(10)),
        asset("room", 20, beds=1, price=D(50)),
    ],
    "feedbacks": rows(
        "feedback_id product_id customer_id rate description",
        (1, 1, 1, D(9), "So FRESH"),
        (1, 1, 1, D(9), "So FRESH"),
        (2, 1, 1, D(11), "stale"),
        (3, 1, 99, None, None),
        (4, None, 2, D(-1), None),
    ),
    "repair_jobs": rows(
        "job_id model_id status mechanic_id issue_date finish_date spares_needed",
        (1, 1, "Finished", 5, apr(10), apr(8), spares(("C6", 9))),
        (2, 1, "Pending", 5, apr(10), apr(20), spares(("C6", 5), ("C7", 1))),
        (3, 2, "Pending", 5, apr(10), None, spares(("C7", 4), ("X", 1))),
        (4, 2, None, None, apr(10), apr(11), None),
    ),
    "repair_orders": rows(
        "order_id job_id issue_date delivered order_lines",
        (1, 2, None, True, spares(("C6", 2), ("C7", 1))),
        (2, 4, apr(22), False, spares(("X", 3), ("C1", 1))),
        (3, 99, apr(23), False, None),
    ),
    "rentals": rows(
        "rental_id client_id town_id vehicle_id collection_date collection_office_id return_date return_office_id "
        "bill total_mileage",
        (1, 1, 1, 11, apr(1, 23), 9, apr(4, 1), 10, D("100.50"), 100),
        (2, 1, 1, 12, apr(5, 8), 9, apr(5, 18), 99, D(20), 10),
        (3, 2, 99, 13, PREVIOUS_YEAR_END, 9, datetime(2017, 1, 1), None, None, None),
    ),
    "issue_reports": rows(
        "report_id category_id status_id open_date close_date description employee_id",
        (1, 9, 10, apr(1, 23), apr(2, 1), "a", None),
        (2, 9, 12, apr(3, 0), apr(3, 9), "b", 4),
        (3, 9, 10, apr(20, 0), None, "c", 3),
        (4, 9, 10, apr(21, 0), None, "d", 99),
        (5, 9, 10, apr(21, 0), None, "e", 99),
        (6, 99, 10, PREVIOUS_YEAR_END, None, "f", 3),
    ),
    "flights": rows(
        "flight_id departure_time arrival_time status origin_airport_id destination_airport_id airline_id",
        (1, apr(23, 8), apr(23, 9), "Departing", 6, 7, 8),
        (2, apr(23, 22), apr(24, 0), "Departing", 6, 7, 8),
        (3, apr(25, 8), apr(25, 9), None, 7, 6, 8),
        (4, apr(26, 8), apr(26, 9), "Delayed", 6, 99, None),
    ),
    "tickets": rows(
        "ticket_id price seat_class seat customer_id flight_id",
        (1, D(10), "First", "1A", 1, 1),
        (1, D(10), "First", "1A", 1, 1),
        (2, D(5), "First", "1A", 1, 1),
        (3, D(5), "First", "1A", 3, 2),
        (4, D(7), None, "2B", 99, None),
    ),
    "trips": rows(
        "trip_id room_id arrival_date return_date cancel_date guests",
        (1, 17, apr(21), apr(24), None, guests(1, 2, 99)),
        (2, 18, apr(24), apr(25), apr(1), guests(1)),
        (3, 19, apr(1), apr(3), None, None),
        (4, 20, apr(1), apr(9), None, guests(2)),
    ),
    "requests": [
        call("insert_flight", 1, payload='{"departure_time": "2017-04-24  1:00 PM"}'),
        call("insert_flight", 2, payload='{"departure_time": "soon"}'),
    ],
}

PARAMETERS = {
    "frequent_flyers": {"at_least": 2},
    "largest_bills": {"count": 1},
    "read_table": {"name": "vendors"},
    "shelf_labels": {"width": 4},
    "slowest_models": {"count": 2},
}

EXPECTED_ORDERED = {
    "job_stages": [("Pending", 1, 2), ("In Progress", 2, 0), ("Finished", 3, 1)],
    "largest_bills": [(1, 1, D("100.50"))],
    "longest_trips": [
        (1, 1, "Ann Lee", 3, 2),
        (1, 2, "Ann Lee", 1, 3),
        (2, 1, " Oz", 3, 2),
        (2, 4, " Oz", 8, 1),
    ],
    "price_list": [
        (None, 1, 50, 20),
        (16, 3, 10, 19),
        (16, 2, 20, 18),
        (16, 2, 30, 17),
    ],
    "shortest_trips": [
        (1, 1, "Ann Lee", 3, 2),
        (1, 2, "Ann Lee", 1, 1),
        (2, 1, " Oz", 3, 2),
        (2, 4, " Oz", 8, 3),
    ],
    "slowest_models": [(1, 1), (2, 1)],
    "work_queue": [(6, 99, "f"), (3, 9, "c"), (4, 9, "d"), (5, 9, "e")],
}

EXPECTED_UNORDERED = {
    # Joins
    "closed_not_completed": [(1, 10, apr(2, 1))],
    "customer_spend": [(1, 15, D("120.50")), (2, 0, 0)],
    "fleet_list": [
        (11, "Aro", "Mini", 4),
        (12, "Aro", "Mini", 4),
        (13, "Aro", "Maxi", 7),
        (14, "Aro", "Maxi", 7),
    ],
    "flight_takings": [
        (1, "Departing", 15),
        (2, "Departing", 5),
        (3, None, 0),
        (4, "Delayed", 0),
    ],
    "free_rooms_on": [(18, 16, 2), (19, 16, 3), (20, None, 1)],
    "frequent_flyers": [(1, "Ann Lee", "1@example.test")],
    "idle_vehicles": [(14, None), (15, 99)],
    "ingredients_in_use": [(4, "Rye")],
    "office_occupancy": [(9, None, 5, 3), (10, None, None, 0)],
    "route_balance": [(6, 7, 2, 1), (7, 6, 1, 2), (6, 99, 1, 0)],
    "spare_catalogue": [
        (6, "C6", D("10.10"), "Bolts"),
        (7, "C7", 2, None),
        (8, "C8", 7, None),
    ],
    "timetable": [
        (1, apr(23, 8), "North", "South"),
        (2, apr(23, 22), "North", "South"),
        (3, apr(25, 8), "South", "North"),
    ],
    "travel_flows": [("BG", "DE", 2), ("DE", "DE", 1)],
    "untimely_orders": [(2, 4, apr(22), apr(10), apr(11))],
    # Extracts
    "announced_departures": [
        (1, "2017-04-24  1:00 PM", apr(24, 13)),
        (2, "soon", None),
    ],
    "boarding_labels": [
        (1, "Flight 1, seat 1A, class First"),
        (2, "Flight 1, seat 1A, class First"),
        (3, "Flight 2, seat 1A, class First"),
        (4, "Flight , seat 2B, class "),
    ],
    "booking_confirmations": [
        (1, "2017-04-21", "04-21-2017"),
        (2, "2017-04-24", "04-24-2017"),
        (3, "2017-04-01", "04-01-2017"),
        (4, "2017-04-01", "04-01-2017"),
    ],
    "daily_mileage": [(1, 33), (2, None), (3, None)],
    "expired_cards": [(1, apr(23, 23), apr(24))],
    "issue_ages": [(1, 1), (2, 0), (3, 4), (4, 3), (5, 3), (6, 114)],
    "job_board": [
        (1, "Finished", apr(8), 1),
        (2, "Pending", apr(20), 2),
        (3, "Pending", apr(24), 2),
        (4, "Unknown", apr(11), 0),
    ],
    "masked_contacts": [(1, "AL", "2345"), (2, "O", "n/a")],
    "nightly_quotes": [(1, 95, 60), (2, 25, 0), (3, 25, 10)],
    "numeric_phones": [(1, "0012345", 12345), (2, "n/a", None)],
    "shelf_labels": [(1, "Sour", "2.50"), (2, "Bun", "1.00"), (3, None, None)],
    "stale_ages": [(2, 25, 27)],
    "whole_bills": [(1, 100, 101), (2, 20, 20)],
    # Rankings
    "busiest_days": [(apr(23), 2)],
    "category_leads": [(9, 3, 1)],
    "dearest_rooms": [(16, 17, 30), (16, 18, 20)],
    "last_hires": [(1, 12), (2, 13)],
    "mechanic_specialities": [(5, 1, 2)],
    "price_ranks": [(1, D("2.5"), 2, 1), (2, 1, 1, 2)],
    # Filters
    "backdated_jobs": [(1, apr(10), apr(8))],
    "closed_unassigned": [(1, 9, apr(2, 1))],
    "contradictory_jobs": [(2, "Pending", apr(20))],
    "daily_rates": [(1, 1, 3, D("33.5")), (2, 1, 0, None), (3, 2, 1, None)],
    "feedback_matching": [(1, 1, "So FRESH")],
    "numbered_usernames": [(1, "1ann", 1, None)],
    "stays_on": [(1, 17, apr(21), apr(24))],
    "stock_levels": [(6, 21, "ample"), (7, 5, "low"), (8, -1, "oversold")],
    # Aggregations
    "arrival_seasons": [(91, 2), (111, 1)],
    "category_progress": [(9, 5, 4, 2), (99, 1, 1, 0)],
    "double_sold_seats": [(1, "1A", 2)],
    "feedback_histogram": [(1, 1), (2, 1)],
    "fleet_mix": [(9, "Small", 2, 67), (9, "Van", 1, 33)],
    "mean_fares": [("First", D("6.666666")), (None, 7)],
    "mean_stays": [(16, 2)],
    "monthly_revenue": [(1, apr(1), 2, D("120.50")), (99, date(2016, 12, 1), 1, 0)],
    "order_ageing": [(0, 1), (1, 1)],
    "order_values": [(1, 3, D("22.20"))],
    "product_reach": [(1, 2)],
    "punctuality": [(8, 2, 0, 0, 0, 1)],
    "route_network": [(8, 6, 7), (8, 7, 6)],
    "stock_value": [(2, D("222.10"))],
    "yearly_issues": [(9, 2017, 5), (99, 2016, 1)],
    # Housekeeping
    "add_missing_customers": [
        (1, "Ann", "Lee", "1@example.test"),
        (2, None, "Oz", "2@example.test"),
        (99, None, None, "person-99@unknown.invalid"),
    ],
    "add_missing_jobs": [(99, "Pending", apr(23), None)],
    "add_missing_spares": [(21, "X", 0)],
    "archive_rentals": [
        (*rental.values(), year)
        for rental, year in zip(TABLES["rentals"], (2017, 2017, 2016))
    ],
    "mark_arrived": [(1, "Arrived"), (2, "Departing"), (3, None), (4, "Delayed")],
    "mark_down_overstock": [(6, 21, D("8.59")), (7, 5, 2), (8, -1, 7)],
    "open_drafts": [(4, 3, "C7", 4)],
    "park_returned_vehicles": [(11, 10), (12, 9), (13, 9), (14, None), (15, 99)],
    "purge_off_scale_feedback": [
        (1, 1, 1, 9, "So FRESH"),
        (1, 1, 1, 9, "So FRESH"),
        (3, 1, 99, None, None),
    ],
    "read_table": [(3, "Bolts")],
    "start_supplied_jobs": [
        (1, "Finished"),
        (2, "In Progress"),
        (3, "Pending"),
        (4, None),
    ],
    "top_up_drafts": [(1, "C6", 5), (1, "C7", 1), (2, "X", 3), (2, "C1", 1)],
}

JOBS = {
    job.__name__: job
    for name, job in all_jobs().items()
    if name.startswith(("analyses.", "housekeeping."))
}


@pytest.fixture(scope="module")
def small_lake(spark, tmp_path_factory):
    return write_lake(tmp_path_factory.mktemp("small"), **TABLES)


@pytest.fixture(scope="module")
def answers(request, spark, small_lake):
    with run_ahead(
        request,
        lambda name: to_tuples(
            JOBS[name](spark, small_lake, **PARAMETERS.get(name, {}))
        ),
    ) as results:
        yield results


@pytest.mark.parametrize("name", JOBS)
def test_job_returns_expected_rows(answers, name):
    if name in EXPECTED_ORDERED:
        assert answers[name].result() == EXPECTED_ORDERED[name]
    else:
        assert to_multiset(answers[name].result()) == to_multiset(
            EXPECTED_UNORDERED[name]
        )


def test_all_closed_issues_are_incomplete_when_completed_status_is_missing(
    spark, make_lake
):
    incomplete_df = closed_not_completed(
        spark, make_lake(issue_reports=TABLES["issue_reports"])
    )
    assert to_multiset(incomplete_df.select("report_id")) == to_multiset([(1,), (2,)])


def test_ticket_holder_with_employee_id_is_quarantined(spark, small_lake, tmp_path):
    add_missing_customers(spark, small_lake, tmp_path)
    assert to_tuples(
        Version(spark, tmp_path).read(quarantine_table_name("customers"))
    ) == [(3, "primary_key")]
    assert (
        Lake(spark, small_lake)
        .after(tmp_path)["people"]
        .select("email")
        .dropna()
        .distinct()
        .count()
        == 5
    )
