"""Tests for error-prone business rules, using small datasets with hand-calculated expected results."""

from datetime import date, datetime
from decimal import Decimal

from opsmart.bakery import reports as bakery
from opsmart.bakery.ratings import rating_label
from opsmart.helpdesk import reports as helpdesk
from opsmart.helpdesk.changes import complete_reports
from opsmart.hotel import reports as hotel
from opsmart.hotel.changes import cancel_trips
from opsmart.hotel.search import available_room
from opsmart.rental import reports as rental
from opsmart.rental.changes import OFFICE_FULL, move_vehicles, move_vehicles_in_order
from opsmart.repair import reports as repair
from opsmart.repair.changes import apply_journal
from tests.support.lakes import asset, call, lookup, person, spares
from tests.support.spark import to_multiset, to_tuples


def test_rating_is_rounded_to_two_decimals_before_labelling(spark, make_lake):
    expected_labels = {
        "4.99": "Poor",
        "4.99 5": "Average",
        "7.99": "Average",
        "8": "Good",
        "10.01": None,
        "": "No rating",
    }
    product_ratings = [
        (product_id, Decimal(rating))
        for product_id, ratings in enumerate(expected_labels)
        for rating in ratings.split()
    ]
    lake = make_lake(
        assets=[
            asset("product", product_id, name=f"Éclair {product_id}")
            for product_id in range(len(expected_labels))
        ],
        feedbacks=[
            {"feedback_id": feedback_id, "product_id": pair[0], "rate": pair[1]}
            for feedback_id, pair in enumerate(product_ratings)
        ],
        requests=[
            call("get_rating", product_id, name=f"éCLAIR {product_id}")
            for product_id in range(len(expected_labels))
        ],
    )
    assert [
        label for _, _, label in sorted(to_tuples(rating_label(spark, lake)))
    ] == list(expected_labels.values())


def test_silent_customers_is_empty_when_any_feedback_has_null_customer_id(
    spark, make_lake
):
    customers = [person("customer", 1), person("customer", 2)]
    customer_feedback = {"feedback_id": 1, "customer_id": 1}
    for feedbacks, expected_count in (
        ([], 2),
        ([customer_feedback], 1),
        ([customer_feedback, {"feedback_id": 2}], 0),
    ):
        assert (
            bakery.silent_customers(
                spark, make_lake(people=customers, feedbacks=feedbacks)
            ).count()
            == expected_count
        )


def test_missing_parts_reports_count_unmatched_order_lines_differently(
    spark, make_lake
):
    lake = make_lake(
        assets=[asset("spare", 1, stock_qty=0)],
        repair_jobs=[
            {"job_id": 1, "status": "Pending", "spares_needed": spares(("C1", 5))}
        ],
        repair_orders=[
            {"order_id": 1, "job_id": 1, "order_lines": spares(("C2", 1), ("C3", 1))}
        ],
    )
    assert to_tuples(repair.missing_parts(spark, lake)) == [(1, None, 10, 0, 2)]
    assert to_tuples(repair.missing_parts_matched(spark, lake)) == [(1, None, 5, 0, 0)]


def test_recent_spend_starts_on_sunday_and_includes_future_orders(spark, make_lake):
    issue_dates = {
        1: date(2017, 4, 1),
        10: date(2017, 4, 2),
        100: date(2030, 1, 1),
        1000: None,
    }
    orders = [
        {"order_id": n, "issue_date": issue_date, "order_lines": spares(("C1", n))}
        for n, issue_date in issue_dates.items()
    ]
    lake = make_lake(assets=[asset("spare", 1, price=Decimal(1))], repair_orders=orders)
    assert to_tuples(repair.recent_spend(spark, lake)) == [(110,)]
    assert to_tuples(
        repair.recent_spend(spark, lake, as_of=date(2017, 4, 1), weeks=0)
    ) == [(111,)]


def test_delivery_includes_only_previously_ordered_quantities(spark, make_lake):
    delivery_update = {
        "order_id": 7,
        "old_row": {"delivered": False},
        "new_row": {"delivered": True},
    }
    lake = make_lake(
        assets=[asset("spare", 1, stock_qty=1000)],
        repair_jobs=[{"job_id": 1}],
        repair_orders=[{"order_id": 7, "job_id": 1, "order_lines": spares(("C1", 1))}],
        requests=[
            call("update_order", 1, **delivery_update),
            call("place_order", 2, job_id=1, name="C1", quantity=10),
            call("update_order", 3, **delivery_update),
            call("place_order", 4, job_id=1, name="C1", quantity=100),
        ],
    )
    assert to_tuples(apply_journal(spark, lake)) == [(1, 110, 12, 1012)]


def test_gender_split_returns_null_for_absent_gender_and_counts_unknown_in_total(
    spark, make_lake
):
    lake = make_lake(
        lookups=[lookup("town", 1, "A")],
        people=[person("customer", 1, gender="M"), person("customer", 2)],
        rentals=[
            {"rental_id": rental_id, "client_id": client_id, "town_id": 1}
            for rental_id, client_id in enumerate([1, 1, 2, 9])
        ],
    )
    assert to_tuples(rental.gender_split(spark, lake)) == [("A", 66, None)]


def test_only_sequential_moves_reuse_freed_parking_space(spark, make_lake):
    offices = [asset("office", 1, parking_places=1), asset("office", 2)]
    lake = make_lake(
        assets=[
            *offices,
            asset("vehicle", 8, site_id=1),
            asset("vehicle", 9, site_id=2),
        ],
        requests=[
            call("move_vehicle", 1, asset_id=8, site_id=2),
            call("move_vehicle", 2, asset_id=9, site_id=1),
        ],
    )
    assert to_multiset(move_vehicles(spark, lake)) == to_multiset(
        [(1, "accepted", 2), (2, OFFICE_FULL, 2)]
    )
    assert to_multiset(move_vehicles_in_order(spark, lake)) == to_multiset(
        [(1, "accepted", 2), (2, "accepted", 1)]
    )


def test_birthday_categories_matches_on_day_of_year(spark, make_lake):
    open_dates = {1: datetime(2016, 2, 29), 2: datetime(2016, 3, 1)}
    lake = make_lake(
        lookups=[lookup("category", category_id) for category_id in open_dates],
        people=[person("customer", 1, birth_date=date(1990, 3, 1))],
        issue_reports=[
            {"report_id": n, "category_id": n, "user_id": 1, "open_date": open_date}
            for n, open_date in open_dates.items()
        ],
    )
    assert to_tuples(helpdesk.birthday_categories(spark, lake)) == [(1, None)]


def test_category_share_drops_shares_below_one_percent_before_rounding(
    spark, make_lake
):
    category_ids = [1] * 9 + [2] * 125 + [3] * 866
    lake = make_lake(
        lookups=[
            lookup("department", 9, "D"),
            *(
                lookup("category", category_id, str(category_id), parent_id=9)
                for category_id in (1, 2, 3)
            ),
        ],
        issue_reports=[
            {"report_id": report_id, "category_id": category_id}
            for report_id, category_id in enumerate(category_ids)
        ],
    )
    assert to_tuples(helpdesk.category_share(spark, lake)) == [
        ("D", "2", 13),
        ("D", "3", 87),
    ]


def test_reopened_report_keeps_completed_status(spark, make_lake):
    closed_row = {"close_date": datetime(2017, 5, 1)}
    lake = make_lake(
        lookups=[lookup("status", status_id, "completed") for status_id in (6, 5)],
        issue_reports=[{"report_id": 1, "status_id": 2}],
        requests=[
            call("update_report", 2, report_id=1, old_row=closed_row),
            call("update_report", 1, report_id=1, new_row=closed_row),
        ],
    )
    assert to_tuples(complete_reports(spark, lake)) == [(1, 5, None)]


def test_country_without_trips_has_no_top_traveller(spark, make_lake):
    lake = make_lake(lookups=[lookup("town", 1, country_code="IS")])
    assert to_tuples(hotel.top_travellers(spark, lake)) == [(None, None, "IS", 0)]


def test_luggage_fee_applies_to_all_pieces_when_total_exceeds_five(spark, make_lake):
    trips = [
        {
            "trip_id": extra_pieces,
            "guests": [{"luggage": pieces} for pieces in (4, -3, None, extra_pieces)],
        }
        for extra_pieces in (1, 2)
    ]
    assert to_tuples(hotel.luggage_fees(spark, make_lake(trips=trips))) == [
        (2, 6, "$30"),
        (1, 5, "$0"),
    ]


def test_room_is_unavailable_through_return_date_unless_trip_is_cancelled(
    spark, make_lake
):
    dates = {day: date(2017, 5, day) for day in range(1, 6)}
    rooms = [
        asset(
            "room",
            room_id,
            site_id=9,
            beds=2,
            price=Decimal(10 * room_id),
            room_type="Twin",
        )
        for room_id in (1, 2)
    ]
    lake = make_lake(
        assets=[asset("hotel", 9, base_rate=Decimal("0.25")), *rooms],
        trips=[
            {
                "trip_id": 1,
                "room_id": 2,
                "arrival_date": dates[1],
                "return_date": dates[2],
            },
            {
                "trip_id": 2,
                "room_id": 1,
                "arrival_date": dates[2],
                "return_date": dates[3],
            },
            {
                "trip_id": 3,
                "room_id": 2,
                "arrival_date": dates[3],
                "return_date": dates[5],
                "cancel_date": dates[1],
            },
        ],
        requests=[
            call("find_room", day, site_id=9, on_date=dates[day], quantity=2)
            for day in (1, 2, 3)
        ],
    )
    assert sorted(to_tuples(available_room(spark, lake))) == [
        (1, 1, "Room 1: Twin (2 beds) - $20.50"),
        (2, None, "No rooms available"),
        (3, 2, "Room 2: Twin (2 beds) - $40.50"),
    ]


def test_cancel_trips_uses_first_request_date_and_preserves_existing_cancel_date(
    spark, make_lake
):
    cancellations = [(1, 1, 9), (2, 1, 3), (3, 2, 3)]
    lake = make_lake(
        trips=[{"trip_id": 1}, {"trip_id": 2, "cancel_date": date(2016, 1, 1)}],
        requests=[
            call("delete_trip", seq, trip_id=trip_id, sent_at=datetime(2017, 5, day))
            for seq, trip_id, day in cancellations
        ],
    )
    assert to_multiset(cancel_trips(spark, lake)) == to_multiset(
        [(1, date(2017, 5, 9), True), (2, date(2016, 1, 1), False)]
    )
