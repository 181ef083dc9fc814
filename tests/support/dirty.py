"""Generate random test data that satisfies only the lake's data contract. All values are synthetic.

Values are drawn from small pools so that ties, duplicate names and boundary values are common. Nullable
columns are often null, some foreign keys are orphaned or reference the wrong kind, and each kind has one hot key.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support.lakes import asset, call, lookup, person

LOOKUP_COUNTS = {
    "category": 12,
    "country": 6,
    "town": 8,
    "distributor": 8,
    "appliance": 6,
    "vendor": 5,
    "car_model": 14,
    "status": 8,
    "department": 5,
    "airline": 9,
    "airport": 7,
}
PEOPLE_COUNTS = {"customer": 60, "mechanic": 14, "employee": 12}
ASSET_COUNTS = {
    "hotel": 10,
    "room": 45,
    "office": 12,
    "vehicle": 40,
    "product": 30,
    "ingredient": 14,
    "spare": 20,
}

NAMES = [
    "Ana",
    "ana",
    "Ana ",
    "Ivan",
    "DANA",
    "Éva",
    "éva",
    "Иван",
    "иван",
    "",
    "Greece",
    "a%",
    "𝒜" * 26,
    "x" * 95,
]
NAMES += ["Bo", "Cy", "Di", "ﬁn"]
MONEY = [
    Decimal(text)
    for text in (
        "0",
        "0.01",
        "10.25",
        "10.25",
        "20",
        "20.01",
        "14.99",
        "5",
        "-10.25",
        "999999.99",
    )
]
RATES = [
    Decimal(text)
    for text in (
        "0",
        "4.99",
        "5",
        "5",
        "7.99",
        "8",
        "8",
        "10",
        "10.01",
        "-0.01",
        "6.66",
    )
]
TIMESTAMPS = [
    datetime(2015, 12, 31, 23, 59, 59, 999999),
    datetime(2016, 1, 1),
    datetime(2016, 2, 29, 23),
    datetime(2016, 3, 1, 1),
    datetime(2016, 3, 13, 2, 30, 0, 900000),
    datetime(2016, 12, 31, 23, 59, 59),
    datetime(2017, 1, 1),
    datetime(2017, 6, 1),
]
BIRTHDAYS = [
    date(1969, 12, 31),
    date(1970, 1, 1),
    date(1989, 12, 31),
    date(1990, 3, 1),
    date(1991, 12, 31),
]
BIRTHDAYS += [date(1992, 1, 1), date(1995, 6, 1), date(1996, 2, 29), date(2000, 1, 1)]
VALID_TIMESTAMP_STRINGS = [
    "20170424",
    "2017-04-24",
    "2016-03-13 2:30 AM",
    "2017-04-24 12:05 AM",
    "2017-04-24  12:05  PM",
]
VALID_TIMESTAMP_STRINGS += [
    "2017-04-24 01:00 PM",
    "2017-04-24 11:59 PM",
    "2016-02-29  23:59:59.250",
]
INVALID_TIMESTAMP_STRINGS = [
    "2017-02-30",
    "24/04/2017",
    "",
    " 2017-04-24",
    "2017-04-24 13:00 PM",
    "2017-4-24",
    "2017-04-24 10:00:00",
]
INVALID_NUMBER_STRINGS = [
    "",
    " 1",
    "+1",
    "1e2",
    "1.",
    "1,5",
    "n/a",
    "99999999999999999999",
    "1\n",
]


class _RandomDataGenerator(random.Random):
    def __init__(self, seed):
        super().__init__(seed)
        self.keys = {}

    def pick(self, *values):
        return self.choice(values)

    def maybe(self, values, null_rate=0.12):
        return None if self.random() < null_rate else self.choice(values)

    def number(self, counts, start_key):
        """Assign keys to each kind in a table: small and sequential for the first, large or negative for the rest."""
        (first_kind, size), *other_counts = counts.items()
        self.keys[first_kind] = list(range(start_key, start_key + size))
        extreme_keys = iter(
            self.sample(
                [*range(-9_000, -1_000), *range(2**40, 2**40 + 30_000)],
                sum(counts.values()),
            )
        )
        self.keys |= {
            kind: [next(extreme_keys) for _ in range(size)]
            for kind, size in other_counts
        }
        return [(kind, key) for kind in counts for key in self.keys[kind]]

    def table(self, name, size):
        self.keys[name] = self.sample(range(2**33, 2**33 + 5_000), size)
        return self.keys[name]

    def ref(self, kind, null_rate=0.08):
        draw = self.random()
        if draw < null_rate:
            return None
        if draw > 0.93:
            return self.choice(self.keys[self.choice(sorted(self.keys))])
        return self.keys[kind][0] if draw < 0.35 else self.choice(self.keys[kind])

    def day(self, null_rate=0.0):
        return self.maybe(
            [date(2017, 4, 24) + timedelta(days) for days in range(-26, 5)], null_rate
        )

    def code(self, kind):
        key = self.ref(kind)
        return None if key is None else f"C{key}"

    def entries(self, make_entry):
        return self.maybe(
            [
                [
                    self.maybe([make_entry()], 0.05)
                    for _ in range(self.pick(0, 1, 1, 2, 3, 6))
                ]
            ]
        )

    def spares(self):
        return self.entries(
            lambda: {
                "serial_number": self.code("spare"),
                "quantity": self.maybe([-2, 0, 1, 2, 5]),
            }
        )

    def with_repeats(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(rows, len(rows))


def generate_dirty_tables(seed):
    rng = _RandomDataGenerator(seed)
    lookup_keys = rng.number(LOOKUP_COUNTS, 0)
    person_keys = rng.number(PEOPLE_COUNTS, 47)
    asset_keys = rng.number(ASSET_COUNTS, 5)
    tables = {
        "lookups": [_make_lookup(rng, kind, key) for kind, key in lookup_keys],
        "people": [_make_person(rng, kind, key) for kind, key in person_keys],
        "assets": [_make_asset(rng, kind, key) for kind, key in asset_keys],
        "feedbacks": rng.with_repeats(
            [_make_feedback(rng, key) for key in rng.table("feedbacks", 130)]
        ),
        "repair_jobs": [_make_job(rng, key) for key in rng.table("repair_jobs", 70)],
        "repair_orders": [
            _make_order(rng, key) for key in rng.table("repair_orders", 70)
        ],
        "rentals": [_make_rental(rng, key) for key in rng.table("rentals", 150)],
        "issue_reports": [
            _make_issue(rng, key) for key in rng.table("issue_reports", 250)
        ],
        "flights": [_make_flight(rng, key) for key in rng.table("flights", 50)],
        "tickets": rng.with_repeats(
            [_make_ticket(rng, key) for key in rng.table("tickets", 150)]
        ),
        "trips": [_make_trip(rng, key) for key in rng.table("trips", 130)],
    }
    seqs = iter(rng.sample(range(-(2**41), 2**41), 19 * 90))
    requests = [
        call(kind, next(seqs), sent_at=rng.choice(TIMESTAMPS), **arguments)
        for _ in range(90)
        for kind, arguments in _make_calls(rng).items()
    ]
    tables["requests"] = rng.with_repeats(requests)
    # Each journal assigns its sequence numbers independently, so the same values appear in both.
    seqs = iter(request["seq"] for request in requests)
    imports = [
        call(kind, next(seqs), **payload)
        for _ in range(90)
        for kind, payload in _make_imports(rng).items()
    ]
    return tables | {"imports": rng.with_repeats(imports)}


def _make_email(key):
    return None if key is None else f"{'eEéx'[key % 4]}{key}@example.test"


def _make_lookup(rng, kind, key):
    parent_kind = {
        "category": "department",
        "airport": "town",
        "distributor": "country",
    }.get(kind)
    names = (
        ["waiting", "in progress", "completed", "Completed"]
        if kind == "status"
        else NAMES
    )
    return lookup(
        kind,
        key,
        rng.maybe(names, 0.2),
        parent_id=rng.ref(parent_kind) if parent_kind else None,
        country_code=rng.maybe(["BG", "BG", "bg", "DE"]),
        nationality=rng.maybe(NAMES),
        rating=rng.maybe([1, 2, 2]),
        manufacturer=rng.maybe(NAMES[:4]),
        seats=rng.maybe([-1, 2, 4, 4, 4]),
        car_class=rng.maybe(["Economy", "Family", "Luxury"], 0.25),
        consumption=rng.maybe(MONEY[:8]),
    )


def _make_person(rng, kind, key):
    return person(
        kind,
        key,
        email=_make_email(key),
        first_name=rng.maybe(NAMES[: rng.pick(2, 18)]),
        middle_name=rng.maybe(NAMES, 0.5),
        last_name=rng.maybe(NAMES[: rng.pick(2, 18)]),
        gender=rng.maybe(["M", "F"] * 6 + ["m", "M "]),
        birth_date=rng.maybe(BIRTHDAYS),
        age=rng.maybe([-1, 0, 20, 21, 21, 40, 50, 60]),
        phone=rng.maybe(["0038", "38", "8", "call 38", "38 ", "01234567890"]),
        username=rng.maybe(
            ["", "0a", "a1", "2a3", "a4\n", "٣", f"user{key}", f"{key}user"]
        ),
        town_id=rng.ref("town"),
        country_id=rng.ref("country"),
        card_validity=rng.maybe(TIMESTAMPS),
        balance=rng.maybe([*MONEY, Decimal("60"), Decimal("9999999999999999.99")]),
        department_id=rng.ref("department"),
    )


def _make_asset(rng, kind, key):
    return asset(
        kind,
        key,
        name=rng.maybe(NAMES),
        description=rng.maybe(["plain", "y" * 251]),
        price=rng.maybe([*MONEY, Decimal("1000000"), Decimal("-1234567.89")]),
        ingredients=rng.entries(lambda: rng.code("ingredient")),
        supplier_id=rng.ref("vendor" if kind == "spare" else "distributor"),
        stock_qty=rng.maybe([-3, 0, 0, 1, 4, 21, 2**31 - 1]),
        town_id=rng.ref("town"),
        base_rate=rng.maybe(MONEY, 0.3),
        parking_places=rng.maybe([-1, 0, 2, 3, 4, 5, 12]),
        site_id=rng.ref("hotel" if kind == "room" else "office"),
        room_type=rng.maybe(["First Class", "First Class", "first class", "Studio"]),
        beds=rng.maybe([-1, 0, 1, 2, 2, 3]),
        model_id=rng.ref("car_model"),
        mileage=rng.maybe([-5, 0, 100, 200, 2**31 - 1]),
    )


def _make_feedback(rng, key):
    return {
        "feedback_id": key,
        "product_id": rng.ref("product"),
        "customer_id": rng.ref("customer"),
        "rate": rng.maybe(RATES),
        "description": rng.maybe(["", "FRESH\nbread", "z" * 256]),
    }


def _make_job(rng, key):
    return {
        "job_id": key,
        "model_id": rng.ref("appliance"),
        "status": rng.maybe(
            ["Pending", "In Progress", "Finished"] * 3
            + ["finished", "Waiting for parts"]
        ),
        "client_id": rng.ref("customer"),
        "mechanic_id": rng.ref("mechanic"),
        "issue_date": rng.day(0.15),
        "finish_date": rng.day(0.3),
        "spares_needed": rng.spares(),
    }


def _make_order(rng, key):
    return {
        "order_id": key,
        "job_id": rng.ref("repair_jobs"),
        "issue_date": rng.day(0.4),
        "delivered": rng.maybe([True, False]),
        "order_lines": rng.spares(),
    }


def _make_rental(rng, key):
    return {
        "rental_id": key,
        "client_id": rng.ref("customer", 0),
        "town_id": rng.ref("town", 0),
        "vehicle_id": rng.ref("vehicle", 0),
        "collection_date": rng.choice(TIMESTAMPS),
        "collection_office_id": rng.ref("office", 0),
        "return_date": rng.choice(TIMESTAMPS),
        "return_office_id": rng.ref("office"),
        "bill": rng.maybe(MONEY),
        "total_mileage": rng.maybe([-700, 0, 1, 2, 50]),
    }


def _make_issue(rng, key):
    return {
        "report_id": key,
        "category_id": rng.ref("category", 0),
        "status_id": rng.ref("status", 0),
        "open_date": rng.choice(TIMESTAMPS),
        "close_date": rng.maybe(TIMESTAMPS, 0.4),
        "description": rng.maybe(["short", "w" * 201]),
        "user_id": rng.ref("customer", 0),
        "employee_id": rng.ref("employee"),
    }


def _make_flight(rng, key):
    return {
        "flight_id": key,
        "departure_time": rng.choice(TIMESTAMPS),
        "arrival_time": rng.choice(TIMESTAMPS),
        "status": rng.maybe(
            ["Departing", "Delayed", "Arrived"] * 3 + ["Cancelled", "delayed"]
        ),
        "origin_airport_id": rng.ref("airport"),
        "destination_airport_id": rng.ref("airport"),
        "airline_id": rng.ref("airline"),
    }


def _make_ticket(rng, key):
    return {
        "ticket_id": key,
        "price": rng.choice(MONEY),
        "seat_class": rng.maybe(["First", "Second", "Third", "first"]),
        "seat": rng.pick("1-A", "2-B", "1234-C"),
        "customer_id": rng.ref("customer"),
        "flight_id": rng.ref("flights"),
    }


def _make_trip(rng, key):
    arrival = rng.day()
    return {
        "trip_id": key,
        "room_id": rng.ref("room"),
        "book_date": arrival - timedelta(rng.pick(0, 3, 9, 30)),
        "arrival_date": arrival,
        "return_date": arrival + timedelta(rng.pick(-2, 0, 1, 1, 5, 40, 2_000_000)),
        "cancel_date": rng.day(0.8),
        "guests": rng.entries(
            lambda: {
                "email": _make_email(rng.ref("customer")),
                "luggage": rng.maybe([-1, 0, 1, 5, 2**31 - 1]),
            }
        ),
    }


def _make_calls(rng):
    """Generate arguments for one request of each kind."""

    def make_row_images():
        value_pools = {
            "delivered": [True, False],
            "close_date": [*TIMESTAMPS, *[None] * 5],
            "bill": MONEY,
            "total_mileage": [-1, 0, 7, 2**31 - 1],
        }
        image_columns = ("old_row", "new_row")
        return {
            column: rng.maybe(
                [{name: rng.maybe(pool) for name, pool in value_pools.items()}]
            )
            for column in image_columns
        }

    return {
        "get_rating": {"name": rng.maybe(NAMES)},
        "get_cost": {"job_id": rng.ref("repair_jobs")},
        "find_vehicle": {"name": rng.maybe(NAMES), "quantity": rng.maybe([2, 4, 9])},
        "count_reports": {
            "person_id": rng.ref("employee"),
            "status_id": rng.ref("status"),
        },
        "find_room": {
            "site_id": rng.ref("hotel"),
            "on_date": rng.day(0.1),
            "quantity": rng.maybe([-1, 0, 1, 2, 3]),
        },
        "send_feedback": {
            "person_id": rng.ref("customer"),
            "asset_id": rng.ref("product"),
            "amount": rng.maybe([*RATES, Decimal("12345.67")]),
            "note": rng.maybe(["good", "é" * 300]),
        },
        "place_order": {
            "job_id": rng.ref("repair_jobs"),
            "name": rng.code("spare"),
            "quantity": rng.maybe(range(5)),
        },
        "move_vehicle": {"asset_id": rng.ref("vehicle"), "site_id": rng.ref("office")},
        "buy_ticket": {
            "person_id": rng.ref("customer"),
            "flight_id": rng.ref("flights"),
            "amount": rng.maybe([*MONEY, Decimal("1000000"), Decimal("-1000000")]),
            "seat_class": rng.maybe(["First", "Second", "Third"] * 3 + ["third"]),
            "seat": rng.maybe(["1-A", "too long a seat"], 0.05),
        },
        "switch_room": {"trip_id": rng.ref("trips"), "asset_id": rng.ref("room", 0.15)},
        "delete_trip": {"trip_id": rng.ref("trips")},
        "delete_product": {"asset_id": rng.ref("product", 0.8)},
        "update_order": {"order_id": rng.ref("repair_orders"), **make_row_images()},
        "update_report": {"report_id": rng.ref("issue_reports"), **make_row_images()},
        "update_rental": {"rental_id": rng.ref("rentals"), **make_row_images()},
        "insert_customer": _make_payload(
            rng,
            first_name=NAMES,
            last_name=NAMES,
            age=["0", "007", "30", "40", "-1", "2147483648"],
            gender=["M", "F"] * 4 + ["m", "Male"],
            phone=["0012345678"] * 6 + ["00123456789"],
            country_id="country",
        ),
        "insert_spare": _make_payload(
            rng,
            serial_number=[*(f"N{number}" for number in range(9)), "C5", "s" * 51],
            description=['9/16" bolt: 5'] * 8 + ["d" * 256],
            price=[
                "1",
                "12.345",
                "0.005",
                "19.90",
                "7",
                "0.004",
                "-1.50",
                "999999.995",
            ],
            vendor_id="vendor",
            stock_qty=["0", "3", "12", "5", "-1"],
        ),
        "insert_rental": _make_payload(
            rng,
            client_id="customer",
            town_id="town",
            vehicle_id="vehicle",
            collection_date=VALID_TIMESTAMP_STRINGS * 6 + INVALID_TIMESTAMP_STRINGS,
            collection_office_id="office",
            return_date=VALID_TIMESTAMP_STRINGS,
            return_office_id="office",
            bill=["-0.005", "12", "999999999999.994"],
            total_mileage=["0", "10", "20", "30", "-3"],
        ),
        "insert_flight": _make_payload(
            rng,
            flight_id=[str(key) for key in (*range(-2, 12), *rng.keys["flights"][:2])],
            departure_time=VALID_TIMESTAMP_STRINGS * 4 + INVALID_TIMESTAMP_STRINGS,
            arrival_time=VALID_TIMESTAMP_STRINGS,
            status=["Departing", "Arrived"] * 4 + ["Boarding"],
            origin_airport_id="airport",
            destination_airport_id="airport",
            airline_id="airline",
        ),
    }


def _make_imports(rng):
    """Generate one import payload of each kind."""
    line_item_pools = {
        "serial_number": [f"C{key}" for key in (*rng.keys["spare"][:5], 5)],
        "quantity": ["1", "2", "03", "2147483647", "0", "2147483648"],
    }
    return {
        "insert_ticket": _make_payload(
            rng,
            ticket_id=[
                str(key) for key in (*range(-2, 12), "007", *rng.keys["tickets"][:2])
            ],
            price=["1", "12.345", "-0.005", "19.90", "999999.994", "999999.995"],
            seat_class=["First", "Second"] * 5 + ["first", "Economy"],
            seat=["1-A", ""] * 5 + ["1234-C"],
            customer_id="customer",
            flight_id=[str(key) for key in (*range(-2, 12), *rng.keys["flights"][:20])],
        ),
        "insert_client": _make_payload(
            rng,
            first_name=NAMES,
            last_name=NAMES,
            phone=["012-345-6789"] * 5 + ["0" * 13],
        ),
        "insert_car_model": _make_payload(
            rng,
            manufacturer=NAMES,
            name=NAMES,
            production_year=VALID_TIMESTAMP_STRINGS * 4 + INVALID_TIMESTAMP_STRINGS,
            seats=["0", "2", "04", "9", "-1"],
            car_class=["Van"] * 8 + ["Convertible"],
            consumption=["5", "14.995", "20.005", "-1"],
        ),
        "insert_distributor": _make_payload(
            rng,
            name=NAMES,
            country_id="country",
            address_text=["1 Mill St"] * 8 + ["a" * 31],
            summary=["", "Flour"],
        ),
        "insert_need": _make_payload(rng, job_id="repair_jobs", **line_item_pools),
        "insert_order_line": _make_payload(
            rng, order_id="repair_orders", **line_item_pools
        ),
    }


def _make_payload(rng, **value_pools):
    """Generate a possibly malformed JSON payload with one string field per pool.

    A pool given as a kind name produces a foreign key to that kind.
    """
    fields = {"remark": "ignored"}
    for name, pool in rng.sample(sorted(value_pools.items()), len(value_pools)):
        text = str(rng.ref(pool, 0)) if isinstance(pool, str) else rng.choice(pool)
        draw = rng.random()
        if draw > 0.03:
            fields[name] = (
                None
                if draw < 0.06
                else rng.choice(INVALID_NUMBER_STRINGS) if draw < 0.08 else text
            )
    payload = json.dumps(fields, ensure_ascii=rng.pick(True, False))
    malformed = [
        None,
        "",
        "null",
        "7",
        payload[:-3],
        f"[{payload}]",
        f"{payload} x",
        payload + payload,
        payload.replace('"', "'"),
    ]
    return {"payload": rng.choice(malformed) if rng.random() < 0.12 else payload}
