"""Schemas for the lake's stored tables, entities and journal calls."""

from typing import NamedTuple

_SPARE_LIST_TYPE = "array<struct<serial_number: string, quantity: int>>"
_ROW_IMAGE_TYPE = "struct<delivered: boolean, close_date: timestamp_ntz, bill: decimal(14,2), total_mileage: int>"

# The first column of every table is its key.
TABLES = {
    "lookups": """
        lookup_id bigint, kind string, name string, parent_id bigint, country_code string,
        nationality string, rating int, manufacturer string, seats int, car_class string,
        consumption decimal(14,2)""",
    "people": """
        person_id bigint, kind string, first_name string, middle_name string, last_name string,
        gender string, birth_date date, age int, phone string, email string, username string,
        town_id bigint, country_id bigint, card_validity timestamp_ntz, balance decimal(19,2),
        department_id bigint""",
    "assets": """
        asset_id bigint, kind string, code string, name string, description string, recipe string,
        price decimal(15,2), ingredients array<string>, supplier_id bigint, stock_qty int,
        town_id bigint, base_rate decimal(15,2), parking_places int, site_id bigint, room_type string,
        beds int, model_id bigint, mileage int""",
    "feedbacks": """
        feedback_id bigint, product_id bigint, customer_id bigint, rate decimal(4,2), description string""",
    "repair_jobs": f"""
        job_id bigint, model_id bigint, status string, client_id bigint, mechanic_id bigint,
        issue_date date, finish_date date, spares_needed {_SPARE_LIST_TYPE}""",
    "repair_orders": f"""
        order_id bigint, job_id bigint, issue_date date, delivered boolean, order_lines {_SPARE_LIST_TYPE}""",
    "rentals": """
        rental_id bigint, client_id bigint, town_id bigint, vehicle_id bigint,
        collection_date timestamp_ntz, collection_office_id bigint, return_date timestamp_ntz,
        return_office_id bigint, bill decimal(14,2), total_mileage int""",
    "issue_reports": """
        report_id bigint, category_id bigint, status_id bigint, open_date timestamp_ntz,
        close_date timestamp_ntz, description string, user_id bigint, employee_id bigint""",
    "flights": """
        flight_id bigint, departure_time timestamp_ntz, arrival_time timestamp_ntz, status string,
        origin_airport_id bigint, destination_airport_id bigint, airline_id bigint""",
    "tickets": """
        ticket_id bigint, price decimal(8,2), seat_class string, seat string, customer_id bigint,
        flight_id bigint""",
    "trips": """
        trip_id bigint, room_id bigint, book_date date, arrival_date date, return_date date,
        cancel_date date, guests array<struct<email: string, luggage: int>>""",
    "requests": f"""
        seq bigint, sent_at timestamp_ntz, kind string, person_id bigint, asset_id bigint,
        site_id bigint, job_id bigint, order_id bigint, rental_id bigint, report_id bigint,
        flight_id bigint, trip_id bigint, status_id bigint, name string, quantity int,
        amount decimal(19,2), on_date date, note string, seat_class string, seat string,
        old_row {_ROW_IMAGE_TYPE}, new_row {_ROW_IMAGE_TYPE}, payload string""",
    "imports": "seq bigint, sent_at timestamp_ntz, kind string, payload string",
}

# Business tables that may contain exact duplicate rows.
TABLES_WITH_DUPLICATES = ("feedbacks", "tickets")


class Entity(NamedTuple):
    """A view of a shared table, filtered to one `kind` and projected to the columns that kind uses."""

    table: str
    kind: str
    columns: str

    @property
    def names(self) -> list[str]:
        """The entity's column names after aliasing."""
        return [column.split()[-1] for column in self.columns.split(",")]

    @property
    def stored_names(self) -> list[str]:
        """The entity's source column names in the shared table."""
        return [column.split()[0] for column in self.columns.split(",")]


_PERSON = "first_name, middle_name, last_name, gender, birth_date, age, phone, email"

ENTITIES = {
    "countries": Entity(
        "lookups", "country", "lookup_id AS country_id, name AS country_name"
    ),
    "towns": Entity(
        "lookups", "town", "lookup_id AS town_id, name AS town_name, country_code"
    ),
    "distributors": Entity(
        "lookups",
        "distributor",
        "lookup_id AS distributor_id, name AS distributor_name, parent_id AS country_id",
    ),
    "appliances": Entity(
        "lookups", "appliance", "lookup_id AS model_id, name AS model_name"
    ),
    "vendors": Entity(
        "lookups", "vendor", "lookup_id AS vendor_id, name AS vendor_name"
    ),
    "car_models": Entity(
        "lookups",
        "car_model",
        "lookup_id AS model_id, name AS model_name, manufacturer, seats, car_class, consumption",
    ),
    "statuses": Entity(
        "lookups", "status", "lookup_id AS status_id, name AS status_name"
    ),
    "departments": Entity(
        "lookups", "department", "lookup_id AS department_id, name AS department_name"
    ),
    "categories": Entity(
        "lookups",
        "category",
        "lookup_id AS category_id, name AS category_name, parent_id AS department_id",
    ),
    "airlines": Entity(
        "lookups",
        "airline",
        "lookup_id AS airline_id, name AS airline_name, nationality, rating",
    ),
    "airports": Entity(
        "lookups",
        "airport",
        "lookup_id AS airport_id, name AS airport_name, parent_id AS town_id",
    ),
    "customers": Entity(
        "people",
        "customer",
        f"person_id AS customer_id, {_PERSON}, username, town_id, country_id, card_validity, balance",
    ),
    "mechanics": Entity("people", "mechanic", f"person_id AS mechanic_id, {_PERSON}"),
    "employees": Entity(
        "people", "employee", f"person_id AS employee_id, {_PERSON}, department_id"
    ),
    "products": Entity(
        "assets",
        "product",
        "asset_id AS product_id, code, name AS product_name, description, recipe, price, ingredients",
    ),
    "ingredients": Entity(
        "assets",
        "ingredient",
        "asset_id AS ingredient_id, code AS ingredient_code, name AS ingredient_name, "
        "supplier_id AS distributor_id",
    ),
    "spares": Entity(
        "assets",
        "spare",
        "asset_id AS spare_id, code AS serial_number, description, price, supplier_id AS vendor_id, "
        "stock_qty",
    ),
    "offices": Entity(
        "assets",
        "office",
        "asset_id AS office_id, code, name AS office_name, town_id, parking_places",
    ),
    "vehicles": Entity(
        "assets",
        "vehicle",
        "asset_id AS vehicle_id, code, site_id AS office_id, model_id, mileage",
    ),
    "hotels": Entity(
        "assets",
        "hotel",
        "asset_id AS hotel_id, code, name AS hotel_name, town_id, base_rate",
    ),
    "rooms": Entity(
        "assets",
        "room",
        "asset_id AS room_id, code, site_id AS hotel_id, price, room_type, beds",
    ),
}

# Link tables stored as an array in the parent row, mapped to (parent table, array column).
LIST_COLUMNS = {
    "product_ingredients": ("products", "ingredients"),
    "spares_needed": ("repair_jobs", "spares_needed"),
    "guests": ("trips", "guests"),
}

# Insert kinds recorded in `imports`. All other call kinds are in `requests`.
IMPORT_KINDS = (
    "insert_ticket",
    "insert_client",
    "insert_car_model",
    "insert_distributor",
    "insert_need",
    "insert_order_line",
)

# Select expressions for the arguments of each call kind.
CALL_ARGUMENTS = {
    "get_rating": "name AS product_name",
    "get_cost": "job_id",
    "find_vehicle": "name AS town_name, quantity AS seats",
    "count_reports": "person_id AS employee_id, status_id",
    "find_room": "site_id AS hotel_id, on_date, quantity AS people",
    "send_feedback": "person_id AS customer_id, asset_id AS product_id, amount AS rate, note AS description",
    "place_order": "job_id, name AS serial_number, quantity",
    "move_vehicle": "asset_id AS vehicle_id, site_id AS target_office_id",
    "buy_ticket": "person_id AS customer_id, flight_id, amount AS price, seat_class, seat",
    "switch_room": "trip_id, asset_id AS target_room_id",
    "delete_trip": "trip_id, sent_at",
    "delete_product": "asset_id AS product_id",
    "update_order": "order_id, sent_at, old_row.delivered AS was_delivered, new_row.delivered AS delivered",
    "update_report": "report_id, old_row.close_date AS old_close_date, new_row.close_date AS close_date",
    "update_rental": "rental_id, new_row.bill AS bill, new_row.total_mileage AS total_mileage",
    "insert_customer": "payload",
    "insert_spare": "payload",
    "insert_rental": "payload",
    "insert_flight": "payload",
    **dict.fromkeys(IMPORT_KINDS, "payload"),
}

# Allowed values for enumerated columns.
GENDERS = ("M", "F")
JOB_STATUSES = ("Pending", "In Progress", "Finished")
FLIGHT_STATUSES = ("Departing", "Delayed", "Arrived", "Cancelled")
SEAT_CLASSES = ("First", "Second", "Third")
