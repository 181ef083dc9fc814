"""Hotel table definitions and the job that loads them."""

from pyspark.sql import DataFrame, SparkSession

from opsmart.operators.constraints import Table
from opsmart.plans.database import LinkTable, build_database, database_outcomes
from opsmart.sources.lake import Source, open_lake

CITIES = Table(
    "towns",
    "town",
    "town_id bigint, town_name string, country_code string",
    required=["town_name", "country_code"],
)
HOTELS = Table(
    "hotels",
    "hotel",
    "hotel_id bigint, hotel_name string, town_id bigint, base_rate decimal(15,2)",
    required=["hotel_name", "town_id"],
    references={"town_id": "towns"},
)
ROOMS = Table(
    "rooms",
    "room",
    "room_id bigint, price decimal(15,2), room_type string, beds int, hotel_id bigint",
    required=["price", "room_type", "beds"],
    references={"hotel_id": "hotels"},
)
ACCOUNTS = Table(
    "customers",
    "customer",
    """customer_id bigint, first_name string, middle_name string, last_name string, town_id bigint,
    birth_date date, email string""",
    required=["first_name", "last_name", "birth_date"],
    references={"town_id": "towns"},
)
TRIPS = Table(
    "trips",
    "trip",
    "trip_id bigint, room_id bigint, book_date date, arrival_date date, return_date date, cancel_date date",
    checks=["book_date < arrival_date", "arrival_date < return_date"],
    references={"room_id": "rooms"},
)

TABLES = (CITIES, HOTELS, ROOMS, ACCOUNTS, TRIPS)
LINKS = (
    LinkTable(
        "guests",
        TRIPS,
        "guests",
        ACCOUNTS,
        "email",
        required=["luggage"],
        checks=["luggage >= 0"],
    ),
)


def create_database(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build the six hotel tables with constraints enforced and return each row's load outcome."""
    version = build_database(
        open_lake(spark, source), output, "hotel_create_database", TABLES, LINKS
    )
    return database_outcomes(version, TABLES, LINKS, "guests_loaded")
