"""Airline table definitions and load jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from opsmart.operators.constraints import Table, one_of
from opsmart.operators.violations import find_primary_key_violations
from opsmart.plans.database import build_database, table_outcomes
from opsmart.plans.loading import LoadSpec, load_rows
from opsmart.sources import schemas
from opsmart.sources.lake import Source, open_lake
from opsmart.sources.versions import output_folder

FLIGHTS = Table(
    "flights",
    "flight",
    schemas.TABLES["flights"],
    required=["flight_id", "departure_time", "arrival_time"],
    checks=[one_of("status", schemas.FLIGHT_STATUSES)],
    references={
        "origin_airport_id": "airports",
        "destination_airport_id": "airports",
        "airline_id": "airlines",
    },
)
TICKETS = Table(
    "tickets",
    "ticket",
    schemas.TABLES["tickets"],
    required=["ticket_id", "price", "seat"],
    checks=[one_of("seat_class", schemas.SEAT_CLASSES)],
    references={"customer_id": "customers", "flight_id": "flights"},
    widths={"seat_class": 6, "seat": 5},
    repeats=True,
)

TABLES = (FLIGHTS, TICKETS)


def create_database(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build the flight and ticket tables, enforcing constraints. Returns each row's outcome and occurrence count."""
    lake = open_lake(spark, source)
    version = build_database(lake, output, "airline_create_database", TABLES)
    duplicates = find_primary_key_violations(
        lake["tickets"], ["ticket_id"]
    ).withColumnRenamed("ticket_id", "row_id")
    tickets = table_outcomes(version, TICKETS).join(duplicates, "row_id", "left")
    outcomes = table_outcomes(version, FLIGHTS).unionByName(
        tickets, allowMissingColumns=True
    )
    return outcomes.select(
        "entity", "row_id", coalesce("n", lit(1)).alias("copies"), "outcome"
    )


def load_flights(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Append flights from `insert_flight` requests using caller-supplied keys. Returns each request's outcome."""
    lake = open_lake(spark, source)
    load_spec = LoadSpec("insert_flight", FLIGHTS, taken=lake.used_keys("flights"))
    [outcomes] = load_rows(lake, output, "airline_load_flights", load_spec)
    return outcomes.select(
        "seq", "outcome", "flight_id", "departure_time", "arrival_time", "status"
    )


def load_tickets(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Append imported tickets using caller-supplied keys, without charging customers. Returns each row's outcome.

    Pending flights are loaded first because the tickets may reference them.
    """
    lake = open_lake(spark, source)
    output_dir = output_folder(spark, output, "airline_load_tickets")
    load_flights(spark, lake, f"{output_dir}/load_flights")
    lake = lake.after(f"{output_dir}/load_flights")
    load_spec = LoadSpec("insert_ticket", TICKETS, taken=lake.used_keys("tickets"))
    [outcomes] = load_rows(lake, output_dir, "airline_load_tickets", load_spec)
    return outcomes.select("seq", "outcome", *TICKETS.schema.names)
