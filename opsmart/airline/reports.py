"""Airline reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, desc, lit

from opsmart.functions.dates import years_between
from opsmart.functions.text import short_name
from opsmart.sources.lake import Lake, Source, open_lake

# Reference date for calculating passenger ages.
AS_OF = date(2016, 1, 1)


def delayed_flights(spark: SparkSession, source: Source) -> DataFrame:
    """Return all delayed flights with their departure and arrival times."""
    flights = _flights_with_status(open_lake(spark, source), "Delayed")
    return flights.select("flight_id", "departure_time", "arrival_time").orderBy(
        "flight_id"
    )


def top_carriers(spark: SparkSession, source: Source, *, count: int = 5) -> DataFrame:
    """Return the highest-rated airlines that have at least one flight."""
    lake = open_lake(spark, source)
    active_airlines = lake["airlines"].join(
        lake["flights"].select("airline_id").distinct(), "airline_id"
    )
    return active_airlines.orderBy(desc("rating"), "airline_id").limit(count)


def home_departures(spark: SparkSession, source: Source) -> DataFrame:
    """Return customers with a ticket for a flight from their home town."""
    lake = open_lake(spark, source)
    origins = lake["flights"].join(
        lake["airports"], col("origin_airport_id") == col("airport_id")
    )
    return (
        lake["tickets"]
        .join(origins, "flight_id")
        .join(lake["customers"], ["customer_id", "town_id"])
        .join(lake["towns"], "town_id")
        .select(
            "customer_id",
            short_name().alias("full_name"),
            col("town_name").alias("home_town"),
        )
        .distinct()
        .orderBy("customer_id")
    )


def departing_customers(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> DataFrame:
    """Return customers on departing flights, youngest first."""
    return _passengers(open_lake(spark, source), "Departing", as_of).orderBy(
        "age", "customer_id"
    )


def delayed_tickets(
    spark: SparkSession, source: Source, *, count: int = 3
) -> DataFrame:
    """Return the most expensive tickets on delayed flights, with customer and destination."""
    lake = open_lake(spark, source)
    delayed = _with_airport(_flights_with_status(lake, "Delayed"), lake, "destination")
    return (
        lake["tickets"]
        .join(delayed, "flight_id")
        .select(
            "ticket_id",
            "customer_id",
            col("price").alias("ticket_price"),
            "destination",
        )
        .distinct()
        .join(lake["customers"], "customer_id")
        .select(
            "ticket_id",
            "customer_id",
            short_name().alias("full_name"),
            "ticket_price",
            "destination",
        )
        .orderBy(desc("ticket_price"), "customer_id", "ticket_id")
        .limit(count)
    )


def last_departures(
    spark: SparkSession, source: Source, *, count: int = 5
) -> DataFrame:
    """Return the latest departing flights between known airports, sorted by ascending departure time."""
    lake = open_lake(spark, source)
    routes = _with_airport(
        _with_airport(_flights_with_status(lake, "Departing"), lake, "origin"),
        lake,
        "destination",
    )
    return (
        routes.select(
            "flight_id", "departure_time", "arrival_time", "origin", "destination"
        )
        .orderBy(desc("departure_time"), "flight_id")
        .limit(count)
        .orderBy("departure_time", "flight_id")
    )


def young_arrivals(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF, under: int = 21
) -> DataFrame:
    """Return customers younger than `under` on arrived flights, oldest first."""
    passengers = _passengers(open_lake(spark, source), "Arrived", as_of)
    return passengers.filter(col("age") < under).orderBy(desc("age"), "customer_id")


def airport_passengers(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct tickets on departing flights per origin airport."""
    lake = open_lake(spark, source)
    return (
        lake["tickets"]
        .join(_flights_with_status(lake, "Departing"), "flight_id")
        .groupBy(col("origin_airport_id").alias("airport_id"))
        .agg(count_distinct("ticket_id").alias("passengers"))
        .join(lake["airports"], "airport_id")
        .select("airport_id", "airport_name", "passengers")
    )


def _flights_with_status(lake: Lake, status: str) -> DataFrame:
    return lake["flights"].filter(col("status") == status)


def _with_airport(flights: DataFrame, lake: Lake, role: str) -> DataFrame:
    """Inner join flights to their 'origin' or 'destination' airport, adding its name in a column named by `role`."""
    join_key = f"{role}_airport_id"
    return flights.join(
        lake["airports"].select("airport_id", "airport_name").toDF(join_key, role),
        join_key,
    )


def _passengers(lake: Lake, status: str, as_of: date) -> DataFrame:
    """Return customers with a ticket for a flight in `status`, with their age in calendar years."""
    tickets = lake["tickets"].join(
        _flights_with_status(lake, status), "flight_id", "left_semi"
    )
    age = years_between(col("birth_date"), lit(as_of))
    return (
        lake["customers"]
        .join(tickets.select("customer_id").distinct(), "customer_id", "left_semi")
        .select("customer_id", short_name().alias("full_name"), age.alias("age"))
    )


REPORTS = (
    delayed_flights,
    top_carriers,
    home_departures,
    departing_customers,
    delayed_tickets,
    last_departures,
    young_arrivals,
    airport_passengers,
)
