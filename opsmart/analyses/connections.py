"""Queries that join related tables. The many side of a relationship is reduced before the join."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, collect_set, count, explode

from opsmart.analyses.selections import stays_on
from opsmart.functions.dates import LAST_BUSINESS_DAY
from opsmart.functions.numbers import money_total, zero_if_null
from opsmart.functions.text import short_name
from opsmart.helpdesk.changes import COMPLETED
from opsmart.hotel.rooms import located_rooms
from opsmart.operators.joins import anti_join_not_in
from opsmart.sources.lake import Source, open_lake


def fleet_list(spark: SparkSession, source: Source) -> DataFrame:
    """Return vehicles that have a matching car model, with manufacturer, model name and seat count."""
    lake = open_lake(spark, source)
    fleet = lake["vehicles"].join(lake["car_models"], "model_id")
    return fleet.select("vehicle_id", "manufacturer", "model_name", "seats")


def travel_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Count guest bookings by home country and destination country."""
    lake = open_lake(spark, source)
    origins = (
        lake["customers"]
        .join(lake["towns"], "town_id")
        .selectExpr("email", "country_code AS from_country")
    )
    return (
        lake["trips"]
        .join(located_rooms(lake), "room_id")
        .select(
            col("country_code").alias("to_country"),
            explode("guests.email").alias("email"),
        )
        .join(origins, "email")
        .groupBy("from_country", "to_country")
        .agg(count("*").alias("guests"))
    )


def spare_catalogue(spark: SparkSession, source: Source) -> DataFrame:
    """Return all spare parts with their price and, where available, vendor name."""
    lake = open_lake(spark, source)
    catalogue = lake["spares"].join(lake["vendors"], "vendor_id", "left")
    return catalogue.select("spare_id", "serial_number", "price", "vendor_name")


def office_occupancy(spark: SparkSession, source: Source) -> DataFrame:
    """Return each office's town, parking capacity and vehicle count, including offices with no vehicles."""
    lake = open_lake(spark, source)
    return (
        lake["vehicles"]
        .groupBy("office_id")
        .count()
        .join(lake["offices"], "office_id", "right")
        .join(lake["towns"], "town_id", "left")
        .select(
            "office_id",
            "town_name",
            "parking_places",
            zero_if_null("count").alias("vehicles"),
        )
    )


def timetable(spark: SparkSession, source: Source) -> DataFrame:
    """Return flights with origin and destination airport names, excluding flights with an unmatched airport."""
    lake = open_lake(spark, source)
    airports = lake["airports"].select("airport_id", "airport_name")
    return (
        lake["flights"]
        .join(airports.toDF("origin_airport_id", "origin"), "origin_airport_id")
        .join(
            airports.toDF("destination_airport_id", "destination"),
            "destination_airport_id",
        )
        .select("flight_id", "departure_time", "origin", "destination")
    )


def untimely_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return spare part orders placed before their job's issue date or after its finish date."""
    lake = open_lake(spark, source)
    order_date = col("order_date")
    return (
        lake["orders"]
        .withColumnRenamed("issue_date", "order_date")
        .join(lake["repair_jobs"], "job_id")
        .filter((order_date < col("issue_date")) | (order_date > col("finish_date")))
        .select("order_id", "job_id", "order_date", "issue_date", "finish_date")
    )


def ingredients_in_use(spark: SparkSession, source: Source) -> DataFrame:
    """Return ingredients used by at least one product."""
    lake = open_lake(spark, source)
    used_codes = (
        lake["products"]
        .select(explode("ingredients").alias("ingredient_code"))
        .distinct()
    )
    used_ingredients = lake["ingredients"].join(
        used_codes, "ingredient_code", "left_semi"
    )
    return used_ingredients.select("ingredient_id", "ingredient_name")


def frequent_flyers(
    spark: SparkSession, source: Source, *, min_tickets: int = 10
) -> DataFrame:
    """Return customers with at least `min_tickets` tickets."""
    lake = open_lake(spark, source)
    frequent = (
        lake.once("tickets", "customer_id")
        .groupBy("customer_id")
        .count()
        .filter(col("count") >= min_tickets)
    )
    customers = lake["customers"].join(frequent, "customer_id", "left_semi")
    return customers.select("customer_id", short_name().alias("full_name"), "email")


def idle_vehicles(spark: SparkSession, source: Source) -> DataFrame:
    """Return vehicles that have never been rented, using SQL NOT IN null semantics."""
    lake = open_lake(spark, source)
    return anti_join_not_in(lake["vehicles"], lake["rentals"], "vehicle_id").select(
        "vehicle_id", "office_id"
    )


def free_rooms_on(
    spark: SparkSession, source: Source, *, day: date = LAST_BUSINESS_DAY
) -> DataFrame:
    """Return rooms that are unoccupied on `day`."""
    lake = open_lake(spark, source)
    occupied_rooms = stays_on(spark, lake, day=day).select("room_id").distinct()
    return (
        lake["rooms"]
        .join(occupied_rooms, "room_id", "left_anti")
        .select("room_id", "hotel_id", "beds")
    )


def customer_spend(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's total spend on flights and on car rentals."""
    lake = open_lake(spark, source)
    fares = (
        lake.once("tickets", "customer_id", "price")
        .groupBy("customer_id")
        .agg(F.sum("price").alias("fares"))
    )
    bills = (
        lake["rentals"]
        .groupBy(col("client_id").alias("customer_id"))
        .agg(F.sum("bill").alias("bills"))
    )
    return (
        lake["customers"]
        .join(fares, "customer_id", "left")
        .join(bills, "customer_id", "left")
        .select(
            "customer_id",
            money_total("fares").alias("fares"),
            money_total("bills").alias("bills"),
        )
    )


def flight_takings(spark: SparkSession, source: Source) -> DataFrame:
    """Return ticket revenue per flight, or 0 for flights with no sales."""
    lake = open_lake(spark, source)
    revenue = (
        lake.once("tickets", "flight_id", "price")
        .groupBy("flight_id")
        .agg(F.sum("price").alias("takings"))
    )
    flights = lake["flights"].join(revenue, "flight_id", "left")
    return flights.select(
        "flight_id", "status", money_total("takings").alias("takings")
    )


def closed_not_completed(spark: SparkSession, source: Source) -> DataFrame:
    """Return issues with a close date whose status is not 'completed'. Zero or more statuses may have that name."""
    lake = open_lake(spark, source)
    # Statuses are a small, static lookup table, so collecting the IDs into one array is safe.
    completed_ids = (
        lake["statuses"]
        .filter(col("status_name") == COMPLETED)
        .agg(collect_set("status_id"))
        .scalar()
    )
    has_stale_status = col("close_date").isNotNull() & ~array_contains(
        completed_ids, col("status_id")
    )
    return (
        lake["issue_reports"]
        .filter(has_stale_status)
        .select("report_id", "status_id", "close_date")
    )


def route_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Return outbound and inbound flight counts for each route."""
    route_keys = ["origin_airport_id", "destination_airport_id"]
    outbound = (
        open_lake(spark, source)["flights"]
        .dropna(subset=route_keys)
        .groupBy(*route_keys)
        .count()
    )
    inbound = outbound.toDF(*reversed(route_keys), "inbound")
    return (
        outbound.toDF(*route_keys, "outbound")
        .join(inbound, route_keys, "left")
        .fillna({"inbound": 0})
    )
