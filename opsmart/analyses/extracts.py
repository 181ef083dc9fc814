"""Extracts with row-level string, numeric and date transformations, for display or downstream systems."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    date_format,
    left,
    lit,
    right,
    try_element_at,
)
from pyspark.sql.types import LongType

from opsmart.functions.dates import (
    LAST_BUSINESS_DAY,
    days_between,
    as_of_date,
    years_between,
)
from opsmart.functions.numbers import TOTAL_TYPE, zero_if_null, integer_quotient
from opsmart.functions.parsing import json_fields, parse, parse_timestamp
from opsmart.functions.text import truncate_text, concat_text
from opsmart.hotel.rooms import hotel_rooms
from opsmart.sources.lake import Source, open_lake


def boarding_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Format a boarding pass label for each ticket. Null fields are left blank."""
    tickets = open_lake(spark, source).once(
        "tickets", "flight_id", "seat", "seat_class"
    )
    label = concat_text(
        "Flight ",
        col("flight_id"),
        ", seat ",
        col("seat"),
        ", class ",
        col("seat_class"),
    )
    return tickets.select("ticket_id", label.alias("label"))


def masked_contacts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's initials and the last four characters of their phone number, for caller verification."""
    initials = concat_text(left("first_name", lit(1)), left("last_name", lit(1))).alias(
        "initials"
    )
    phone_suffix = right("phone", lit(4)).alias("phone_ending")
    return open_lake(spark, source)["customers"].select(
        "customer_id", initials, phone_suffix
    )


def job_board(
    spark: SparkSession, source: Source, *, as_of: date = LAST_BUSINESS_DAY
) -> DataFrame:
    """Fill nulls in repair jobs for a display that cannot show them. Missing finish dates default to `as_of`."""
    return open_lake(spark, source)["repair_jobs"].select(
        "job_id",
        coalesce("status", lit("Unknown")).alias("status"),
        coalesce("finish_date", lit(as_of)).alias("worked_until"),
        zero_if_null(array_size("spares_needed")).alias("spares_listed"),
    )


def whole_bills(spark: SparkSession, source: Source) -> DataFrame:
    """Return each bill in whole currency units, truncated for loyalty points and rounded for cash."""
    bill = col("bill")
    billed = open_lake(spark, source)["rentals"].filter(bill.isNotNull())
    return billed.select(
        "rental_id",
        bill.cast("bigint").alias("points"),
        bill.cast("decimal(18,0)").alias("cash"),
    )


def shelf_labels(spark: SparkSession, source: Source, *, width: int = 25) -> DataFrame:
    """Return each product's name and price as strings truncated to the shelf label `width`."""
    name, price = (
        truncate_text(col(column), width) for column in ("product_name", "price")
    )
    return open_lake(spark, source)["products"].select(
        "product_id", name.alias("name"), price.alias("price")
    )


def numeric_phones(spark: SparkSession, source: Source) -> DataFrame:
    """Parse customer phone numbers as longs for systems that store them numerically. Unparseable values are null."""
    phone_number = parse(col("phone"), LongType())
    return open_lake(spark, source)["customers"].select(
        "customer_id", "phone", phone_number.alias("phone_number")
    )


def nightly_quotes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each trip's cost under per-night room pricing and the increase over its current cost."""
    lake = open_lake(spark, source)
    nights = days_between(col("arrival_date"), col("return_date"))
    price = col("price")
    amounts = {
        "quote": zero_if_null("base_rate") + price * nights,
        "increase": price * nights - price,
    }
    trips = lake["trips"].join(hotel_rooms(lake), "room_id")
    return trips.select(
        "trip_id",
        *(amount.cast(TOTAL_TYPE).alias(name) for name, amount in amounts.items())
    )


def daily_mileage(spark: SparkSession, source: Source) -> DataFrame:
    """Return each rental's miles per day using integer division, or null for unsettled or same-day rentals."""
    per_day = integer_quotient(
        col("total_mileage"), days_between(col("collection_date"), col("return_date"))
    )
    return open_lake(spark, source)["rentals"].select(
        "rental_id", per_day.alias("daily_mileage")
    )


def issue_ages(
    spark: SparkSession, source: Source, *, as_of: date = LAST_BUSINESS_DAY
) -> DataFrame:
    """Return the calendar days from each issue's open date to its close date, or to `as_of` if still open."""
    days = days_between(
        col("open_date"), coalesce(col("close_date").cast("date"), lit(as_of))
    )
    return open_lake(spark, source)["issue_reports"].select(
        "report_id", days.alias("days_open")
    )


def stale_ages(
    spark: SparkSession, source: Source, *, as_of: date = LAST_BUSINESS_DAY
) -> DataFrame:
    """Return customers whose stored age differs from their age in calendar years by more than one year."""
    calendar_age = years_between(col("birth_date"), lit(as_of))
    stale = open_lake(spark, source)["customers"].filter(
        ~col("age").between(calendar_age - 1, calendar_age + 1)
    )
    return stale.select("customer_id", "age", calendar_age.alias("calendar_age"))


def booking_confirmations(spark: SparkSession, source: Source) -> DataFrame:
    """Format each trip's arrival date as ISO and US date strings."""
    date_formats = {"iso_arrival": "yyyy-MM-dd", "us_arrival": "MM-dd-yyyy"}
    date_cols = [
        date_format("arrival_date", pattern).alias(name)
        for name, pattern in date_formats.items()
    ]
    return open_lake(spark, source)["trips"].select("trip_id", *date_cols)


def expired_cards(
    spark: SparkSession, source: Source, *, as_of: date | None = LAST_BUSINESS_DAY
) -> DataFrame:
    """Return customers with expired cards, along with the check date. Uses the current date if `as_of` is None."""
    customers = open_lake(spark, source)["customers"].withColumn(
        "checked_on", as_of_date(as_of)
    )
    expired = customers.filter(
        col("card_validity") < col("checked_on").cast("timestamp_ntz")
    )
    return expired.select("customer_id", "card_validity", "checked_on")


def announced_departures(spark: SparkSession, source: Source) -> DataFrame:
    """Return the raw and parsed departure time of each pending `insert_flight` request."""
    raw_departure = try_element_at(json_fields(col("payload")), lit("departure_time"))
    requests = (
        open_lake(spark, source)
        .calls("insert_flight")
        .select("seq", raw_departure.alias("written"))
    )
    return requests.withColumn("departure_time", parse_timestamp(col("written")))
