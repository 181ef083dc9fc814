"""Hotel reports. Trips are joined to rooms before their guest arrays are exploded."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    date_format,
    desc,
    explode,
    greatest,
    lit,
    when,
    year,
)

from opsmart.functions.dates import days_between
from opsmart.functions.numbers import zero_if_null
from opsmart.functions.text import full_name, short_name, concat_text
from opsmart.hotel.rooms import booking_price, hotel_rooms, located_rooms
from opsmart.operators.joins import join_skewed
from opsmart.operators.ranking import add_dense_ranks, top_n_per_group
from opsmart.sources.lake import Lake, Source, open_lake


def country_cities(
    spark: SparkSession, source: Source, *, country_code: str = "BG"
) -> DataFrame:
    """Return the cities in a country, ordered by name."""
    towns = open_lake(spark, source)["towns"].filter(
        col("country_code") == country_code
    )
    return towns.select("town_id", col("town_name").alias("name")).orderBy(
        "name", "town_id"
    )


def young_accounts(
    spark: SparkSession, source: Source, *, born_after: int = 1991
) -> DataFrame:
    """Return accounts with a birth year after `born_after`, latest year first."""
    return (
        _accounts(open_lake(spark, source))
        .filter(col("birth_date") > date(born_after, 12, 31))
        .select(
            "account_id",
            full_name().alias("full_name"),
            year("birth_date").alias("birth_year"),
        )
        .orderBy(desc("birth_year"), "full_name", "account_id")
    )


def email_prefix(
    spark: SparkSession, source: Source, *, letter: str = "e"
) -> DataFrame:
    """Return accounts whose email starts with `letter` (case-insensitive), with their home town."""
    lake = open_lake(spark, source)
    return (
        _accounts(lake)
        .filter(
            col("email").startswith(letter.lower())
            | col("email").startswith(letter.upper())
        )
        .join(_cities(lake, "hometown"), "town_id")
        .withColumn("birth_date", date_format("birth_date", "MM-dd-yyyy"))
        .select(
            "account_id", "first_name", "last_name", "birth_date", "hometown", "email"
        )
        .orderBy(desc("hometown"), "account_id")
    )


def rooms_of_type(
    spark: SparkSession, source: Source, *, room_type: str = "First Class"
) -> DataFrame:
    """Return rooms of the given type with their hotel and city, highest price first."""
    return (
        located_rooms(open_lake(spark, source))
        .filter(col("room_type") == room_type)
        .selectExpr("room_id", "price", "hotel_name AS hotel", "town_name AS city")
        .orderBy(desc("price"), "room_id")
    )


def trip_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return each trip's revenue: the booking price, or zero if the trip is cancelled."""
    lake = open_lake(spark, source)
    revenue = when(col("cancel_date").isNull(), booking_price()).otherwise(0)
    return (
        lake["trips"]
        .join(hotel_rooms(lake), "room_id")
        .select(
            "trip_id",
            "hotel_name",
            "room_type",
            revenue.cast("decimal(15,2)").alias("revenue"),
        )
        .orderBy("room_type", "trip_id")
    )


def trip_length_ranks(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account's trips with global dense ranks by duration, both descending and ascending."""
    stays = open_lake(spark, source).shared(_stays)
    ranked = add_dense_ranks(
        stays, "trip_days", ascending="shortest_rank", descending="longest_rank"
    )
    return ranked.select(*stays.columns, "longest_rank", "shortest_rank").orderBy(
        "account_id", "trip_id"
    )


def home_city_trips(spark: SparkSession, source: Source) -> DataFrame:
    """Count each account's trips to hotels in its home city."""
    lake = open_lake(spark, source)
    return (
        lake.shared(_visits)
        .filter(col("town_id") == col("home_town_id"))
        .groupBy("account_id", "email", col("town_name").alias("city"))
        .agg(count("*").alias("trips"))
        .orderBy(desc("trips"), "account_id")
    )


def top_travellers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the account with the most trips to each country, or a null account if it had no visitors."""
    lake = open_lake(spark, source)
    trip_counts = (
        lake.shared(_visits)
        .filter(col("town_id").isNotNull())
        .groupBy("account_id", "email", "country_code")
        .agg(count("*").alias("trips"))
    )
    top_accounts = top_n_per_group(
        trip_counts, ["country_code"], [desc("trips"), "account_id"]
    )
    countries = lake["towns"].select("country_code").distinct()
    return (
        join_skewed(countries, top_accounts, ["country_code"], nulls_match=True)
        .select(
            "account_id", "email", "country_code", zero_if_null("trips").alias("trips")
        )
        .orderBy(desc("trips"), "account_id", "country_code")
    )


def luggage_fees(
    spark: SparkSession, source: Source, *, free_pieces: int = 5, fee_per_piece: int = 5
) -> DataFrame:
    """Return the piece count and fee for each trip with luggage. Exceeding `free_pieces` makes all pieces billable."""
    luggage = col("luggage")
    total_pieces = aggregate(
        "guests.luggage",
        lit(0).cast("bigint"),
        lambda acc, pieces: acc + greatest(pieces, lit(0)),
    )
    fee = concat_text(
        "$", when(luggage > free_pieces, luggage * fee_per_piece).otherwise(0)
    )
    return (
        open_lake(spark, source)["trips"]
        .select("trip_id", total_pieces.alias("luggage"))
        .filter(luggage > 0)
        .withColumn("fee", fee)
        .orderBy(desc("luggage"), "trip_id")
    )


def itineraries(spark: SparkSession, source: Source) -> DataFrame:
    """Return each traveller's trips with their home city, destination city and duration (or 'Canceled')."""
    lake = open_lake(spark, source)
    home_cities = _cities(lake, "from_city").withColumnRenamed(
        "town_id", "home_town_id"
    )
    duration = when(col("is_cancelled"), "Canceled").otherwise(
        concat_text(col("trip_days"), " days")
    )
    return (
        lake.shared(_visits)
        .join(home_cities, "home_town_id", "left")
        .withColumns({"to_city": col("town_name"), "duration": duration})
        .select(
            "trip_id", "account_id", "full_name", "from_city", "to_city", "duration"
        )
        .orderBy("full_name", "trip_id", "account_id")
    )


def _accounts(lake: Lake) -> DataFrame:
    return lake["customers"].withColumnRenamed("customer_id", "account_id")


def _cities(lake: Lake, name_alias: str) -> DataFrame:
    return lake["towns"].select("town_id", col("town_name").alias(name_alias))


def _guests(trips: DataFrame) -> DataFrame:
    return trips.withColumn("email", explode("guests.email")).drop("guests")


def _stays(lake: Lake) -> DataFrame:
    """Return guest entries that match an account, with the trip duration in days."""
    return (
        _guests(lake["trips"])
        .join(_accounts(lake), "email")
        .select(
            "account_id",
            "trip_id",
            short_name().alias("full_name"),
            _trip_days().alias("trip_days"),
        )
    )


def _visits(lake: Lake) -> DataFrame:
    """Return guest entries that match an account, with the hotel's town (null if unknown)."""
    trips = (
        lake["trips"]
        .join(located_rooms(lake), "room_id", "left")
        .withColumns(
            {"trip_days": _trip_days(), "is_cancelled": col("cancel_date").isNotNull()}
        )
        .select(
            "trip_id",
            "guests",
            "trip_days",
            "is_cancelled",
            "town_id",
            "town_name",
            "country_code",
        )
    )
    travellers = _accounts(lake).select(
        "email",
        "account_id",
        full_name().alias("full_name"),
        col("town_id").alias("home_town_id"),
    )
    return _guests(trips).join(travellers, "email")


def _trip_days() -> Column:
    return days_between(col("arrival_date"), col("return_date"))


REPORTS = (
    country_cities,
    young_accounts,
    email_prefix,
    rooms_of_type,
    trip_revenue,
    trip_length_ranks,
    home_city_trips,
    top_travellers,
    luggage_fees,
    itineraries,
)
