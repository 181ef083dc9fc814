"""Ranking, sorting and top-N queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, max_by, struct

from opsmart.functions.dates import days_between
from opsmart.hotel.reports import trip_length_ranks
from opsmart.operators.ranking import add_dense_ranks, top_n_per_group, top_n_with_ties
from opsmart.sources.lake import Source, open_lake


def price_ranks(spark: SparkSession, source: Source) -> DataFrame:
    """Return each priced product's global dense rank by ascending and descending price."""
    products = (
        open_lake(spark, source)["products"].select("product_id", "price").dropna()
    )
    return add_dense_ranks(
        products, "price", ascending="cheapest_rank", descending="dearest_rank"
    )


def longest_trips(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account's trips ranked by duration across all accounts, longest first."""
    return (
        trip_length_ranks(spark, source)
        .drop("shortest_rank")
        .withColumnRenamed("longest_rank", "rank")
    )


def shortest_trips(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account's trips ranked by duration across all accounts, shortest first."""
    return (
        trip_length_ranks(spark, source)
        .drop("longest_rank")
        .withColumnRenamed("shortest_rank", "rank")
    )


def busiest_days(spark: SparkSession, source: Source) -> DataFrame:
    """Return the days with the most departures, including ties."""
    day = col("departure_time").cast("date").alias("day")
    daily_counts = (
        open_lake(spark, source)["flights"]
        .groupBy(day)
        .agg(F.count("*").alias("departures"))
    )
    return top_n_with_ties(daily_counts, [], "departures")


def dearest_rooms(spark: SparkSession, source: Source, *, tiers: int = 2) -> DataFrame:
    """Return rooms in the top `tiers` distinct prices per hotel ID, including unmatched hotel IDs."""
    rooms = (
        open_lake(spark, source)["rooms"]
        .select("hotel_id", "room_id", "price")
        .dropna()
    )
    return top_n_with_ties(rooms, ["hotel_id"], "price", tiers)


def mechanic_specialities(spark: SparkSession, source: Source) -> DataFrame:
    """Return the most frequently repaired model IDs per mechanic ID, including ties and unmatched IDs."""
    jobs = (
        open_lake(spark, source)["repair_jobs"]
        .select("mechanic_id", "model_id")
        .dropna()
    )
    counts = jobs.groupBy("mechanic_id", "model_id").agg(F.count("*").alias("jobs"))
    return top_n_with_ties(counts, ["mechanic_id"], "jobs")


def category_leads(spark: SparkSession, source: Source) -> DataFrame:
    """Return the employee with the most issues per category, breaking ties by lowest ID. Excludes unmatched IDs."""
    lake = open_lake(spark, source)
    counts = (
        lake["issue_reports"]
        .groupBy("category_id", "employee_id")
        .agg(F.count("*").alias("issues"))
        .join(lake["employees"], "employee_id", "left_semi")
        .join(lake["categories"], "category_id", "left_semi")
    )
    return top_n_per_group(
        counts, ["category_id"], [desc("issues"), "employee_id"]
    ).drop("place")


def price_list(spark: SparkSession, source: Source) -> DataFrame:
    """Return all rooms sorted by hotel, descending bed count and ascending price."""
    rooms = open_lake(spark, source)["rooms"].select(
        "hotel_id", "beds", "price", "room_id"
    )
    return rooms.orderBy("hotel_id", desc("beds"), "price", "room_id")


def work_queue(spark: SparkSession, source: Source) -> DataFrame:
    """Return open issues in processing order, oldest first."""
    issues = open_lake(spark, source)["issue_reports"].filter(
        col("close_date").isNull()
    )
    return issues.orderBy("open_date", "report_id").select(
        "report_id", "category_id", "description"
    )


def largest_bills(spark: SparkSession, source: Source, *, count: int = 10) -> DataFrame:
    """Return the top `count` rentals by bill amount."""
    billed = (
        open_lake(spark, source)["rentals"]
        .select("rental_id", "client_id", "bill")
        .dropna()
    )
    return billed.orderBy(desc("bill"), "rental_id").limit(count)


def slowest_models(
    spark: SparkSession, source: Source, *, count: int = 100
) -> DataFrame:
    """Group the `count` slowest repairs by appliance model and return job counts in descending order."""
    repair_days = days_between(col("issue_date"), col("finish_date"))
    return (
        open_lake(spark, source)["repair_jobs"]
        .filter(repair_days.isNotNull())
        .orderBy(repair_days.desc(), "job_id")
        .limit(count)
        .groupBy("model_id")
        .agg(F.count("*").alias("slow_jobs"))
        .orderBy(desc("slow_jobs"), "model_id")
    )


def last_hires(spark: SparkSession, source: Source) -> DataFrame:
    """Return the most recently collected vehicle per client ID, including unmatched client IDs."""
    latest_vehicle = max_by("vehicle_id", struct("collection_date", "rental_id"))
    return (
        open_lake(spark, source)["rentals"]
        .groupBy("client_id")
        .agg(latest_vehicle.alias("vehicle_id"))
    )
