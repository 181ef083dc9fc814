"""Aggregation queries. All use map-side partial aggregation before the shuffle."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    dayofyear,
    lit,
    trunc,
    year,
)

from opsmart.functions.dates import LAST_BUSINESS_DAY, days_between, weeks_between
from opsmart.functions.numbers import (
    decimal_mean,
    money_total,
    rounded_percent,
    integer_mean,
)
from opsmart.repair.costs import get_priced_order_lines, spend
from opsmart.sources.lake import Source, open_lake
from opsmart.sources.literals import create_literal_df
from opsmart.sources.schemas import FLIGHT_STATUSES, JOB_STATUSES


def job_stages(spark: SparkSession, source: Source) -> DataFrame:
    """Count repair jobs per stage in workflow order, with 0 for empty stages."""
    stages = create_literal_df(
        spark, list(enumerate(JOB_STATUSES, start=1)), "stage int, status string"
    )
    counts = (
        open_lake(spark, source)["repair_jobs"]
        .groupBy("status")
        .agg(count("*").alias("jobs"))
    )
    return stages.join(counts, "status", "left").fillna({"jobs": 0}).orderBy("stage")


def feedback_histogram(spark: SparkSession, source: Source) -> DataFrame:
    """Return a histogram of feedback counts per customer, excluding unmatched IDs and customers with no feedback."""
    lake = open_lake(spark, source)
    counts = (
        lake.once("feedbacks", "customer_id")
        .groupBy("customer_id")
        .agg(count("*").alias("feedbacks"))
    )
    per_customer = counts.join(lake["customers"], "customer_id", "left_semi")
    return per_customer.groupBy("feedbacks").agg(count("*").alias("customers"))


def monthly_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return rental count and revenue per town ID and collection month, including unmatched town IDs."""
    month = trunc(col("collection_date").cast("date"), "month").alias("month")
    by_month = open_lake(spark, source)["rentals"].groupBy("town_id", month)
    return by_month.agg(
        count("*").alias("rentals"), money_total(F.sum("bill")).alias("revenue")
    )


def stock_value(spark: SparkSession, source: Source) -> DataFrame:
    """Return a single row with the number of spare part types in stock and their total inventory value."""
    in_stock = open_lake(spark, source)["spares"].filter(col("stock_qty") > 0)
    total_value = money_total(F.sum(col("price") * col("stock_qty")))
    return in_stock.agg(count("*").alias("spares"), total_value.alias("worth"))


def category_progress(spark: SparkSession, source: Source) -> DataFrame:
    """Count opened, assigned and closed issues per category ID, including unmatched category IDs."""
    count_cols = {"opened": "*", "assigned": "employee_id", "closed": "close_date"}
    by_category = open_lake(spark, source)["issue_reports"].groupBy("category_id")
    return by_category.agg(
        *(count(column).alias(name) for name, column in count_cols.items())
    )


def product_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Return the exact distinct count of customer IDs with feedback per product ID, including unmatched IDs."""
    feedback = open_lake(spark, source)["feedbacks"].filter(
        col("product_id").isNotNull()
    )
    return feedback.groupBy("product_id").agg(
        count_distinct("customer_id").alias("customers")
    )


def order_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return the total quantity and value of each order that references an existing spare part."""
    by_order = get_priced_order_lines(open_lake(spark, source)).groupBy("order_id")
    return by_order.agg(
        F.sum("quantity").alias("pieces"), money_total(spend()).alias("worth")
    )


def mean_fares(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean ticket price per seat class, truncated to six decimal places."""
    tickets = open_lake(spark, source).once("tickets", "seat_class", "price")
    return tickets.groupBy("seat_class").agg(
        decimal_mean(col("price")).alias("mean_fare")
    )


def mean_stays(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean length of non-cancelled trips per hotel in whole nights, excluding unmatched hotel IDs."""
    lake = open_lake(spark, source)
    stays = (
        lake["trips"].filter(col("cancel_date").isNull()).join(lake["rooms"], "room_id")
    )
    nights = days_between(col("arrival_date"), col("return_date"))
    means = stays.groupBy("hotel_id").agg(integer_mean(nights).alias("mean_nights"))
    return means.join(lake["hotels"], "hotel_id", "left_semi")


def double_sold_seats(spark: SparkSession, source: Source) -> DataFrame:
    """Return flight and seat pairs with more than one ticket sold."""
    tickets = open_lake(spark, source).once("tickets", "flight_id", "seat").dropna()
    return (
        tickets.groupBy("flight_id", "seat")
        .agg(count("*").alias("sold"))
        .filter(col("sold") > 1)
    )


def route_network(spark: SparkSession, source: Source) -> DataFrame:
    """Return distinct routes per airline ID. Keeps unmatched IDs and drops rows with null IDs."""
    flights = open_lake(spark, source)["flights"]
    return (
        flights.select("airline_id", "origin_airport_id", "destination_airport_id")
        .dropna()
        .distinct()
    )


def punctuality(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot flight counts by status for each known airline. Null or unexpected statuses are counted as `other`."""
    lake = open_lake(spark, source)
    status = col("status")
    counts = [count_if(status == name).alias(name.lower()) for name in FLIGHT_STATUSES]
    other = count_if(status.isNull() | ~status.isin(*FLIGHT_STATUSES)).alias("other")
    return (
        lake["flights"]
        .groupBy("airline_id")
        .agg(*counts, other)
        .join(lake["airlines"], "airline_id", "left_semi")
    )


def fleet_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Return each car class's rounded percentage of an office's fleet, excluding unmatched office and model IDs."""
    lake = open_lake(spark, source)
    fleet = lake["vehicles"].join(lake["car_models"], "model_id")
    by_class = fleet.groupBy("office_id", "car_class").agg(count("*").alias("vehicles"))
    by_class = by_class.join(lake["offices"], "office_id", "left_semi")
    # Each window partition has only one row per car class.
    total = F.sum("vehicles").over(Window.partitionBy("office_id"))
    return by_class.withColumn("percentage", rounded_percent(col("vehicles"), total))


def order_ageing(
    spark: SparkSession, source: Source, *, as_of: date = LAST_BUSINESS_DAY
) -> DataFrame:
    """Count undelivered orders by age in calendar weeks."""
    undelivered = open_lake(spark, source)["orders"].filter(
        ~col("delivered") & col("issue_date").isNotNull()
    )
    weeks = weeks_between(col("issue_date"), lit(as_of)).alias("weeks")
    return undelivered.groupBy(weeks).agg(count("*").alias("orders"))


def yearly_issues(spark: SparkSession, source: Source) -> DataFrame:
    """Count issues opened per category ID and calendar year, including unmatched category IDs."""
    issues = open_lake(spark, source)["issue_reports"]
    return issues.groupBy("category_id", year("open_date").alias("year")).agg(
        count("*").alias("issues")
    )


def arrival_seasons(spark: SparkSession, source: Source) -> DataFrame:
    """Count hotel arrivals by day of year across all years, excluding cancelled trips."""
    trips = open_lake(spark, source)["trips"].filter(col("cancel_date").isNull())
    return trips.groupBy(dayofyear("arrival_date").alias("day_of_year")).agg(
        count("*").alias("arrivals")
    )
