"""Single-table queries that filter or label rows. Predicates are pushed down to the Parquet scan."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from opsmart.functions.dates import LAST_BUSINESS_DAY, days_between
from opsmart.functions.numbers import decimal_quotient
from opsmart.functions.text import leading_digit, trailing_digit
from opsmart.sources.lake import Source, open_lake


def daily_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each rental's cost per day, or null for unbilled or same-day rentals."""
    days = days_between(col("collection_date"), col("return_date"))
    return open_lake(spark, source)["rentals"].select(
        "rental_id",
        col("client_id").alias("customer_id"),
        days.alias("days"),
        decimal_quotient(col("bill"), days).alias("daily_rate"),
    )


def backdated_jobs(spark: SparkSession, source: Source) -> DataFrame:
    """Return finished repair jobs whose finish date precedes their issue date. These distort mean repair times."""
    jobs = open_lake(spark, source)["repair_jobs"].filter(col("status") == "Finished")
    return jobs.filter(col("finish_date") < col("issue_date")).select(
        "job_id", "issue_date", "finish_date"
    )


def contradictory_jobs(spark: SparkSession, source: Source) -> DataFrame:
    """Return repair jobs whose status is inconsistent with the presence or absence of a finish date."""
    status = col("status")
    has_end_date = col("finish_date").isNotNull()
    is_mismatch = (status.isin("Pending", "In Progress") & has_end_date) | (
        (status == "Finished") & ~has_end_date
    )
    return (
        open_lake(spark, source)["repair_jobs"]
        .filter(is_mismatch)
        .select("job_id", "status", "finish_date")
    )


def stays_on(
    spark: SparkSession, source: Source, *, day: date = LAST_BUSINESS_DAY
) -> DataFrame:
    """Return non-cancelled trips where `day` falls between the arrival and return dates, inclusive."""
    is_active = lit(day).between(col("arrival_date"), col("return_date"))
    trips = open_lake(spark, source)["trips"].filter(
        is_active & col("cancel_date").isNull()
    )
    return trips.select("trip_id", "room_id", "arrival_date", "return_date")


def closed_unassigned(spark: SparkSession, source: Source) -> DataFrame:
    """Return closed issues with no assigned employee."""
    is_closed_unassigned = col("employee_id").isNull() & col("close_date").isNotNull()
    issues = open_lake(spark, source)["issue_reports"]
    return issues.filter(is_closed_unassigned).select(
        "report_id", "category_id", "close_date"
    )


def feedback_matching(
    spark: SparkSession, source: Source, *, pattern: str = "%fresh%"
) -> DataFrame:
    """Return feedback whose description matches a case-insensitive LIKE pattern."""
    feedback = open_lake(spark, source).once("feedbacks", "product_id", "description")
    return feedback.filter(col("description").ilike(pattern))


def numbered_usernames(spark: SparkSession, source: Source) -> DataFrame:
    """Return customers whose username starts or ends with a digit, along with those digits."""
    username = col("username")
    digit_cols = {
        "first_digit": leading_digit(username),
        "last_digit": trailing_digit(username),
    }
    users = open_lake(spark, source)["customers"].select("customer_id", "username")
    return users.withColumns(digit_cols).dropna(how="all", subset=list(digit_cols))


def stock_levels(
    spark: SparkSession, source: Source, *, low_threshold: int = 5
) -> DataFrame:
    """Classify each spare part's stock level as 'oversold', 'out', 'low', 'ample' or 'unknown'."""
    stock = col("stock_qty")
    level = (
        when(stock < 0, "oversold")
        .when(stock == 0, "out")
        .when(stock <= low_threshold, "low")
    )
    level = level.when(stock > low_threshold, "ample").otherwise("unknown")
    return open_lake(spark, source)["spares"].select(
        "spare_id", "stock_qty", level.alias("level")
    )
