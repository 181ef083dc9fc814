"""Bulk updates and deletes that correct stale or invalid values."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct, when

from opsmart.bakery.ratings import HIGHEST_RATE, LOWEST_RATE
from opsmart.functions.dates import LAST_BUSINESS_DAY, midnight
from opsmart.operators.changes import (
    delete_where,
    update_from,
    update_members,
    update_where,
)
from opsmart.sources.lake import Source, open_lake


def mark_arrived(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_of: date = LAST_BUSINESS_DAY,
) -> DataFrame:
    """Set 'Departing' flights that landed before `as_of` to 'Arrived' and return all flight statuses."""
    lake = open_lake(spark, source)
    version = lake.next_version(output, "mark_arrived", as_of=as_of)
    if not version.committed:
        is_stale = (col("status") == "Departing") & (
            col("arrival_time") < midnight(as_of)
        )
        version.commit(
            replace={
                "flights": update_where(
                    lake["flights"], is_stale, status=lit("Arrived")
                )
            }
        )
    return version.read("flights").select("flight_id", "status")


def mark_down_overstock(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    above: int = 20,
    factor: Decimal = Decimal("0.85"),
) -> DataFrame:
    """Multiply prices of overstocked spares by `factor`, rounding to the nearest cent, and return all prices."""
    lake = open_lake(spark, source)
    version = lake.next_version(
        output, "mark_down_overstock", above=above, factor=factor
    )
    if not version.committed:
        spares = update_where(
            lake["spares"], col("stock_qty") > above, price=col("price") * lit(factor)
        )
        version.commit(replace={"spares": spares})
    return version.read("spares").select("spare_id", "stock_qty", "price")


def park_returned_vehicles(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Assign each vehicle to its latest return office and return every vehicle's office."""
    lake = open_lake(spark, source)
    version = lake.next_version(output, "park_returned_vehicles")
    if not version.committed:
        latest_returns = (
            lake["rentals"]
            .join(
                lake["offices"],
                col("return_office_id") == col("office_id"),
                "left_semi",
            )
            .groupBy("vehicle_id")
            .agg(
                max_by("return_office_id", struct("return_date", "rental_id")).alias(
                    "office_id"
                )
            )
        )
        version.commit(
            replace={
                "vehicles": update_from(lake["vehicles"], latest_returns, "vehicle_id")
            }
        )
    return version.read("vehicles").select("vehicle_id", "office_id")


def start_supplied_jobs(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Set 'Pending' repair jobs with a delivered order to 'In Progress' and return all job statuses."""
    lake = open_lake(spark, source)
    version = lake.next_version(output, "start_supplied_jobs")
    if not version.committed:
        status = when(col("status") == "Pending", "In Progress").otherwise(
            col("status")
        )
        jobs = update_members(
            lake["repair_jobs"],
            lake["orders"].filter("delivered"),
            "job_id",
            status=status,
        )
        version.commit(replace={"repair_jobs": jobs})
    return version.read("repair_jobs").select("job_id", "status")


def purge_off_scale_feedback(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Delete feedback with an out-of-range rating, keeping null ratings, and return the remaining rows."""
    lake = open_lake(spark, source)
    version = lake.next_version(output, "purge_off_scale_feedback")
    if not version.committed:
        is_out_of_range = ~col("rate").between(LOWEST_RATE, HIGHEST_RATE)
        version.commit(
            replace={"feedbacks": delete_where(lake["feedbacks"], is_out_of_range)}
        )
    return version.read("feedbacks")
