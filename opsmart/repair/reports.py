"""Repair shop reports."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, inline, lit

from opsmart.functions.dates import LAST_BUSINESS_DAY, days_between, week_start
from opsmart.functions.numbers import (
    money_total,
    zero_if_null,
    integer_mean,
    truncated_percent,
)
from opsmart.functions.text import short_name, concat_text
from opsmart.repair.costs import get_priced_order_lines, spend
from opsmart.sources.lake import Lake, Source, open_lake


def assignments(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per mechanic and job. A mechanic with no jobs gets one row with null job columns."""
    lake = open_lake(spark, source)
    mechanics = _get_mechanics(lake)
    jobs = lake["repair_jobs"]
    # Spark cannot split a skewed key on the nullable side of an outer join, so union an inner and an anti join.
    unassigned_mechanics = mechanics.join(
        jobs.select("mechanic_id").distinct(), "mechanic_id", "left_anti"
    )
    return (
        jobs.join(mechanics, "mechanic_id")
        .select("mechanic_id", "job_id", "mechanic", "status", "issue_date")
        .unionByName(unassigned_mechanics, allowMissingColumns=True)
        .orderBy("mechanic_id", "issue_date", "job_id")
    )


def open_jobs(
    spark: SparkSession, source: Source, *, as_of: date = LAST_BUSINESS_DAY
) -> DataFrame:
    """Return each unfinished job with its client and age in days, oldest first."""
    lake = open_lake(spark, source)
    return (
        _get_unfinished_jobs(lake)
        .join(lake["customers"], col("client_id") == col("customer_id"))
        .withColumn("days_going", days_between(col("issue_date"), lit(as_of)))
        .orderBy(desc("days_going"), "client_id", "job_id")
        .select("job_id", short_name().alias("client"), "days_going", "status")
    )


def turnaround(spark: SparkSession, source: Source) -> DataFrame:
    """Return each mechanic's average whole days from issue to finish, or null if no job has both dates."""
    lake = open_lake(spark, source)
    return (
        lake["repair_jobs"]
        .groupBy("mechanic_id")
        .agg(
            integer_mean(days_between(col("issue_date"), col("finish_date"))).alias(
                "average_days"
            )
        )
        .join(_get_mechanics(lake), "mechanic_id")
        .select("mechanic_id", "mechanic", "average_days")
        .orderBy("mechanic_id")
    )


def busiest_mechanics(
    spark: SparkSession, source: Source, *, count: int = 3
) -> DataFrame:
    """Return the top `count` mechanics by number of unfinished jobs, among those with more than one."""
    lake = open_lake(spark, source)
    return (
        _get_unfinished_jobs(lake)
        .groupBy("mechanic_id")
        .agg(F.count("*").alias("jobs"))
        .filter(col("jobs") > 1)
        .join(_get_mechanics(lake), "mechanic_id")
        .select("mechanic_id", "mechanic", "jobs")
        .orderBy(desc("jobs"), "mechanic_id")
        .limit(count)
    )


def free_mechanics(spark: SparkSession, source: Source) -> DataFrame:
    """Return mechanics with no pending or in-progress jobs."""
    lake = open_lake(spark, source)
    active_jobs = lake["repair_jobs"].filter(
        col("status").isin("Pending", "In Progress")
    )
    return (
        _get_mechanics(lake)
        .join(active_jobs.select("mechanic_id").distinct(), "mechanic_id", "left_anti")
        .withColumnRenamed("mechanic", "available")
        .orderBy("mechanic_id")
    )


def recent_spend(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = LAST_BUSINESS_DAY,
    weeks: int = 3
) -> DataFrame:
    """Return total spend on spares ordered since `weeks` calendar weeks before `as_of`, with no end date."""
    recent_lines = get_priced_order_lines(open_lake(spark, source)).filter(
        col("issue_date") >= week_start(as_of, weeks)
    )
    return recent_lines.agg(money_total(spend()).alias("parts_total"))


def finished_costs(spark: SparkSession, source: Source) -> DataFrame:
    """Return the total cost of spares for each finished job, most expensive first."""
    lake = open_lake(spark, source)
    return (
        lake["repair_jobs"]
        .filter(col("status") == "Finished")
        .join(lake.shared(_spend_per_job), "job_id", "left")
        .select("job_id", money_total("spend").alias("total"))
        .orderBy(desc("total"), "job_id")
    )


def model_service_time(
    spark: SparkSession, source: Source, *, as_of: date = LAST_BUSINESS_DAY
) -> DataFrame:
    """Return average service time per appliance model, shortest first. Open jobs are measured up to `as_of`."""
    lake = open_lake(spark, source)
    duration = days_between(col("issue_date"), coalesce("finish_date", lit(as_of)))
    return (
        lake["repair_jobs"]
        .groupBy("model_id")
        .agg(integer_mean(duration).alias("days"))
        .join(_get_appliances(lake), "model_id")
        .orderBy("days", "model_id")
        .select(
            "model_id",
            "name",
            concat_text(col("days"), " days").alias("average_service_time"),
        )
    )


def most_serviced_model(spark: SparkSession, source: Source) -> DataFrame:
    """Return the appliance model with the most jobs and the total cost of spares for those jobs."""
    lake = open_lake(spark, source)
    return (
        lake["repair_jobs"]
        .join(lake.shared(_spend_per_job), "job_id", "left")
        .groupBy("model_id")
        .agg(
            F.count("*").alias("times_serviced"),
            money_total(F.sum("spend")).alias("total_parts"),
        )
        .join(_get_appliances(lake), "model_id")
        .select("model_id", "name", "times_serviced", "total_parts")
        .orderBy(desc("times_serviced"), "model_id")
        .limit(1)
    )


def missing_parts(spark: SparkSession, source: Source) -> DataFrame:
    """Return spares whose demand from unfinished jobs exceeds stock plus orders, using the legacy calculation.

    That calculation pairs each requirement with every order line of its job, regardless of spare, so the
    requirement is counted once per line. Using each job's line count and total quantity gives the same sums
    without the join fan-out. `missing_parts_matched` counts only lines for the same spare.
    """
    lake = open_lake(spark, source)
    order_totals = (
        lake.ordered_spares(keep_empty=True)
        .groupBy("job_id")
        .agg(F.count("*").alias("lines"), F.sum("quantity").alias("ordered"))
    )
    requirements = (
        _get_unfinished_jobs(lake)
        .join(order_totals, "job_id", "left")
        .select("*", inline("spares_needed"))
    )
    return _find_shortages(
        lake, requirements, F.sum(col("quantity") * coalesce("lines", lit(1)))
    )


def missing_parts_matched(spark: SparkSession, source: Source) -> DataFrame:
    """Return spares whose demand from unfinished jobs exceeds stock plus those jobs' orders for the same spare."""
    lake = open_lake(spark, source)
    return _find_shortages(
        lake, get_open_spare_requirements(lake), zero_if_null(F.sum("quantity"))
    )


def vendor_preference(spark: SparkSession, source: Source) -> DataFrame:
    """Return each vendor's share of the spares ordered per mechanic. The total includes spares with no vendor."""
    lake = open_lake(spark, source)
    vendor_totals = (
        lake.ordered_spares()
        .join(lake["spares"].select("serial_number", "vendor_id"), "serial_number")
        .join(lake["vendors"].withColumn("has_vendor", lit(True)), "vendor_id", "left")
        .join(lake["repair_jobs"].select("job_id", "mechanic_id"), "job_id")
        .groupBy("mechanic_id", "has_vendor", col("vendor_name").alias("vendor"))
        .agg(F.sum("quantity").alias("quantity"))
    )
    # Each window partition has only one row per vendor.
    vendor_share = truncated_percent(
        col("quantity"), F.sum("quantity").over(Window.partitionBy("mechanic_id"))
    )
    return (
        vendor_totals.withColumn("preference", concat_text(vendor_share, "%"))
        .filter("has_vendor")
        .join(_get_mechanics(lake), "mechanic_id")
        .select("mechanic_id", "mechanic", "vendor", "quantity", "preference")
        .orderBy("mechanic", desc("quantity"), "vendor", "mechanic_id")
    )


def get_open_spare_requirements(lake: Lake) -> DataFrame:
    """Return the required `quantity` and the `ordered` quantity per unfinished job and serial number."""
    key_cols = ["job_id", "serial_number"]
    order_totals = (
        lake.ordered_spares().groupBy(*key_cols).agg(F.sum("quantity").alias("ordered"))
    )
    return (
        _get_unfinished_jobs(lake)
        .select("job_id", inline("spares_needed"))
        .groupBy(*key_cols)
        .agg(F.sum("quantity").alias("quantity"))
        .join(order_totals, key_cols, "left")
    )


def _get_mechanics(lake: Lake) -> DataFrame:
    return lake["mechanics"].select("mechanic_id", short_name().alias("mechanic"))


def _get_appliances(lake: Lake) -> DataFrame:
    return lake["appliances"].withColumnRenamed("model_name", "name")


def _get_unfinished_jobs(lake: Lake) -> DataFrame:
    return lake["repair_jobs"].filter(col("status") != "Finished")


def _spend_per_job(lake: Lake) -> DataFrame:
    return get_priced_order_lines(lake).groupBy("job_id").agg(spend().alias("spend"))


def _find_shortages(
    lake: Lake, requirements: DataFrame, required_quantity: Column
) -> DataFrame:
    return (
        requirements.groupBy("serial_number")
        .agg(
            required_quantity.alias("required"),
            zero_if_null(F.sum("ordered")).alias("ordered"),
        )
        .join(lake["spares"], "serial_number")
        .filter(col("required") > col("stock_qty") + col("ordered"))
        .select(
            "spare_id",
            "description",
            "required",
            col("stock_qty").alias("in_stock"),
            "ordered",
        )
        .orderBy("spare_id")
    )


REPORTS = (
    assignments,
    open_jobs,
    turnaround,
    busiest_mechanics,
    free_mechanics,
    recent_spend,
    finished_costs,
    model_service_time,
    most_serviced_model,
    missing_parts,
    missing_parts_matched,
    vendor_preference,
)
