"""Placeholder records for late-arriving master data, so that joins do not drop the rows referencing it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from opsmart.functions.text import placeholder_email
from opsmart.operators.changes import conform_to_schema, generate_keys, insert_rows
from opsmart.operators.violations import find_orphans
from opsmart.repair.database import JOBS, SPARES, get_existing_asset_codes
from opsmart.sources.lake import Source, open_lake
from opsmart.sources.scratch import materialize
from opsmart.sources.versions import quarantine_table_name


def add_missing_customers(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Append a customer with an ID and a placeholder email for each unknown ticket holder and return all customers.

    IDs that belong or once belonged to another person are quarantined as primary key conflicts instead.
    """
    lake = open_lake(spark, source)
    version = lake.next_version(output, "add_missing_customers")
    customers = lake["customers"]
    if not version.committed:
        used_ids = lake.used_keys("people").toDF("customer_id")
        orphans = materialize(
            find_orphans(
                lake["tickets"].select("customer_id").distinct(),
                customers,
                ["customer_id"],
            )
        )
        missing = orphans.join(used_ids, "customer_id", "left_anti")
        missing = missing.withColumn("email", placeholder_email(col("customer_id")))
        conflicts = orphans.join(used_ids, "customer_id", "left_semi").withColumn(
            "outcome", lit("primary_key")
        )
        version.commit(
            append={"customers": conform_to_schema(missing, customers.schema)},
            results={quarantine_table_name("customers"): conflicts},
        )
    all_customers = insert_rows(customers, version.read("customers"))
    return all_customers.select("customer_id", "first_name", "last_name", "email")


def add_missing_jobs(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Append a job with the default status for each unknown job ID in orders and return the new jobs."""
    lake = open_lake(spark, source)
    version = lake.next_version(output, "add_missing_jobs")
    if not version.committed:
        jobs = lake["repair_jobs"]
        referenced_jobs = (
            lake["orders"]
            .groupBy("job_id")
            .agg(F.min("issue_date").alias("issue_date"))
        )
        missing = conform_to_schema(
            find_orphans(referenced_jobs, jobs, ["job_id"]), jobs.schema, JOBS.defaults
        )
        version.commit(append={"repair_jobs": missing})
    return version.read("repair_jobs").select(
        "job_id", "status", "issue_date", "mechanic_id"
    )


def add_missing_spares(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Append and return a spare with a new surrogate key for each unknown serial number in the order lines."""
    lake = open_lake(spark, source)
    version = lake.next_version(output, "add_missing_spares")
    if not version.committed:
        key_cols = ["serial_number"]
        missing = find_orphans(
            lake["order_lines"].select(*key_cols).distinct(),
            get_existing_asset_codes(lake),
            key_cols,
        )
        new_spares = generate_keys(
            missing, lake.used_keys("assets"), "spare_id", key_cols
        )
        version.commit(
            append={
                "spares": conform_to_schema(
                    new_spares, lake["spares"].schema, SPARES.defaults
                )
            }
        )
    return version.read("spares").select("spare_id", "serial_number", "stock_qty")
