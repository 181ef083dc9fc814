"""Add the spares still needed by unfinished repair jobs to draft orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from opsmart.functions.numbers import zero_if_null
from opsmart.operators.changes import conform_to_schema, generate_keys, upsert_sums
from opsmart.repair.changes import get_oldest_drafts
from opsmart.repair.database import ORDERS
from opsmart.repair.reports import get_open_spare_requirements
from opsmart.sources.lake import Lake, Source, open_lake


def open_drafts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Create a draft order for each job with a spares shortfall and no draft, and return the new order lines."""
    lake = open_lake(spark, source)
    version = lake.next_version(output, "open_drafts")
    if not version.committed:
        lines = version.stage(
            "shortfalls",
            _shortfalls(lake).join(get_oldest_drafts(lake), "job_id", "left_anti"),
        )
        orders = generate_keys(
            lines.select("job_id").distinct(),
            lake.used_keys("orders"),
            "order_id",
            ["job_id"],
        )
        version.commit(
            append={
                "orders": conform_to_schema(
                    orders, lake["orders"].schema, ORDERS.defaults
                ),
                "order_lines": lines.join(orders, "job_id").select(
                    *lake["order_lines"].columns
                ),
            }
        )
    return (
        version.read("orders")
        .select("order_id", "job_id")
        .join(version.read("order_lines"), "order_id")
    )


def top_up_drafts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Add each job's shortfall quantities to its oldest draft order and return all order lines."""
    lake = open_lake(spark, source)
    version = lake.next_version(output, "top_up_drafts")
    if not version.committed:
        additions = _shortfalls(lake).join(
            get_oldest_drafts(lake).toDF("job_id", "order_id"), "job_id"
        )
        lines = upsert_sums(
            lake["order_lines"], additions, ["order_id", "serial_number"], "quantity"
        )
        version.commit(replace={"order_lines": lines})
    return version.read("order_lines")


def _shortfalls(lake: Lake) -> DataFrame:
    """Return the `quantity` required but not yet ordered for each unfinished job and known spare."""
    return (
        get_open_spare_requirements(lake)
        .select(
            "job_id",
            "serial_number",
            (col("quantity") - zero_if_null("ordered")).alias("quantity"),
        )
        .filter(col("quantity") > 0)
        .join(lake["spares"], "serial_number", "left_semi")
    )
