"""Cost calculations for ordered spares, and batch job cost lookups."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from opsmart.functions.numbers import zero_if_null
from opsmart.operators.joins import join_skewed
from opsmart.sources.lake import Lake, Source, open_lake


def get_priced_order_lines(lake: Lake) -> DataFrame:
    """Return order lines that reference a known spare, with the order's columns and the spare's `price`."""
    return lake.ordered_spares().join(
        lake["spares"].select("serial_number", "price"), "serial_number"
    )


def spend() -> Column:
    """Return an aggregate expression that sums price times quantity over priced order lines."""
    return F.sum(col("price") * col("quantity"))


def job_cost(spark: SparkSession, source: Source) -> DataFrame:
    """For each `get_cost` call, return the sum of unit prices on the job's order lines, ignoring quantity."""
    lake = open_lake(spark, source)
    costs = (
        get_priced_order_lines(lake).groupBy("job_id").agg(F.sum("price").alias("cost"))
    )
    costs = costs.join(lake["repair_jobs"], "job_id", "left_semi")
    calls_with_costs = join_skewed(lake.calls("get_cost"), costs, ["job_id"])
    return calls_with_costs.withColumn(
        "cost", zero_if_null("cost").cast("decimal(18,2)")
    )
