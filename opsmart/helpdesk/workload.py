"""Workload metrics: exact counts for lookups and fixed-size sketches for dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    percentile_approx,
)

from opsmart.functions.numbers import zero_if_null
from opsmart.helpdesk.reports import department_categories
from opsmart.operators.joins import join_skewed
from opsmart.sources.lake import Source, open_lake

# 2^14 HyperLogLog registers give a standard error of 0.8% and near-exact counts at low cardinality.
SKETCH_REGISTERS_LOG2 = 14
# A percentile's relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def report_count(spark: SparkSession, source: Source) -> DataFrame:
    """Return the issue count for the employee and status in each `count_reports` call."""
    lake = open_lake(spark, source)
    join_keys = ["employee_id", "status_id"]
    counts = join_skewed(
        lake.calls("count_reports"),
        lake["issue_reports"].groupBy(*join_keys).count(),
        join_keys,
    )
    return counts.select("seq", zero_if_null("count").alias("reports"))


def users_served_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Return the exact issue count and approximate distinct user count per category."""
    lake = open_lake(spark, source)
    approx_user_count = hll_sketch_estimate(
        hll_sketch_agg("user_id", SKETCH_REGISTERS_LOG2)
    )
    return (
        lake["issue_reports"]
        .join(lake["categories"], "category_id", "left_semi")
        .groupBy("category_id")
        .agg(count("*").alias("reports"), approx_user_count.alias("users"))
    )


def close_time_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return each department's approximate median and 90th percentile time to close an issue, in seconds."""
    lake = open_lake(spark, source)
    seconds_to_close = (col("close_date") - col("open_date")).cast("bigint")
    quantiles = percentile_approx(seconds_to_close, [0.5, 0.9], PERCENTILE_ACCURACY)
    return (
        lake["issue_reports"]
        .filter(col("close_date").isNotNull())
        .join(department_categories(lake), "category_id")
        .groupBy("department_id")
        .agg(
            count("*").alias("closed"),
            quantiles[0].alias("median_seconds"),
            quantiles[1].alias("p90_seconds"),
        )
    )
