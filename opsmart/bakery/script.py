"""End-to-end bakery pipeline."""

from pyspark.sql import DataFrame, SparkSession

from opsmart.bakery.changes import add_distributors
from opsmart.bakery.database import load_customers, load_distributors
from opsmart.plans.scripts import apply_changes_and_store_reports
from opsmart.sources.lake import Source, open_lake

CHANGES = (add_distributors, load_distributors, load_customers)
CONTROL_TOTALS = {"bakery_top_products": "feedbacks_amount"}


def run_script(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load new distributors and customers, then write all reports from the updated tables."""
    return apply_changes_and_store_reports(
        open_lake(spark, source), output, "bakery", CHANGES, CONTROL_TOTALS
    )
