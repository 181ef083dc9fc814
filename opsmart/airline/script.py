"""End-to-end airline pipeline."""

from pyspark.sql import DataFrame, SparkSession

from opsmart.airline.database import load_tickets
from opsmart.plans.scripts import apply_changes_and_store_reports
from opsmart.sources.lake import Source, open_lake

CHANGES = (load_tickets,)
CONTROL_TOTALS = {"airline_airport_passengers": "passengers"}


def run_script(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load new flights and tickets, then write all reports from the updated tables."""
    return apply_changes_and_store_reports(
        open_lake(spark, source), output, "airline", CHANGES, CONTROL_TOTALS
    )
