"""End-to-end repair shop pipeline."""

from pyspark.sql import DataFrame, SparkSession

from opsmart.plans.scripts import apply_changes_and_store_reports
from opsmart.repair.database import load_clients, load_lines, load_spares
from opsmart.sources.lake import Source, open_lake

CHANGES = (load_clients, load_spares, load_lines)
CONTROL_TOTALS = {
    "repair_recent_spend": "parts_total",
    "repair_finished_costs": "total",
}


def run_script(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load new clients, spares, requirements and order lines, then write all reports from the updated tables."""
    return apply_changes_and_store_reports(
        open_lake(spark, source), output, "repair", CHANGES, CONTROL_TOTALS
    )
