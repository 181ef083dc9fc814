"""End-to-end car rental pipeline."""

from pyspark.sql import DataFrame, SparkSession

from opsmart.plans.scripts import apply_changes_and_store_reports
from opsmart.rental.changes import mark_luxury
from opsmart.rental.database import load_models, load_rentals
from opsmart.sources.lake import Source, open_lake

CHANGES = (load_models, load_rentals, mark_luxury)
CONTROL_TOTALS = {
    "rental_cohort_revenue": "revenue",
    "rental_model_popularity": "times_ordered",
}


def run_script(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load new models and rentals, flag luxury models, then write all reports from the updated tables."""
    return apply_changes_and_store_reports(
        open_lake(spark, source), output, "rental", CHANGES, CONTROL_TOTALS
    )
