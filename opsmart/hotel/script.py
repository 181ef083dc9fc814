"""End-to-end hotel pipeline."""

from pyspark.sql import DataFrame, SparkSession

from opsmart.hotel.changes import delete_account_trips, raise_prices
from opsmart.plans.scripts import apply_changes_and_store_reports
from opsmart.sources.lake import Source, open_lake

CHANGES = (raise_prices, delete_account_trips)
CONTROL_TOTALS = {
    "hotel_rooms_of_type": "price",
    "hotel_trip_revenue": "revenue",
    "hotel_luggage_fees": "luggage",
}


def run_script(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Raise prices and remove the group desk account's bookings, then write all reports from the updated tables."""
    return apply_changes_and_store_reports(
        open_lake(spark, source), output, "hotel", CHANGES, CONTROL_TOTALS
    )
