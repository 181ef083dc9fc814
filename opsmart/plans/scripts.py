"""End-to-end pipeline for a business: apply its changes, then run all reports on the updated tables."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from opsmart.functions.numbers import money_total
from opsmart.plans.publishing import get_reports, store_reports, summarize_reports
from opsmart.sources.lake import Lake, Source
from opsmart.sources.versions import output_folder

Change = Callable[[SparkSession, Source, str], DataFrame]


def apply_changes_and_store_reports(
    lake: Lake,
    output: str | None,
    business: str,
    changes: Sequence[Change],
    totals: Mapping[str, str],
) -> DataFrame:
    """Apply `changes` in order, then write the reports for `business` from the updated tables.

    Each step commits to its own folder and reads the previous step's output, never its own. Restarts are
    therefore idempotent: completed steps are not reapplied. Returns each `report`, its `row_count` and,
    for the reports in `totals`, the sum of the named column as a control `total`.
    """
    spark = lake.spark
    job_name = f"{business}_run_script"
    folder = output_folder(spark, output, job_name)
    manifest = lake.next_version(f"{folder}/manifest", job_name)
    if not manifest.committed:
        for change in changes:
            step_folder = f"{folder}/{change.__name__}"
            change(spark, lake, step_folder)
            lake = lake.after(step_folder)
        summary_df = summarize_reports(
            spark, store_reports(lake, get_reports([business]), folder), totals
        )
        control_total = when(col("report").isin(*totals), money_total("total"))
        manifest.commit(
            results={"reports": summary_df.withColumn("total", control_total)}
        )
    return manifest.read("reports").select("report", "row_count", "total")
