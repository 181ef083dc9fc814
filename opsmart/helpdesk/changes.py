"""Update issue report close dates and mark closed reports as completed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, max_by, when

from opsmart.operators.changes import update_from
from opsmart.sources.lake import Source, open_lake

COMPLETED = "completed"


def completed_status_id(statuses: DataFrame) -> Column:
    """Return the lowest 'completed' status ID as a scalar subquery, which is null if there is no such status."""
    return (
        statuses.filter(col("status_name") == COMPLETED)
        .agg(F.min("status_id"))
        .scalar()
    )


def net_changes(updates: DataFrame) -> DataFrame:
    """Aggregate a batch or stream of `update_report` calls to one row per report.

    Each row has `last_seq`, the `close_date` from that call, and a `closed` flag set if any call closed an
    open report. The result is unaffected by out-of-order or duplicate calls.
    """
    return updates.groupBy("report_id").agg(
        F.max("seq").alias("last_seq"),
        max_by("close_date", "seq").alias("close_date"),
        bool_or(col("old_close_date").isNull() & col("close_date").isNotNull()).alias(
            "closed"
        ),
    )


def apply_changes(
    reports: DataFrame, changes: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Apply `net_changes` output to the reports. A report closed by any call is marked completed, even if reopened."""
    status = coalesce(
        when(col("new.closed"), completed_status_id(statuses)), "status_id"
    )
    return update_from(
        reports,
        changes,
        "report_id",
        status_id=status,
        close_date=col("new.close_date"),
    )


def complete_reports(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge `update_report` calls into the issue reports, and return each report's status and close date."""
    lake = open_lake(spark, source)
    version = lake.next_version(output, "helpdesk_complete_reports")
    if not version.committed:
        changes = version.stage("changes", net_changes(lake.calls("update_report")))
        reports = apply_changes(lake["issue_reports"], changes, lake["statuses"])
        version.commit(
            replace={"issue_reports": reports}, append=lake.receipts("update_report")
        )
    return version.read("issue_reports").select("report_id", "status_id", "close_date")
