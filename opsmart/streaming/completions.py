"""Update issue reports incrementally from a change stream."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from opsmart.helpdesk.changes import apply_changes, net_changes
from opsmart.operators.changes import update_from
from opsmart.sources.lake import Source, select_calls, open_lake
from opsmart.sources.versions import output_folder
from opsmart.streaming.feeds import BACKFILL_BATCHES, InboxSource, backfill, read_inbox
from opsmart.streaming.tables import ROWS_TABLE, StreamTable


def reports_table(spark: SparkSession, output: str) -> StreamTable:
    """Return the table holding the latest `seq`, status and close date of each changed report."""
    return StreamTable(spark, output, "report_id")


def follow_report_changes(
    spark: SparkSession,
    source: Source,
    inbox: InboxSource,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates `reports_table` from requests arriving in `inbox` in any order.

    State is one row per report. A late call cannot overwrite a newer close date but still completes
    its report. Updates are idempotent, so no deduplication state is needed.
    """

    def merge_batch(changes: DataFrame, _: DataFrame | None) -> dict[str, DataFrame]:
        lake = open_lake(spark, source)
        matched_reports = lake["issue_reports"].join(
            changes.select("report_id", "last_seq"), "report_id"
        )
        updated_reports = apply_changes(matched_reports, changes, lake["statuses"])
        return {
            ROWS_TABLE: updated_reports.select(
                "report_id", "last_seq", "status_id", "close_date"
            )
        }

    changes = net_changes(
        select_calls(read_inbox(spark, inbox, "requests"), "update_report")
    )
    return (
        reports_table(spark, output)
        .tied_to(open_lake(spark, source))
        .follow(changes, merge_batch, "update", interval)
    )


def report_completion(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    batches: int = BACKFILL_BATCHES
) -> DataFrame:
    """Backfill the reports table from the journal's report changes and return it.

    Overlaying `output` on the lake updates the changed reports and marks the calls as applied.
    """
    lake = open_lake(spark, source)
    folder = output_folder(spark, output, "report_completion")
    version = lake.next_version(folder, "stream_report_completion")
    table = reports_table(spark, folder)
    if not version.committed:
        pending_calls = lake.pending("update_report")
        backfill(
            lake,
            "requests",
            pending_calls,
            folder,
            batches,
            partial(follow_report_changes, spark, lake, output=folder),
        )
        reports = update_from(
            lake["issue_reports"], table.current().drop("last_seq"), "report_id"
        )
        version.commit(
            replace={"issue_reports": reports}, append=lake.receipts("update_report")
        )
    return table.current()
