"""Maintain spare part stock levels from a stream of order updates."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, struct, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from opsmart.operators.changes import update_from
from opsmart.repair.changes import is_delivery, aggregate_received_spares
from opsmart.sources.lake import Source, select_calls, open_lake
from opsmart.sources.versions import output_folder
from opsmart.streaming.feeds import BACKFILL_BATCHES, InboxSource, backfill, read_inbox
from opsmart.streaming.tables import ROWS_TABLE, StreamTable


def stock_table(spark: SparkSession, output: str) -> StreamTable:
    """Return the table of delivery count, received quantity, stock level and last delivery per delivered spare."""
    return StreamTable(spark, output, "spare_id")


def follow_deliveries(
    spark: SparkSession,
    source: Source,
    inbox: InboxSource,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that updates `stock_table` from the requests in `inbox`, which may arrive out of order.

    Duplicates can arrive arbitrarily late, so deduplication keeps every delivery in state and uses no watermark.
    """

    def compute_stock_updates(
        batch_df: DataFrame, previous_df: DataFrame | None
    ) -> dict[str, DataFrame]:
        lake = open_lake(spark, source)
        totals_df = aggregate_received_spares(batch_df, lake["order_lines"]).join(
            lake["spares"], "serial_number"
        )
        if previous_df is not None:
            previous_totals_df = previous_df.select(
                "spare_id", struct("*").alias("earlier")
            )
            totals_df = totals_df.join(
                previous_totals_df, "spare_id", "left"
            ).withColumns(
                {
                    "deliveries": col("deliveries") + zeroifnull("earlier.deliveries"),
                    "received": col("received") + zeroifnull("earlier.received"),
                    "last_delivery": greatest("last_delivery", "earlier.last_delivery"),
                }
            )
        stock_qty = (col("stock_qty") + col("received")).alias("stock_qty")
        return {
            ROWS_TABLE: totals_df.select(
                "spare_id", "deliveries", "received", stock_qty, "last_delivery"
            )
        }

    updates = select_calls(read_inbox(spark, inbox, "requests"), "update_order")
    deliveries = updates.filter(is_delivery()).dropDuplicates(["seq"])
    return (
        stock_table(spark, output)
        .tied_to(open_lake(spark, source))
        .follow(deliveries, compute_stock_updates, "append", interval)
    )


def stock_deliveries(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    batches: int = BACKFILL_BATCHES
) -> DataFrame:
    """Backfill the stock table from the journal's order updates and return it.

    When overlaid on the lake, `output` provides the updated stock levels and marks the calls as applied.
    """
    lake = open_lake(spark, source)
    folder = output_folder(spark, output, "stock_deliveries")
    version = lake.next_version(folder, "stream_stock_deliveries")
    table = stock_table(spark, folder)
    if not version.committed:
        pending_updates = lake.pending("update_order")
        backfill(
            lake,
            "requests",
            pending_updates,
            folder,
            batches,
            partial(follow_deliveries, spark, lake, output=folder),
        )
        spares = lake["spares"].withColumn("stock_qty", col("stock_qty").cast("bigint"))
        spares = update_from(
            spares, table.current().select("spare_id", "stock_qty"), "spare_id"
        )
        version.commit(replace={"spares": spares}, append=lake.receipts("update_order"))
    return table.current()
