"""Process a stream of ticket purchases, tracking each customer's balance across micro-batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, max_by, when
from pyspark.sql.streaming import StreamingQuery

from opsmart.airline.changes import sell_tickets
from opsmart.functions.numbers import money_total
from opsmart.operators.changes import conform_to_schema, generate_keys, update_from
from opsmart.operators.constraints import is_accepted
from opsmart.operators.joins import join_skewed
from opsmart.sources.files import Folder
from opsmart.sources.lake import APPLIED_CALLS, Source, select_calls, open_lake
from opsmart.sources.scratch import materialize
from opsmart.sources.versions import output_folder
from opsmart.streaming.feeds import (
    BACKFILL_BATCHES,
    InboxSource,
    backfill_in_order,
    read_inbox,
)
from opsmart.streaming.tables import ROWS_TABLE, StreamTable

SOLD_TICKETS = "tickets"

_EXPORT_JOB_NAME = "stream_ticket_purchases"


def accounts_table(spark: SparkSession, output: str) -> StreamTable:
    """Return the accounts table for known customers with purchase calls. Sales are in its `SOLD_TICKETS` history."""
    return StreamTable(spark, output, "customer_id")


def follow_purchases(
    spark: SparkSession,
    source: Source,
    inbox: InboxSource,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates `accounts_table` from requests arriving in `inbox` in ascending `seq` ranges.

    Given that ordering, a call at or below its customer's `last_seq` is a duplicate, so the accounts are
    the only state needed. Each micro-batch commits its tickets and balances atomically.
    """

    def process_batch(
        calls: DataFrame, previous_state: DataFrame | None
    ) -> dict[str, DataFrame]:
        lake = open_lake(spark, source)
        batch_customers = lake["customers"].join(
            calls.select("customer_id").distinct(), "customer_id", "left_semi"
        )
        accounts = _initialize_accounts(batch_customers)
        accounts = materialize(
            accounts
            if previous_state is None
            else update_from(accounts, previous_state, "customer_id")
        )
        new_calls = (
            join_skewed(
                calls.distinct(),
                accounts.select("customer_id", "last_seq"),
                ["customer_id"],
                "inner",
            )
            .filter(col("last_seq").isNull() | (col("seq") > col("last_seq")))
            .drop("last_seq")
        )
        sales = sell_tickets(new_calls, accounts, lake["flights"])
        used_keys = lake.used_keys("tickets")
        used_keys = (
            used_keys
            if previous_state is None
            else used_keys.union(previous_state.select("last_ticket_id"))
        )
        sales = generate_keys(
            sales, used_keys, "ticket_id", ["seq"], only=is_accepted()
        )
        tickets = sales.filter(is_accepted()).select("ticket_id", *calls.columns)
        return {
            ROWS_TABLE: _update_accounts(accounts, sales),
            SOLD_TICKETS: tickets,
            APPLIED_CALLS: calls.select("seq"),
        }

    calls = select_calls(read_inbox(spark, inbox, "requests", whole=True), "buy_ticket")
    return (
        accounts_table(spark, output)
        .tied_to(open_lake(spark, source))
        .follow(calls, process_batch, "append", interval)
    )


def ticket_purchases(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    batches: int = BACKFILL_BATCHES
) -> DataFrame:
    """Backfill the accounts from the journal's purchases and return each customer's totals and balance.

    Overlaying `output` on the lake appends the tickets, updates the balances and marks the calls as applied.
    """
    lake = open_lake(spark, source)
    folder = output_folder(spark, output, "ticket_purchases")
    if not lake.next_version(
        folder, _EXPORT_JOB_NAME, stream=Folder(spark, folder).uri
    ).committed:
        start_stream = partial(follow_purchases, spark, lake, output=folder)
        backfill_in_order(
            lake, lake.pending("buy_ticket"), folder, batches, start_stream
        )
        export_sales(spark, lake, folder, folder)
    return accounts_table(spark, folder).current().drop("last_seq", "last_ticket_id")


def export_sales(
    spark: SparkSession, source: Source, stream_path: str, output: str
) -> None:
    """Export the sales committed so far at `stream_path` to `output`, as an overlay for the stream's lake."""
    lake = open_lake(spark, source)
    version = lake.next_version(
        output, _EXPORT_JOB_NAME, stream=Folder(spark, stream_path).uri
    )
    if not version.committed:
        accounts = accounts_table(spark, stream_path).tied_to(lake)
        last_batch = accounts.last_batch()
        balances = accounts.after(last_batch).select("customer_id", "balance")
        tickets = conform_to_schema(
            accounts.history(SOLD_TICKETS, last_batch), lake["tickets"].schema
        )
        version.commit(
            replace={
                "customers": update_from(lake["customers"], balances, "customer_id")
            },
            append={
                "tickets": tickets,
                APPLIED_CALLS: accounts.history(APPLIED_CALLS, last_batch),
            },
        )


def _initialize_accounts(customers: DataFrame) -> DataFrame:
    return customers.selectExpr(
        "customer_id",
        "0L AS accepted",
        "0L AS rejected",
        "CAST(0 AS decimal(38,2)) AS spent",
        "balance",
        "CAST(NULL AS bigint) AS last_seq",
        "CAST(NULL AS bigint) AS last_ticket_id",
    )


def _update_accounts(accounts: DataFrame, sales: DataFrame) -> DataFrame:
    totals = sales.groupBy("customer_id").agg(
        count_if(is_accepted()).alias("accepted"),
        count_if(~is_accepted()).alias("rejected"),
        money_total(F.sum(when(is_accepted(), col("price")))).alias("spent"),
        max_by("balance", "seq").alias("balance"),
        F.max("seq").alias("last_seq"),
        F.max("ticket_id").alias("last_ticket_id"),
    )
    new_row = col("new")
    running_totals = {
        name: col(name) + new_row[name] for name in ("accepted", "rejected", "spent")
    }
    high_water_marks = {
        name: greatest(name, new_row[name]) for name in ("last_seq", "last_ticket_id")
    }
    return update_from(
        accounts,
        totals,
        "customer_id",
        balance=new_row["balance"],
        **running_totals,
        **high_water_marks
    )
