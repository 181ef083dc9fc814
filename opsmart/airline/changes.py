"""Process ticket purchases and debit customer account balances."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, when

from opsmart.operators.admission import debit_in_order
from opsmart.operators.changes import conform_to_schema, generate_keys, update_from
from opsmart.operators.constraints import first_rejection_reason, is_accepted
from opsmart.operators.joins import join_skewed, dangling, resolve
from opsmart.sources.lake import Source, open_lake
from opsmart.sources.schemas import SEAT_CLASSES

BALANCE_TYPE = "decimal(19,2)"
# The ticket price column allows six digits before the decimal point.
PRICE_LIMIT = 1_000_000
# Customer-facing rejection message for insufficient funds.
INSUFFICIENT_BALANCE = "Insufficient bank account balance for ticket purchase."


def sell_tickets(
    requests: DataFrame, accounts: DataFrame, flights: DataFrame
) -> DataFrame:
    """Process `buy_ticket` requests in `seq` order against each customer's `balance` in `accounts`.

    Returns each request with its `outcome` and the resulting `balance`. A rejected request leaves the
    balance unchanged, so a later, cheaper purchase may still succeed.
    """
    is_valid_ticket = (
        (F.abs("price") < PRICE_LIMIT)
        & col("seat").isNotNull()
        & (col("seat_class").isNull() | col("seat_class").isin(*SEAT_CLASSES))
        & ~dangling("flight_id")
    )
    charge = when(is_valid_ticket, col("price"))
    with_charge = resolve(requests, flight_id=flights).select(
        *requests.columns, charge.alias("charge")
    )
    with_balance = join_skewed(
        with_charge, accounts.select("customer_id", "balance"), ["customer_id"]
    )
    insufficient_funds = ~col("paid") & (
        col("balance").isNull() | (col("balance") < col("price"))
    )
    return debit_in_order(with_balance, "customer_id").select(
        *requests.columns,
        first_rejection_reason(
            (insufficient_funds, INSUFFICIENT_BALANCE), (~col("paid"), "invalid")
        ).alias("outcome"),
        col("balance").cast(BALANCE_TYPE),
    )


def purchase_tickets(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Process all `buy_ticket` requests, writing new tickets and updated balances in a single commit.

    Returns each request's outcome, generated ticket ID and resulting customer balance.
    """
    lake = open_lake(spark, source)
    version = lake.next_version(output, "airline_purchase_tickets")
    if not version.committed:
        sales = sell_tickets(
            lake.calls("buy_ticket"), lake["customers"], lake["flights"]
        )
        sales = generate_keys(
            sales, lake.used_keys("tickets"), "ticket_id", ["seq"], only=is_accepted()
        )
        accepted = sales.filter(is_accepted())
        balances = accepted.groupBy("customer_id").agg(
            max_by("balance", "seq").alias("balance")
        )
        version.commit(
            replace={
                "customers": update_from(
                    lake["customers"],
                    version.stage("balances", balances),
                    "customer_id",
                )
            },
            append={
                "tickets": conform_to_schema(accepted, lake["tickets"].schema),
                **lake.receipts("buy_ticket"),
            },
            results={
                "outcomes": sales.select("seq", "outcome", "ticket_id", "balance")
            },
        )
    return version.read("outcomes")
