"""Repair shop table updates: ordering spares and receiving deliveries."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, max_by, when

from opsmart.functions.numbers import zero_if_null
from opsmart.operators.changes import (
    conform_to_schema,
    generate_keys,
    update_from,
    upsert_sums,
)
from opsmart.operators.constraints import first_rejection_reason, is_accepted
from opsmart.operators.joins import join_skewed
from opsmart.operators.sequences import add_running_aggregates
from opsmart.repair.database import ORDERS
from opsmart.sources.lake import Lake, Source, open_lake
from opsmart.sources.scratch import materialize
from opsmart.sources.versions import Version

# Rejection reasons, in validation order.
BAD_QUANTITY = "Part quantity must be more than zero!"
UNKNOWN_JOB = "Job not found!"
FINISHED_JOB = "This job is not active!"
UNKNOWN_SPARE = "Part not found"

_ORDER_LINE_KEY = ["order_id", "serial_number"]


class PlacementResult(NamedTuple):
    """Validated `place_order` calls with their `outcome` and `order_id`, and the new orders they create."""

    calls: DataFrame
    new_orders: DataFrame


def get_oldest_drafts(lake: Lake) -> DataFrame:
    """Return the lowest draft order ID per job as `draft_id`. A draft is an order with no issue date."""
    drafts = lake["orders"].filter(col("issue_date").isNull())
    return drafts.groupBy("job_id").agg(F.min("order_id").alias("draft_id"))


def validate_placements(lake: Lake) -> PlacementResult:
    """Validate `place_order` calls and assign each accepted call to its job's oldest draft or a new one."""
    jobs = lake["repair_jobs"].select(
        "job_id", col("status").eqNullSafe("Finished").alias("finished")
    )
    outcome = first_rejection_reason(
        (zero_if_null("quantity") <= 0, BAD_QUANTITY),
        (col("finished").isNull(), UNKNOWN_JOB),
        (col("finished"), FINISHED_JOB),
        (col("listed").isNull(), UNKNOWN_SPARE),
    )
    known_spares = (
        lake["spares"].select("serial_number", lit(True).alias("listed")).distinct()
    )
    calls = join_skewed(lake.calls("place_order"), known_spares, ["serial_number"])
    calls = join_skewed(
        calls, jobs.join(get_oldest_drafts(lake), "job_id", "left"), ["job_id"]
    )
    validated_calls = materialize(calls.withColumn("outcome", outcome))

    calls_without_draft = validated_calls.filter(
        is_accepted() & col("draft_id").isNull()
    )
    new_drafts = calls_without_draft.groupBy("job_id").agg(
        F.min("seq").alias("opened_at")
    )
    new_drafts = generate_keys(
        new_drafts, lake.used_keys("orders"), "order_id", ["opened_at"]
    ).drop("opened_at")
    order_id = when(is_accepted(), coalesce("draft_id", "order_id"))
    return PlacementResult(
        calls=join_skewed(validated_calls, new_drafts, ["job_id"]).withColumn(
            "order_id", order_id
        ),
        new_orders=conform_to_schema(
            new_drafts, lake["orders"].schema, ORDERS.defaults
        ),
    )


def is_delivery() -> Column:
    """Return whether an `update_order` call changes its order from undelivered to delivered."""
    return ~col("was_delivered") & col("delivered")


def aggregate_received_spares(updates: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Aggregate `update_order` calls into `deliveries`, `received` and `last_delivery` per serial number.

    An order delivered twice counts twice. Calls are pre-aggregated per order before the join to order lines.
    """
    deliveries_per_order = (
        updates.filter(is_delivery())
        .groupBy("order_id")
        .agg(count("*").alias("times"), F.max("sent_at").alias("sent_at"))
    )
    return (
        order_lines.join(deliveries_per_order, "order_id")
        .groupBy(*_ORDER_LINE_KEY, "times", "sent_at")
        .agg(F.sum("quantity").alias("quantity"))
        .groupBy("serial_number")
        .agg(
            F.sum("times").alias("deliveries"),
            zero_if_null(F.sum(col("times") * col("quantity"))).alias("received"),
            F.max("sent_at").alias("last_delivery"),
        )
    )


def place_orders(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert the spares from `place_order` calls into their jobs' draft orders, creating drafts as needed.

    Returns each call's outcome, order ID and order line quantity immediately after the call.
    """
    lake = open_lake(spark, source)
    version = lake.next_version(output, "repair_place_orders")
    if not version.committed:
        calls, new_orders = validate_placements(lake)
        calls = calls.select("seq", "outcome", *_ORDER_LINE_KEY, "quantity")
        calls = add_running_aggregates(
            calls, _ORDER_LINE_KEY, ["seq"], sums={"earlier": col("quantity")}
        )
        existing_lines = (
            lake["order_lines"]
            .groupBy(*_ORDER_LINE_KEY)
            .agg(F.sum("quantity").alias("stored"))
        )
        line_quantity = when(
            is_accepted(), zero_if_null("stored") + col("earlier") + col("quantity")
        )
        outcomes = join_skewed(calls, existing_lines, _ORDER_LINE_KEY).withColumn(
            "line_quantity", line_quantity
        )
        version.commit(
            replace={"order_lines": _upsert_order_lines(lake, version, calls)},
            append={"orders": new_orders, **lake.receipts("place_order")},
            results={
                "outcomes": outcomes.select(
                    "seq", "outcome", "order_id", "line_quantity"
                )
            },
        )
    return version.read("outcomes")


def receive_deliveries(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Add an order's quantities to stock each time it becomes delivered, and return each spare's new stock."""
    lake = open_lake(spark, source)
    version = lake.next_version(output, "repair_receive_deliveries")
    if not version.committed:
        movements = aggregate_received_spares(
            lake.calls("update_order"), lake["order_lines"]
        )
        spares = _restock_spares(lake, version.stage("movements", movements))
        version.commit(replace={"spares": spares}, append=lake.receipts("update_order"))
    return _build_stock_report(version, "received")


def apply_journal(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Apply placements and deliveries in call order, and return each spare's movements and new stock.

    A delivery adds its order's line quantities as of that call. Equivalently, an existing line is received
    once per delivery of its order and a placement once per subsequent delivery. Counting deliveries is
    therefore enough, which avoids joining placements to deliveries.
    """
    lake = open_lake(spark, source)
    version = lake.next_version(output, "repair_apply_journal")
    if not version.committed:
        calls, new_orders = validate_placements(lake)
        updates = materialize(lake.calls("update_order"))
        # New orders have a null `draft_id`, so they never match an update.
        placements = calls.filter(is_accepted()).select(
            "seq", "draft_id", "serial_number", "quantity"
        )
        deliveries = (
            updates.filter(is_delivery())
            .select("seq", col("order_id").alias("draft_id"))
            .dropna()
        )
        events = placements.unionByName(
            deliveries.withColumn("delivery", lit(1)), allowMissingColumns=True
        )
        placement_movements = add_running_aggregates(
            events, ["draft_id"], [desc("seq")], sums={"later": col("delivery")}
        ).select(
            "serial_number",
            col("quantity").alias("placed"),
            (col("quantity") * col("later")).alias("received"),
        )
        movements = (
            aggregate_received_spares(updates, lake["order_lines"])
            .unionByName(placement_movements, allowMissingColumns=True)
            .groupBy("serial_number")
            .agg(F.sum("placed").alias("placed"), F.sum("received").alias("received"))
        )
        latest_status = updates.groupBy("order_id").agg(
            max_by("delivered", "seq").alias("delivered")
        )
        version.commit(
            replace={
                "orders": update_from(
                    lake["orders"], latest_status, "order_id"
                ).unionByName(new_orders),
                "order_lines": _upsert_order_lines(lake, version, calls),
                "spares": _restock_spares(lake, version.stage("movements", movements)),
            },
            append=lake.receipts("place_order", "update_order"),
        )
    return _build_stock_report(version, "placed", "received")


def _upsert_order_lines(lake: Lake, version: Version, calls: DataFrame) -> DataFrame:
    additions = (
        calls.filter(is_accepted())
        .groupBy(*_ORDER_LINE_KEY)
        .agg(F.sum("quantity").alias("quantity"))
    )
    return upsert_sums(
        lake["order_lines"],
        version.stage("additions", additions),
        _ORDER_LINE_KEY,
        "quantity",
    )


def _restock_spares(lake: Lake, movements: DataFrame) -> DataFrame:
    """Add received quantities to each spare's stock, casting `stock_qty` to bigint to avoid overflow."""
    spares = lake["spares"].withColumn("stock_qty", col("stock_qty").cast("bigint"))
    new_stock = col("stock_qty") + col("new.received")
    return update_from(
        spares,
        movements.select("serial_number", "received"),
        "serial_number",
        stock_qty=new_stock,
    )


def _build_stock_report(version: Version, *movement_cols: str) -> DataFrame:
    spare_movements = version.read("spares").join(
        version.read("movements"), "serial_number", "left"
    )
    return spare_movements.select(
        "spare_id",
        *(zero_if_null(name).alias(name) for name in movement_cols),
        "stock_qty"
    )
