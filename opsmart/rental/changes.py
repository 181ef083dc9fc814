"""Update jobs for the car rental tables: moving vehicles, settling rentals and reclassifying models."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, max_by, when

from opsmart.functions.numbers import zero_if_null
from opsmart.operators.changes import update_from, update_where
from opsmart.operators.constraints import first_rejection_reason, is_accepted
from opsmart.operators.joins import join_skewed
from opsmart.operators.occupancy import apply_moves_in_order
from opsmart.operators.ranking import top_n_per_group
from opsmart.operators.sequences import add_running_aggregates
from opsmart.sources.lake import Lake, Source, open_lake
from opsmart.sources.scratch import materialize
from opsmart.sources.versions import Version, quarantine_table_name

# Outcome returned to the caller when the target office has no free parking spaces.
OFFICE_FULL = "Not enough room in this office!"


def move_vehicles(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Apply `move_vehicle` calls as one batch, validated against the capacity available at its start.

    Only the first valid call per vehicle is considered, and capacity freed within the batch is not reused.
    This lets offices be processed independently, but rejects some moves that
    `move_vehicles_in_order` accepts. Returns each call's outcome and the vehicle's final office.
    """
    lake = open_lake(spark, source)
    version = lake.next_version(output, "rental_move_vehicles")
    if not version.committed:
        calls_df = materialize(_get_move_calls(lake))
        first_calls_df = top_n_per_group(
            calls_df.filter("sound"), ["vehicle_id"], ["seq"]
        )
        ranked_df = add_running_aggregates(
            first_calls_df, ["target_office_id"], ["seq"], sums={"ahead": lit(1)}
        )
        outcome = first_rejection_reason(
            (~col("sound"), "invalid"),
            (col("ahead").isNull(), "repeat"),
            (col("ahead") >= col("room"), OFFICE_FULL),
        )
        checked_df = calls_df.join(
            ranked_df.select("seq", "ahead"), "seq", "left"
        ).withColumn("outcome", outcome)
        checked_df = materialize(checked_df)
        final_office = coalesce("last_office_id", "office_id").alias("final_office_id")
        outcomes_df = join_skewed(
            checked_df, _stage_destinations(version, checked_df), ["vehicle_id"]
        )
        _commit_moves(lake, version, outcomes_df.select("seq", "outcome", final_office))
    return version.read("outcomes")


def move_vehicles_in_order(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Apply `move_vehicle` calls with sequential semantics, so later moves can reuse freed capacity.

    Returns each call's outcome and the vehicle's office immediately after that call.
    """
    lake = open_lake(spark, source)
    version = lake.next_version(output, "rental_move_vehicles_in_order")
    if not version.committed:
        moves_df = _get_move_calls(lake).selectExpr(
            "seq",
            "vehicle_id AS item",
            "office_id AS start",
            "if(sound, target_office_id, NULL) AS target",
            "room",
        )
        target = col("target")
        accepted = col("accepted")
        checked_df = apply_moves_in_order(materialize(moves_df)).select(
            "seq",
            col("item").alias("vehicle_id"),
            target.alias("target_office_id"),
            first_rejection_reason(
                (target.isNull(), "invalid"), (~accepted, OFFICE_FULL)
            ).alias("outcome"),
            when(accepted, target).otherwise(col("origin")).alias("office_id"),
        )
        _stage_destinations(version, checked_df)
        _commit_moves(lake, version, checked_df.select("seq", "outcome", "office_id"))
    return version.read("outcomes")


def accrue_mileage(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Add the full `total_mileage` of each valid `update_rental` call to the rented vehicle's mileage.

    Returns the update count, added mileage and new mileage for every vehicle.
    """
    lake = open_lake(spark, source)
    version = lake.next_version(output, "rental_accrue_mileage")
    if not version.committed:
        accrued_df = (
            lake.calls("update_rental")
            .filter(~_has_negative_mileage())
            .groupBy("rental_id")
            .agg(
                count("*").alias("updates"),
                zero_if_null(F.sum("total_mileage")).alias("added"),
            )
            .join(lake["rentals"], "rental_id")
            .groupBy("vehicle_id")
            .agg(F.sum("updates").alias("updates"), F.sum("added").alias("added"))
        )
        vehicles_df = update_from(
            lake["vehicles"].withColumn("mileage", col("mileage").cast("bigint")),
            version.stage("accrued", accrued_df),
            "vehicle_id",
            mileage=col("mileage") + col("new.added"),
        )
        version.commit(
            replace={"vehicles": vehicles_df}, append=lake.receipts("update_rental")
        )
    return (
        version.read("vehicles")
        .join(version.read("accrued"), "vehicle_id", "left")
        .fillna(0, ["updates", "added"])
        .select("vehicle_id", "updates", "added", "mileage")
    )


def merge_updates(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Update each rental from its latest valid `update_rental` call.

    Calls with negative mileage are quarantined. Returns every rental's bill and mileage after the merge,
    with its counts of applied and rejected calls.
    """
    lake = open_lake(spark, source)
    version = lake.next_version(output, "rental_merge_updates")
    if not version.committed:
        calls_df = lake.calls("update_rental")
        is_rejected = _has_negative_mileage()
        changes_df = calls_df.groupBy("rental_id").agg(
            max_by("bill", when(~is_rejected, col("seq"))).alias("bill"),
            max_by("total_mileage", when(~is_rejected, col("seq"))).alias(
                "total_mileage"
            ),
            count_if(~is_rejected).alias("applied"),
            count_if(is_rejected).alias("rejected"),
        )
        updates_df = (
            version.stage("changes", changes_df)
            .filter(col("applied") > 0)
            .drop("applied", "rejected")
        )
        version.commit(
            replace={"rentals": update_from(lake["rentals"], updates_df, "rental_id")},
            append=lake.receipts("update_rental"),
            results={
                quarantine_table_name("rentals"): calls_df.filter(
                    is_rejected
                ).withColumn("outcome", lit("check"))
            },
        )
    return (
        version.read("rentals")
        .select("rental_id", "bill", "total_mileage")
        .join(
            version.read("changes").select("rental_id", "applied", "rejected"),
            "rental_id",
            "left",
        )
        .fillna(0, ["applied", "rejected"])
    )


def mark_luxury(
    spark: SparkSession, source: Source, output: str | None = None, *, above: int = 20
) -> DataFrame:
    """Classify car models whose consumption exceeds `above` as 'Luxury' and return every model's class."""
    lake = open_lake(spark, source)
    version = lake.next_version(output, "rental_mark_luxury", above=above)
    if not version.committed:
        models_df = update_where(
            lake["car_models"], col("consumption") > above, car_class=lit("Luxury")
        )
        version.commit(replace={"car_models": models_df})
    return version.read("car_models").select("model_id", "consumption", "car_class")


def _has_negative_mileage() -> Column:
    return zero_if_null("total_mileage") < 0


def _get_move_calls(lake: Lake) -> DataFrame:
    """Return move calls with the vehicle's current office and the target office's free capacity (`room`).

    The `sound` column is true when both the vehicle and the target office exist.
    """
    occupancy_df = lake["vehicles"].groupBy("office_id").count()
    targets_df = (
        lake["offices"]
        .join(occupancy_df, "office_id", "left")
        .select(
            col("office_id").alias("target_office_id"),
            (col("parking_places") - zero_if_null("count")).alias("room"),
            lit(True).alias("has_target"),
        )
    )
    vehicles_df = lake["vehicles"].select(
        "vehicle_id", "office_id", lit(True).alias("has_vehicle")
    )
    calls_df = join_skewed(
        lake.calls("move_vehicle").join(vehicles_df, "vehicle_id", "left"),
        targets_df,
        ["target_office_id"],
    )
    is_valid = col("has_vehicle").isNotNull() & col("has_target").isNotNull()
    return calls_df.withColumn("sound", is_valid).drop("has_vehicle", "has_target")


def _stage_destinations(version: Version, checked_df: DataFrame) -> DataFrame:
    last_office = max_by("target_office_id", "seq").alias("last_office_id")
    return version.stage(
        "destinations",
        checked_df.filter(is_accepted()).groupBy("vehicle_id").agg(last_office),
    )


def _commit_moves(lake: Lake, version: Version, outcomes_df: DataFrame) -> None:
    destinations_df = version.read("destinations").withColumnRenamed(
        "last_office_id", "office_id"
    )
    version.commit(
        replace={
            "vehicles": update_from(lake["vehicles"], destinations_df, "vehicle_id")
        },
        append=lake.receipts("move_vehicle"),
        results={"outcomes": outcomes_df},
    )
