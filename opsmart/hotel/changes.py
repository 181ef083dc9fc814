"""Hotel table updates: price changes, room switches, cancellations and guest removals."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from opsmart.functions.numbers import money_total
from opsmart.hotel.rooms import booking_price, hotel_rooms
from opsmart.operators.changes import update_from, update_where
from opsmart.operators.constraints import first_rejection_reason, is_accepted
from opsmart.operators.joins import join_skewed
from opsmart.sources.lake import Lake, Source, open_lake
from opsmart.sources.scratch import materialize

# Defaults for the price increase and for the account whose bookings are removed (the group desk).
RAISED_HOTELS = (5, 7, 9)
PRICE_FACTOR = Decimal("1.14")
REMOVED_ACCOUNT = 47

# Error messages for rejected room switches.
OTHER_HOTEL = "Target room is in another hotel!"
TOO_FEW_BEDS = "Not enough beds in target room!"


def raise_prices(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    hotels: Sequence[int] = RAISED_HOTELS,
    factor: Decimal = PRICE_FACTOR,
) -> DataFrame:
    """Multiply room prices in `hotels` by `factor`, rounding to the nearest cent, and return all room prices."""
    lake = open_lake(spark, source)
    version = lake.next_version(
        output, "hotel_raise_prices", hotels=hotels, factor=factor
    )
    if not version.committed:
        new_price = col("price") * lit(Decimal(str(factor)))
        rooms = update_where(
            lake["rooms"], col("hotel_id").isin(list(hotels)), price=new_price
        )
        version.commit(replace={"rooms": rooms})
    return version.read("rooms").select("room_id", "hotel_id", "price")


def delete_account_trips(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    account: int = REMOVED_ACCOUNT,
) -> DataFrame:
    """Remove an account from every trip's guest list and return the remaining guest entries."""
    lake = open_lake(spark, source)
    version = lake.next_version(output, "hotel_delete_account_trips", account=account)
    accounts = lake["customers"].select("email", col("customer_id").alias("account_id"))
    if not version.committed:
        email = (
            accounts.filter(col("account_id") == account).agg(F.min("email")).scalar()
        )
        remaining_guests = F.filter(
            "guests", lambda guest: ~(guest["email"] == col("removed")).eqNullSafe(True)
        )
        trips = (
            lake["trips"]
            .withColumn("removed", email)
            .withColumn("guests", remaining_guests)
            .drop("removed")
        )
        version.commit(replace={"trips": trips})
    guests = version.read("trips").select("trip_id", inline("guests"))
    return guests.join(accounts, "email", "left").select(
        "trip_id", "account_id", "luggage"
    )


def switch_rooms(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Update each trip's room from its latest accepted `switch_room` call.

    Returns each call's outcome and the final room of its trip.
    """
    lake = open_lake(spark, source)
    version = lake.next_version(output, "hotel_switch_rooms")
    if not version.committed:
        validated = materialize(_validate_switches(lake))
        switches = version.stage("switches", _latest_switches(validated))
        new_rooms = switches.select("trip_id", struct("room_id").alias("switch"))
        room = when(col("switch").isNotNull(), col("switch.room_id")).otherwise(
            col("trip.room_id")
        )
        outcomes = join_skewed(validated, new_rooms, ["trip_id"]).select(
            "seq", "outcome", room.alias("final_room_id")
        )
        version.commit(
            replace={"trips": update_from(lake["trips"], switches, "trip_id")},
            append=lake.receipts("switch_room"),
            results={"outcomes": outcomes},
        )
    return version.read("outcomes")


def cancel_trips(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Soft-delete the trips referenced by `delete_trip` calls by setting their cancel date.

    The date comes from the trip's first call rather than the system clock, so reruns are deterministic.
    Returns every trip's cancel date and whether this job set it.
    """
    lake = open_lake(spark, source)
    version = lake.next_version(output, "hotel_cancel_trips")
    if not version.committed:
        cancellations = version.stage("cancellations", _cancellations(lake))
        trips = update_from(lake["trips"], cancellations, "trip_id")
        version.commit(replace={"trips": trips}, append=lake.receipts("delete_trip"))
    newly_cancelled = version.read("cancellations").select(
        "trip_id", lit(True).alias("newly_cancelled")
    )
    return (
        version.read("trips")
        .select("trip_id", "cancel_date")
        .join(newly_cancelled, "trip_id", "left")
        .fillna(False)
    )


def apply_journal(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Apply room switches and cancellations, and return each hotel's trip count and revenue before and after."""
    lake = open_lake(spark, source)
    version = lake.next_version(output, "hotel_apply_journal")
    if not version.committed:
        switches = version.stage("switches", _latest_switches(_validate_switches(lake)))
        cancellations = version.stage("cancellations", _cancellations(lake))
        trips = update_from(
            update_from(lake["trips"], switches, "trip_id"), cancellations, "trip_id"
        )
        version.commit(
            replace={"trips": trips}, append=lake.receipts("switch_room", "delete_trip")
        )
    return compare_revenue(lake, lake["trips"], version.read("trips"))


def compare_revenue(lake: Lake, before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare each hotel's uncancelled trip count and revenue between two versions of the trips table."""
    is_new = col("is_new")
    hotel_totals = (
        before.withColumn("is_new", lit(False))
        .unionByName(after.withColumn("is_new", lit(True)))
        .filter(col("cancel_date").isNull())
        .groupBy("room_id")
        .agg(count_if(~is_new).alias("before"), count_if(is_new).alias("after"))
        .join(hotel_rooms(lake), "room_id")
        .groupBy("hotel_id")
        .agg(
            F.sum("before").alias("trips_before"),
            F.sum("after").alias("trips_after"),
            F.sum(col("before") * booking_price()).alias("revenue_before"),
            F.sum(col("after") * booking_price()).alias("revenue_after"),
        )
    )
    return (
        lake["hotels"]
        .select("hotel_id")
        .join(hotel_totals, "hotel_id", "left")
        .fillna(0, ["trips_before", "trips_after"])
        .withColumns(
            {name: money_total(name) for name in ("revenue_before", "revenue_after")}
        )
    )


def _validate_switches(lake: Lake) -> DataFrame:
    """Validate each `switch_room` call against the stored `trip` and add its `outcome`."""
    calls = lake.calls("switch_room")
    referenced_trips = lake["trips"].join(
        calls.select("trip_id").distinct(), "trip_id", "left_semi"
    )
    guest_counts = (
        referenced_trips.select(
            "trip_id", explode(array_distinct("guests.email")).alias("email")
        )
        .join(lake["customers"], "email")
        .groupBy("trip_id")
        .agg(count("*").alias("people"))
    )
    trips = (
        referenced_trips.join(lake["rooms"], "room_id", "left")
        .join(guest_counts, "trip_id", "left")
        .select("trip_id", struct("room_id", "hotel_id", "people").alias("trip"))
    )
    target_rooms = lake["rooms"].select(
        col("room_id").alias("target_room_id"),
        struct("hotel_id", "beds").alias("target"),
    )
    outcome = first_rejection_reason(
        (col("trip").isNull(), "no_trip"),
        (col("target_room_id").isNotNull() & col("target").isNull(), "invalid"),
        (col("trip.hotel_id") != col("target.hotel_id"), OTHER_HOTEL),
        (col("trip.people") > col("target.beds"), TOO_FEW_BEDS),
    )
    calls_with_targets = calls.join(target_rooms, "target_room_id", "left")
    return join_skewed(calls_with_targets, trips, ["trip_id"]).withColumn(
        "outcome", outcome
    )


def _latest_switches(validated: DataFrame) -> DataFrame:
    accepted = validated.filter(is_accepted())
    return accepted.groupBy("trip_id").agg(
        max_by("target_room_id", "seq").alias("room_id")
    )


def _cancellations(lake: Lake) -> DataFrame:
    """Return the `cancel_date` to set for each existing, uncancelled trip with a `delete_trip` call."""
    cancel_date = min_by(col("sent_at").cast("date"), "seq").alias("cancel_date")
    active_trips = lake["trips"].filter(col("cancel_date").isNull())
    return (
        lake.calls("delete_trip")
        .groupBy("trip_id")
        .agg(cancel_date)
        .join(active_trips, "trip_id", "left_semi")
    )
