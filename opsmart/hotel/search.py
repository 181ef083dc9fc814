"""Process room searches in bulk without a per-hotel Cartesian product of searches and rooms.

Rooms are grouped into classes by hotel and bed count, and numbered by descending price. The best available
room in a class on a date has the lowest unoccupied row number, which is either the first in the class or
immediately follows an occupied one. Cost therefore scales with the stays that overlap a searched date, and
with the sum of a hotel's rooms and searches rather than their product.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, desc, lit, struct, when

from opsmart.functions.text import concat_text
from opsmart.hotel.rooms import hotel_rooms
from opsmart.operators.joins import join_skewed, join_periods_to_days
from opsmart.operators.sequences import add_row_numbers
from opsmart.sources.lake import Source, open_lake
from opsmart.sources.scratch import materialize

# Response for a search with no matching room.
NO_ROOM = "No rooms available"

_SEARCH_KEYS = ["hotel_id", "on_date", "people"]
_ROOM_CLASS_DATE_KEYS = ["hotel_id", "beds", "on_date"]


def available_room(spark: SparkSession, source: Source) -> DataFrame:
    """For each `find_room` call, return the hotel's highest-priced room with enough beds available on that date."""
    lake = open_lake(spark, source)
    calls = materialize(lake.calls("find_room"))
    searches = (
        calls.select(*_SEARCH_KEYS).dropna(subset=["hotel_id", "people"]).distinct()
    )
    vacancies = find_highest_priced_vacancies(
        hotel_rooms(lake, "left"), lake["trips"], searches.drop("people").distinct()
    )

    room = col("room")
    total = (room["base_rate"] + room["price"]) * col("people")
    offer_text = concat_text(
        "Room ",
        room["room_id"],
        ": ",
        room["room_type"],
        " (",
        room["beds"],
        " beds) - $",
        total,
    )
    return join_skewed(
        calls,
        _match_highest_priced_room(searches, vacancies),
        _SEARCH_KEYS,
        nulls_match=True,
    ).select(
        "seq",
        "room.room_id",
        when(room.isNull(), NO_ROOM).otherwise(offer_text).alias("answer"),
    )


def find_highest_priced_vacancies(
    rooms: DataFrame, trips: DataFrame, dates: DataFrame
) -> DataFrame:
    """Return the highest-priced available room per bed count for each distinct `hotel_id` and `on_date` in `dates`.

    An uncancelled trip occupies its room from arrival through return. All rooms are available on a null date.
    """
    sort_keys = ["hotel_id", "beds", desc("price"), "room_id"]
    eligible = join_skewed(
        rooms.dropna(subset="beds"),
        dates.select("hotel_id").distinct(),
        ["hotel_id"],
        "left_semi",
    )
    rooms = add_row_numbers(eligible, sort_keys, "number")
    stays = trips.filter(col("cancel_date").isNull()).select(
        "room_id", "arrival_date", "return_date"
    )
    stays = stays.join(rooms.select("room_id", "hotel_id", "beds", "number"), "room_id")
    occupied = join_periods_to_days(
        stays, dates, "hotel_id", "on_date", "arrival_date", "return_date"
    )

    room_classes = rooms.groupBy("hotel_id", "beds").agg(
        F.min("number").alias("number")
    )
    initial_candidates = dates.join(room_classes, "hotel_id").withColumn(
        "taken", lit(False)
    )
    occupied_and_next = "inline(array(struct(number, true AS taken), struct(number + 1 AS number, false AS taken)))"
    first_available = (
        occupied.selectExpr(*_ROOM_CLASS_DATE_KEYS, occupied_and_next)
        .unionByName(initial_candidates)
        .groupBy(*_ROOM_CLASS_DATE_KEYS, "number")
        .agg(bool_or("taken").alias("taken"))
        .filter(~col("taken"))
        .groupBy(*_ROOM_CLASS_DATE_KEYS)
        .agg(F.min("number").alias("number"))
    )
    # For a fully booked class, the row number is past its last room, so the inner join drops it.
    return first_available.join(rooms, ["hotel_id", "beds", "number"]).drop("number")


def _match_highest_priced_room(searches: DataFrame, vacancies: DataFrame) -> DataFrame:
    """Add the highest-priced available `room` with enough beds to each search, or null if there is none.

    Uses a running minimum over each hotel and date's vacancies and searches (one row per size), largest size first.
    """
    sort_keys = [col("price").isNull(), -col("price"), "room_id"]
    room = struct(*sort_keys, "room_type", "beds", "price", "base_rate")
    candidates = vacancies.select(
        "hotel_id", "on_date", col("beds").alias("size"), room.alias("room")
    )
    combined = searches.withColumn("size", col("people")).unionByName(
        candidates, allowMissingColumns=True
    )
    capacity_window = Window.partitionBy("hotel_id", "on_date").orderBy(desc("size"))
    return combined.select(
        *_SEARCH_KEYS, F.min("room").over(capacity_window).alias("room")
    ).dropna(subset="people")
