"""Update product ratings incrementally from a feedback stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from opsmart.bakery.ratings import label_of, rating_aggregates, rating
from opsmart.sources.lake import Source, open_lake
from opsmart.sources.versions import output_folder
from opsmart.streaming.feeds import BACKFILL_BATCHES, InboxSource, backfill, read_inbox
from opsmart.streaming.tables import ROWS_TABLE, StreamTable


def ratings_table(spark: SparkSession, output: str) -> StreamTable:
    """Return the table holding the rating count, rating and label of each known product with feedback."""
    return StreamTable(spark, output, "product_id")


def follow_feedback(
    spark: SparkSession,
    source: Source,
    inbox: InboxSource,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates `ratings_table` from feedback arriving in `inbox` in any order.

    Duplicates can arrive arbitrarily late, so the stream keeps every feedback id in state and has no watermark.
    """

    def compute_ratings(totals: DataFrame, _: DataFrame | None) -> dict[str, DataFrame]:
        matched_totals = totals.join(
            open_lake(spark, source)["products"], "product_id", "left_semi"
        )
        ratings = matched_totals.withColumns(
            {"rating": rating(), "label": label_of(rating())}
        )
        return {ROWS_TABLE: ratings.drop("rate_sum")}

    feedback = read_inbox(spark, inbox, "feedbacks").select(
        "feedback_id", "product_id", "rate"
    )
    totals = (
        feedback.dropDuplicates(["feedback_id"])
        .groupBy("product_id")
        .agg(*rating_aggregates())
    )
    return (
        ratings_table(spark, output)
        .tied_to(open_lake(spark, source))
        .follow(totals, compute_ratings, "update", interval)
    )


def product_ratings(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    batches: int = BACKFILL_BATCHES
) -> DataFrame:
    """Backfill the ratings table from all stored feedback and return it."""
    lake = open_lake(spark, source)
    folder = output_folder(spark, output, "product_ratings")
    feedback = lake["feedbacks"].drop("description")
    backfill(
        lake,
        "feedbacks",
        feedback,
        folder,
        batches,
        lambda inbox: follow_feedback(spark, lake, inbox, folder),
    )
    return ratings_table(spark, folder).current()
