"""Jobs that modify the bakery tables: submit feedback, delete products and add distributors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, explode, when

from opsmart.bakery.ratings import (
    HIGHEST_RATE,
    LOWEST_RATE,
    mean_rating,
    rating_aggregates,
)
from opsmart.functions.numbers import zero_if_null
from opsmart.functions.text import truncate_text
from opsmart.operators.admission import allocate_slots_in_order
from opsmart.operators.changes import conform_to_schema, generate_keys, insert_rows
from opsmart.operators.constraints import first_rejection_reason, is_accepted
from opsmart.operators.joins import join_skewed, dangling, resolve
from opsmart.operators.ranking import top_n_per_group
from opsmart.sources.lake import Lake, Source, open_lake
from opsmart.sources.literals import create_literal_df
from opsmart.sources.scratch import materialize

FEEDBACK_LIMIT = 3
DESCRIPTION_WIDTH = 255
SEED_DISTRIBUTORS = ("Orvane Mills", "Teskil Foods", "Brunmora Trading")

# Rejection message for calls over the limit. Despite the wording, the limit is per customer across all products.
OVER_LIMIT = "You are limited to only 3 feedbacks per product!"


def submit_feedback(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Append feedback from `send_feedback` calls, up to three per customer, and return each call's outcome.

    Only a customer's first three valid calls can be accepted, so ranking is limited to those.
    """
    lake = open_lake(spark, source)
    version = lake.next_version(output, "bakery_submit_feedback")
    if not version.committed:
        calls = materialize(_read_submissions(lake))
        existing_counts = (
            lake.once("feedbacks", "customer_id").groupBy("customer_id").count()
        )
        valid_calls = calls.filter(
            ~col("invalid") & col("customer_id").isNotNull()
        ).select("seq", "customer_id")
        within_limit = (
            top_n_per_group(valid_calls, ["customer_id"], ["seq"], FEEDBACK_LIMIT)
            .join(existing_counts, "customer_id", "left")
            .filter(zero_if_null("count") + col("place") <= FEEDBACK_LIMIT)
        )
        outcomes = calls.join(within_limit.select("seq", "place"), "seq", "left")
        outcomes = _resolve_submissions(
            lake, outcomes, col("customer_id").isNotNull() & col("place").isNull()
        )
        version.commit(
            append={
                "feedbacks": _new_feedback(lake, outcomes),
                **lake.receipts("send_feedback"),
            },
            results={"outcomes": outcomes.select("seq", "outcome", "feedback_id")},
        )
    return version.read("outcomes")


def delete_products(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Delete the products in `delete_product` calls, cascading to their ingredient links and feedback.

    Returns one row per product with a deletion flag and counts of remaining and removed child rows.
    """
    lake = open_lake(spark, source)
    version = lake.next_version(output, "bakery_delete_products")
    if not version.committed:
        deletions = version.stage("deletions", _product_deletions(lake))
        updated_tables = _apply_deletions(
            lake["products"], lake["feedbacks"], deletions
        )
        links = updated_tables["products"].select(
            "product_id", explode("ingredients").alias("ingredient_code")
        )
        feedback_counts = (
            lake.once("feedbacks", "product_id").groupBy("product_id").count()
        )
        is_deleted = col("deleted_at").isNotNull()
        summary = (
            lake["products"]
            .join(deletions, "product_id", "left")
            .join(feedback_counts, "product_id", "left")
            .select(
                "product_id",
                is_deleted.alias("deleted"),
                zero_if_null(when(~is_deleted, array_size("ingredients")))
                .cast("bigint")
                .alias("links_left"),
                zero_if_null(when(~is_deleted, col("count"))).alias("feedbacks_left"),
                zero_if_null(when(is_deleted, col("count"))).alias("feedbacks_removed"),
            )
        )
        version.commit(
            replace=updated_tables,
            append=lake.receipts("delete_product"),
            results={"product_ingredients": links, "summary": summary},
        )
    return version.read("summary")


def apply_journal(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Apply submissions and deletions in call order, and return ratings for the remaining products.

    Each feedback row occupies one of its customer's three slots until its product is deleted. Deletions do not
    depend on other calls, so slot expirations are known up front and customers can be processed independently.
    """
    lake = open_lake(spark, source)
    version = lake.next_version(output, "bakery_apply_journal")
    if not version.committed:
        deletions = version.stage("deletions", _product_deletions(lake))
        expirations = deletions.withColumnRenamed("deleted_at", "until")
        is_after_deletion = (col("until") < col("seq")).eqNullSafe(True)
        calls = (
            join_skewed(_read_submissions(lake), expirations, ["product_id"])
            .withColumn("invalid", col("invalid") | is_after_deletion)
            .withColumn("holder", when(~col("invalid"), col("customer_id")))
        )
        used_slots = (
            lake.once("feedbacks", "customer_id", "product_id")
            .join(expirations, "product_id", "left")
            .withColumnRenamed("customer_id", "holder")
        )
        outcomes = _resolve_submissions(
            lake,
            allocate_slots_in_order(calls, used_slots, "holder", FEEDBACK_LIMIT),
            ~col("admitted"),
        )
        feedbacks = lake["feedbacks"].unionByName(_new_feedback(lake, outcomes))
        version.commit(
            replace=_apply_deletions(lake["products"], feedbacks, deletions),
            append=lake.receipts("send_feedback", "delete_product"),
            results={
                "outcomes": outcomes.select(
                    "seq", "outcome", "feedback_id", "product_id"
                )
            },
        )
    totals = (
        version.read("feedbacks")
        .select("feedback_id", "product_id", "rate")
        .distinct()
        .groupBy("product_id")
        .agg(count("*").alias("feedbacks"), *rating_aggregates())
    )
    added_counts = (
        version.read("outcomes").filter(is_accepted()).groupBy("product_id").count()
    )
    return (
        version.read("products")
        .join(totals, "product_id", "left")
        .join(added_counts, "product_id", "left")
        .withColumns(
            {"feedbacks": zero_if_null("feedbacks"), "added": zero_if_null("count")}
        )
        .select("product_id", "feedbacks", "added", mean_rating().alias("average_rate"))
    )


def add_distributors(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    names: Sequence[str] = SEED_DISTRIBUTORS,
) -> DataFrame:
    """Insert a distributor for each name that does not already exist, and return all distributors."""
    lake = open_lake(spark, source)
    version = lake.next_version(output, "bakery_add_distributors", names=names)
    if not version.committed:
        existing = lake["distributors"]
        candidates = create_literal_df(
            spark,
            list(enumerate(dict.fromkeys(names))),
            "line int, distributor_name string",
        )
        new_rows = candidates.join(existing, "distributor_name", "left_anti")
        new_rows = generate_keys(
            new_rows, lake.used_keys("lookups"), "distributor_id", ["line"]
        )
        version.commit(replace={"distributors": insert_rows(existing, new_rows)})
    return version.read("distributors").selectExpr(
        "distributor_id", "distributor_name AS name", "country_id"
    )


def _read_submissions(lake: Lake) -> DataFrame:
    """Read `send_feedback` calls, flagging those that violate a constraint as `invalid`."""
    calls = lake.calls("send_feedback")
    is_out_of_range = ~col("rate").between(LOWEST_RATE, HIGHEST_RATE)
    is_invalid = (
        is_out_of_range.eqNullSafe(True)
        | dangling("customer_id")
        | dangling("product_id")
    )
    resolved = resolve(
        calls, customer_id=lake["customers"], product_id=lake["products"]
    )
    return resolved.select(*calls.columns, is_invalid.alias("invalid"))


def _resolve_submissions(
    lake: Lake, submissions: DataFrame, is_over_limit: Column
) -> DataFrame:
    outcome = first_rejection_reason(
        (col("invalid"), "invalid"), (is_over_limit, OVER_LIMIT)
    )
    outcomes = submissions.withColumn("outcome", outcome)
    return generate_keys(
        outcomes,
        lake.used_keys("feedbacks"),
        "feedback_id",
        ["seq"],
        only=is_accepted(),
    )


def _new_feedback(lake: Lake, outcomes: DataFrame) -> DataFrame:
    description = truncate_text(col("description"), DESCRIPTION_WIDTH)
    accepted = outcomes.filter(is_accepted()).withColumn("description", description)
    return conform_to_schema(accepted, lake["feedbacks"].schema)


def _product_deletions(lake: Lake) -> DataFrame:
    """Return the existing products to delete, with the `seq` of each one's first delete call as `deleted_at`."""
    delete_requests = (
        lake.calls("delete_product")
        .groupBy("product_id")
        .agg(F.min("seq").alias("deleted_at"))
    )
    return delete_requests.join(lake["products"], "product_id", "left_semi")


def _apply_deletions(
    products: DataFrame, feedbacks: DataFrame, deletions: DataFrame
) -> dict[str, DataFrame]:
    return {
        table_name: join_skewed(df, deletions, ["product_id"], "left_anti")
        for table_name, df in (("products", products), ("feedbacks", feedbacks))
    }
