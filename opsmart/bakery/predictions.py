"""Predict how a customer would rate a product."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least, lit

from opsmart.bakery.ratings import HIGHEST_RATE, LOWEST_RATE
from opsmart.operators.effects import fit_effects
from opsmart.sources.lake import Source, open_lake

SHRINKAGE = {"product_id": 1.0, "customer_id": 2.0}


def predict_rates(
    spark: SparkSession, source: Source, *, hold_out_every: int = 5
) -> DataFrame:
    """Fit product and customer bias terms, and predict ratings for the holdout set.

    Every valid feedback row goes to either the training set or the holdout set. The split is by ID, so it is
    deterministic across runs and the model is evaluated only on unseen ratings.
    """
    feedback = (
        open_lake(spark, source)
        .once("feedbacks", "product_id", "customer_id", "rate")
        .dropna()
        .filter(col("rate").between(LOWEST_RATE, HIGHEST_RATE))
    )
    is_holdout = col("feedback_id") % hold_out_every == 0
    model = fit_effects(
        feedback.filter(~is_holdout),
        "rate",
        SHRINKAGE,
        prior=(LOWEST_RATE + HIGHEST_RATE) / 2,
    )
    clamped_rating = least(
        greatest("predicted_rate", lit(LOWEST_RATE)), lit(HIGHEST_RATE)
    )
    return model.predict(feedback.filter(is_holdout), "predicted_rate").withColumn(
        "predicted_rate", clamped_rating
    )
