"""Predict repair duration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expm1, greatest, lit, log1p, when

from opsmart.functions.dates import days_between
from opsmart.operators.effects import fit_effects
from opsmart.sources.lake import Source, open_lake

SHRINKAGE = {"model_id": 1.0, "mechanic_id": 2.0}


def predict_service_days(
    spark: SparkSession, source: Source, *, hold_out_every: int = 5
) -> DataFrame:
    """Fit appliance and mechanic effects on finished jobs, then predict durations for open and holdout jobs.

    The target is log-transformed so that effects are multiplicative and a few long-running outliers
    don't inflate every estimate. The train/holdout split is based on job ID, so it is deterministic.
    """
    duration = days_between(col("issue_date"), col("finish_date"))
    jobs = open_lake(spark, source)["repair_jobs"].withColumn(
        "actual_days", when(duration >= 0, duration)
    )
    is_labeled = col("actual_days").isNotNull()
    is_holdout = col("job_id") % hold_out_every == 0
    training_jobs = jobs.filter(is_labeled & ~is_holdout).withColumn(
        "log_days", log1p("actual_days")
    )
    model = fit_effects(training_jobs, "log_days", SHRINKAGE, prior=0.0)
    predictions = model.predict(
        jobs.filter((is_labeled & is_holdout) | col("finish_date").isNull()), "log_days"
    )
    predicted_days = greatest(expm1("log_days"), lit(0.0))
    return predictions.select(
        "job_id", "actual_days", predicted_days.alias("predicted_days")
    )
