"""Additive regression on ID columns: a global mean plus one learned effect per customer, product, etc."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, count, lit, try_divide

from opsmart.functions.numbers import zero_if_null
from opsmart.operators.joins import join_skewed
from opsmart.sources.scratch import materialize


@dataclass(frozen=True)
class EffectsModel:
    """A fitted additive model. Effects are stored as DataFrames, so the model scales with the data."""

    mean: float
    by_factor: Mapping[str, DataFrame]

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as `output_col`. Null or unseen IDs contribute zero effect.

        Predictions are rounded to six decimals to hide run-to-run differences caused by Spark's
        floating-point summation order.
        """
        df = df.withColumn(output_col, lit(self.mean))
        for factor, effects_df in self.by_factor.items():
            df = join_skewed(df, effects_df, [factor]).withColumn(
                output_col, col(output_col) + zero_if_null("effect")
            )
            df = df.drop("effect")
        return df.withColumn(output_col, bround(output_col, 6))


def fit_effects(
    train_df: DataFrame,
    label_col: str,
    shrinkage: Mapping[str, float],
    prior: float,
    num_iterations: int = 2,
) -> EffectsModel:
    """Fit a ridge regression of `label_col` on the factors named in `shrinkage`, using backfitting.

    Each step sets one factor's effects to the mean residual given the other factors. The factor's shrinkage
    acts as a pseudo-count of zero-effect examples, which regularizes rare IDs toward the global mean.
    `prior` is the prediction when there are no training examples.
    """
    stats_df = materialize(
        train_df.groupBy(*shrinkage).agg(
            F.sum(col(label_col).cast("double")).alias("total"),
            count(label_col).alias("examples"),
        )
    )
    mean = stats_df.agg(try_divide(F.sum("total"), F.sum("examples"))).first()[0]
    mean, fitted = prior if mean is None else mean, {}
    residual_sum = F.sum(col("total") - col("examples") * col("explained"))
    for _ in range(num_iterations):
        for factor, penalty in shrinkage.items():
            partial_model = EffectsModel(
                mean, {name: df for name, df in fitted.items() if name != factor}
            )
            effect = (residual_sum / (F.sum("examples") + penalty)).alias("effect")
            fitted[factor] = materialize(
                partial_model.predict(stats_df, "explained").groupBy(factor).agg(effect)
            )
    return EffectsModel(mean, fitted)
