"""An additive model: a global mean plus one effect for each level of each factor.

Factors such as the customer have high cardinality, so effects are stored in DataFrames and fitted with joins and
aggregations. Unseen levels have an effect of zero, so every row gets a prediction.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit

from lendhouse.runtime import materialize


@dataclass(frozen=True)
class AdditiveEffectsModel:
    mean: float
    effects: Mapping[str, DataFrame]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column. `df` must contain the factor columns."""
        predicted = df.withColumn("prediction", lit(self.mean))
        for factor, effects in self.effects.items():
            joined = predicted.join(
                effects, col(factor).eqNullSafe(col("level")), "left"
            )
            adjusted = col("prediction") + coalesce("effect", lit(0.0))
            predicted = joined.withColumn("prediction", adjusted).drop(
                "level", "effect"
            )
        return predicted


def fit_additive_effects(
    df: DataFrame,
    target: str,
    factors: Sequence[str],
    shrinkage: float,
    passes: int,
    prior_mean: float,
) -> AdditiveEffectsModel:
    """Fit each factor in turn to the residuals of the others (backfitting). Scans `df` once per factor and pass.

    `shrinkage` is a pseudo-count added to every level, which pulls levels with few rows toward the mean.
    `prior_mean` is used as the mean if `df` is empty.
    """
    mean = df.agg(coalesce(avg(target), lit(prior_mean))).first()[0]
    effects: dict[str, DataFrame] = {}
    for _ in range(passes):
        for factor in factors:
            partial_model = AdditiveEffectsModel(
                mean, {name: table for name, table in effects.items() if name != factor}
            )
            effect = F.sum(col(target) - col("prediction")) / (count("*") + shrinkage)
            by_level = partial_model.predict(df).groupBy(col(factor).alias("level"))
            effects[factor] = materialize(by_level.agg(effect.alias("effect")))
    return AdditiveEffectsModel(mean, effects)
