"""Predict loan duration at checkout time."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expm1, greatest, lit, log1p, struct

from lendhouse.functions.dates import age_band
from lendhouse.models.effects import fit_additive_effects
from lendhouse.operators.tables import skew_aware_join

# Ordered from coarse to fine, so that the customer effect only captures the residual of the group effects.
FEATURE_COLUMNS = ("loan_kind", "age_band", "customer_id")

# Fallback prediction when there are no returned loans to train on.
PRIOR_DAYS = 14


def with_features(
    loans: DataFrame, customer_ages: DataFrame, dim_book: DataFrame
) -> DataFrame:
    """Add the features available at checkout. Loans with an unknown customer or copy are retained."""
    enriched = skew_aware_join(
        skew_aware_join(loans, dim_book, "copy_id", "left"),
        customer_ages,
        "customer_id",
        "left",
    )
    return enriched.withColumns(
        {"loan_kind": struct("genre", "interlibrary"), "age_band": age_band(col("age"))}
    )


def predict_durations(returned_loans: DataFrame, new_loans: DataFrame) -> DataFrame:
    """Add `predicted_days` to new loans, using a model trained on the `duration_days` of returned loans.

    Durations are long-tailed. Fitting in log space makes the effects multiplicative and approximates the median.
    """
    training = returned_loans.withColumn("log_days", log1p("duration_days"))
    model = fit_additive_effects(
        training,
        "log_days",
        FEATURE_COLUMNS,
        shrinkage=5,
        passes=1,
        prior_mean=math.log1p(PRIOR_DAYS),
    )
    predicted_days = greatest(expm1("prediction"), lit(0.0)).alias("predicted_days")
    return model.predict(new_loans).select(*new_loans.columns, predicted_days)
