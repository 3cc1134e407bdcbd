"""Predict rating scores from customer and book biases or from review text."""

from pyspark.ml.feature import ElementwiseProduct, HashingTF, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    col,
    explode,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
)

from lendhouse.models.effects import fit_additive_effects
from lendhouse.operators.master_data import HIGHEST_SCORE, LOWEST_SCORE
from lendhouse.runtime import cached

MIDDLE_SCORE = (LOWEST_SCORE + HIGHEST_SCORE) / 2

# German words that negate the following word.
NEGATIONS = ("nicht", "kaum", "nie", "wenig", "kein", "keine", "keinen")

# Feature hashing uses several buckets per distinct word, within these bounds. Colliding words share a weight, and
# no word is dropped.
FEATURES_PER_WORD = 16
MIN_FEATURES = 2**16
MAX_FEATURES = 2**22


def is_held_out(every_nth: int = 5) -> Column:
    """Return whether a row of the ratings file belongs to the holdout test set."""
    return col("row_no") % every_nth == 0


def predict_ratings(training: DataFrame, unrated: DataFrame) -> DataFrame:
    """Add a `predicted_score` based on per-book and per-customer rating biases."""
    model = fit_additive_effects(
        training,
        "score",
        ["book_id", "customer_id"],
        shrinkage=1.5,
        passes=2,
        prior_mean=MIDDLE_SCORE,
    )
    return model.predict(unrated).select(*unrated.columns, _clip_score("prediction"))


def predict_from_reviews(training: DataFrame, unscored: DataFrame) -> DataFrame:
    """Add a `predicted_score` by ridge regression on L1-normalized term frequencies of words seen in training."""
    with cached(_tokenize_reviews(training).select("words", "score")) as examples:
        min_score, max_score, mean_score = examples.agg(
            F.min("score"), F.max("score"), avg("score")
        ).first()
        vocab_size = (
            examples.select(explode("words").alias("word"))
            .agg(approx_count_distinct("word"))
            .first()[0]
        )
        if min_score == max_score or not vocab_size:
            return unscored.withColumn(
                "predicted_score", lit(mean_score or MIDDLE_SCORE)
            )
        num_features = min(
            max(FEATURES_PER_WORD * vocab_size, MIN_FEATURES), MAX_FEATURES
        )
        hashing_tf = HashingTF(
            inputCol="words", outputCol="counts", numFeatures=num_features
        )
        max_counts = (
            hashing_tf.transform(examples).agg(Summarizer.max(col("counts"))).first()[0]
        )
        seen_mask = Vectors.dense(max_counts.toArray() > 0)
        vocab_filter = ElementwiseProduct(
            scalingVec=seen_mask, inputCol="counts", outputCol="seen"
        )
        normalizer = Normalizer(inputCol="seen", outputCol="features", p=1.0)

        def extract_features(df: DataFrame) -> DataFrame:
            return normalizer.transform(
                vocab_filter.transform(hashing_tf.transform(df))
            )

        model = LinearRegression(
            labelCol="score", regParam=0.1, solver="l-bfgs", tol=1e-4
        ).fit(extract_features(examples))
    return model.transform(extract_features(_tokenize_reviews(unscored))).select(
        *unscored.columns, _clip_score("prediction")
    )


def _tokenize_reviews(reviews: DataFrame) -> DataFrame:
    """Tokenize each review into `words`, merging a negation and the following word into one token."""
    normalized = regexp_replace(
        lower("review"), rf"(?U)\b(?:{'|'.join(NEGATIONS)})\s+", "nicht_"
    )
    return reviews.withColumn(
        "words", regexp_extract_all(normalized, lit(r"[\p{L}\p{M}_]+|\p{So}"), 0)
    )


def _clip_score(prediction_col: str) -> Column:
    return least(greatest(prediction_col, lit(LOWEST_SCORE)), lit(HIGHEST_SCORE)).alias(
        "predicted_score"
    )
