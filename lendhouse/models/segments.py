"""Cluster readers by the genre distribution of their loans."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    from_json,
    greatest,
    lit,
    sort_array,
    sqrt,
    struct,
    to_json,
)

from lendhouse.operators.ordering import number_rows
from lendhouse.operators.tables import skew_aware_join
from lendhouse.runtime import cached, materialize, run_concurrently
from lendhouse.schemas import columns

# k-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
SEEDS = (1, 2, 3)


def segment_readers(
    book_loans: DataFrame, num_segments: int = 8, min_loans: int = 5
) -> DataFrame:
    """Return each reader's k-means segment and the distance from their genre shares to its centroid."""
    shares = materialize(_genre_shares(book_loans, min_loans))
    members = shares.join(_assign_clusters(shares, num_segments), "customer_id")

    # Each member's shares sum to 1, so a segment's shares sum to its member count.
    share_sums = materialize(
        members.groupBy("segment", "genre").agg(F.sum("share").alias("share_sum"))
    )
    segment_totals = share_sums.groupBy("segment").agg(
        F.sum("share_sum").alias("size"),
        F.sum(col("share_sum") ** 2).alias("squared_sums"),
    )
    centroids = share_sums.join(segment_totals, "segment").select(
        "segment",
        "genre",
        (col("share_sum") / col("size")).alias("centre"),
        (col("squared_sums") / col("size") ** 2).alias("squared_centre"),
    )
    # Genres that a reader never borrowed have no row; the centroid's squared norm accounts for them.
    squared_distance = F.max("squared_centre") + F.sum(
        col("share") * (col("share") - 2 * col("centre"))
    )
    return (
        skew_aware_join(members, centroids, ["segment", "genre"])
        .groupBy("customer_id", "loan_count", "segment")
        .agg(sqrt(greatest(squared_distance, lit(0.0))).alias("centre_distance"))
    )


def _genre_shares(book_loans: DataFrame, min_loans: int) -> DataFrame:
    counts = (
        book_loans.where(col("genre").isNotNull())
        .groupBy("customer_id", "genre")
        .count()
    )
    totals = counts.groupBy("customer_id").agg(F.sum("count").alias("loan_count"))
    return counts.join(
        totals.where(col("loan_count") >= min_loans), "customer_id"
    ).select(
        "customer_id",
        "loan_count",
        "genre",
        (col("count") / col("loan_count")).alias("share"),
    )


def _assign_clusters(shares: DataFrame, num_segments: int) -> DataFrame:
    """Assign each `customer_id` to a `segment` using the k-means model with the lowest training cost."""
    with cached(shares.select("genre").distinct()) as genres:
        num_features = genres.count()
        if num_features == 0:
            return shares.select("customer_id", lit(0).alias("segment"))
        indexed_genres = number_rows(genres, ["genre"], "dimension", 0)
        with cached(
            _build_feature_vectors(shares.join(indexed_genres, "genre"), num_features)
        ) as features:
            estimators = [
                KMeans(
                    k=num_segments,
                    seed=seed,
                    maxIter=50,
                    tol=0.002,
                    predictionCol="segment",
                )
                for seed in SEEDS
            ]
            models = run_concurrently(
                shares.sparkSession,
                *[partial(estimator.fit, features) for estimator in estimators]
            )
            best_model = min(models, key=lambda model: model.summary.trainingCost)
            return materialize(
                best_model.transform(features).select("customer_id", "segment")
            )


def _build_feature_vectors(shares: DataFrame, num_features: int) -> DataFrame:
    """Build a sparse `features` vector for each customer, with one dimension per genre."""
    sorted_entries = sort_array(collect_list(struct("dimension", "share")))
    entries = shares.groupBy("customer_id").agg(sorted_entries.alias("entries"))
    vector_struct = struct(
        lit(0).alias("type"),
        lit(num_features).alias("size"),
        col("entries.dimension").alias("indices"),
        col("entries.share").alias("values"),
    )
    # Spark has no SQL function to build a sparse vector, but can parse one from the JSON of its underlying struct.
    parsed = from_json(
        to_json(struct(vector_struct.alias("features"))), columns(features=VectorUDT())
    )
    return entries.select("customer_id", parsed["features"].alias("features"))
