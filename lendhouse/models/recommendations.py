"""Recommend unread books by popularity and genre affinity.

The model assumes that a reader picks a scope (the `shelf` column) and then a book in it by popularity. Each genre is
a scope, weighted by the reader's history. A global scope covering all books provides smoothing for every reader.

A reader's best books are among the top-ranked unread books of their scopes, so only those candidates are scored.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    least,
    lit,
    row_number,
    sequence,
    size,
    when,
)

from lendhouse.operators.ordering import OrderedGroups, lead, running_sum
from lendhouse.operators.tables import skew_aware_join
from lendhouse.runtime import materialize

# Weight of the global scope for every reader, as a pseudo-count of books read.
GENRE_SMOOTHING = 2.0

_GLOBAL_SCOPE = "stock"


def recommend_books(book_loans: DataFrame, top_k: int = 10) -> DataFrame:
    """Return each reader's `top_k` books, ranked by score, among those that only other readers have borrowed."""
    genre_scope = concat_ws(" ", lit("genre"), "genre")
    interactions = materialize(
        book_loans.select(
            "customer_id", "book_id", genre_scope.alias("shelf")
        ).distinct()
    )
    ranked_books = materialize(_rank_books_by_scope(interactions))

    is_global_scope = col("shelf") == _GLOBAL_SCOPE
    reads_per_scope = interactions.groupBy("customer_id", "shelf").agg(
        count("*").alias("reads")
    )
    genre_score = when(is_global_scope, 0).otherwise(col("reads") * col("shelf_share"))
    read_ranks = (
        interactions.drop("shelf")
        .join(ranked_books, "book_id")
        .select("customer_id", "shelf", "rank")
    )
    scored = (
        _first_unread_ranks(materialize(read_ranks), top_k)
        .join(reads_per_scope, ["customer_id", "shelf"], "left")
        .withColumn("rank", explode("unread_ranks"))
        .join(ranked_books, ["shelf", "rank"])
        .groupBy("customer_id", "book_id")
        .agg(F.max(genre_score + GENRE_SMOOTHING * col("stock_share")).alias("score"))
    )
    # A reader has at most `top_k` candidates per scope.
    score_rank = row_number().over(
        Window.partitionBy("customer_id").orderBy(desc("score"), "book_id")
    )
    return scored.select("customer_id", score_rank.alias("place"), "book_id").where(
        col("place") <= top_k
    )


def _rank_books_by_scope(interactions: DataFrame) -> DataFrame:
    """Rank each book by popularity in its genre and globally, with its share of the scope's reads and of all reads."""
    reader_counts = interactions.groupBy("book_id", "shelf").agg(
        count("*").alias("readers")
    )
    scoped_counts = reader_counts.withColumn(
        "shelf", explode(array("shelf", lit(_GLOBAL_SCOPE)))
    )
    with_sort_key = materialize(scoped_counts.withColumn("obscurity", -col("readers")))
    ranked = (
        OrderedGroups.of(with_sort_key, ["shelf"], ["obscurity", "book_id"])
        .scan(rank=running_sum(lit(1)))
        .rows
    )
    totals = with_sort_key.groupBy("shelf").agg(F.sum("readers").alias("shelf_readers"))
    global_total = (
        totals.where(col("shelf") == _GLOBAL_SCOPE).select("shelf_readers").scalar()
    )
    return skew_aware_join(ranked, totals, "shelf").select(
        "shelf",
        "rank",
        "book_id",
        (col("readers") / col("shelf_readers")).alias("shelf_share"),
        (col("readers") / global_total).alias("stock_share"),
    )


def _first_unread_ranks(read_ranks: DataFrame, top_k: int) -> DataFrame:
    """Return `unread_ranks` arrays that together hold the first `top_k` unread ranks per reader and scope.

    Unread ranks are the gaps between read ranks. The gap after the `n`th read book is capped at rank `n + top_k`,
    so even a reader who has borrowed most of the catalogue yields only `top_k` ranks.
    """

    def inclusive_range(first: Column, last: Column) -> Column:
        return when(first <= last, sequence(first, last)).otherwise(array())

    rank, read_count = col("rank"), col("passed")
    leading_gap = inclusive_range(
        lit(1).cast("bigint"), when(read_count == 1, least(rank - 1, lit(top_k)))
    )
    following_gap = inclusive_range(
        rank + 1, least(col("next_rank") - 1, read_count + top_k)
    )
    return (
        OrderedGroups.of(read_ranks, ["customer_id", "shelf"], ["rank"])
        .scan(passed=running_sum(lit(1)), next_rank=lead(rank))
        .rows.select(
            "customer_id",
            "shelf",
            concat(leading_gap, following_gap).alias("unread_ranks"),
        )
        .where(size("unread_ranks") > 0)
    )
