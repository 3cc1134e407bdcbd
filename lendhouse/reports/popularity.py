"""Popularity rankings and co-borrowing reports. `loans` arguments take the output of `ledger.loans`."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    lit,
    median,
    nth_value,
    rank,
    row_number,
    when,
)

from lendhouse.functions.dates import age_band, quarter_start
from lendhouse.functions.numbers import ceil_div
from lendhouse.functions.text import is_missing
from lendhouse.operators.graphs import page_rank
from lendhouse.operators.master_data import (
    RATING_KEY,
    deduplicate_copies,
    get_latest_valid_scores,
)
from lendhouse.operators.ordering import OrderedGroups, lead
from lendhouse.operators.overlap import find_overlapping_pairs
from lendhouse.operators.tables import first_per_key, skew_aware_join
from lendhouse.runtime import materialize


def with_books(loans: DataFrame, dim_book: DataFrame) -> DataFrame:
    """Inner join loans to the book dimension on `copy_id`, adding `book_id` and `genre`."""
    return skew_aware_join(loans, dim_book, "copy_id")


def most_borrowed(book_loans: DataFrame, group_col: str, top_n: int) -> DataFrame:
    """Return the top values of `group_col`, such as `book_id` or `genre`, by loan count. Ties go to the lower value."""
    sort_order = [desc("loan_count"), group_col]
    top_groups = (
        book_loans.groupBy(group_col)
        .agg(*_loan_and_reader_counts())
        .orderBy(*sort_order)
        .limit(top_n)
    )
    # The unpartitioned window is safe because its input is limited to `top_n` rows.
    return top_groups.select(
        row_number().over(Window.orderBy(*sort_order)).alias("place"), "*"
    )


def popular_books(
    book_loans: DataFrame, inventory: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return the most borrowed books, taking each title from the book's first row in the stock file."""
    top_books = most_borrowed(book_loans, "book_id", top_n)
    with_titles = first_per_key(
        inventory.select("book_id", "row_no", "title").join(top_books, "book_id"),
        ["book_id"],
        "row_no",
    )
    return with_titles.select("place", "book_id", "title", "loan_count", "reader_count")


def popular_genres(book_loans: DataFrame, customer_ages: DataFrame) -> DataFrame:
    """Return each genre's loan count, share and rank per age band. Customers of unknown age get their own band."""
    customer_genre_counts = book_loans.groupBy("customer_id", "genre").count()
    # Each window partition holds only one row per genre.
    age_band_window = Window.partitionBy("age_band")
    return (
        customer_genre_counts.join(customer_ages, "customer_id", "left")
        .groupBy(age_band(col("age")).alias("age_band"), "genre")
        .agg(F.sum("count").alias("loan_count"))
        .withColumn(
            "loan_share", col("loan_count") / F.sum("loan_count").over(age_band_window)
        )
        .withColumn("place", rank().over(age_band_window.orderBy(desc("loan_count"))))
    )


def popular_authors(
    loans: DataFrame, inventory: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the most borrowed authors per quarter. Spark applies the top-N limit per task before the window."""
    authors = deduplicate_copies(inventory, "author").where(col("author").isNotNull())
    rank_window = Window.partitionBy("quarter_start").orderBy(
        desc("loan_count"), "author"
    )
    return (
        skew_aware_join(loans, authors, "copy_id")
        .groupBy(quarter_start(col("event_ts")).alias("quarter_start"), "author")
        .agg(*_loan_and_reader_counts())
        .select(
            "quarter_start",
            row_number().over(rank_window).alias("place"),
            "author",
            "loan_count",
            "reader_count",
        )
        .where(col("place") <= top_n)
    )


def _loan_and_reader_counts() -> tuple[Column, Column]:
    return count("*").alias("loan_count"), count_distinct("customer_id").alias(
        "reader_count"
    )


def update_frequent_books(
    summary: DataFrame, loans: DataFrame, dim_book: DataFrame, counters: int
) -> DataFrame:
    """Merge loans into a Misra-Gries summary of `book_id` and `loan_estimate`. The null-key row holds the exact total.

    The summary tracks at most `counters` books. Estimates never overcount, and undercount by less than
    1/`counters` of all loans, regardless of batch boundaries (Agarwal et al., "Mergeable Summaries").
    """
    loans_per_copy = loans.groupBy("copy_id").count().join(dim_book, "copy_id")
    batch_counts = loans_per_copy.rollup("book_id").agg(
        F.sum("count").alias("loan_estimate")
    )
    sort_order = [desc("loan_estimate"), asc_nulls_first("book_id")]
    merged = (
        summary.unionByName(batch_counts)
        .groupBy("book_id")
        .agg(F.sum("loan_estimate").alias("loan_estimate"))
    )

    # The total row sorts first, followed by the top `counters` books and the highest-ranked evicted book.
    # The unpartitioned window processes only those rows.
    row_limit = counters + 2
    full_window = Window.orderBy(*sort_order).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    decrement = coalesce(
        nth_value("loan_estimate", row_limit).over(full_window), lit(0)
    )
    new_estimate = col("loan_estimate") - when(col("book_id").isNull(), 0).otherwise(
        decrement
    )
    return (
        merged.orderBy(*sort_order)
        .limit(row_limit)
        .withColumn("loan_estimate", new_estimate)
        .where("loan_estimate > 0")
    )


def frequent_books(summary: DataFrame, counters: int) -> DataFrame:
    """Return the heavy hitters: every book with a loan share of at least 2/`counters`, and none below 1/`counters`."""
    total_loans = (
        summary.where(col("book_id").isNull()).select("loan_estimate").scalar()
    )
    books = summary.where(col("book_id").isNotNull()).withColumn(
        "total_loans", total_loans
    )
    return books.where(col("loan_estimate") * counters >= col("total_loans"))


def book_ratings(ratings: DataFrame, book_loans: DataFrame) -> DataFrame:
    """Aggregate each customer's latest valid rating per book, and count the raters who also borrowed the book."""
    latest_ratings = get_latest_valid_scores(
        ratings.withColumn("has_review", ~is_missing(col("review"))), "has_review"
    )
    borrowed_pairs = (
        book_loans.select(*RATING_KEY).distinct().withColumn("has_borrowed", lit(True))
    )
    return (
        latest_ratings.join(borrowed_pairs, RATING_KEY, "left")
        .groupBy("book_id")
        .agg(
            count("*").alias("rating_count"),
            avg("score").alias("mean_score"),
            # The exact median is cheap here: it keeps one counter per distinct score, so ten at most.
            median("score").alias("median_score"),
            count_if("has_review").alias("review_count"),
            count("has_borrowed").alias("borrower_count"),
        )
    )


def borrowed_together(book_loans: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return book pairs that co-occur in at least `min_baskets` baskets (loans with the same customer and timestamp).

    `lift` is the ratio of the observed co-occurrence count to the count expected under independence.
    """
    basket_key = ["customer_id", "event_ts"]
    basket_items = materialize(
        book_loans.select(col("book_id").alias("item"), *basket_key).distinct()
    )
    total_baskets = basket_items.agg(count_distinct(*basket_key)).scalar()
    pairs = find_overlapping_pairs(
        basket_items,
        min_size=min_baskets,
        least_overlap=lambda size: lit(min_baskets),
        needed_overlap=lambda size_a, size_b: lit(min_baskets),
    )
    support_product = col("size_a").cast("double") * col("size_b")
    return pairs.select(
        col("item_a").alias("book_a"),
        col("item_b").alias("book_b"),
        col("shared").alias("basket_count"),
        (col("shared").cast("double") * total_baskets / support_product).alias("lift"),
    )


def similar_books(
    book_loans: DataFrame,
    min_similarity: Fraction = Fraction(3, 10),
    min_readers: int = 5,
) -> DataFrame:
    """Return all book pairs whose reader sets have a Jaccard similarity of at least `min_similarity`."""
    numerator, denominator = min_similarity.as_integer_ratio()
    readers = book_loans.select(col("book_id").alias("item"), "customer_id").distinct()

    def required_overlap(size_a: Column, size_b: Column) -> Column:
        return ceil_div(numerator * (size_a + size_b), numerator + denominator)

    def overlap_lower_bound(size: Column) -> Column:
        return greatest(
            ceil_div(numerator * size, denominator),
            required_overlap(size, lit(min_readers)),
        )

    pairs = find_overlapping_pairs(
        materialize(readers), min_readers, overlap_lower_bound, required_overlap
    )
    return pairs.select(
        col("item_a").alias("book_a"),
        col("item_b").alias("book_b"),
        col("shared").alias("shared_readers"),
        (col("shared") / (col("size_a") + col("size_b") - col("shared"))).alias(
            "similarity"
        ),
    )


def book_rank(book_loans: DataFrame) -> DataFrame:
    """Score books by PageRank over the transitions between each customer's consecutive loans, excluding self-loops."""
    loan_history = book_loans.select(
        "customer_id", "event_ts", "seq", col("book_id").alias("source")
    )
    ordered_loans = OrderedGroups.of(
        materialize(loan_history), ["customer_id"], ["event_ts", "seq"]
    )
    transitions = materialize(
        ordered_loans.scan(target=lead(col("source")))
        .rows.groupBy("source", "target")
        .count()
    )

    is_different_book = col("source") != col("target")
    outgoing_count = F.sum(when(is_different_book, col("count")).otherwise(0)).alias(
        "step_count"
    )
    books = materialize(transitions.groupBy("source").agg(outgoing_count))
    edges = (
        transitions.where(is_different_book)
        .join(books, "source")
        .select("source", "target", (col("count") / col("step_count")).alias("share"))
    )
    nodes = books.withColumnRenamed("source", "node")
    scored_nodes = nodes.join(page_rank(nodes, edges), "node")
    return scored_nodes.select(
        col("node").alias("book_id"), "step_count", col("score").alias("book_score")
    )
