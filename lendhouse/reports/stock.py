"""Current and historical stock availability reports.

A copy is on loan while it has any open ledger row. `open_loans` can be any DataFrame of on-loan `copy_id` values.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    min_by,
    sequence,
    struct,
    try_divide,
    when,
)

from lendhouse.functions.dates import date_literal, day_start
from lendhouse.operators.master_data import deduplicate_copies
from lendhouse.operators.ordering import OrderedGroups, running_sum
from lendhouse.operators.tables import skew_aware_join, union_all
from lendhouse.runtime import materialize

ON_LOAN = "on_loan"
AVAILABLE = "available"


def with_status(copies: DataFrame, open_loans: DataFrame) -> DataFrame:
    """Add a `status` column marking each copy as on loan or available."""
    loaned_copies = (
        open_loans.select("copy_id").distinct().withColumn("status", lit(ON_LOAN))
    )
    return copies.join(loaned_copies, "copy_id", "left").fillna({"status": AVAILABLE})


def available_copies(inventory: DataFrame, open_loans: DataFrame) -> DataFrame:
    """Return the copies that are not on loan, with their book and location."""
    copies = deduplicate_copies(inventory, "book_id", "copy_location")
    return copies.join(open_loans.select("copy_id").distinct(), "copy_id", "left_anti")


def availability_ratio(inventory: DataFrame, open_loans: DataFrame) -> DataFrame:
    """Return a single row with the fraction of copies not on loan, which is null if there are no copies."""
    counts = _count_copies(_distinct_copies(inventory), open_loans)
    return counts.withColumn(
        "availability", 1 - try_divide("on_loan_count", "copy_count")
    )


def book_availability(dim_book: DataFrame, open_loans: DataFrame) -> DataFrame:
    """Count the total, on-loan and available copies of each book."""
    counts = _count_copies(dim_book, open_loans, "book_id")
    return counts.withColumn(
        "available_count", col("copy_count") - col("on_loan_count")
    )


def book_status(inventory: DataFrame, open_loans: DataFrame) -> DataFrame:
    """Count copies by book and status. A copy listed under two books counts toward both."""
    copies = with_status(_distinct_copies(inventory, "book_id"), open_loans)
    return copies.groupBy("book_id", "status").agg(count("*").alias("copy_count"))


def genre_status(dim_book: DataFrame, open_loans: DataFrame) -> DataFrame:
    """Count copies and distinct books by genre and status."""
    grouped = with_status(dim_book, open_loans).groupBy("genre", "status")
    return grouped.agg(
        count("*").alias("copy_count"), count_distinct("book_id").alias("book_count")
    )


def _distinct_copies(inventory: DataFrame, *attribute_cols: str) -> DataFrame:
    return (
        inventory.where(col("copy_id").isNotNull())
        .select("copy_id", *attribute_cols)
        .distinct()
    )


def _count_copies(
    copies: DataFrame, open_loans: DataFrame, *group_cols: str
) -> DataFrame:
    grouped = with_status(copies, open_loans).groupBy(*group_cols)
    return grouped.agg(
        count("*").alias("copy_count"),
        count_if(col("status") == ON_LOAN).alias("on_loan_count"),
    )


def daily_availability(
    dim_book: DataFrame, ledger: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return end-of-day snapshots of total and on-loan copies per genre over an inclusive date range.

    Instead of being exploded into days, each loan becomes a +1 and a -1 delta. These are summed per copy and day,
    so each window partition holds at most one row per day in the range.
    """
    loan_start_date = greatest(col("loaned_at").cast("date"), date_literal(start_date))
    return_date = col("returned_at").cast("date")
    deltas = array(
        struct(loan_start_date.alias("snapshot_date"), lit(1).alias("change")),
        struct(return_date.alias("snapshot_date"), lit(-1).alias("change")),
    )
    open_loan_count = F.sum("change").over(
        Window.partitionBy("copy_id").orderBy("snapshot_date")
    )
    copy_changes = (
        ledger.where(return_date.isNull() | (return_date > loan_start_date))
        .select("copy_id", inline(deltas))
        .where(col("snapshot_date") <= date_literal(end_date))
        .groupBy("copy_id", "snapshot_date")
        .agg(F.sum("change").alias("change"))
        .withColumn(
            "change",
            (open_loan_count > 0).cast("int")
            - (open_loan_count > col("change")).cast("int"),
        )
    )
    snapshot_dates = explode(
        sequence(date_literal(start_date), date_literal(end_date))
    ).alias("snapshot_date")
    genre_counts = dim_book.groupBy("genre").agg(count("*").alias("copy_count"))
    date_spine = genre_counts.select("*", snapshot_dates, lit(0).alias("change"))
    return (
        union_all(
            date_spine,
            copy_changes.join(dim_book, "copy_id").select(
                "genre", "snapshot_date", "change"
            ),
        )
        .groupBy("snapshot_date", "genre")
        .agg(F.max("copy_count").alias("copy_count"), F.sum("change").alias("change"))
        .withColumn(
            "on_loan_count",
            F.sum("change").over(Window.partitionBy("genre").orderBy("snapshot_date")),
        )
        .withColumn("availability", 1 - col("on_loan_count") / col("copy_count"))
        .drop("change")
    )


def idle_stock(dim_book: DataFrame, ledger: DataFrame, idle_since: date) -> DataFrame:
    """Return the copies that have not been on loan since `idle_since`, each with its book's active copy count."""
    is_active = col("returned_at").isNull() | (
        greatest("loaned_at", "returned_at") >= day_start(idle_since)
    )
    usage = ledger.groupBy("copy_id").agg(
        count("*").alias("loan_count"),
        F.max("loaned_at").alias("last_loaned_at"),
        bool_or(is_active).alias("is_active"),
    )
    copies = materialize(
        dim_book.join(usage, "copy_id", "left").fillna(
            {"loan_count": 0, "is_active": False}
        )
    )
    active_counts = copies.groupBy("book_id").agg(
        count_if("is_active").alias("active_copy_count")
    )
    return skew_aware_join(
        copies.where(~col("is_active")), active_counts, "book_id"
    ).select(
        "copy_id",
        "book_id",
        "genre",
        "loan_count",
        "last_loaned_at",
        "active_copy_count",
    )


def peak_demand(dim_book: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each book's peak number of concurrent loans and the time it was first reached."""
    deltas = array(
        struct(col("loaned_at").alias("at"), lit(1).alias("change")),
        struct(col("returned_at").alias("at"), lit(-1).alias("change")),
    )
    net_changes = (
        skew_aware_join(
            ledger.where(_is_open_or_positive_duration()), dim_book, "copy_id"
        )
        .select("book_id", inline(deltas))
        .where(col("at").isNotNull())
        .groupBy("book_id", "at")
        .agg(F.sum("change").alias("change"))
    )
    running_counts = (
        OrderedGroups.of(materialize(net_changes), ["book_id"], ["at"])
        .scan(level=running_sum(col("change")))
        .rows
    )
    peaks = running_counts.groupBy("book_id").agg(
        F.max("level").alias("peak_loans"),
        min_by("at", struct(-col("level"), "at")).alias("first_peak_at"),
    )
    return (
        dim_book.groupBy("book_id")
        .agg(count("*").alias("copy_count"))
        .join(peaks, "book_id")
    )


def concurrent_loans(inventory: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return loans that started while other customers had open loans on the same copy, with a count of those loans.

    Uses a sweep line to avoid a self-join. One running sum counts open loans per copy, a second counts them per
    copy and customer, and `rival_count` is the difference.
    """
    # Return events have a null `loan_seq`, so they sort before loans that start at the same timestamp.
    deltas = array(
        struct(
            col("loaned_at").alias("at"),
            col("loan_seq"),
            _is_open_or_positive_duration().cast("int").alias("change"),
        ),
        struct(
            when(_is_open_or_positive_duration(), col("returned_at")).alias("at"),
            lit(None).cast("bigint").alias("loan_seq"),
            lit(-1).alias("change"),
        ),
    )
    inventory_loans = skew_aware_join(ledger, _distinct_copies(inventory), "copy_id")
    events = materialize(
        inventory_loans.select("copy_id", "customer_id", inline(deltas)).where(
            col("at").isNotNull()
        )
    )
    running_counts = (
        OrderedGroups.of(events, ["copy_id"], ["at", "loan_seq"])
        .scan(running=running_sum(col("change")))
        .subdivided_by("customer_id")
        .scan(own=running_sum(col("change")))
        .rows.withColumn("rival_count", col("running") - col("own"))
    )
    return running_counts.where(
        col("loan_seq").isNotNull() & (col("rival_count") > 0)
    ).select(
        "loan_seq",
        "copy_id",
        "customer_id",
        col("at").alias("loaned_at"),
        "rival_count",
    )


def _is_open_or_positive_duration() -> Column:
    return col("returned_at").isNull() | (col("returned_at") > col("loaned_at"))
