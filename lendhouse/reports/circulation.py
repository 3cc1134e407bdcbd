"""Circulation reports: loan volume and duration by region and time period."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    left,
    lit,
    percentile_approx,
    try_divide,
    when,
    year,
)

from lendhouse.functions.dates import (
    age_band,
    day_start,
    month_index,
    month_start,
    full_periods_between,
)
from lendhouse.functions.people import postal_region
from lendhouse.operators import ledger
from lendhouse.operators.ordering import OrderedGroups, max_before, running_min
from lendhouse.operators.tables import skew_aware_join, union_all
from lendhouse.runtime import materialize
from lendhouse.schemas import LOAN

# 2 ** 14 HyperLogLog registers give about 0.8% relative error on distinct reader counts and use 16 KB.
READER_SKETCH_BITS = 14

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def geography(facts: DataFrame, prefix_lengths: Sequence[int] = (1, 2, 5)) -> DataFrame:
    """Aggregate loan count, open loan count and mean duration by postcode prefix, for each prefix length."""
    return (
        _duration_totals(facts.groupBy("postcode"))
        .withColumn("digits", explode(lit(list(prefix_lengths))))
        .groupBy("digits", left("postcode", "digits").alias("prefix"))
        .agg(
            F.sum("loans").alias("loan_count"),
            F.sum(col("loans") - col("returned")).alias("open_count"),
            _mean_duration(),
        )
    )


def loan_cube(facts: DataFrame, dim_book: DataFrame) -> DataFrame:
    """Build a cube of loan counts and mean durations over genre, age band, region and year.

    `summed_over` is the grouping ID: bits 8, 4, 2 and 1 mark the rolled-up dimensions, in that order. Facts are
    pre-aggregated at the finest grain, so only those few rows are expanded into the 16 grouping sets.
    """
    grouped = skew_aware_join(facts, dim_book, "copy_id", "left").groupBy(
        "genre",
        age_band(col("age")).alias("age_band"),
        postal_region(col("postcode")).alias("region"),
        year("loaned_at").alias("loan_year"),
    )
    dimensions = ["genre", "age_band", "region", "loan_year"]
    return (
        _duration_totals(grouped)
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("summed_over"),
            F.sum("loans").alias("loan_count"),
            _mean_duration(),
        )
        .select("summed_over", *dimensions, "loan_count", "mean_duration_days")
    )


def _duration_totals(grouped: GroupedData) -> DataFrame:
    return grouped.agg(
        count("*").alias("loans"),
        count("duration_days").alias("returned"),
        F.sum("duration_days").alias("days"),
    )


def _mean_duration() -> Column:
    return try_divide(F.sum("days"), F.sum("returned")).alias("mean_duration_days")


def monthly_circulation(transactions: DataFrame) -> DataFrame:
    """Count monthly loans, returns, remote loans and borrowers, with running net loans and a year-over-year ratio."""
    is_loan = col("action_type") == LOAN
    monthly_counts = (
        ledger.filter_valid_events(transactions)
        .groupBy(month_start(col("event_ts")).alias("month_start"))
        .agg(
            count_if(is_loan).alias("loan_count"),
            count_if(~is_loan).alias("return_count"),
            count_if(is_loan & col("interlibrary")).alias("interlibrary_count"),
            count_distinct(when(is_loan, col("customer_id"))).alias("borrower_count"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per month.
    window = Window.orderBy(month_index(col("month_start")))
    return monthly_counts.withColumns(
        {
            "net_out": F.sum(col("loan_count") - col("return_count")).over(window),
            "year_on_year": try_divide(
                "loan_count", F.sum("loan_count").over(window.rangeBetween(-12, -12))
            ),
        }
    )


def reader_retention(loans: DataFrame) -> DataFrame:
    """Compute monthly reader retention for cohorts defined by month of first loan."""
    # Deduplicate first so each window partition has one row per month, regardless of the customer's loan count.
    active_months = loans.select(
        "customer_id", month_start(col("event_ts")).alias("month")
    ).distinct()
    cohort_activity = active_months.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
    )
    months_since = month_index(col("month")) - month_index(col("cohort_month"))
    return (
        cohort_activity.groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("reader_count"))
        .withColumn(
            "cohort_size",
            F.max("reader_count").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", col("reader_count") / col("cohort_size"))
    )


def late_transactions(
    transactions: DataFrame, tolerance: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Return transactions whose event time lags the latest previously seen event time by more than `tolerance`."""
    event_times = transactions.where(col("event_ts").isNotNull()).select(
        "seq", "event_ts"
    )
    delay = full_periods_between(
        col("event_ts"), col("latest_seen_at"), timedelta(seconds=1)
    )
    return (
        OrderedGroups.of(event_times, [], ["seq"])
        .scan(latest_seen_at=max_before(col("event_ts")))
        .rows.select("seq", "event_ts", "latest_seen_at", delay.alias("delay_seconds"))
        .where(col("delay_seconds") > int(tolerance.total_seconds()))
    )


def reader_sketches(book_loans: DataFrame) -> DataFrame:
    """Compute the loan count and a mergeable HyperLogLog sketch of customer IDs per month and genre."""
    return (
        book_loans.where(col("genre").isNotNull())
        .groupBy(month_start(col("event_ts")).alias("month_start"), "genre")
        .agg(
            count("*").alias("loan_count"),
            hll_sketch_agg("customer_id", READER_SKETCH_BITS).alias("readers"),
        )
    )


def active_readers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct borrowers by month and genre. A null month or genre marks a total."""
    return sketches.cube("month_start", "genre").agg(
        F.sum("loan_count").alias("loan_count"),
        hll_sketch_estimate(hll_union_agg("readers")).alias("reader_estimate"),
    )


def duration_percentiles(
    loan_ledger: DataFrame,
    dim_book: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate loan duration percentiles in hours by genre, for local and remote loans."""
    duration_hours = full_periods_between(
        col("loaned_at"), col("returned_at"), timedelta(hours=1)
    )
    estimates = percentile_approx(
        duration_hours, [p / 100 for p in percentiles], PERCENTILE_ACCURACY
    )
    return (
        skew_aware_join(
            ledger.filter_valid_closed_loans(loan_ledger), dim_book, "copy_id"
        )
        .groupBy("genre", "interlibrary")
        .agg(count("*").alias("loan_count"), estimates.alias("estimates"))
        .withColumns(
            {f"p{p}_hours": col("estimates")[i] for i, p in enumerate(percentiles)}
        )
        .drop("estimates")
    )


def hold_waits(
    holds: DataFrame, transactions: DataFrame, dim_book: DataFrame, as_of: date
) -> DataFrame:
    """Compute each hold's wait in hours until pickup or cancellation, or until `as_of` if it is still open.

    Instead of joining every hold to every candidate loan, a single reverse-chronological scan per (customer, book)
    backfills the next loan timestamp onto each hold.
    """
    key_cols = ["customer_id", "book_id"]
    valid_holds = holds.dropna(subset=[*key_cols, "placed_at"]).distinct()
    loans = transactions.where(col("action_type") == LOAN).dropna(
        subset=["customer_id", "event_ts"]
    )
    book_loans = skew_aware_join(loans, dim_book, "copy_id").select(
        *key_cols, col("event_ts").alias("loaned_at")
    )
    time_ago = full_periods_between(
        coalesce("placed_at", "loaned_at"), day_start(as_of), timedelta(microseconds=1)
    )
    events = union_all(
        valid_holds, book_loans.join(valid_holds, key_cols, "left_semi")
    ).withColumn("time_ago", time_ago)

    # Loans have a null hold_id, so they sort before holds with the same timestamp.
    events_desc = OrderedGroups.of(
        materialize(events), key_cols, ["time_ago", "hold_id"]
    )
    hold_rows = events_desc.scan(next_loan=running_min(col("loaned_at"))).rows.where(
        col("placed_at").isNotNull()
    )
    cancelled_at = col("cancelled_at")
    picked_up_at = when(
        cancelled_at.isNull() | (col("next_loan") <= cancelled_at), col("next_loan")
    )
    wait_end = coalesce(picked_up_at, cancelled_at, day_start(as_of))
    wait_hours = full_periods_between(col("placed_at"), wait_end, timedelta(hours=1))
    outcome = when(picked_up_at.isNotNull(), "picked_up").when(
        cancelled_at.isNotNull(), "cancelled"
    )
    return hold_rows.select(
        "hold_id",
        *key_cols,
        "placed_at",
        picked_up_at.alias("picked_up_at"),
        outcome.otherwise("waiting").alias("outcome"),
        when(wait_end >= col("placed_at"), wait_hours).alias("wait_hours"),
    )
