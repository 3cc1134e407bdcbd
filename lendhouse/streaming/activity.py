"""Streaming views of circulation activity. None uses a watermark, so late events are never dropped."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from lendhouse.functions.dates import hour_start, interval_literal, period_index
from lendhouse.operators import cleansing, ledger, visits
from lendhouse.operators.tables import broadcast_if_small, union_all
from lendhouse.reports import popularity
from lendhouse.runtime import cached
from lendhouse.schemas import BIGINT, LOAN, RETURN, TEXT, TIME, Table, columns
from lendhouse.session import shuffle_partitions, estimate_task_count
from lendhouse.sources.batches import BatchTable, KeyedTable
from lendhouse.sources.versioning import DELETED, INITIAL_LOAD
from lendhouse.sources.warehouse import Warehouse
from lendhouse.streaming.runner import Cycle, StreamRun

HOURLY_LOANS = Table(
    "hourly_loans",
    columns(
        hour_start=TIME,
        genre=TEXT,
        loan_count=BIGINT,
        return_count=BIGINT,
        interlibrary_count=BIGINT,
    ),
    key=("hour_start", "genre"),
)
VISITS = Table(
    "visits",
    columns(
        customer_id=BIGINT,
        first_event_at=TIME,
        last_event_at=TIME,
        loan_count=BIGINT,
        return_count=BIGINT,
    ),
    key=("customer_id", "first_event_at"),
)
SIGNUP_LOANS = Table(
    "signup_loans",
    columns(
        signup_seq=BIGINT,
        loan_seq=BIGINT,
        customer_id=BIGINT,
        copy_id=BIGINT,
        signed_up_at=TIME,
        loaned_at=TIME,
    ),
)
POPULAR_BOOKS = "popular_books"
BOOK_SUMMARIES = Table(
    "popular_book_summaries", columns(book_id=BIGINT, loan_estimate=BIGINT)
)

# A registration may reach the broker after the first loan was made, so the first-week window starts a day early.
BEFORE_SIGNUP = timedelta(hours=24)
AFTER_SIGNUP = timedelta(hours=168)


def start_hourly_loans(
    warehouse: Warehouse, messages: DataFrame, run: StreamRun
) -> StreamingQuery:
    """Count loans and returns per hour and genre. Each batch upserts only the affected hours."""
    is_loan = col("action_type") == LOAN
    is_return = col("action_type") == RETURN
    counts = (
        cleansing.transactions_of(messages)
        .where(is_loan | is_return)
        .groupBy(hour_start(col("event_ts")).alias("hour_start"), "genre")
        .agg(
            count_if(is_loan).alias("loan_count"),
            count_if(is_return).alias("return_count"),
            count_if(is_loan & col("interlibrary")).alias("interlibrary_count"),
        )
    )
    return run.start_stateful(
        counts, KeyedTable(warehouse, HOURLY_LOANS).upsert, output_mode="update"
    )


def start_visits(
    warehouse: Warehouse,
    transactions: DataFrame,
    run: StreamRun,
    gap: timedelta = visits.VISIT_GAP,
) -> StreamingQuery:
    """Sessionize each customer's events into visits. A late event can extend a stored visit or merge two visits.

    Spark's session windows either drop late events or emit every session in every batch, so the visits are merged
    into the table instead. For each customer, a batch reads only the stored visits that end no more than `gap` before
    the earliest new event.
    """
    visits_table = KeyedTable(warehouse, VISITS)

    def merge_visits(cycle: Cycle) -> None:
        with cached(visits.build_activity_spans(cycle.rows, gap)) as spans:
            by_customer = spans.groupBy(col("customer_id").alias("visitor"))
            cutoffs = broadcast_if_small(
                by_customer.agg(
                    (F.min("first_event_at") - interval_literal(gap)).alias("horizon")
                )
            )
            in_range = (col("customer_id") == col("visitor")) & (
                col("last_event_at") >= col("horizon")
            )
            existing_visits = visits_table.read(
                cycle.batch_id, lambda df: df.join(cutoffs, in_range, "left_semi")
            )
            with cached(existing_visits):
                visits_table.upsert(
                    _compute_visit_changes(existing_visits, spans, gap), cycle.batch_id
                )

    return run.start_in_cycles(transactions, merge_visits)


def _compute_visit_changes(
    existing: DataFrame, spans: DataFrame, gap: timedelta
) -> DataFrame:
    """Return visits created or extended by new spans, plus a tombstone for each stored visit merged into an earlier one.

    Each task sorts and aggregates all spans of its customers, so both inputs are counted first to size the shuffle.
    """
    tagged = union_all(
        existing.withColumn("is_new", lit(False)), spans.withColumn("is_new", lit(True))
    )
    num_partitions = estimate_task_count(spans.sparkSession, tagged.count())
    assigned = visits.assign_visits(
        tagged.repartition(num_partitions, "customer_id"), gap
    )
    # A merged visit is emitted twice: once as part of the combined visit, and once as a tombstone for its old key.
    is_merged = ~col("is_new") & (col("first_event_at") != col("visit_start"))
    delete_flags = when(is_merged, lit([False, True])).otherwise(lit([False]))
    is_deletion = col("is_deletion")
    visit_start = when(is_deletion, col("first_event_at")).otherwise(col("visit_start"))
    return visits.aggregate_visits(
        assigned.withColumn("is_deletion", explode(delete_flags)).withColumn(
            "visit_start", visit_start
        ),
        bool_or(col("is_new") | is_deletion).alias("is_touched"),
        when(bool_or(is_deletion), DELETED).alias("change_kind"),
    ).where("is_touched")


def match_signup_loans(messages: DataFrame, salts: int) -> DataFrame:
    """Join each registration to the customer's first-week loans, regardless of arrival order.

    The join key consists of the customer, a time bucket as long as the first-week window, and a salt. The bucket limits
    each registration to loans close in time, and the salt spreads a shared account's skewed loans across tasks.
    """
    window_size = BEFORE_SIGNUP + AFTER_SIGNUP
    start = col("signed_up_at") - interval_literal(BEFORE_SIGNUP)
    end = col("signed_up_at") + interval_literal(AFTER_SIGNUP)
    signups = (
        cleansing.registrations_of(messages)
        .select(
            col("seq").alias("signup_seq"),
            "customer_id",
            col("arrived_at").alias("signed_up_at"),
        )
        .withColumn(
            "period",
            explode(
                sequence(
                    period_index(start, window_size), period_index(end, window_size)
                )
            ),
        )
        .withColumn("salt", explode(sequence(lit(0), lit(salts - 1))))
    )
    loans = ledger.loans(cleansing.transactions_of(messages)).select(
        col("seq").alias("loan_seq"),
        "customer_id",
        "copy_id",
        col("event_ts").alias("loaned_at"),
        period_index(col("event_ts"), window_size).alias("period"),
        pmod(F.hash("seq"), lit(salts)).alias("salt"),
    )
    candidates = signups.join(loans, ["customer_id", "period", "salt"])
    return candidates.where(
        (col("loaned_at") >= start) & (col("loaned_at") < end)
    ).select(*SIGNUP_LOANS.schema.names)


def start_signup_loans(
    warehouse: Warehouse, messages: DataFrame, run: StreamRun, salts: int | None = None
) -> StreamingQuery:
    """Append new customers' first-week loans using a stream-stream join.

    More salts reduce skew but replicate every registration more often. The default balances the two for a hot customer
    with a third of the loans. The join state depends on the salt count, so later runs reuse the first run's value.
    """
    default_salts = math.ceil(math.sqrt(3 * shuffle_partitions(warehouse.spark)))
    matches = match_signup_loans(
        messages, run.remembered(warehouse.spark, "salts", salts or default_salts)
    )
    return run.start_stateful(matches, BatchTable(warehouse, SIGNUP_LOANS).write)


def start_popular_books(
    warehouse: Warehouse,
    dim_book: DataFrame,
    transactions: DataFrame,
    run: StreamRun,
    counters: int = 10_000,
) -> StreamingQuery:
    """Maintain a table of the most borrowed books using a heavy-hitters sketch that does not grow with the catalogue.

    By default it lists every book with at least 0.02% of the loans and none below 0.01%, with an error under 0.01%.
    """
    summaries = BatchTable(warehouse, BOOK_SUMMARIES)

    def publish(batch_id: int) -> None:
        warehouse.replace(
            POPULAR_BOOKS,
            popularity.frequent_books(summaries.read_batches(batch_id), counters),
        )

    def update_popular_books(cycle: Cycle) -> None:
        previous_summary = summaries.read_batches(cycle.batch_id - 1)
        loans = ledger.loans(cycle.rows)
        summaries.write(
            popularity.update_frequent_books(
                previous_summary, loans, dim_book, counters
            ),
            cycle.batch_id,
        )
        publish(cycle.batch_id)

    if not warehouse.exists(POPULAR_BOOKS):
        publish(INITIAL_LOAD)
    return run.start_in_cycles(transactions, update_popular_books)
