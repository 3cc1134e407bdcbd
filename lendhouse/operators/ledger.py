"""Build the loan ledger by matching returns to loans.

Events are processed in arrival order, regardless of event time. A loan always opens a row. A return closes the open
loan of its customer-copy pair if there is exactly one, and has no effect otherwise.

This needs no iteration. Until a pair has two consecutive loans, it has one open loan after a loan and none after a
return. From then on no return is ever matched, so its open count is its total loans minus those closed earlier.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, lower, when

from lendhouse import schemas
from lendhouse.functions.dates import duration_days, day_start
from lendhouse.operators.ordering import (
    OrderedGroups,
    lead,
    max_before,
    number_rows,
    lag,
    running_min,
    running_sum,
    sample_rows,
)
from lendhouse.operators.tables import conform_to_schema, skew_aware_join, union_all
from lendhouse.runtime import materialize
from lendhouse.schemas import LOAN, PAIR_KEY, REMINDER_FEE, RENEWAL, RETURN

OPENED = "opened"
CLOSED = "closed"
ORPHAN = "orphan"
AMBIGUOUS = "ambiguous"

_REQUIRED = {"customer_id": "no_customer", "copy_id": "no_copy", "event_ts": "no_time"}


def filter_valid_events(transactions: DataFrame) -> DataFrame:
    """Return the loan and return events that have a customer id, copy id and timestamp."""
    events = transactions.where(col("action_type").isin(LOAN, RETURN))
    for column in _REQUIRED:
        events = events.where(col(column).isNotNull())
    return events


def filter_rejected_events(transactions: DataFrame) -> DataFrame:
    """Return the loan and return events that `filter_valid_events` drops, with the rejection reason."""
    reason = coalesce(
        *[
            when(col(column).isNull(), reason_code)
            for column, reason_code in _REQUIRED.items()
        ]
    )
    return transactions.where(
        col("action_type").isin(LOAN, RETURN) & reason.isNotNull()
    ).withColumn("reason", reason)


def loans(transactions: DataFrame) -> DataFrame:
    """Return the valid loan events, one per ledger row. Sufficient for queries that do not involve returns."""
    return filter_valid_events(transactions).where(col("action_type") == LOAN)


def sample_events(transactions: DataFrame) -> DataFrame:
    """Return the `sample` that `with_loan_ids` and `match_loan_events` use to partition these transactions."""
    return sample_rows(
        filter_valid_events(transactions).select("seq", "action_type", *PAIR_KEY)
    )


def match_loan_events(
    transactions: DataFrame,
    prior_state: DataFrame | None = None,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Match returns to loans and assign each event an outcome, with one shuffle by customer and copy.

    `prior_state` holds the `build_pair_states` rows of pairs that still have open loans. Each sorts before the new
    events as a single entry that opens all of the pair's open loans, with `is_new` false.

    Each entry gets `is_loan`, `outcome`, `loan_seq` (the loan it opens or closes), `open_count` (the pair's open loans
    after it), `returned_at` (set on a loan that the next entry closes) and `is_last` (true for the pair's last entry).
    """
    event_flags = {
        "opens": (col("action_type") == LOAN).cast("bigint"),
        "is_new": lit(True),
    }
    entries = (
        filter_valid_events(transactions).withColumns(event_flags).drop("action_type")
    )
    order_by = ["seq"]
    if prior_state is not None:
        prior_entries = prior_state.withColumnRenamed("open_count", "opens").withColumn(
            "is_new", lit(False)
        )
        entries = union_all(entries, prior_entries)
        order_by = ["is_new", "seq"]
        # Prior state adds only one entry per pair and cannot create a hot key, so the sample can omit it.
        sample = None if sample is None else sample.withColumns(event_flags)

    opens = col("opens")
    cumulative_loans = col("loans_so_far")
    open_count = col("open_count")
    previous_opens = coalesce(col("previous_opens"), lit(0))
    is_loan = opens > 0
    blocks_matching = is_loan & (opens + previous_opens > 1)
    closes_loan = ~is_loan & (open_count == 0) & (previous_opens == 1)
    outcome_columns = {
        "is_loan": is_loan,
        "outcome": when(is_loan, OPENED)
        .when(closes_loan, CLOSED)
        .when(open_count == 0, ORPHAN)
        .otherwise(AMBIGUOUS),
        "loan_seq": when(is_loan, col("seq")).when(closes_loan, col("previous_seq")),
        "returned_at": when(
            (open_count == 1) & (col("next_opens") == 0), col("next_ts")
        ),
        "is_last": col("next_opens").isNull(),
    }
    return (
        OrderedGroups.of(entries, PAIR_KEY, order_by, sample)
        .scan(
            loans_so_far=running_sum(opens),
            previous_opens=lag(opens),
            previous_seq=lag(col("seq")),
            next_opens=lead(opens),
            next_ts=lead(col("event_ts")),
        )
        .scan(
            closed_before_block=running_min(
                when(blocks_matching, cumulative_loans - opens - previous_opens)
            )
        )
        .rows.withColumn(
            "open_count", coalesce(cumulative_loans - col("closed_before_block"), opens)
        )
        .withColumns(outcome_columns)
        .select(*entries.drop("opens").columns, "open_count", *outcome_columns)
    )


def with_loan_ids(
    transactions: DataFrame, first_id: int, sample: DataFrame | None = None
) -> DataFrame:
    """Return the valid events, assigning loans a sequential `loan_id` from `first_id` in arrival order."""
    returns = filter_valid_events(transactions).where(col("action_type") == RETURN)
    sampled_loans = None if sample is None else sample.where(col("action_type") == LOAN)
    return union_all(
        number_rows(loans(transactions), ["seq"], "loan_id", first_id, sampled_loans),
        returns,
    )


def to_ledger_rows(matched_events: DataFrame) -> DataFrame:
    """Return the loan entries with their `loaned_at` and `returned_at` timestamps."""
    return matched_events.where("is_loan").withColumn("loaned_at", col("event_ts"))


def changes(matched_events: DataFrame) -> DataFrame:
    """Return one ledger change record per new event."""
    return conform_to_schema(
        matched_events.where("is_new"), schemas.LEDGER_CHANGES.schema
    )


def anomalies(matched_events: DataFrame) -> DataFrame:
    """Select the return events with no open loan (orphan) or several (ambiguous)."""
    return conform_to_schema(
        matched_events.where(col("outcome").isin(ORPHAN, AMBIGUOUS)),
        schemas.LEDGER_ANOMALIES.schema,
    )


def build_pair_states(matched_events: DataFrame) -> DataFrame:
    """Build the state needed to match later events: one row per customer-copy pair with its open loan count.

    If exactly one loan is open, the row describes that loan.
    """
    return conform_to_schema(matched_events.where("is_last"), schemas.OPEN_PAIRS)


def fill_interlibrary_flag(log: DataFrame) -> DataFrame:
    """Default the interlibrary flag to false, since the circulation log leaves it null on some local loans."""
    return log.fillna({"interlibrary": False})


def replay_log(log: DataFrame) -> DataFrame:
    """Build the ledger from a full circulation log, with one row per loan keyed by `loan_seq`."""
    ledger = to_ledger_rows(match_loan_events(fill_interlibrary_flag(log)))
    return ledger.select(
        col("seq").alias("loan_seq"),
        *PAIR_KEY,
        "loaned_at",
        "returned_at",
        "interlibrary",
    )


def with_statuses(
    ledger: DataFrame, log: DataFrame, loan_receipts: DataFrame
) -> DataFrame:
    """Add each loan's renewal count (`renewal_status`) and paid reminder count (`reminder_status`).

    A renewal is attributed to the latest loan of its customer-copy pair, unless a return has arrived since.
    """
    action, seq = col("action_type"), col("seq")
    renewed_pairs = log.where(action == RENEWAL).select(*PAIR_KEY).distinct()
    events = skew_aware_join(
        filter_valid_events(log), renewed_pairs, PAIR_KEY
    ).unionByName(log.where(action == RENEWAL).dropna(subset=PAIR_KEY))
    renewals = (
        OrderedGroups.of(
            materialize(events.select(*PAIR_KEY, "seq", "action_type")),
            PAIR_KEY,
            ["seq"],
        )
        .scan(
            loan_seq=max_before(when(action == LOAN, seq)),
            last_move=max_before(when(action != RENEWAL, seq)),
        )
        .rows.where((action == RENEWAL) & (col("loan_seq") == col("last_move")))
    )
    reminders = loan_receipts.where(
        lower("payment_kind") == REMINDER_FEE.lower()
    ).distinct()
    statuses = (
        union_all(
            renewals.select("loan_seq", "seq"),
            reminders.select("loan_seq", "payment_id"),
        )
        .groupBy("loan_seq")
        .agg(
            count("seq").cast("int").alias("renewal_status"),
            count("payment_id").cast("int").alias("reminder_status"),
        )
    )
    return ledger.join(statuses, "loan_seq", "left").fillna(
        0, ["renewal_status", "reminder_status"]
    )


def filter_open_loans(ledger: DataFrame) -> DataFrame:
    """Return the ledger rows with no `returned_at`."""
    return ledger.where(col("returned_at").isNull())


def filter_valid_closed_loans(ledger: DataFrame) -> DataFrame:
    """Return the closed ledger rows, excluding those whose return is dated before the loan."""
    return ledger.where(col("returned_at") >= col("loaned_at"))


def filter_by_pair(
    df: DataFrame, customer_id: int | None, copy_id: int | None
) -> DataFrame:
    """Filter by customer, copy or both. Return all rows if neither is given."""
    for column, value in zip(PAIR_KEY, (customer_id, copy_id)):
        if value is not None:
            df = df.where(col(column) == value)
    return df


def open_loans(
    ledger: DataFrame,
    as_of: date,
    customer_id: int | None = None,
    copy_id: int | None = None,
) -> DataFrame:
    """Return the open loans, optionally filtered by customer or copy.

    A `pair_open_count` above 1 tells circulation staff that no return event will close these loans.
    """
    outstanding = filter_by_pair(filter_open_loans(ledger), customer_id, copy_id)
    ambiguous_pairs = outstanding.groupBy(*PAIR_KEY).count().where(col("count") > 1)
    return skew_aware_join(outstanding, ambiguous_pairs, PAIR_KEY, "left").select(
        "loan_seq",
        *PAIR_KEY,
        "loaned_at",
        duration_days(col("loaned_at"), day_start(as_of)).alias("days_out"),
        coalesce("count", lit(1)).alias("pair_open_count"),
    )
