"""Sessionization of each customer's loans and returns into library visits."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from lendhouse.functions.dates import interval_literal, period_index
from lendhouse.operators import ledger
from lendhouse.schemas import LOAN, RETURN

# Inactivity timeout: a longer gap between events ends a visit.
VISIT_GAP = timedelta(minutes=30)


def build_activity_spans(
    transactions: DataFrame, gap: timedelta = VISIT_GAP
) -> DataFrame:
    """Pre-aggregate each customer's events into fixed time buckets of width `gap`.

    Events in the same bucket always belong to the same visit. This bounds the rows per customer and day that reach
    the window in `assign_visits`, regardless of event volume.
    """
    action = col("action_type")
    return (
        ledger.filter_valid_events(transactions)
        .groupBy("customer_id", period_index(col("event_ts"), gap).alias("period"))
        .agg(
            F.min("event_ts").alias("first_event_at"),
            F.max("event_ts").alias("last_event_at"),
            count_if(action == LOAN).alias("loan_count"),
            count_if(action == RETURN).alias("return_count"),
        )
        .drop("period")
    )


def assign_visits(spans: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Label each span with its visit's `visit_start`. Spans may overlap and may be previously aggregated visits."""
    window = Window.partitionBy("customer_id").orderBy("first_event_at")
    max_prev_end = F.max("last_event_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    start = when(
        max_prev_end.isNull()
        | (col("first_event_at") > max_prev_end + interval_literal(gap)),
        col("first_event_at"),
    )
    return spans.withColumn("visit_start", start).withColumn(
        "visit_start", F.max("visit_start").over(window)
    )


def aggregate_visits(assigned_spans: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate spans into one row per visit, including any `extra_aggs`."""
    return assigned_spans.groupBy(
        "customer_id", col("visit_start").alias("first_event_at")
    ).agg(
        F.max("last_event_at").alias("last_event_at"),
        F.sum("loan_count").alias("loan_count"),
        F.sum("return_count").alias("return_count"),
        *extra_aggs,
    )
