"""Customer account reports: payments, fees, reminders, shipments and profiles."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    explode_outer,
    least,
    lit,
    min_by,
    sequence,
    struct,
    try_divide,
    when,
    year,
)

from lendhouse.functions.dates import (
    date_literal,
    interval_literal,
    day_start,
    month_start,
)
from lendhouse.functions.people import postal_region
from lendhouse.functions.text import ascii_lower
from lendhouse.operators import ledger, star
from lendhouse.operators.graphs import find_connected_components
from lendhouse.operators.tables import last_per_key, skew_aware_join, union_all
from lendhouse.runtime import materialize
from lendhouse.schemas import LOAN, MEMBERSHIP_FEE, MONEY_TOTAL, POSTAGE

LOAN_PERIOD = timedelta(days=28)


def payment_facts(
    fee_receipts: DataFrame,
    loan_receipts: DataFrame,
    transactions: DataFrame,
    latest_customers: DataFrame,
) -> DataFrame:
    """Return deduplicated membership fee and loan payments, with the payer's age and postcode where known."""
    fees = _deduplicate_payments(fee_receipts).withColumns(
        {"source_kind": lit("fee"), "payment_kind": lit(MEMBERSHIP_FEE)}
    )
    loan_payments = _with_borrower(
        _deduplicate_payments(loan_receipts), transactions
    ).withColumn("source_kind", lit("loan"))
    return skew_aware_join(
        union_all(fees, loan_payments), latest_customers, "customer_id", "left"
    ).select(
        "source_kind",
        "payment_id",
        "payment_kind",
        "customer_id",
        "paid_on",
        "amount",
        "age",
        "postcode",
    )


def shipment_summary(
    shipments: DataFrame, transactions: DataFrame, latest_customers: DataFrame
) -> DataFrame:
    """Aggregate shipment volume, cost and transit days for remote loans by month and borrower region."""
    customer_shipments = _with_borrower(shipments.distinct(), transactions)
    transit_days = datediff("delivered_on", "shipped_on")
    return (
        skew_aware_join(customer_shipments, latest_customers, "customer_id", "left")
        .withColumns(
            {
                "month_start": month_start(col("shipped_on")),
                "region": postal_region(col("postcode")),
            }
        )
        .groupBy("month_start", "region")
        .agg(
            count("*").alias("shipment_count"),
            count_if(col("delivered_on").isNull()).alias("undelivered_count"),
            _sum_money("shipping_cost").alias("total_cost"),
            avg(when(transit_days >= 0, transit_days)).alias("mean_transit_days"),
        )
    )


def postage_reconciliation(
    transactions: DataFrame, shipments: DataFrame, loan_receipts: DataFrame
) -> DataFrame:
    """Reconcile remote loans, shipments and postage payments per loan. `finding` is the first matching status.

    The inputs are unioned and aggregated rather than joined, which avoids fan-out and keeps rows with no matching loan.
    """
    loans = transactions.where(col("action_type") == LOAN).select(
        col("seq").alias("loan_seq"),
        "customer_id",
        col("interlibrary").eqNullSafe(True).alias("is_remote"),
    )
    distinct_shipments = shipments.select(
        "shipment_id", "loan_seq", "shipping_cost"
    ).distinct()
    postage_payments = _deduplicate_payments(
        loan_receipts.where(col("payment_kind") == POSTAGE)
    )
    finding = (
        when(col("is_remote").isNull(), "unknown_loan")
        .when(~col("is_remote"), "not_remote")
        .when(col("parcel_count") == 0, "not_shipped")
        .when(col("postage_paid") < col("shipping_cost"), "uncovered")
        .otherwise("covered")
    )
    return (
        union_all(loans, distinct_shipments, postage_payments)
        .groupBy("loan_seq")
        .agg(
            F.max("customer_id").alias("customer_id"),
            F.max("is_remote").alias("is_remote"),
            count("shipment_id").alias("parcel_count"),
            count("payment_id").alias("payment_count"),
            _sum_money("shipping_cost").alias("shipping_cost"),
            _sum_money("amount").alias("postage_paid"),
        )
        .where(col("is_remote") | (col("parcel_count") + col("payment_count") > 0))
        .select(
            "loan_seq",
            "customer_id",
            "parcel_count",
            "shipping_cost",
            "postage_paid",
            finding.alias("finding"),
        )
    )


def fee_balances(
    memberships: DataFrame,
    tier_prices: DataFrame,
    fee_receipts: DataFrame,
    end_date: date,
) -> DataFrame:
    """Reconcile each customer's membership fees due through `end_date` with the fees paid.

    Each calendar year is billed at the highest annual fee among the memberships that overlap it.
    """
    effective_end = least("member_until", date_literal(end_date))
    years = when(
        col("member_since") <= effective_end,
        sequence(year("member_since"), year(effective_end)),
    )
    fees_due = (
        memberships.join(tier_prices, "tier_id", "left")
        .select("customer_id", "annual_fee", explode_outer(years).alias("year"))
        .groupBy("customer_id", "year")
        .agg(
            F.max(when(col("year").isNotNull(), coalesce("annual_fee", lit(0)))).alias(
                "fee"
            )
        )
    )
    return (
        union_all(fees_due, _deduplicate_payments(fee_receipts))
        .where(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            _sum_money("fee").alias("amount_due"),
            _sum_money("amount").alias("amount_paid"),
        )
        .withColumn(
            "balance", (col("amount_due") - col("amount_paid")).cast(MONEY_TOTAL)
        )
    )


def customer_memberships(
    customers: DataFrame, memberships: DataFrame, tier_prices: DataFrame, as_of: date
) -> DataFrame:
    """Return each customer's tier and membership dates on `as_of`. The customer file and registrations lack these.

    Among memberships that have started, prefer an active one, then the latest start date. `is_member` indicates
    whether the selected membership is active.
    """
    as_of_date = date_literal(as_of)
    effective_end = coalesce("member_until", date_literal(date.max))
    started = memberships.where(col("member_since") <= least(as_of_date, effective_end))
    precedence = struct("is_member", "member_since", effective_end, "tier_id")
    selected = last_per_key(
        started.withColumn("is_member", effective_end >= as_of_date),
        ["customer_id"],
        precedence,
    )
    return (
        _distinct_customer_ids(customers)
        .join(selected, "customer_id", "left")
        .join(tier_prices, "tier_id", "left")
        .select(
            "customer_id",
            "tier_id",
            "tier_name",
            "member_since",
            "member_until",
            "is_member",
        )
        .fillna({"is_member": False})
    )


def overdue_reminders(
    loan_ledger: DataFrame,
    memberships: DataFrame,
    tier_prices: DataFrame,
    as_of: date,
    loan_period: timedelta = LOAN_PERIOD,
) -> DataFrame:
    """Return customers with loans open longer than `loan_period` and the reminder fees charged by their tier."""
    overdue = (
        ledger.filter_open_loans(loan_ledger)
        .where(col("loaned_at") < day_start(as_of) - interval_literal(loan_period))
        .groupBy("customer_id")
        .agg(
            count("*").alias("overdue_count"),
            F.min("loaned_at").alias("oldest_loaned_at"),
        )
    )
    as_of_date = date_literal(as_of)
    reminder_fees = (
        memberships.where(
            as_of_date.between(
                col("member_since"), coalesce("member_until", as_of_date)
            )
        )
        .join(tier_prices, "tier_id")
        .groupBy("customer_id")
        .agg(F.max("reminder_fee").alias("fee"))
    )
    amount = (col("fee") * col("overdue_count")).cast(MONEY_TOTAL)
    return (
        overdue.join(reminder_fees, "customer_id", "left")
        .withColumn("reminder_amount", amount)
        .drop("fee")
    )


def customer_profiles(
    customers: DataFrame,
    loan_ledger: DataFrame,
    dim_book: DataFrame,
    ratings: DataFrame,
    fee_receipts: DataFrame,
) -> DataFrame:
    """Summarize loans, ratings and fees per customer, aggregating each to that grain before joining them."""
    genre_stats = (
        skew_aware_join(star.with_duration(loan_ledger), dim_book, "copy_id", "left")
        .groupBy("customer_id", "genre")
        .agg(
            count("*").alias("loans"),
            count("returned_at").alias("returned"),
            F.sum("duration_days").alias("days"),
            F.max("loaned_at").alias("last_loaned_at"),
        )
    )
    genre_sort_key = when(col("genre").isNotNull(), struct(-col("loans"), "genre"))
    loan_stats = genre_stats.groupBy("customer_id").agg(
        F.sum("loans").alias("loan_count"),
        F.sum(col("loans") - col("returned")).alias("open_count"),
        F.max("last_loaned_at").alias("last_loaned_at"),
        try_divide(F.sum("days"), F.sum("returned")).alias("mean_duration_days"),
        min_by("genre", genre_sort_key).alias("favourite_genre"),
    )
    rating_stats = ratings.groupBy("customer_id").agg(
        count_distinct("book_id").alias("rated_book_count")
    )
    fee_stats = (
        _deduplicate_payments(fee_receipts)
        .groupBy("customer_id")
        .agg(_sum_money("amount").alias("fees_paid"))
    )

    profiles = _distinct_customer_ids(customers)
    for stats in (loan_stats, rating_stats, fee_stats):
        profiles = profiles.join(stats, "customer_id", "left")
    return profiles.fillna(
        0, ["loan_count", "open_count", "rated_book_count", "fees_paid"]
    )


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """Resolve each customer ID to a canonical `person_id` (the person's lowest ID) and count the IDs per person.

    IDs match if their records share an ID card number, or both an email address and a birth date. Matching is
    transitive. Each ID gets an edge only to the lowest ID with the same match key, which avoids building all pairs.
    """
    match_keys = array(
        concat(lit("card "), "id_card_no"),
        concat(
            lit("born "),
            col("birth_date").cast("string"),
            lit(" "),
            ascii_lower(col("email")),
        ),
    )
    customers_with_id = customers.where(col("customer_id").isNotNull())
    id_keys = materialize(
        customers_with_id.select(
            "customer_id", explode(match_keys).alias("mark")
        ).distinct()
    )
    key_stats = id_keys.groupBy("mark").agg(
        F.min("customer_id").alias("lowest_id"), count("*").alias("holders")
    )
    edges = skew_aware_join(
        id_keys, key_stats.where(col("holders") > 1), "mark"
    ).select("customer_id", "lowest_id")

    duplicate_ids = find_connected_components(edges).select(
        col("node").alias("customer_id"), col("root").alias("person_id")
    )
    id_mapping = _distinct_customer_ids(id_keys).join(
        duplicate_ids, "customer_id", "left"
    )
    id_mapping = id_mapping.withColumn(
        "person_id", coalesce("person_id", "customer_id")
    )
    return skew_aware_join(
        id_mapping, duplicate_ids.groupBy("person_id").count(), "person_id", "left"
    ).select(
        "customer_id", "person_id", (coalesce("count", lit(0)) + 1).alias("id_count")
    )


def _deduplicate_payments(receipts: DataFrame) -> DataFrame:
    """Drop exact duplicate rows caused by overlapping exports."""
    return receipts.distinct()


def _with_borrower(df: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add the `customer_id` of the loan referenced by `loan_seq`, or null if there is no match."""
    loans = transactions.where(col("action_type") == LOAN).select(
        col("seq").alias("loan_seq"), "customer_id"
    )
    return df.join(loans, "loan_seq", "left")


def _distinct_customer_ids(customers: DataFrame) -> DataFrame:
    return (
        customers.select("customer_id").where(col("customer_id").isNotNull()).distinct()
    )


def _sum_money(col_name: str) -> Column:
    return coalesce(F.sum(col_name), lit(0)).cast(MONEY_TOTAL)
