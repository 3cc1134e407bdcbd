"""Data quality checks for constraints that the source systems do not enforce."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from lendhouse import schemas
from lendhouse.functions.text import is_missing
from lendhouse.operators import star
from lendhouse.operators.cleansing import clean_customers
from lendhouse.operators.tables import skew_aware_join, union_all
from lendhouse.runtime import materialize
from lendhouse.schemas import LOAN, PAIR_KEY, Table


@dataclass(frozen=True)
class ReferencedColumn:
    """The target column of a foreign key, optionally restricted to rows that match a SQL condition."""

    table: Table
    column: str
    condition: str = "true"


@dataclass(frozen=True)
class ForeignKey:
    table: Table
    column: str
    target: ReferencedColumn


_CUSTOMER = ReferencedColumn(schemas.EXISTING_CUSTOMERS, "customer_id")
_LOAN = ReferencedColumn(schemas.LOAN_TRANSACTIONS, "seq", f"action_type = '{LOAN}'")

FOREIGN_KEYS = (
    ForeignKey(schemas.LOAN_TRANSACTIONS, "customer_id", _CUSTOMER),
    ForeignKey(
        schemas.LOAN_TRANSACTIONS,
        "copy_id",
        ReferencedColumn(schemas.INVENTORY, "copy_id"),
    ),
    ForeignKey(schemas.BOOK_RATINGS, "customer_id", _CUSTOMER),
    ForeignKey(
        schemas.BOOK_RATINGS, "book_id", ReferencedColumn(schemas.INVENTORY, "book_id")
    ),
    ForeignKey(schemas.MEMBERSHIPS, "customer_id", _CUSTOMER),
    ForeignKey(
        schemas.MEMBERSHIPS, "tier_id", ReferencedColumn(schemas.TIER_PRICES, "tier_id")
    ),
    ForeignKey(schemas.FEE_RECEIPTS, "customer_id", _CUSTOMER),
    ForeignKey(schemas.LOAN_RECEIPTS, "loan_seq", _LOAN),
    ForeignKey(schemas.SHIPMENTS, "loan_seq", _LOAN),
)


def integrity_audit(
    read_table: Callable[[Table], DataFrame],
    foreign_keys: tuple[ForeignKey, ...] = FOREIGN_KEYS,
) -> DataFrame:
    """Return one row per foreign key with counts of null and dangling references."""
    return union_all(*[_audit_foreign_key(read_table, fk) for fk in foreign_keys])


def _audit_foreign_key(
    read_table: Callable[[Table], DataFrame], fk: ForeignKey
) -> DataFrame:
    value_counts = read_table(fk.table).groupBy(col(fk.column).alias("value")).count()
    target = (
        read_table(fk.target.table)
        .where(fk.target.condition)
        .select(col(fk.target.column).alias("known"))
    )
    is_dangling = col("value").isNotNull() & col("known").isNull()
    return value_counts.join(
        target.distinct(), col("value") == col("known"), "left"
    ).agg(
        lit(fk.table.name).alias("table_name"),
        lit(fk.column).alias("column_name"),
        _count_rows_where(lit(True)).alias("row_count"),
        _count_rows_where(col("value").isNull()).alias("null_count"),
        _count_rows_where(is_dangling).alias("dangling_count"),
        count_if(is_dangling).alias("dangling_value_count"),
    )


def _count_rows_where(condition: Column) -> Column:
    return coalesce(F.sum(when(condition, col("count"))), lit(0))


def cleansing_audit(customers: DataFrame) -> DataFrame:
    """Count unchanged, rewritten, missing and unparseable values for each column of a customer file.

    Cleansing sets invalid values to null without failing the job, so `unreadable_count` is the only sign that a
    library branch has changed its data format.
    """
    customers_with_raw = customers.withColumn(
        "typed_in", struct(*schemas.CUSTOMER_TEXT_COLUMNS)
    )

    def count_outcomes(col_name: str) -> Column:
        raw = col("typed_in")[col_name]
        cleaned = col(col_name).cast("string")
        return struct(
            lit(col_name).alias("column_name"),
            count_if(cleaned == raw).alias("unchanged_count"),
            count_if((cleaned != raw) & ~is_missing(raw)).alias("rewritten_count"),
            count_if(is_missing(raw)).alias("missing_count"),
            count_if(cleaned.isNull() & ~is_missing(raw)).alias("unreadable_count"),
        )

    column_stats = array(
        *[count_outcomes(col_name) for col_name in schemas.CUSTOMER_TEXT_COLUMNS]
    )
    return (
        clean_customers(customers_with_raw)
        .agg(column_stats.alias("outcomes"))
        .select(inline("outcomes"))
    )


def fact_losses(loan_events: DataFrame, customers: DataFrame) -> DataFrame:
    """Return (customer, copy) pairs that do not have exactly one loan fact row, with the reason."""
    counts = customers.groupBy("customer_id").agg(
        count_if(star.has_fact_attributes()).alias("usable_records")
    )
    n_usable = col("usable_records")
    has_loan = col("loaned_at").isNotNull()
    reason = (
        when(~has_loan, "no_loan")
        .when(n_usable.isNull(), "unknown_customer")
        .when(n_usable == 0, "incomplete_customer")
        .when(n_usable > 1, "multiplied")
    )
    return (
        skew_aware_join(
            star.get_latest_per_pair(loan_events), counts, "customer_id", "left"
        )
        .select(
            *PAIR_KEY,
            reason.alias("reason"),
            coalesce(when(has_loan, n_usable), lit(0)).alias("fact_rows"),
        )
        .where(col("reason").isNotNull())
    )


def swapped_id_audit(
    transactions: DataFrame, customers: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Count master data matches for the customer and copy IDs, both as sent (`producer`) and swapped (`consumer`)."""
    reference_keys = {
        "known_customer_count": customers.select("customer_id"),
        "known_copy_count": inventory.select("copy_id"),
        "label_match_count": inventory.select("copy_id", "copy_label"),
    }

    def count_matches(id_layout: str, counts: DataFrame) -> DataFrame:
        for metric, keys in reference_keys.items():
            counts = skew_aware_join(
                counts,
                keys.distinct().withColumn(metric, lit(True)),
                keys.columns,
                "left",
            )
        return counts.agg(
            lit(id_layout).alias("id_layout"),
            _count_rows_where(lit(True)).alias("message_count"),
            *[
                _count_rows_where(col(metric)).alias(metric)
                for metric in reference_keys
            ],
        )

    original_counts = materialize(
        transactions.groupBy("customer_id", "copy_id", "copy_label").count()
    )
    swapped_counts = original_counts.toDF(
        "copy_id", "customer_id", "copy_label", "count"
    )
    return count_matches("producer", original_counts).union(
        count_matches("consumer", swapped_counts)
    )
