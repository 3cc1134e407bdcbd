"""Loan ledger queries and the stock reports derived from the ledger."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendhouse.jobs.ledger import get_or_create_ledger, get_open_loans, rebuild_ledger
from lendhouse.operators import feeds, ledger
from lendhouse.plans.exports import AS_OF, Exports
from lendhouse.reports import stock
from lendhouse.runtime import materialize
from lendhouse.schemas import LOAN_RECEIPTS, PAIR_KEY
from lendhouse.sources.topics import FolderTopics, Topics
from lendhouse.sources.warehouse import Warehouse


def loan_ledger(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the ledger table by replaying the full circulation log and matching returns to loans."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return rebuild_ledger(warehouse, Exports(spark, data_dir).log)


def ledger_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the returns that cannot be applied to the ledger because they match zero or multiple open loans."""
    return ledger.anomalies(ledger.match_loan_events(Exports(spark, data_dir).log))


def ledger_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the loan and return events rejected from the ledger for a missing customer id, copy id or timestamp."""
    return ledger.filter_rejected_events(Exports(spark, data_dir).log)


def loan_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the ledger's two status columns: each loan's renewal count and paid reminder count."""
    exports = Exports(spark, data_dir)
    return ledger.with_statuses(
        exports.ledger, exports.log, exports.read(LOAN_RECEIPTS)
    )


def ledger_merge(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the ledger from the log if missing, merge in newer messages, and return each loan with its change type."""
    warehouse = warehouse or Warehouse.scratch(spark)
    exports = Exports(spark, data_dir)
    incremental_ledger = get_or_create_ledger(warehouse, exports.log)
    incremental_ledger.merge_messages(exports.messages)
    return incremental_ledger.loans.read_with_changes().select(
        "loan_id", *PAIR_KEY, "loaned_at", "returned_at", "change_kind"
    )


def open_loans(
    spark: SparkSession,
    data_dir: str,
    customer_id: int | None = None,
    copy_id: int | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """List open loans, optionally filtered by customer or copy.

    Reads the stored ledger if a warehouse is given. Otherwise, replays only the events that match the filters.
    """
    log = Exports(spark, data_dir).log
    if warehouse is None:
        return ledger.open_loans(
            ledger.replay_log(ledger.filter_by_pair(log, customer_id, copy_id)), AS_OF
        )
    get_or_create_ledger(warehouse, log)
    return get_open_loans(warehouse, AS_OF, customer_id, copy_id)


def available_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the copies currently available for loan."""
    exports = Exports(spark, data_dir)
    return stock.available_copies(exports.inventory, exports.open_loans)


def availability_ratio(
    spark: SparkSession, data_dir: str, topics: Topics | None = None
) -> DataFrame:
    """Compute and publish the share of the stock that is not on loan."""
    exports = Exports(spark, data_dir)
    ratio = materialize(stock.availability_ratio(exports.inventory, exports.open_loans))
    (topics or FolderTopics.scratch(spark)).publish(
        feeds.build_availability_feed(ratio)
    )
    return ratio


def concurrent_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the copies that were lent while still on loan to another customer."""
    exports = Exports(spark, data_dir)
    return stock.concurrent_loans(exports.inventory, exports.ledger)


def idle_stock(
    spark: SparkSession, data_dir: str, idle_since: date = date(2023, 10, 1)
) -> DataFrame:
    """Find candidates for removal: copies not on loan since `idle_since` (by default, for the last year)."""
    exports = Exports(spark, data_dir)
    return stock.idle_stock(exports.dim_book, exports.ledger, idle_since)


def book_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent loans per book, to show where more copies are needed."""
    exports = Exports(spark, data_dir)
    return stock.peak_demand(exports.dim_book, exports.ledger)
