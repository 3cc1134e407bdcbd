"""Core warehouse queries: load normalized tables and upsert master data."""

from pyspark.sql import DataFrame, SparkSession

from lendhouse import schemas
from lendhouse.jobs import core, delivery
from lendhouse.jobs.master_data import (
    AddressHistory,
    CurrentRatings,
    Stock,
    rebuild_customer_master,
)
from lendhouse.operators import cleansing, messages
from lendhouse.operators.core import build_customer_records
from lendhouse.plans.exports import Exports
from lendhouse.runtime import cached, run_concurrently
from lendhouse.sources.warehouse import Warehouse


def backfill_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Backfill the customer table from the cleaned customer file. The load is idempotent: a rerun adds no rows."""
    warehouse = warehouse or Warehouse.scratch(spark)
    customer_file = Exports(spark, data_dir).customer_file
    core.backfill_customers(warehouse, customer_file)
    core.backfill_customers(warehouse, customer_file)
    return warehouse.read(schemas.CUSTOMERS.name)


def core_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load existing and newly registered customers into one table, tagging each record with its source."""
    warehouse = warehouse or Warehouse.scratch(spark)
    exports = Exports(spark, data_dir)
    customers, _ = run_concurrently(
        spark,
        lambda: core.load_customer_records(
            warehouse, exports.customer_file, exports.messages
        ),
        lambda: core.quarantine_new_messages(
            warehouse, exports.messages, only=messages.REGISTRATIONS
        ),
    )
    return customers


def core_ratings(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Parse the rating messages and append them to the rating table. Messages missing either id are quarantined."""
    warehouse = warehouse or Warehouse.scratch(spark)
    archived_messages = Exports(spark, data_dir).messages

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        core.append_ratings(warehouse, cleansing.ratings_of(batch), batch_id)

    ratings, _ = run_concurrently(
        spark,
        lambda: core.append_new_messages(
            warehouse, schemas.RATINGS, archived_messages, append_batch
        ),
        lambda: core.quarantine_new_messages(
            warehouse, archived_messages, only=messages.RATINGS
        ),
    )
    return ratings


def core_loan_events(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store each transaction message as a numbered loan event, with its timestamp in the loan or return column."""
    warehouse = warehouse or Warehouse.scratch(spark)

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(cleansing.extract_circulation_events(batch)) as transactions:
            core.append_loan_events(warehouse, transactions, batch_id)

    return core.append_new_messages(
        warehouse, schemas.LOAN_EVENTS, Exports(spark, data_dir).messages, append_batch
    )


def core_fee_payments(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Insert a placeholder fee payment for each registration and create the empty membership tier table."""
    warehouse = warehouse or Warehouse.scratch(spark)

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        core.append_fee_payments(warehouse, cleansing.registrations_of(batch), batch_id)

    return core.append_new_messages(
        warehouse, schemas.FEE_PAYMENTS, Exports(spark, data_dir).messages, append_batch
    )


def core_copies(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the physical copies from the stock file. A rerun is a no-op because the table already exists."""
    warehouse = warehouse or Warehouse.scratch(spark)
    inventory = Exports(spark, data_dir).inventory
    core.load_copies(warehouse, inventory)
    return core.load_copies(warehouse, inventory)


def core_authors(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Derive the author table from the stock file, with surrogate keys."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return core.load_authors(warehouse, Exports(spark, data_dir).inventory)


def core_books(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Derive the book table from the stock file, with typed years and author ids."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return core.load_books(warehouse, Exports(spark, data_dir).inventory)


def ratings_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the ratings file, then upsert the rating messages, keeping one current rating per customer and book."""
    warehouse = warehouse or Warehouse.scratch(spark)
    ratings = CurrentRatings(warehouse)
    exports = Exports(spark, data_dir)
    ratings.load(exports.ratings)
    ratings.merge_messages(exports.messages)
    return ratings.table.read()


def customer_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load each customer's address history from the customer file, then merge in the registration messages."""
    warehouse = warehouse or Warehouse.scratch(spark)
    history = AddressHistory(warehouse)
    exports = Exports(spark, data_dir)
    history.load(exports.customer_file)
    history.merge_messages(exports.messages)
    return history.table.read()


def customer_master(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Deduplicate customers into one master record per person, combining the loans of all their customer ids."""
    warehouse = warehouse or Warehouse.scratch(spark)
    exports = Exports(spark, data_dir)
    return rebuild_customer_master(
        warehouse,
        build_customer_records(exports.customer_file, exports.messages),
        exports.log,
    )


def inventory_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the inventory, upsert the delivered stock file, and return each copy with its change type."""
    warehouse = warehouse or Warehouse.scratch(spark)
    stock = Stock(warehouse)
    exports = Exports(spark, data_dir)
    _, stock_file = run_concurrently(
        spark,
        lambda: stock.load(exports.inventory),
        lambda: delivery.find_stock_file(spark, exports.unpack_delivery()),
    )
    if stock_file is not None:
        stock.merge_delivery(stock_file)
    return stock.table.read_with_changes()
