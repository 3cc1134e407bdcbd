"""Load the core tables: static tables from the stock file, and the rest incrementally from message batches."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lendhouse import schemas
from lendhouse.operators import cleansing, core, messages
from lendhouse.schemas import Table
from lendhouse.sources.batches import BatchTable
from lendhouse.sources.journal import MergeJournal
from lendhouse.sources.versioning import INITIAL_LOAD
from lendhouse.sources.warehouse import Warehouse


def load_copies(warehouse: Warehouse, inventory: DataFrame) -> DataFrame:
    """Write the copies table unless it exists, with one row per stock file row. Missing columns are set to null."""
    return warehouse.write_if_absent(schemas.COPIES, lambda: inventory)


def load_authors(warehouse: Warehouse, inventory: DataFrame) -> DataFrame:
    """Write the author table unless it exists."""
    return warehouse.write_if_absent(
        schemas.AUTHORS, lambda: core.build_authors(inventory)
    )


def load_books(warehouse: Warehouse, inventory: DataFrame) -> DataFrame:
    """Write the author table, then the book table that references it. Existing tables are skipped."""
    authors = load_authors(warehouse, inventory)
    return warehouse.write_if_absent(
        schemas.BOOKS, lambda: core.build_books(inventory, authors)
    )


def backfill_customers(warehouse: Warehouse, existing_customers: DataFrame) -> None:
    """Load the cleaned customer file exactly once. Customers from registration messages are unaffected."""
    customers_table = BatchTable(warehouse, schemas.CUSTOMERS)
    if not customers_table.has_batch(INITIAL_LOAD):
        customers_table.write(
            cleansing.clean_customers(existing_customers), INITIAL_LOAD
        )


def append_customers(
    warehouse: Warehouse, registrations: DataFrame, batch_id: int
) -> None:
    """Append cleaned registrations to the customer table."""
    BatchTable(warehouse, schemas.CUSTOMERS).write(registrations, batch_id)


def append_fee_payments(
    warehouse: Warehouse, registrations: DataFrame, batch_id: int
) -> None:
    """Append a placeholder fee payment per registration. The pricing tiers table is created empty if absent."""
    warehouse.ensure(schemas.MEMBERSHIP_TIERS)
    BatchTable(warehouse, schemas.FEE_PAYMENTS).write(
        registrations.select("customer_id"), batch_id
    )


def append_ratings(warehouse: Warehouse, ratings: DataFrame, batch_id: int) -> None:
    """Append typed ratings without deduplicating by customer and book."""
    BatchTable(warehouse, schemas.RATINGS).write(ratings, batch_id)


def append_loan_events(
    warehouse: Warehouse, transactions: DataFrame, batch_id: int
) -> None:
    """Append typed transactions as loan events, continuing the existing event id sequence."""
    events_table = BatchTable(warehouse, schemas.LOAN_EVENTS)
    last_id = events_table.highest(col("event_id"), before=batch_id)
    events_table.write(
        core.loan_events(transactions, 0 if last_id is None else last_id + 1), batch_id
    )


def quarantine_invalid_messages(
    warehouse: Warehouse, batch: DataFrame, batch_id: int
) -> None:
    """Append the batch's invalid messages to the rejects table with their rejection reasons."""
    BatchTable(warehouse, schemas.REJECTS).write(messages.rejects(batch), batch_id)


def quarantine_new_messages(
    warehouse: Warehouse, archive: DataFrame, only: messages.MessageLayout | None = None
) -> DataFrame:
    """Quarantine invalid messages not yet processed. `only` selects a single topic, which gets its own table."""
    table = (
        replace(schemas.REJECTS, name=f"rejects_{only.topic.lower()}")
        if only
        else schemas.REJECTS
    )

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        BatchTable(warehouse, table).write(
            messages.rejects(batch, [only] if only else messages.LAYOUTS), batch_id
        )

    return append_new_messages(warehouse, table, archive, append_batch)


def append_new_messages(
    warehouse: Warehouse,
    table: Table,
    archive: DataFrame,
    append_batch: Callable[[DataFrame, int], None],
) -> DataFrame:
    """Incrementally load and return a table without streaming, passing unprocessed messages to `append_batch`."""
    warehouse.ensure(table)
    MergeJournal(warehouse.folder(table.name)).merge_new(archive, append_batch)
    return warehouse.read(table.name)


def load_customer_records(
    warehouse: Warehouse, existing_customers: DataFrame, archive: DataFrame
) -> DataFrame:
    """Load all customer records tagged with their source: the file once, and archived registrations incrementally."""
    records_table = BatchTable(warehouse, schemas.CUSTOMER_RECORDS)
    if not records_table.has_batch(INITIAL_LOAD):
        records_table.write(core.clean_file_customers(existing_customers), INITIAL_LOAD)

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        records_table.write(core.clean_streamed_customers(batch), batch_id)

    return append_new_messages(warehouse, records_table.table, archive, append_batch)
