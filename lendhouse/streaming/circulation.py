"""Streaming jobs that match returns to loans: the ledger, its change log and live book availability.

Open loans are persisted between batches in a table rather than in keyed state. This lets the streams reuse the batch
jobs' matching operator, which runs in the JVM and spreads a hot (customer, copy) key across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lendhouse import schemas
from lendhouse.jobs.ledger import OpenLoanState, RunningLedger
from lendhouse.operators import ledger
from lendhouse.operators.messages import TRANSACTIONS
from lendhouse.operators.tables import make_key_filter
from lendhouse.reports import stock
from lendhouse.runtime import cached, run_concurrently
from lendhouse.schemas import BIGINT, Table, columns
from lendhouse.sources.batches import BatchTable, KeyedTable
from lendhouse.sources.versioning import INITIAL_LOAD
from lendhouse.sources.warehouse import Warehouse
from lendhouse.streaming.runner import Cycle, StreamRun

BOOK_AVAILABILITY = Table(
    "book_availability",
    columns(
        book_id=BIGINT, copy_count=BIGINT, on_loan_count=BIGINT, available_count=BIGINT
    ),
    key=("book_id",),
    not_null=("book_id",),
)


def start_ledger(
    warehouse: Warehouse, messages: DataFrame, run: StreamRun
) -> StreamingQuery:
    """Update the ledger from the transaction topic. Returns close loans of any age, even those loaded from the log."""
    running_ledger = RunningLedger(warehouse)

    def update_ledger(cycle: Cycle) -> None:
        running_ledger.apply_messages(cycle.rows, cycle.batch_id)

    return run.start_in_cycles(messages, update_ledger, [TRANSACTIONS.topic])


def start_ledger_changes(
    warehouse: Warehouse, transactions: DataFrame, run: StreamRun
) -> StreamingQuery:
    """Append the ledger changes caused by each loan and return to a change log for downstream consumers."""
    change_log = BatchTable(warehouse, schemas.LEDGER_CHANGES)
    loan_state = OpenLoanState(warehouse, schemas.LEDGER_CHANGES.name)

    def log_changes(cycle: Cycle) -> None:
        with cached(
            ledger.match_loan_events(
                cycle.rows, loan_state.touched_by(cycle.rows, cycle.batch_id)
            )
        ) as matched:
            run_concurrently(
                warehouse.spark,
                lambda: change_log.write(ledger.changes(matched), cycle.batch_id),
                lambda: loan_state.update(matched, cycle.batch_id),
            )

    return run.start_in_cycles(transactions, log_changes)


def start_availability(
    warehouse: Warehouse, dim_book: DataFrame, transactions: DataFrame, run: StreamRun
) -> StreamingQuery:
    """Maintain a table of on-loan and available copy counts per book.

    The initial load marks the whole catalogue as available. Each batch recomputes only the books it has events for,
    so a later catalogue change is not reflected until the book's next event.
    """
    loan_state = OpenLoanState(warehouse, BOOK_AVAILABILITY.name)
    availability_table = KeyedTable(warehouse, BOOK_AVAILABILITY)
    if availability_table.is_blank():
        availability_table.upsert(
            stock.book_availability(dim_book, loan_state.table.read()), INITIAL_LOAD
        )

    def update_availability(cycle: Cycle) -> None:
        batch = ledger.filter_valid_events(cycle.rows)
        batch_id = cycle.batch_id
        loan_state.update(
            ledger.match_loan_events(batch, loan_state.touched_by(batch, batch_id)),
            batch_id,
        )
        affected_books = dim_book.transform(
            make_key_filter(batch.select("copy_id"))
        ).select("book_id")
        with cached(dim_book.transform(make_key_filter(affected_books))) as copies:
            open_loans = loan_state.table.read(
                batch_id + 1, make_key_filter(copies.select("copy_id"))
            )
            availability_table.upsert(
                stock.book_availability(copies, open_loans), batch_id
            )

    return run.start_in_cycles(transactions, update_availability)
