"""Maintain the loan ledger in a warehouse: a full rebuild from the log, followed by incremental batch updates."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from lendhouse import schemas
from lendhouse.operators import cleansing, ledger
from lendhouse.operators.tables import make_key_filter
from lendhouse.runtime import cached, run_concurrently
from lendhouse.schemas import PAIR_KEY, Table
from lendhouse.sources.batches import BatchTable, KeyedTable
from lendhouse.sources.journal import MergeJournal
from lendhouse.sources.versioning import DELETED, INITIAL_LOAD, INSERTED
from lendhouse.sources.warehouse import TableFolders, Warehouse


def rebuild_ledger(warehouse: Warehouse, transaction_log: DataFrame) -> DataFrame:
    """Rebuild the ledger from the full log and quarantine rejected loan and return events.

    An incremental merge or a new stream can continue from the result.
    """
    with warehouse.replacement() as staging:
        run_concurrently(
            warehouse.spark,
            lambda: RunningLedger(staging).apply(
                ledger.fill_interlibrary_flag(transaction_log), INITIAL_LOAD
            ),
            lambda: staging.write(
                schemas.LEDGER_REJECTS.name,
                ledger.filter_rejected_events(transaction_log),
            ),
        )
    return KeyedTable(warehouse, schemas.LOAN_LEDGER).read()


def get_or_create_ledger(
    warehouse: Warehouse, transaction_log: DataFrame
) -> "RunningLedger":
    """Return the warehouse's ledger, building it from the circulation log if it is not yet initialized."""
    if (
        not warehouse.exists(schemas.LOAN_LEDGER.name)
        or RunningLedger(warehouse).loans.is_blank()
    ):
        rebuild_ledger(warehouse, transaction_log)
    return RunningLedger(warehouse)


def get_open_loans(
    warehouse: Warehouse,
    as_of: date,
    customer_id: int | None = None,
    copy_id: int | None = None,
) -> DataFrame:
    """Return open loans from the stored ledger without replaying events. Both filters are pushed down to the scan."""
    return ledger.open_loans(
        warehouse.read(schemas.LOAN_LEDGER.name), as_of, customer_id, copy_id
    )


class OpenLoanState:
    """The (customer, copy) pairs with open loans, which is the only state needed to match new events.

    Each batch filters the state to its own keys during the scan, so only those pairs are shuffled and written.
    """

    def __init__(self, tables: TableFolders, table_prefix: str):
        pairs_table = Table(
            f"{table_prefix}_open_pairs",
            schemas.OPEN_PAIRS,
            key=tuple(PAIR_KEY),
            not_null=tuple(PAIR_KEY),
        )
        self.table = KeyedTable(tables, pairs_table)

    def touched_by(self, transactions: DataFrame, batch_id: int) -> DataFrame | None:
        """Return the prior state of the open pairs that have events in this batch, or None for the first batch."""
        if self.table.is_blank(batch_id):
            return None
        return self.table.read(
            batch_id,
            make_key_filter(ledger.filter_valid_events(transactions).select(*PAIR_KEY)),
        )

    def update(self, matched_events: DataFrame, batch_id: int) -> None:
        has_no_open_loans = col("open_count") == 0
        self.table.upsert(
            ledger.build_pair_states(matched_events).withColumn(
                "change_kind", when(has_no_open_loans, DELETED)
            ),
            batch_id,
        )


class RunningLedger:
    """A persisted ledger updated incrementally from transaction batches. A batch never reads the ledger's history."""

    def __init__(self, tables: TableFolders):
        self._spark = tables.spark
        self._journal = MergeJournal(tables.folder(schemas.LOAN_LEDGER.name))
        self.loans = KeyedTable(tables, schemas.LOAN_LEDGER)
        self.anomalies = BatchTable(tables, schemas.LEDGER_ANOMALIES)
        self.open_pairs = OpenLoanState(tables, schemas.LOAN_LEDGER.name)

    def merge_messages(self, topic_messages: DataFrame) -> None:
        """Apply the transaction messages not processed by an earlier merge."""
        self._journal.merge_new(topic_messages, self.apply_messages)

    def apply_messages(self, batch: DataFrame, batch_id: int) -> None:
        """Extract the transactions from a batch of raw messages and apply them to the ledger."""
        with cached(cleansing.extract_circulation_events(batch)) as transactions:
            self.apply(transactions, batch_id)

    def apply(self, transactions: DataFrame, batch_id: int) -> None:
        """Insert new loans, close returned loans, and record unmatched returns as anomalies."""
        prior_state, last_id = run_concurrently(
            self._spark,
            lambda: self.open_pairs.touched_by(transactions, batch_id),
            lambda: self.loans.highest("loan_id", before=batch_id) or 0,
        )
        with cached(ledger.sample_events(transactions)) as sample:
            entries = ledger.match_loan_events(
                ledger.with_loan_ids(transactions, last_id + 1, sample),
                prior_state,
                sample,
            )
        with cached(entries) as matched_events:
            changes = (
                ledger.to_ledger_rows(matched_events)
                .where(col("is_new") | col("returned_at").isNotNull())
                .withColumn(
                    "change_kind",
                    when(col("is_new"), INSERTED).otherwise(ledger.CLOSED),
                )
            )
            # Run one write first to populate the cache. Concurrent writes would each recompute uncached partitions.
            self.anomalies.write(ledger.anomalies(matched_events), batch_id)
            run_concurrently(
                self._spark,
                lambda: self.loans.upsert(changes, batch_id),
                lambda: self.open_pairs.update(matched_events, batch_id),
            )
