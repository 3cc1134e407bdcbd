"""Streaming ingestion from the three topics into the core tables and the ledger."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    current_timestamp,
    lit,
    map_from_arrays,
    min_by,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from lendhouse import schemas
from lendhouse.jobs import core
from lendhouse.jobs.ledger import RunningLedger, get_or_create_ledger
from lendhouse.jobs.star import rebuild_star_from_core, get_or_create_star
from lendhouse.operators import cleansing
from lendhouse.operators.core import split_event_time
from lendhouse.operators.ledger import CLOSED
from lendhouse.operators.messages import TOPICS, TRANSACTIONS
from lendhouse.operators.ordering import number_rows
from lendhouse.operators.tables import union_all
from lendhouse.runtime import cached, current_stream_id, run_concurrently
from lendhouse.schemas import BIGINT, INT, TEXT, Table
from lendhouse.sources.batches import BatchTable
from lendhouse.sources.database import Database
from lendhouse.sources.topics import Topics
from lendhouse.sources.versioning import INITIAL_LOAD, INSERTED
from lendhouse.sources.warehouse import Warehouse
from lendhouse.streaming.runner import Cycle, StreamRun

INCREMENTAL_TABLES = (
    schemas.CUSTOMERS,
    schemas.RATINGS,
    schemas.LOAN_EVENTS,
    schemas.FEE_PAYMENTS,
    schemas.REJECTS,
)
STATIC_TABLES = (
    schemas.COPIES,
    schemas.AUTHORS,
    schemas.BOOKS,
    schemas.MEMBERSHIP_TIERS,
)
CORE_TABLES = (*INCREMENTAL_TABLES, *STATIC_TABLES, schemas.LOAN_LEDGER)

CYCLE_JOURNAL = Table(
    "cycle_journal",
    schemas.columns(
        cycle_no=INT,
        topic=TEXT,
        first_seq=BIGINT,
        last_seq=BIGINT,
        message_count=BIGINT,
        rejected_count=BIGINT,
        backlog_count=BIGINT,
        open_loan_count=BIGINT,
    ),
)


@dataclass(frozen=True)
class IngestedCycle:
    """A cycle whose core rows and ledger changes have been written, with its parsed transactions and registrations."""

    cycle: Cycle
    transactions: DataFrame
    registrations: DataFrame


PostIngestHook = Callable[[IngestedCycle], None]


def start_ingest(
    warehouse: Warehouse,
    inventory: DataFrame,
    existing_customers: DataFrame,
    messages: DataFrame,
    run: StreamRun,
    *follow_ups: PostIngestHook,
) -> StreamingQuery:
    """Load the inventory and existing customers if not already loaded, then update the core tables incrementally.

    Every message from the three topics is routed to exactly one of customers, ratings, loan events and rejects. An
    existing ledger is reused. A cycle is complete once all hooks in `follow_ups` have returned.
    """
    spark = warehouse.spark
    for table in (*INCREMENTAL_TABLES, schemas.MEMBERSHIP_TIERS):
        warehouse.ensure(table)
    ledger, *_ = run_concurrently(
        spark,
        lambda: RunningLedger(warehouse),
        lambda: core.load_copies(warehouse, inventory),
        lambda: core.load_books(warehouse, inventory),
        lambda: core.backfill_customers(warehouse, existing_customers),
    )

    def write_registrations(registrations: DataFrame, batch_id: int) -> None:
        core.append_customers(warehouse, registrations, batch_id)
        core.append_fee_payments(warehouse, registrations, batch_id)

    def ingest_cycle(cycle: Cycle) -> None:
        batch_id = cycle.batch_id
        with (
            cached(cycle.rows) as batch,
            cached(cleansing.extract_circulation_events(batch)) as transactions,
            cached(cleansing.registrations_of(batch)) as registrations,
        ):
            # Run one step first to materialize the cache. Concurrent steps would each read and decode uncached data.
            core.append_loan_events(warehouse, transactions, batch_id)
            run_concurrently(
                spark,
                lambda: ledger.apply(transactions, batch_id),
                lambda: write_registrations(registrations, batch_id),
                lambda: core.append_ratings(
                    warehouse, cleansing.ratings_of(batch), batch_id
                ),
                lambda: core.quarantine_invalid_messages(warehouse, batch, batch_id),
            )
            for hook in follow_ups:
                hook(IngestedCycle(cycle, transactions, registrations))

    return run.start_in_cycles(messages, ingest_cycle, TOPICS)


def start_journaled_ingest(
    warehouse: Warehouse,
    inventory: DataFrame,
    existing_customers: DataFrame,
    messages: DataFrame,
    run: StreamRun,
    *follow_ups: PostIngestHook,
) -> StreamingQuery:
    """Run `start_ingest` and record the consumed, rejected and backlog message counts per cycle and topic."""
    journal = BatchTable(warehouse, CYCLE_JOURNAL)
    rejects = BatchTable(warehouse, schemas.REJECTS)
    ledger = RunningLedger(warehouse)

    def get_open_loan_counts(batch_id: int) -> DataFrame:
        """Return rows summing to the open loans after a cycle: the previous total plus deltas, or the full state."""
        previous_entry = journal.read_batches(batch_id - 1).where(
            col("topic") == TRANSACTIONS.topic
        )
        previous_total = previous_entry.select(
            col("open_loan_count").alias("open_count")
        )
        if previous_total.isEmpty():
            return ledger.open_pairs.table.read(batch_id + 1).select("open_count")
        delta = when(col("change_kind") == CLOSED, -1).when(
            col("returned_at").isNull(), 1
        )
        return previous_total.union(ledger.loans.changes_of(batch_id).select(delta))

    def write_journal(ingested: IngestedCycle) -> None:
        cycle = ingested.cycle
        backlog_by_topic = map_from_arrays(
            lit(list(cycle.waiting)), lit(list(cycle.waiting.values()))
        )
        combined = union_all(
            cycle.rows.select("topic", "seq"),
            rejects.read_batches(cycle.batch_id).select("topic", "reason"),
            get_open_loan_counts(cycle.batch_id).withColumn(
                "topic", lit(TRANSACTIONS.topic)
            ),
        )
        entries = combined.groupBy("topic").agg(
            lit(cycle.batch_id + 1).alias("cycle_no"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            count("seq").alias("message_count"),
            count("reason").alias("rejected_count"),
            backlog_by_topic[col("topic")].alias("backlog_count"),
            when(
                col("topic") == TRANSACTIONS.topic, zeroifnull(F.sum("open_count"))
            ).alias("open_loan_count"),
        )
        journal.write(entries.where(col("message_count") > 0), cycle.batch_id)

    return start_ingest(
        warehouse,
        inventory,
        existing_customers,
        messages,
        run,
        write_journal,
        *follow_ups,
    )


def create_database_sink(warehouse: Warehouse, database: Database) -> PostIngestHook:
    """Return a post-ingest hook that appends each cycle's core rows to a database and writes any missing static tables.

    Delivery is at-least-once: the database is not part of a cycle's commit, so a retried cycle may append duplicates.
    """

    def write_to_database(ingested: IngestedCycle) -> None:
        batch_id = ingested.cycle.batch_id
        batch_ids = (batch_id,) if batch_id else (INITIAL_LOAD, batch_id)
        for table in STATIC_TABLES:
            database.write_if_absent(table.name, warehouse.read(table.name))
        for table in INCREMENTAL_TABLES:
            database.append(
                table.name, BatchTable(warehouse, table).read_batches(*batch_ids)
            )

    return write_to_database


def start_takeover(
    warehouse: Warehouse,
    log: DataFrame,
    inventory: DataFrame,
    existing_customers: DataFrame,
    as_of: date,
    messages: DataFrame,
    run: StreamRun,
) -> StreamingQuery:
    """Backfill the ledger and star schema from the log if needed, then update both from the stream."""
    _, star = run_concurrently(
        warehouse.spark,
        lambda: get_or_create_ledger(warehouse, log),
        lambda: get_or_create_star(
            warehouse, log, existing_customers, inventory, as_of
        ),
    )

    def update_star(ingested: IngestedCycle) -> None:
        star.apply(
            split_event_time(ingested.transactions),
            ingested.registrations,
            ingested.cycle.batch_id,
        )

    return start_ingest(
        warehouse, inventory, existing_customers, messages, run, update_star
    )


def summarize_ledger_migration(warehouse: Warehouse) -> DataFrame:
    """Summarize loans by source, open loans, anomalies and fact table totals for each customer in the ledger."""
    ledger = RunningLedger(warehouse)
    change_kind = col("change_kind")
    is_open = col("returned_at").isNull()
    loans = (
        ledger.loans.read_with_changes()
        .groupBy("customer_id")
        .agg(
            count_if(change_kind != INSERTED).alias("logged_count"),
            count_if(change_kind == INSERTED).alias("streamed_count"),
            count_if(change_kind == CLOSED).alias("carried_count"),
            count_if(is_open).alias("open_count"),
            F.min(when(is_open, col("loan_id"))).alias("first_open_loan_id"),
        )
    )
    anomaly_counts = (
        ledger.anomalies.read()
        .groupBy("customer_id")
        .agg(count("*").alias("unbooked_count"))
    )
    facts = warehouse.read(schemas.FACT_LOAN.name).groupBy("customer_id")
    fact_totals = facts.agg(
        count("*").alias("fact_count"), F.sum("duration_days").alias("fact_days")
    )
    summary = loans.join(anomaly_counts, "customer_id", "left").join(
        fact_totals, "customer_id", "left"
    )
    return summary.fillna(0, ["unbooked_count", "fact_count", "fact_days"])


def refresh_warehouse(
    warehouse: Warehouse,
    inventory: DataFrame,
    existing_customers: DataFrame,
    topics: Topics,
    run: StreamRun,
    as_of: date,
) -> DataFrame:
    """Refresh all layers: ingest the available messages, then rebuild the loan star schema from the core tables."""
    messages = topics.subscribe(TOPICS)
    start_ingest(
        warehouse, inventory, existing_customers, messages, run
    ).awaitTermination()
    return rebuild_star_from_core(warehouse, warehouse, as_of)


def get_core_table_sizes(warehouse: Warehouse) -> DataFrame:
    """Return the row count and distinct customer count of each core table."""

    def get_table_counts(table: Table) -> DataFrame:
        customer_count = (
            count_distinct("customer_id")
            if "customer_id" in table.schema.names
            else lit(None)
        )
        return warehouse.read(table.name).agg(
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            customer_count.cast("bigint").alias("customer_count"),
        )

    return union_all(*[get_table_counts(table) for table in CORE_TABLES])


def start_archive(
    warehouse: Warehouse, messages: DataFrame, run: StreamRun
) -> StreamingQuery:
    """Archive raw messages to a table so they can be replayed or merged after broker retention expires.

    Broker offsets are per partition, so the archive assigns a new `seq` that increases across all topics.
    """
    archive = BatchTable(warehouse, schemas.TOPIC_MESSAGES)

    def append_messages(cycle: Cycle) -> None:
        last_seq = archive.highest(col("seq"), before=cycle.batch_id) or 0
        with cached(cycle.rows.withColumnRenamed("seq", "offset")) as received:
            archive.write(
                number_rows(received, ["offset"], "seq", last_seq + 1), cycle.batch_id
            )

    return run.start_in_cycles(messages, append_messages)


def start_deduplication(
    output: Topics, messages: DataFrame, run: StreamRun
) -> StreamingQuery:
    """Deduplicate messages, keeping the first. A duplicate loan would block returns for its (customer, copy) key.

    `dropDuplicates` keeps an arbitrary duplicate within a batch and shuffles all duplicates to one task. An aggregation
    keeps the first and combines duplicates before the shuffle. It re-emits a message whenever a duplicate arrives, so
    it also tracks batch timestamps: a message is new only if its earliest and latest batch timestamps are equal.
    """
    deduplicated = (
        messages.where(col("topic").isin(*TOPICS))
        .withColumn("batch_time", current_timestamp())
        .groupBy("topic", "msg_key", "msg_value")
        .agg(
            F.min("seq").alias("seq"),
            min_by("arrived_at", "seq").alias("arrived_at"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        output.publish(
            batch.where("is_new"),
            publication=f"{current_stream_id(batch.sparkSession)}-{batch_id}",
        )

    return run.start_stateful(deduplicated, publish, output_mode="update")
