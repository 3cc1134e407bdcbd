"""Run the streaming jobs on archived input and return their output once they have caught up.

Each job stores its source data and checkpoints in its warehouse, so a rerun there processes only new records.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from lendhouse import schemas
from lendhouse.operators.messages import TOPICS
from lendhouse.plans.exports import AS_OF, Exports
from lendhouse.runtime import materialize
from lendhouse.schemas import PAIR_KEY
from lendhouse.sources.journal import MergeJournal
from lendhouse.sources.paths import StoragePath
from lendhouse.sources.topics import FolderTopics, Topics
from lendhouse.sources.warehouse import Warehouse
from lendhouse.streaming import activity, circulation, ingest
from lendhouse.streaming.runner import StreamRun, replay

# The default per-topic message limit drains a backlog in BACKLOG_CYCLES micro-batches, but is at least MIN_CYCLE_LIMIT.
BACKLOG_CYCLES = 10
MIN_CYCLE_LIMIT = 60


def topic_source(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Subscribe to the three topics and write their raw messages to a table. Other topics are ignored."""
    warehouse = warehouse or Warehouse.scratch(spark)
    topics, run = _replay_archive_to_topics(
        Exports(spark, data_dir).messages, _stream_dir(warehouse, "archive")
    )
    ingest.start_archive(warehouse, topics.subscribe(TOPICS), run).awaitTermination()
    return warehouse.read(schemas.TOPIC_MESSAGES.name)


def stream_ingest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest the three topics into the core tables and return each table's row count."""
    warehouse = warehouse or Warehouse.scratch(spark)
    exports = Exports(spark, data_dir)
    job = partial(
        ingest.start_ingest, warehouse, exports.inventory, exports.customer_file
    )
    replay(exports.messages, job, _stream_dir(warehouse, "ingest"))
    return ingest.get_core_table_sizes(warehouse)


def consume_backlog(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Drain the message backlog in one run of size-limited micro-batches and return the batch journal."""
    warehouse = warehouse or Warehouse.scratch(spark)
    exports = Exports(spark, data_dir)
    if limit is None:
        topic_counts = exports.messages.agg(
            *[count_if(col("topic") == topic) for topic in TOPICS]
        ).first()
        limit = max(-(-max(topic_counts) // BACKLOG_CYCLES), MIN_CYCLE_LIMIT)
    job = partial(
        ingest.start_journaled_ingest,
        warehouse,
        exports.inventory,
        exports.customer_file,
    )
    replay(
        exports.messages, job, _stream_dir(warehouse, "backlog"), batches=1, limit=limit
    )
    return warehouse.read(ingest.CYCLE_JOURNAL.name)


def warehouse_end_to_end(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the loan star schema from raw topics and files via staging, cleansing and the core tables."""
    warehouse = warehouse or Warehouse.scratch(spark)
    exports = Exports(spark, data_dir)
    topics, run = _replay_archive_to_topics(
        exports.messages, _stream_dir(warehouse, "end_to_end")
    )
    facts = ingest.refresh_warehouse(
        warehouse, exports.inventory, exports.customer_file, topics, run, AS_OF
    )
    return facts.select(*PAIR_KEY, "age", "postcode", "loaned_at", "duration_days")


def warehouse_takeover(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Backfill the ledger and star schema from the log, cut over to streaming, and summarize by customer."""
    warehouse = warehouse or Warehouse.scratch(spark)
    exports = Exports(spark, data_dir)
    job = partial(
        ingest.start_takeover,
        warehouse,
        exports.log,
        exports.inventory,
        exports.customer_file,
        AS_OF,
    )
    replay(exports.messages, job, _stream_dir(warehouse, "takeover"))
    return ingest.summarize_ledger_migration(warehouse)


def stream_ledger(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain the ledger from the transaction topic. A return can close a loan from any earlier micro-batch."""
    warehouse = warehouse or Warehouse.scratch(spark)
    replay(
        Exports(spark, data_dir).messages,
        partial(circulation.start_ledger, warehouse),
        _stream_dir(warehouse, "ledger"),
    )
    return warehouse.read(schemas.LOAN_LEDGER.name)


def stream_ledger_changes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build a ledger change log from the circulation stream."""
    warehouse = warehouse or Warehouse.scratch(spark)
    job = partial(circulation.start_ledger_changes, warehouse)
    replay(Exports(spark, data_dir).log, job, _stream_dir(warehouse, "ledger_changes"))
    return warehouse.read(schemas.LEDGER_CHANGES.name)


def stream_availability(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain a running count of available copies per book."""
    warehouse = warehouse or Warehouse.scratch(spark)
    exports = Exports(spark, data_dir)
    job = partial(
        circulation.start_availability, warehouse, materialize(exports.dim_book)
    )
    replay(exports.log, job, _stream_dir(warehouse, "availability"))
    return warehouse.read(circulation.BOOK_AVAILABILITY.name)


def stream_hourly_loans(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Aggregate loans and returns by hour and genre directly from the transaction topic."""
    warehouse = warehouse or Warehouse.scratch(spark)
    job = partial(activity.start_hourly_loans, warehouse)
    replay(
        Exports(spark, data_dir).messages, job, _stream_dir(warehouse, "hourly_loans")
    )
    return warehouse.read(activity.HOURLY_LOANS.name)


def stream_desk_sessions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Sessionize each customer's loans and returns into visits as they arrive."""
    warehouse = warehouse or Warehouse.scratch(spark)
    replay(
        Exports(spark, data_dir).log,
        partial(activity.start_visits, warehouse),
        _stream_dir(warehouse, "visits"),
    )
    return warehouse.read(activity.VISITS.name)


def stream_dedup_messages(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    topics: Topics | None = None,
) -> DataFrame:
    """Deduplicate resent messages upstream of the warehouse and read the output topics."""
    stream_dir = _stream_dir(warehouse or Warehouse.scratch(spark), "deduplication")
    output_topics = topics or FolderTopics(spark, str(stream_dir / "output"))
    replay(
        Exports(spark, data_dir).messages,
        partial(ingest.start_deduplication, output_topics),
        stream_dir,
    )
    return output_topics.read(TOPICS).select(
        "seq", "topic", "msg_key", "msg_value", "arrived_at"
    )


def stream_signup_loans(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Join the registration and loan streams to find loans in each new customer's first week."""
    warehouse = warehouse or Warehouse.scratch(spark)
    job = partial(activity.start_signup_loans, warehouse)
    replay(
        Exports(spark, data_dir).messages, job, _stream_dir(warehouse, "signup_loans")
    )
    return warehouse.read(activity.SIGNUP_LOANS.name)


def approx_popular_books(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Track the most borrowed books in the circulation stream using a fixed-size sketch."""
    warehouse = warehouse or Warehouse.scratch(spark)
    exports = Exports(spark, data_dir)
    job = partial(
        activity.start_popular_books, warehouse, materialize(exports.dim_book)
    )
    replay(exports.log, job, _stream_dir(warehouse, "popular_books"))
    return warehouse.read(activity.POPULAR_BOOKS)


def _stream_dir(warehouse: Warehouse, stream_name: str) -> StoragePath:
    return warehouse.location / f"streams.d/{stream_name}"


def _replay_archive_to_topics(
    archive: DataFrame, stream_dir: StoragePath
) -> tuple[Topics, StreamRun]:
    """Publish each archived message once, and return the topics and a run that checkpoints under `stream_dir`."""
    topics = FolderTopics(archive.sparkSession, str(stream_dir / "topics"))
    MergeJournal(stream_dir).merge_new(
        archive,
        lambda df, batch_id: topics.publish(df, publication=f"archive-{batch_id}"),
    )
    return topics, StreamRun(str(stream_dir / "progress"))
