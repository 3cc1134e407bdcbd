"""Test that each stream matches its SQL definition after it stops, reprocesses a batch and resumes."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import input_file_name

from lendhouse import schemas
from lendhouse.operators.messages import TOPICS
from lendhouse.plans import definitions
from lendhouse.plans.exports import Exports
from lendhouse.session import ROWS_PER_TASK_SETTING
from lendhouse.sources.batches import BatchTable
from lendhouse.sources.topics import FolderStream, FolderTopics
from lendhouse.streaming import activity, circulation, ingest
from lendhouse.streaming.runner import StreamRun, replay
from tests.support import (
    to_multiset,
    day,
    connect_duckdb,
    make_log_df,
    make_messages_df,
    settings,
    parse_loan_events,
    make_transaction_message,
)


def run_with_lost_commit(archive_df, job, tmp_path):
    """Run the job over three micro-batches, deleting the second's checkpoint commit so it is reprocessed."""
    source = FolderStream(
        archive_df.sparkSession, str(tmp_path / "source"), archive_df.schema
    )
    run = StreamRun(str(tmp_path / "progress"))
    lower, upper = archive_df.approxQuantile("seq", [0.3, 0.6], 0.0)
    for batch_id, predicate in enumerate(
        [f"seq <= {lower}", f"seq > {lower} AND seq <= {upper}", f"seq > {upper}"]
    ):
        source.append(archive_df.where(predicate))
        job(source.stream(), run).awaitTermination()
        if batch_id == 1:
            for commit_file in (tmp_path / "progress" / "commits").glob("*1*"):
                commit_file.unlink()


def assert_matches_definition(df, data_dir, definition):
    expected = connect_duckdb(data_dir).sql(
        f"SELECT {', '.join(df.columns)} FROM ({definitions.build_sql(definition)})"
    )
    assert to_multiset(df) == to_multiset(expected.fetchall())


def test_ingest(spark, warehouse, odd_dir, tmp_path):
    exports = Exports(spark, odd_dir)
    job = partial(
        ingest.start_ingest, warehouse, exports.inventory, exports.customer_file
    )
    run_with_lost_commit(exports.messages, job, tmp_path)
    for table in (
        "customers",
        "ratings",
        "loan_events",
        "fee_payments",
        "copies",
        "authors",
        "books",
    ):
        assert_matches_definition(warehouse.read(table), odd_dir, f"core_{table}")
    assert_matches_definition(warehouse.read("loan_ledger"), odd_dir, "stream_ledger")
    assert_matches_definition(warehouse.read("rejects"), odd_dir, "message_rejects")
    tiers_df = warehouse.read("membership_tiers")
    assert tiers_df.isEmpty() and tiers_df.schema == schemas.MEMBERSHIP_TIERS.schema


@pytest.mark.parametrize(
    ("start", "source", "table", "definition"),
    [
        (
            circulation.start_ledger_changes,
            "log",
            "ledger_changes",
            "stream_ledger_changes",
        ),
        (activity.start_visits, "log", "visits", "stream_desk_sessions"),
        (
            activity.start_hourly_loans,
            "messages",
            "hourly_loans",
            "stream_hourly_loans",
        ),
        (
            activity.start_signup_loans,
            "messages",
            "signup_loans",
            "stream_signup_loans",
        ),
    ],
)
def test_single_table_stream_matches_definition(
    spark, warehouse, odd_dir, tmp_path, start, source, table, definition
):
    run_with_lost_commit(
        getattr(Exports(spark, odd_dir), source), partial(start, warehouse), tmp_path
    )
    assert_matches_definition(warehouse.read(table), odd_dir, definition)


def test_large_visits_batch_keeps_rows_per_task_bounded(spark, warehouse):
    log_df = spark.range(2_000).selectExpr(
        "id AS seq",
        f"'{schemas.LOAN}' AS action_type",
        "id AS customer_id",
        "id AS copy_id",
        "TIMESTAMP_NTZ '2024-03-01 09:00:00' AS event_ts",
    )
    with settings(spark, {ROWS_PER_TASK_SETTING: "200"}):
        replay(log_df, partial(activity.start_visits, warehouse), batches=1)
    rows_per_file_df = (
        warehouse.read("visits__changes")
        .select(input_file_name().alias("file"))
        .groupBy("file")
        .count()
    )
    row_counts = [count for _, count in rows_per_file_df.collect()]
    assert sum(row_counts) == 2_000 and max(row_counts) < 300


def test_availability(spark, warehouse, odd_dir, tmp_path):
    exports = Exports(spark, odd_dir)
    run_with_lost_commit(
        exports.log,
        partial(circulation.start_availability, warehouse, exports.dim_book),
        tmp_path,
    )
    assert_matches_definition(
        warehouse.read("book_availability"), odd_dir, "stream_availability"
    )


def test_deduplication(spark, odd_dir, tmp_path):
    sink = FolderTopics.scratch(spark)
    run_with_lost_commit(
        Exports(spark, odd_dir).messages,
        partial(ingest.start_deduplication, sink),
        tmp_path,
    )
    assert_matches_definition(sink.read(TOPICS), odd_dir, "stream_dedup_messages")


def test_popular_books_error_bounds_hold_with_far_more_books_than_counters(
    spark, warehouse, tmp_path
):
    exact_counts = {book_id: 1_500 // book_id or 1 for book_id in range(1, 9_001)}
    loans = sorted(
        (hash((book_id, i)), book_id)
        for book_id, count in exact_counts.items()
        for i in range(count)
    )
    log_df = make_log_df(
        spark,
        [
            parse_loan_events("L1", copy_id=book_id, first_seq=seq)[0]
            for seq, (_, book_id) in enumerate(loans)
        ],
    )
    dim_book_df = spark.range(9_001).selectExpr("id AS copy_id", "id AS book_id")

    run_with_lost_commit(
        log_df,
        partial(activity.start_popular_books, warehouse, dim_book_df, counters=200),
        tmp_path,
    )

    popular_books = warehouse.read("popular_books").collect()
    total_loans = len(loans)
    assert {row.total_loans for row in popular_books} == {total_loans}
    assert {
        book_id for book_id, count in exact_counts.items() if count >= total_loans / 100
    } <= {row.book_id for row in popular_books}
    assert all(exact_counts[row.book_id] >= total_loans / 200 for row in popular_books)
    assert all(
        abs(row.loan_estimate - exact_counts[row.book_id]) <= total_loans / 200
        for row in popular_books
    )


def test_popular_books_aggregates_backlog_across_cycles(spark, warehouse):
    log_df = make_log_df(
        spark,
        [
            parse_loan_events("L1", copy_id=book_id, first_seq=seq)[0]
            for seq, book_id in enumerate([1, 2, 1, 1, 2])
        ],
    )
    dim_book_df = spark.range(3).selectExpr("id AS copy_id", "id AS book_id")
    replay(
        log_df,
        partial(activity.start_popular_books, warehouse, dim_book_df),
        batches=1,
        limit=2,
    )
    assert BatchTable(warehouse, activity.BOOK_SUMMARIES).has_batch(2)
    assert to_multiset(warehouse.read("popular_books")) == to_multiset(
        [(1, 3, 5), (2, 2, 5)]
    )


def test_single_run_processes_backlog_in_cycles_and_matches_batch_result(
    spark, warehouse, odd_dir
):
    replay(
        Exports(spark, odd_dir).messages,
        partial(circulation.start_ledger, warehouse),
        batches=1,
        limit=80,
    )
    assert BatchTable(warehouse, schemas.LEDGER_ANOMALIES).has_batch(2)
    assert_matches_definition(warehouse.read("loan_ledger"), odd_dir, "stream_ledger")


def test_restart_reprocesses_only_the_failed_cycle(spark, tmp_path):
    topics, attempts = FolderTopics.scratch(spark), []

    def process_cycle(cycle):
        attempts.append(
            (
                cycle.batch_id,
                sorted(row.seq for row in cycle.rows.collect()),
                cycle.waiting["a"],
            )
        )
        if len(attempts) == 2:
            raise ConnectionError

    def run_stream(limit):
        StreamRun(str(tmp_path), limit=limit).start_in_cycles(
            topics.subscribe("ab"), process_cycle, "ab"
        ).awaitTermination()

    topics.publish(
        make_messages_df(
            spark, [(seq, day(0), topic) for seq, topic in enumerate("aabaxaa")][::-1]
        )
    )
    with pytest.raises(StreamingQueryException):
        run_stream(limit=2)
    topics.publish(make_messages_df(spark, [(seq, day(0), "a") for seq in (7, 8, 9)]))
    run_stream(limit=3)
    assert attempts == [
        (0, [0, 1, 2], 3),
        (1, [3, 5], 1),
        (1, [3, 5], 1),
        (2, [6], 0),
        (3, [7, 8, 9], 0),
    ]


def test_signup_join_reuses_salt_from_first_run(spark, warehouse, odd_dir):
    salts = iter([3, 7])

    def start_with_next_salt(messages_df, run):
        return activity.start_signup_loans(warehouse, messages_df, run, next(salts))

    replay(Exports(spark, odd_dir).messages, start_with_next_salt)
    assert_matches_definition(
        warehouse.read("signup_loans"), odd_dir, "stream_signup_loans"
    )


def test_late_event_merges_two_visit_sessions(spark, warehouse):
    timestamps = [day(1).replace(hour=10), day(1), day(1).replace(minute=30)]
    log_df = make_log_df(
        spark,
        [
            (seq, schemas.LOAN, event_ts, False, 7, seq)
            for seq, event_ts in enumerate(timestamps)
        ],
    )
    replay(log_df, partial(activity.start_visits, warehouse), batches=3)
    assert to_multiset(warehouse.read("visits")) == {
        (7, timestamps[1], timestamps[0], 3, 0): 1
    }


def test_stream_with_lost_checkpoint_cannot_overwrite_ledger(spark, warehouse):
    first_df, second_df = [
        make_messages_df(spark, [make_transaction_message(event)])
        for event in parse_loan_events("L1 L2")
    ]
    replay(first_df, partial(circulation.start_ledger, warehouse), batches=1)
    with pytest.raises(StreamingQueryException, match="another stream"):
        replay(second_df, partial(circulation.start_ledger, warehouse), batches=1)
    assert to_multiset(warehouse.read("loan_ledger").select("loaned_at")) == {
        (day(1),): 1
    }


def test_stream_with_trigger_interval_keeps_consuming_new_messages(
    spark, warehouse, tmp_path
):
    topics = FolderTopics.scratch(spark)
    query = circulation.start_ledger(
        warehouse,
        topics.subscribe(TOPICS),
        StreamRun(str(tmp_path), "100 milliseconds"),
    )
    try:
        for event, returned_at in zip(parse_loan_events("L1 R4"), [None, day(4)]):
            topics.publish(make_messages_df(spark, [make_transaction_message(event)]))
            query.processAllAvailable()
            assert to_multiset(
                warehouse.read("loan_ledger").select("loan_id", "returned_at")
            ) == {(1, returned_at): 1}
    finally:
        query.stop()
