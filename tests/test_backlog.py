"""Tests for the consumer's read volume and journal entries while it processes a backlog."""

from functools import partial

from lendhouse import schemas
from lendhouse.jobs.ledger import rebuild_ledger
from lendhouse.operators import core
from lendhouse.streaming import ingest
from lendhouse.streaming.runner import replay
from tests.support import (
    to_multiset,
    day,
    make_df,
    make_log_df,
    make_messages_df,
    count_rows_read,
    parse_loan_events,
    make_transaction_message,
)


def consume(warehouse, messages, limit, start=ingest.start_journaled_ingest):
    spark = warehouse.spark
    job = partial(
        start,
        warehouse,
        make_df(spark, schemas.INVENTORY, []),
        make_df(spark, schemas.EXISTING_CUSTOMERS, []),
    )
    replay(
        make_messages_df(spark, messages),
        job,
        warehouse.location / "streams.d",
        batches=1,
        limit=limit,
    )


def get_open_loans_by_cycle(warehouse):
    journal_df = warehouse.read(ingest.CYCLE_JOURNAL.name).where(
        "topic = 'Transaktion'"
    )
    return to_multiset(journal_df.select("cycle_no", "open_loan_count"))


def test_only_first_journal_entry_counts_all_open_pairs(spark, warehouse):
    rebuild_ledger(
        warehouse,
        make_log_df(
            spark,
            [
                parse_loan_events("L1", copy_id=copy_id, first_seq=copy_id)[0]
                for copy_id in range(10_000)
            ],
        ),
    )
    messages = [
        make_transaction_message(row)
        for row in parse_loan_events("L2 R3 L4", copy_id=10_000)
    ]
    # Each cycle's ledger update scans the open pairs. The first cycle also counts them and looks up the max loan ID.
    assert (
        count_rows_read(spark, lambda: consume(warehouse, messages, limit=1))
        < 5.5 * 10_000
    )
    assert get_open_loans_by_cycle(warehouse) == to_multiset(
        [(1, 10_001), (2, 10_000), (3, 10_001)]
    )


def test_counts_open_loans_across_journal_gaps_and_invalid_messages(spark, warehouse):
    def make_transactions(events, first_seq, copy_id=41):
        return [
            make_transaction_message(row)
            for row in parse_loan_events(events, copy_id=copy_id, first_seq=first_seq)
        ]

    consume(warehouse, make_transactions("L1", 0), limit=3, start=ingest.start_ingest)
    # The malformed messages are synthetic test data.
    malformed = [
        (7, day(0), "Transaktion", None, None),
        (8, day(0), "Transaktion", None, ""),
    ]
    redelivered = make_transactions("L6 L6 R7", 4, copy_id=42)
    consume(
        warehouse,
        [
            *make_transactions("R2 L3 R4", 1),
            *redelivered,
            *malformed,
            *make_transactions("L8", 9, None),
        ],
        limit=3,
    )
    consume(warehouse, [(10, day(0), "Bewertung", None, None)], limit=3)
    consume(warehouse, make_transactions("L9 R10 L11 R12 L13 R14", 11), limit=3)
    assert get_open_loans_by_cycle(warehouse) == to_multiset(
        [(2, 0), (3, 2), (4, 2), (6, 3), (7, 2)]
    )


def test_build_authors_scans_inventory_once(spark, tmp_path):
    names = [None, "", "Ida Beispiel"]
    inventory_rows = [
        {"row_no": row_no, "author": names[row_no % 3]} for row_no in range(3_000)
    ]
    make_df(spark, schemas.INVENTORY, inventory_rows).write.parquet(
        str(tmp_path / "stock")
    )
    inventory_df = spark.read.parquet(str(tmp_path / "stock"))
    authors = []
    assert count_rows_read(
        spark, lambda: authors.extend(core.build_authors(inventory_df).collect())
    ) < 1.5 * len(inventory_rows)
    assert to_multiset(authors) == to_multiset(
        [(author_id, name, None) for author_id, name in enumerate(names)]
    )
