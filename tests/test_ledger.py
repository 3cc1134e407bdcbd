from datetime import date
from itertools import product

import pytest

from lendhouse import schemas
from lendhouse.jobs.ledger import RunningLedger, get_or_create_ledger, rebuild_ledger
from lendhouse.operators import core, ledger, star
from lendhouse.schemas import LOAN, PAIR_KEY
from lendhouse.sources.batches import BatchOrderError
from lendhouse.sources.warehouse import Warehouse
from tests.support import (
    to_multiset,
    day,
    make_log_df,
    make_messages_df,
    count_rows_read,
    count_rows_shuffled_and_written,
    settings,
    parse_loan_events,
    make_transaction_message,
)


def generate_all_histories(max_length):
    """Generate interleaved log rows for every loan/return sequence up to `max_length`, one copy per sequence."""
    histories = [
        actions
        for length in range(1, max_length + 1)
        for actions in product("LR", repeat=length)
    ]
    return sorted(
        (
            step * len(histories) + copy_id,
            *parse_loan_events(f"{action}{step}", copy_id=copy_id)[0][1:],
        )
        for copy_id, actions in enumerate(histories)
        for step, action in enumerate(actions)
    )


def compute_reference_ledger(rows):
    loans, anomalies, open_by_pair = [], [], {}
    for seq, action, event_time, flag, *pair in rows:
        open_loans = open_by_pair.setdefault(tuple(pair), [])
        if action == LOAN:
            loans.append(
                [len(loans) + 1, seq, *pair, event_time, None, None, None, flag]
            )
            open_loans.append(loans[-1])
        elif len(open_loans) == 1:
            open_loans.pop()[5] = event_time
        else:
            anomalies.append(
                (
                    seq,
                    *pair,
                    event_time,
                    "ambiguous" if open_loans else "orphan",
                    len(open_loans),
                )
            )
    return to_multiset(loans), to_multiset(anomalies)


def test_window_matching_equals_sequential_reference(spark, warehouse):
    rows = generate_all_histories(9)
    log_df = make_log_df(spark, rows)
    assert (
        to_multiset(rebuild_ledger(warehouse, log_df)),
        to_multiset(ledger.anomalies(ledger.match_loan_events(log_df))),
    ) == compute_reference_ledger(rows)


def test_hot_key_that_becomes_ambiguous_matches_reference(
    spark, warehouse, thin_slices
):
    rows = parse_loan_events("L1 R2 R3 L4 R5 " * 20 + "L6 L7 " + "R8 L9 " * 30)
    log_df = make_log_df(spark, rows)
    assert (
        to_multiset(rebuild_ledger(warehouse, log_df)),
        to_multiset(ledger.anomalies(ledger.match_loan_events(log_df))),
    ) == compute_reference_ledger(rows)


def test_batch_boundaries_and_replay_do_not_affect_result(spark, warehouse):
    rows = generate_all_histories(5)
    running_ledger = RunningLedger(warehouse)
    for batch_id in [0, 1, 2, 2, 3, 4]:
        running_ledger.apply(
            make_log_df(spark, [row for row in rows if row[2] == day(batch_id)]),
            batch_id,
        )
    assert (
        to_multiset(warehouse.read("loan_ledger")),
        to_multiset(warehouse.read("ledger_anomalies")),
    ) == compute_reference_ledger(rows)

    with pytest.raises(BatchOrderError):
        running_ledger.apply(make_log_df(spark, rows), 0)


def test_loan_ids_continue_after_batches_without_new_loans(spark, warehouse):
    running_ledger = RunningLedger(warehouse)
    two_loans = parse_loan_events("L1") + parse_loan_events(
        "L2", copy_id=42, first_seq=1
    )
    batches = [
        two_loans,
        parse_loan_events("R3", first_seq=2),
        [],
        parse_loan_events("L4", first_seq=3),
    ]
    for batch_id, rows in enumerate(batches):
        running_ledger.apply(make_log_df(spark, rows), batch_id)
    stored_df = running_ledger.loans.read().select(
        "loan_id", "loaned_at", "returned_at"
    )
    assert to_multiset(stored_df) == to_multiset(
        [(1, day(1), day(3)), (2, day(2), None), (3, day(4), None)]
    )


def test_load_and_merge_are_idempotent(spark, warehouse):
    log_df = make_log_df(spark, parse_loan_events("L1 R2 L3", first_seq=100))
    messages_df = make_messages_df(
        spark, [make_transaction_message(row) for row in parse_loan_events("R4 L5 R6")]
    )
    for _ in range(2):
        running_ledger = get_or_create_ledger(warehouse, log_df)
        running_ledger.merge_messages(messages_df.where("seq < 2"))
        running_ledger.merge_messages(messages_df)
    merged_df = running_ledger.loans.read_with_changes().select(
        "loan_id", "returned_at", "change_kind"
    )
    assert to_multiset(merged_df) == to_multiset(
        [(1, day(2), "unchanged"), (2, day(4), "closed"), (3, day(6), "inserted")]
    )


def test_small_batch_cost_does_not_grow_with_open_pair_count(spark):
    def measure_batch_cost(open_pair_count):
        running_ledger = RunningLedger(Warehouse.scratch(spark))
        running_ledger.apply(
            make_log_df(
                spark,
                [
                    parse_loan_events("L1", copy_id=copy_id, first_seq=copy_id)[0]
                    for copy_id in range(open_pair_count)
                ],
            ),
            0,
        )
        batch_df = make_log_df(spark, parse_loan_events("R2 L3", first_seq=10**6))
        return count_rows_shuffled_and_written(
            spark, lambda: running_ledger.apply(batch_df, 1)
        )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        (shuffled_small, written_small), (shuffled_large, written_large) = (
            measure_batch_cost(300),
            measure_batch_cost(3_000),
        )
    assert shuffled_large <= shuffled_small < 50 and written_large == written_small == 3


def test_numbering_and_matching_share_one_log_sample(spark, warehouse, tmp_path):
    rows = [
        row
        for copy_id in range(15_000)
        for row in parse_loan_events("L1 R2", copy_id=copy_id, first_seq=2 * copy_id)
    ]
    make_log_df(spark, rows).write.parquet(str(tmp_path / "log"))
    log_df = spark.read.parquet(str(tmp_path / "log"))
    running_ledger = RunningLedger(warehouse)
    # Expect four scans: one each for the sample, the slice sizes, the loans and the returns.
    assert count_rows_read(spark, lambda: running_ledger.apply(log_df, 0)) < 4.5 * len(
        rows
    )
    assert to_multiset(running_ledger.loans.read()) == compute_reference_ledger(rows)[0]


def test_hot_key_state_persists_across_batches_with_incomplete_and_duplicate_events(
    spark, warehouse, thin_slices
):
    rows = parse_loan_events(
        "L1 R2 R3 L4 R5 " * 20 + "L6 " + "R7 L8 " * 20 + "L8 " + "R9 L9 " * 20
    )
    incomplete_rows = [
        (1_000, LOAN, None, False, 7, 41),
        *parse_loan_events("L1 R2", customer_id=None, first_seq=1_001),
        (1_003,),
    ]
    running_ledger = RunningLedger(warehouse)
    for batch_id, batch in enumerate([rows[:101], [], rows[101:150], rows[150:]]):
        running_ledger.apply(make_log_df(spark, batch + incomplete_rows), batch_id)
    assert (
        to_multiset(running_ledger.loans.read()),
        to_multiset(running_ledger.anomalies.read()),
    ) == compute_reference_ledger(rows)


def test_rebuild_quarantines_invalid_events(spark, warehouse):
    rows = [
        *parse_loan_events("L1", customer_id=None),
        (1, LOAN, None, False, 7, 41),
        (2, "Vormerkung", None, None, None, None),
    ]
    assert rebuild_ledger(warehouse, make_log_df(spark, rows)).isEmpty()
    rejects_df = warehouse.read(schemas.LEDGER_REJECTS.name)
    assert to_multiset(rejects_df.select("seq", "reason")) == to_multiset(
        [(0, "no_customer"), (1, "no_time")]
    )


def test_open_loans_filters_by_customer_and_copy(spark):
    rows = (
        parse_loan_events("L1 L2")
        + parse_loan_events("L3", copy_id=42, first_seq=2)
        + parse_loan_events("L4", customer_id=0, first_seq=3)
    )
    loans_df = ledger.replay_log(make_log_df(spark, rows))

    def look_up(**filters):
        return to_multiset(
            ledger.open_loans(loans_df, date(2024, 2, 1), **filters).select(
                *PAIR_KEY, "pair_open_count"
            )
        )

    assert look_up(customer_id=7, copy_id=41) == {(7, 41, 2): 2}
    assert look_up(customer_id=0) == {(0, 41, 1): 1}


def test_star_schema_selects_latest_loan_and_return_independently(spark):
    expected_durations = {
        "L1": None,
        "L1 R4": 3,
        "L1 R4 R6": 5,
        "L1 R4 L9": -5,
        "L1 R4 L9 R11": 2,
        "L1 L2 R4 R6": 4,
        "R4 L1": 3,
    }
    rows = [
        row
        for copy_id, events in enumerate(expected_durations)
        for row in parse_loan_events(events, copy_id=copy_id)
    ]
    durations_df = star.with_duration(
        star.get_latest_per_pair(core.split_event_time(make_log_df(spark, rows)))
    )
    assert to_multiset(durations_df.select("copy_id", "duration_days")) == to_multiset(
        list(enumerate(expected_durations.values()))
    )
