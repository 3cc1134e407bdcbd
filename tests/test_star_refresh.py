"""Check the scan, shuffle and write costs of incrementally refreshing a stored star schema."""

from datetime import date

from lendhouse.jobs.star import RunningStar
from lendhouse.operators.tables import bloom_filter_by_keys, bloom_filter_by_any_keys
from lendhouse.sources.versioning import INITIAL_LOAD
from tests.support import (
    to_multiset,
    day,
    make_df,
    count_rows_read,
    count_rows_shuffled_and_written,
    settings,
)


def make_sequential_loans(spark, start, stop):
    return spark.range(start, stop).selectExpr(
        "id % 10 AS customer_id",
        "id AS copy_id",
        "TIMESTAMP_NTZ '2024-03-01 09:00:00' + id * INTERVAL 1 SECOND AS loaned_at",
        "CAST(NULL AS TIMESTAMP_NTZ) AS returned_at",
    )


def test_refresh_without_broadcast_does_not_shuffle_history(spark, warehouse):
    customers = spark.range(10).selectExpr(
        "id AS customer_id", "DATE '1990-1-1' AS birth_date", "'01067' AS postcode"
    )
    job = RunningStar(warehouse, date(2024, 10, 1))
    batch = make_sequential_loans(spark, 19_990, 20_010)
    job.apply(make_sequential_loans(spark, 0, 20_000), customers, INITIAL_LOAD)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        rows_shuffled, _ = count_rows_shuffled_and_written(
            spark, lambda: job.apply(batch, customers.limit(0), 0)
        )
    assert rows_shuffled < 2_000
    assert to_multiset(job.read().select("copy_id", "date_id")) == to_multiset(
        [(i, i + 1) for i in range(20_010)]
    )


def test_bloom_filter_keeps_all_matches_with_nulls_duplicates_and_narrower_key_type(
    spark,
):
    df = make_df(spark, "key bigint", [(None,), (7,), *[(i,) for i in range(1_000)]])
    keys = make_df(spark, "key int", [(None,), (7,), (7,), (-1,)])
    assert to_multiset(bloom_filter_by_keys(df, keys)) == to_multiset(
        [(None,), (7,), (7,)]
    )


def test_refresh_scans_existing_pairs_and_dates_once_each(spark, warehouse):
    customers = spark.range(10).selectExpr(
        "id AS customer_id", "DATE '1990-1-1' AS birth_date", "'01067' AS postcode"
    )
    job = RunningStar(warehouse, date(2024, 10, 1))
    job.apply(make_sequential_loans(spark, 0, 20_000), customers, INITIAL_LOAD)
    job.apply(make_sequential_loans(spark, 20_000, 20_010), customers.limit(0), 0)
    rows_read = count_rows_read(
        spark,
        lambda: job.apply(
            make_sequential_loans(spark, 19_990, 20_020), customers.limit(1), 1
        ),
    )
    assert rows_read < 2.5 * 20_000


def test_refresh_with_nulls_and_duplicates_writes_only_affected_facts(spark, warehouse):
    def apply_batch(events, customer_ids, batch_id):
        schema = "customer_id bigint, copy_id bigint, loaned_at timestamp_ntz, returned_at timestamp_ntz"
        records = [
            (customer_id, date(1990, 1, 1), "01067") for customer_id in customer_ids
        ]
        customers = make_df(
            spark, "customer_id bigint, birth_date date, postcode string", records
        )
        job.apply(make_df(spark, schema, events), customers, batch_id)

    job = RunningStar(warehouse, date(2024, 10, 1))
    history = [
        (1, 10, day(1), None),
        (1, 11, day(2), None),
        (2, 10, day(3), day(5)),
        (None, 10, day(4), None),
    ]
    apply_batch(history, [1], INITIAL_LOAD)
    duplicate_returns = [(1, 10, None, day(8))] * 2
    null_copy_loan = (1, None, day(6), None)
    apply_batch(
        [
            *duplicate_returns,
            null_copy_loan,
            (1, 12, day(4), None),
            (1, 13, None, None),
        ],
        [2, 2, None],
        0,
    )
    apply_batch([], [], 1)

    expected_changes = [(1, 10, 1, 7), (1, 12, 4, None), (2, 10, 3, 2), (2, 10, 3, 2)]
    columns = ("customer_id", "copy_id", "date_id", "duration_days")
    assert to_multiset(
        warehouse.read("fact_loan__changes").select(*columns)
    ) == to_multiset(expected_changes)
    assert to_multiset(job.read().select(*columns)) == to_multiset(
        [*expected_changes, (1, 11, 2, None)]
    )
    dates = warehouse.read("dim_date").select("date_id", "loaned_at")
    assert to_multiset(dates) == to_multiset(
        list(enumerate(map(day, [1, 2, 3, 4, 6]), 1))
    )


def test_bloom_filter_with_multiple_key_tables_keeps_each_match_once(spark):
    df = make_df(
        spark,
        "a bigint, b bigint",
        [(None, 1), (7, 8), *[(i, i) for i in range(1_000)]],
    )
    composite_keys = make_df(spark, "a int, b int", [(None, 1), (7, 7), (5, 5)])
    single_keys = make_df(spark, "a int", [(7,), (7,)])
    assert to_multiset(
        bloom_filter_by_any_keys(df, composite_keys, single_keys)
    ) == to_multiset([(None, 1), (5, 5), (7, 7), (7, 8)])
    assert bloom_filter_by_any_keys(
        df, composite_keys.limit(0), single_keys.limit(0)
    ).isEmpty()
