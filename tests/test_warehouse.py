from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from lendhouse import schemas
from lendhouse.jobs import core
from lendhouse.operators import cleansing
from lendhouse.operators.tables import ConstraintViolation
from lendhouse.plans.core import core_loan_events
from lendhouse.plans.exports import Exports
from lendhouse.plans.marts import query_scan
from lendhouse.runtime import (
    discard,
    materialize,
    run_concurrently,
    create_scratch_folder,
)
from lendhouse.sources import batches
from lendhouse.sources.batches import BatchOrderError, BatchTable, KeyedTable
from lendhouse.sources.journal import MergeJournal
from lendhouse.sources.paths import StoragePath
from lendhouse.sources.versioning import DELETED, INITIAL_LOAD
from lendhouse.sources.warehouse import Warehouse
from tests.support import (
    to_multiset,
    with_task_failure,
    make_df,
    make_log_df,
    make_messages_df,
    make_registration_message,
    count_rows_shuffled_and_written,
    settings,
    parse_loan_events,
)

AGES = schemas.DIM_AGE


def test_append_creates_table_and_aligns_rows_to_schema(spark, warehouse):
    warehouse.append(AGES, make_df(spark, "extra string, age int", [("x", 30)]))
    warehouse.append(AGES, make_df(spark, "age int, age_id int", [(40, 2)]))
    assert warehouse.read(AGES.name).schema == AGES.schema
    assert to_multiset(warehouse.read(AGES.name)) == to_multiset([(None, 30), (2, 40)])


def test_ensure_creates_empty_table_and_preserves_existing_rows(spark, warehouse):
    warehouse.ensure(AGES)
    assert warehouse.read(AGES.name).isEmpty()
    warehouse.replace(AGES.name, make_df(spark, AGES, [(1, 30)]))
    warehouse.ensure(AGES)
    assert to_multiset(warehouse.read(AGES.name)) == {(1, 30): 1}


@pytest.mark.parametrize("rows", [[(1, 30), (1, 40)], [(None, 30)], [(1, None)]])
def test_rebuild_preserves_existing_rows_on_constraint_violation(
    spark, warehouse, rows
):
    warehouse.rebuild(AGES, make_df(spark, AGES, [(9, 90)]))
    with pytest.raises(ConstraintViolation):
        warehouse.rebuild(AGES, make_df(spark, AGES, rows))
    assert to_multiset(warehouse.read(AGES.name)) == {(9, 90): 1}


def test_failed_replace_preserves_all_tables_and_cleans_up_staging(spark, warehouse):
    warehouse.replace("first", spark.range(1))
    warehouse.replace("second", spark.range(2))
    with pytest.raises(PySparkException), warehouse.replacement() as staged:
        staged.write("first", spark.range(10))
        staged.write("second", with_task_failure(spark.range(20)))
    assert [warehouse.read(name).count() for name in ("first", "second")] == [1, 2]
    assert not (warehouse.location / "_replacements").entry_names()


def test_replace_can_overwrite_its_source_table(spark, warehouse):
    assert (
        warehouse.replace(
            "numbers", warehouse.replace("numbers", spark.range(5)).where("id > 2")
        ).count()
        == 2
    )


def test_interrupted_table_swap_completes_when_warehouse_reopens(
    spark, warehouse, monkeypatch
):
    warehouse.replace("first", spark.range(1))
    warehouse.replace("second", spark.range(2))
    original_rename = StoragePath.rename

    def fail_on_second_table(source, target):
        if str(source).endswith("new/second"):
            raise ConnectionError
        original_rename(source, target)

    with monkeypatch.context() as patched, pytest.raises(
        ConnectionError
    ), warehouse.replacement() as staged:
        patched.setattr(StoragePath, "rename", fail_on_second_table)
        staged.write("first", spark.range(10))
        staged.write("second", spark.range(20))
    assert not warehouse.exists("second")
    reopened = Warehouse(spark, warehouse.namespace)
    assert [reopened.read(name).count() for name in ("first", "second")] == [10, 20]


def test_new_namespace_discovers_existing_tables(spark, warehouse):
    core.load_copies(
        warehouse, make_df(spark, "copy_id bigint, book_id bigint", [(41, 3)])
    )
    KeyedTable(warehouse, AGES).upsert(make_df(spark, AGES, [(1, 30)]), 0)
    reopened = Warehouse(spark, f"{warehouse.namespace}_again", str(warehouse.location))
    other_inventory_df = make_df(spark, schemas.INVENTORY, [dict(copy_id=42)])
    assert to_multiset(core.load_copies(reopened, other_inventory_df)) == {
        (41, 3, None, None, None): 1
    }
    assert to_multiset(reopened.sql("SELECT age FROM dim_age")) == {(30,): 1}


def test_replace_does_not_overwrite_non_table_directory(spark, tmp_path):
    (tmp_path / "letters").mkdir()
    (tmp_path / "letters" / "keep.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        Warehouse(spark, "shared_folder", str(tmp_path)).replace(
            "letters", spark.range(1)
        )
    assert (tmp_path / "letters" / "keep.txt").exists()


def test_replace_does_not_overwrite_externally_created_table(spark, warehouse):
    spark.sql(f"CREATE VIEW {warehouse.qualified('theirs')} AS SELECT 1")
    with pytest.raises(FileExistsError):
        warehouse.replace("theirs", spark.range(5))
    assert Warehouse(spark, warehouse.namespace).read("theirs").count() == 1


def test_namespace_location_is_immutable(spark, tmp_path):
    location = tmp_path / "Ida's 100% tables"
    Warehouse(spark, "settled", str(location)).replace("numbers", spark.range(2))
    assert (location / "numbers").is_dir() and Warehouse(spark, "settled").read(
        "numbers"
    ).count() == 2
    with pytest.raises(ValueError, match="lives at"):
        Warehouse(spark, "settled", str(tmp_path / "elsewhere"))


def test_rejects_path_traversal_in_table_name(spark, warehouse):
    with pytest.raises(ValueError, match="no valid name"):
        warehouse.replace("../elsewhere", spark.range(1))


def test_query_scan_runs_caller_sql_and_preserves_session_state(spark, odd_dir):
    query = "SELECT (SELECT sum(event_count) FROM events_per_pair) = count(*) FROM loan_events"
    assert to_multiset(query_scan(spark, odd_dir, question=query)) == {(True,): 1}
    assert spark.catalog.currentDatabase() == "default"
    assert spark.catalog.getTable("events_per_pair").isTemporary


def test_batch_write_is_idempotent_and_rejects_out_of_order_batches(spark, warehouse):
    table = BatchTable(warehouse, AGES)
    for batch_id, age in [(0, 30), (1, 40), (1, 99)]:
        table.write(make_df(spark, AGES, [(batch_id, age)]), batch_id)
    assert to_multiset(warehouse.read(AGES.name)) == to_multiset([(0, 30), (1, 40)])
    assert to_multiset(table.read(before=1)) == {(0, 30): 1}
    with pytest.raises(BatchOrderError):
        table.write(make_df(spark, AGES, []), 0)


def test_sql_reads_batches_written_since_previous_query(spark, warehouse):
    table = KeyedTable(warehouse, AGES)
    for batch_id in range(2):
        table.upsert(make_df(spark, AGES, [(1, batch_id)]), batch_id)
        assert to_multiset(warehouse.sql("SELECT age FROM dim_age")) == {(batch_id,): 1}


def test_batch_writes_allowed_after_rebuild_but_rejected_without_declared_schema(
    spark, warehouse
):
    warehouse.rebuild(AGES, make_df(spark, AGES, [(1, 10)]))
    BatchTable(warehouse, AGES).write(make_df(spark, AGES, [(2, 20)]), 0)
    assert to_multiset(warehouse.read(AGES.name)) == to_multiset([(1, 10), (2, 20)])

    warehouse.replace(AGES.name, spark.range(1))
    for table_cls in (BatchTable, KeyedTable):
        with pytest.raises(BatchOrderError, match="takes no batches"):
            table_cls(warehouse, AGES)


def test_changes_are_compacted_into_snapshots_and_reads_skip_older_files(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(batches, "MIN_BATCHES_PER_EPOCH", 2)
    table = KeyedTable(warehouse, AGES)
    schema = "age_id bigint, age int, change_kind string"
    table.upsert(make_df(spark, AGES, [(1, 10), (2, 20), (None, 0)]), INITIAL_LOAD)
    other_reader = Warehouse(
        spark, f"{warehouse.namespace}_reader", str(warehouse.location)
    )
    changes = [
        (3, 30, "inserted"),
        (2, None, DELETED),
        (None, 1, "updated"),
        (1, 11, "updated"),
        (1, 12, "updated"),
    ]
    for batch_id in [0, 1, 1, 2, 3, 4]:
        table.upsert(make_df(spark, schema, [changes[batch_id]]), batch_id)

    for df in (
        table.read(),
        spark.table(warehouse.qualified(AGES.name)),
        other_reader.read(AGES.name),
    ):
        assert to_multiset(df) == to_multiset([(1, 12), (3, 30), (None, 1)])
        assert all("/since_3/" in file for file in df.inputFiles())
    assert to_multiset(table.read(before=3)) == to_multiset(
        [(1, 10), (3, 30), (None, 1)]
    )
    assert to_multiset(table.read_with_changes().select("change_kind")) == {
        ("updated",): 2,
        ("inserted",): 1,
    }
    assert table.highest("age_id", before=5) == 3
    with pytest.raises(BatchOrderError, match="start from"):
        table.upsert(make_df(spark, schema, []), 7)


def test_keyed_table_returns_latest_version_per_key(spark, warehouse):
    table = KeyedTable(warehouse, AGES)
    schema = "age_id bigint, age int, change_kind string"
    table.upsert(make_df(spark, AGES, [(1, 10), (2, 20), (3, 30)]), 0)
    table.upsert(make_df(spark, schema, [(1, 11, "updated"), (2, None, DELETED)]), 1)
    assert (
        to_multiset(table.read())
        == to_multiset(warehouse.read(AGES.name))
        == to_multiset([(1, 11), (3, 30)])
    )
    assert to_multiset(table.read_with_changes(since=0)) == to_multiset(
        [(1, 11, "updated"), (3, 30, "unchanged")]
    )
    assert table.read(before=1).count() == 3


@pytest.mark.parametrize("batches_per_epoch", [2, 16])
def test_first_change_kind_is_unaffected_by_compaction(
    spark, warehouse, monkeypatch, batches_per_epoch
):
    monkeypatch.setattr(batches, "MIN_BATCHES_PER_EPOCH", batches_per_epoch)
    table = KeyedTable(warehouse, AGES)
    schema = "age_id bigint, age int, change_kind string"
    assert table.read_with_changes().isEmpty()
    table.upsert(
        make_df(spark, AGES, [(1, 10), (2, 20), (3, 30), (4, 40), (4, 40), (None, 0)]),
        INITIAL_LOAD,
    )
    table.upsert(
        make_df(
            spark, schema, [(1, 11, None), (2, None, DELETED), (5, 50, "inserted")]
        ),
        0,
    )
    table.upsert(
        make_df(
            spark,
            schema,
            [(1, 12, "updated"), (2, 21, "inserted"), (None, 1, "updated")],
        ),
        1,
    )
    table.upsert(make_df(spark, schema, [(3, None, DELETED), (5, 51, "updated")]), 2)

    current_rows = [(1, 12), (2, 21), (4, 40), (4, 40), (5, 51), (None, 1)]
    for since, change_kinds in {
        INITIAL_LOAD: "unchanged deleted unchanged unchanged inserted updated",
        0: "updated inserted unchanged unchanged updated updated",
        1: "unchanged unchanged unchanged unchanged updated unchanged",
    }.items():
        assert to_multiset(table.read_with_changes(since)) == to_multiset(
            [(*row, kind) for row, kind in zip(current_rows, change_kinds.split())]
        )


def test_read_with_changes_shuffles_snapshot_once(spark, warehouse):
    table = KeyedTable(warehouse, AGES)
    table.upsert(
        spark.range(5_000).selectExpr("id AS age_id", "1 AS age"), INITIAL_LOAD
    )
    table.upsert(make_df(spark, AGES, [(1, 2)]), 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        rows_shuffled, _ = count_rows_shuffled_and_written(
            spark, lambda: table.read_with_changes().collect()
        )
    assert rows_shuffled < 1.5 * 5_000


def test_failed_merge_is_retried_with_same_batch_id(spark, warehouse):
    journal = MergeJournal(warehouse.folder("trial"))
    source_df = spark.range(4).toDF("seq")
    attempts = []

    def merge(batch_df, batch_id):
        attempts.append((batch_id, sorted(row.seq for row in batch_df.collect())))
        if len(attempts) == 2:
            raise ConnectionError

    journal.merge_new(source_df.where("seq < 2"), merge)
    with pytest.raises(ConnectionError):
        journal.merge_new(source_df, merge)
    journal.merge_new(source_df, merge)
    journal.merge_new(source_df, merge)
    assert attempts == [(0, [0, 1]), (1, [2, 3]), (1, [2, 3])]


@pytest.mark.parametrize(
    "offered",
    [[(1, "a second delivery")], [(0, "earlier")], [(2, "in a gap")], [(None, "x")]],
)
def test_merge_raises_on_unseen_messages_with_low_or_null_seq(
    spark, warehouse, offered
):
    journal = MergeJournal(warehouse.folder("trial"))
    merged_counts = []
    initial_rows = [(1, "a"), (3, "b")]

    def merge_rows(rows):
        journal.merge_new(
            make_df(spark, "seq long, text string", rows),
            lambda batch_df, _: merged_counts.append(batch_df.count()),
        )

    merge_rows(initial_rows)
    for rows in (offered, initial_rows + offered + [(9, "new")]):
        with pytest.raises(BatchOrderError, match="not merged"):
            merge_rows(rows)
    merge_rows([(9, "new")])
    merge_rows(initial_rows)
    assert merged_counts == [2, 1]


def test_backfill_is_idempotent_and_preserves_streamed_customers(spark, warehouse):
    existing_customers_df = make_df(
        spark, schemas.EXISTING_CUSTOMERS, [dict(row_no=1, customer_id=7)]
    )
    core.append_customers(
        warehouse,
        cleansing.registrations_of(
            make_messages_df(spark, [make_registration_message(1, 501)])
        ),
        0,
    )
    core.backfill_customers(warehouse, existing_customers_df)
    core.backfill_customers(warehouse, existing_customers_df)
    assert warehouse.read("customers").schema == schemas.CUSTOMERS.schema
    assert to_multiset(
        warehouse.read("customers").select("customer_id")
    ) == to_multiset([(7,), (501,)])


def test_event_ids_continue_across_appends(spark, warehouse):
    for batch_id, events in enumerate(
        [parse_loan_events("L1"), [], parse_loan_events("R2 L3", first_seq=5)]
    ):
        core.append_loan_events(warehouse, make_log_df(spark, events), batch_id)
    assert to_multiset(warehouse.read("loan_events").select("event_id")) == to_multiset(
        [(0,), (1,), (2,)]
    )


def test_incremental_load_appends_only_new_messages(
    spark, warehouse, odd_dir, tmp_path
):
    Exports(spark, odd_dir).messages.where("seq < 100").write.parquet(
        str(tmp_path / "topic_messages.parquet")
    )
    core_loan_events(spark, str(tmp_path), warehouse)
    assert to_multiset(core_loan_events(spark, odd_dir, warehouse)) == to_multiset(
        core_loan_events(spark, odd_dir)
    )
    assert BatchTable(warehouse, schemas.LOAN_EVENTS).has_batch(1)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_discard_deletes_materialized_files_immediately(spark):
    materialized_df = materialize(spark.range(3))
    file = StoragePath(spark, materialized_df.inputFiles()[0])
    discard(materialized_df)
    assert not file.exists()


def test_create_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "trial"
        )


def test_concurrent_actions_all_finish_before_a_failure_is_raised(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
