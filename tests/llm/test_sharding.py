import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from lendhouse.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import make_documents_df, make_edge_case_rows, get_executed_plan
from tests.support import to_multiset

SOURCES = ["hot"] * 1_000 + ["warm"] * 403 + [None] * 90 + ["rare"] * 8


def places(spark, partitions=3, **options):
    rows = [
        (doc_id, "same text", None, source) for doc_id, source in enumerate(SOURCES)
    ]
    random.Random(partitions).shuffle(rows)
    sharded_df = assign_shards(make_documents_df(spark, rows, partitions), 8, **options)
    return sharded_df.select("doc_id", "source", "shard", "slot").collect()


def assert_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert (
        sum(map(len, slots_by_shard)) == len(rows)
        and max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1
    )
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)


@pytest.fixture(scope="module")
def placed(spark):
    return places(spark)


def test_shards_and_their_prefixes_preserve_source_distribution(placed):
    assert_balanced_and_contiguous(placed, 8)
    for shard in range(8):
        for prefix_length in (50, len(SOURCES)):
            source_counts = Counter(
                row.source
                for row in placed
                if row.shard == shard and row.slot < prefix_length
            )
            for source, source_total in Counter(SOURCES).items():
                assert (
                    abs(
                        source_counts[source]
                        - source_counts.total() * source_total / len(SOURCES)
                    )
                    < 2
                )


def test_shuffle_depends_on_seed_but_not_partitioning(spark, placed):
    assert (
        to_multiset(places(spark, partitions=7))
        == to_multiset(placed)
        != to_multiset(places(spark, seed=1))
    )
    assert len({row.shard for row in placed if row.doc_id < 100}) == 8


def test_single_row_sources_are_distributed_across_all_shards(spark):
    rows = [
        (doc_id, "", None, f"own {doc_id}" if doc_id < 200 else "hot")
        for doc_id in range(1_600)
    ]
    singleton_counts = Counter(
        row.shard
        for row in assign_shards(make_documents_df(spark, rows), 8).collect()
        if row.source != "hot"
    )
    assert len(singleton_counts) == 8 and max(singleton_counts.values()) < 45


def test_edge_case_rows_are_assigned_slots_and_written_in_order(spark, tmp_path):
    sharded_df = assign_shards(make_documents_df(spark, make_edge_case_rows()), 3)
    assert not re.search("Python|Arrow|Pandas|Cartesian", get_executed_plan(sharded_df))
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert_balanced_and_contiguous(written_rows, 3)
    assert to_multiset([(row.doc_id, row.text) for row in written_rows]) == to_multiset(
        make_edge_case_rows()
    )
    assert {row.rank for row in written_rows} == {"rank"}
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == sorted(slots)


@pytest.mark.parametrize("size", [0, 3])
def test_fewer_rows_than_shards(spark, size):
    sharded_rows = assign_shards(
        make_documents_df(spark, make_edge_case_rows()[:size]), 8
    ).collect()
    assert len(sharded_rows) == size
    assert_balanced_and_contiguous(sharded_rows, 8)
