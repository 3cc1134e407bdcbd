import random

import pyarrow.orc as orc
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from lendhouse.llm.queries import WORD_TOKENIZER
from lendhouse.llm.token_store import OrcLayout, read_tokens, write_tokens
from lendhouse.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
)
from tests.support import settings

EOS_ID = 1


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    return [
        (2 * i, generate_text(rng, rng.randrange(12))) for i in range(12_000)
    ] + make_edge_case_rows(first_id=10**6)


@pytest.fixture(scope="module")
def store(spark, rows, tmp_path_factory):
    store_path = tmp_path_factory.mktemp("tokens") / "store"
    small_stripe_layout = OrcLayout(stripe_bytes=1)
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    ):
        write_tokens(
            make_documents_df(spark, rows),
            str(store_path),
            resolve_tokenizer_path(WORD_TOKENIZER),
            EOS_ID,
            small_stripe_layout,
        )
    return store_path


def test_token_ids_round_trip_in_document_order(spark, rows, store):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(WORD_TOKENIZER)))
    expected = []
    offset = 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or "")
    ):
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            EOS_ID,
        ]
        expected.append((doc_id, offset, len(token_ids), token_ids))
        offset += len(token_ids)
    assert (
        list(map(tuple, read_tokens(spark, str(store)).orderBy("start").collect()))
        == expected
    )

    files = [orc.ORCFile(file) for file in sorted((store / "documents").glob("*.orc"))]
    assert len(files) == 3 and all(
        file.nstripes > 1 and file.row_index_stride == 1_000 for file in files
    )
    assert [
        token_ids for file in files for token_ids in file.read()["ids"].to_pylist()
    ] == [row[3] for row in expected]


def count_scanned_rows(spark, store_path, doc_id):
    """Return the number of rows the ORC scan outputs for a doc_id lookup, before Spark's post-scan filter."""
    lookup_df = spark.read.orc(str(store_path / "documents")).where(
        f"doc_id = {doc_id}"
    )
    lookup_df.collect()
    return (
        lookup_df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_point_lookup_scans_one_row_group_and_bloom_filter_skips_missing_ids(
    spark, store
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        assert "EqualTo(doc_id,5000)" in get_executed_plan(
            read_tokens(spark, str(store)).where("doc_id = 5000")
        )
    assert 0 < count_scanned_rows(spark, store, 5_000) <= 1_000
    assert count_scanned_rows(spark, store, 5_001) == 0


def test_stripes_of_one_file_are_split_across_tasks(spark, store):
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "16k",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        assert (
            read_tokens(spark, str(store))
            .selectExpr("spark_partition_id()")
            .distinct()
            .count()
            > 3
        )


def test_handles_missing_empty_and_existing_store(spark, tmp_path):
    write_args = (
        make_documents_df(spark, []),
        str(tmp_path / "store"),
        resolve_tokenizer_path(WORD_TOKENIZER),
        EOS_ID,
    )
    with pytest.raises(FileNotFoundError):
        read_tokens(spark, write_args[1])
    write_tokens(*write_args)
    assert read_tokens(spark, write_args[1]).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(*write_args)
