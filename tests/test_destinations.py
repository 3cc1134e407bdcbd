"""Queries write to the caller-provided destination and can run in sequence against it."""

import pytest

from lendhouse.operators import feeds
from lendhouse.operators.messages import TOPICS
from lendhouse.plans import core, definitions, ledger, loading, marts, staging
from lendhouse.sources.topics import FolderTopics
from tests.support import to_multiset, connect_duckdb


def run_reference_query(data_dir, name):
    return to_multiset(
        connect_duckdb(data_dir).sql(definitions.build_sql(name)).fetchall()
    )


@pytest.mark.parametrize(
    ("rebuild", "merge"),
    [(ledger.loan_ledger, ledger.ledger_merge), (marts.fact_loan, marts.mart_refresh)],
)
def test_merge_after_rebuild_does_not_rebuild_again(
    spark, warehouse, odd_dir, rebuild, merge
):
    rebuild(spark, odd_dir, warehouse)
    assert to_multiset(merge(spark, odd_dir, warehouse)) == run_reference_query(
        odd_dir, merge.__name__
    )
    assert len((warehouse.location / "_retired").entry_names()) == 1


def test_dimension_rebuild_raises_when_fact_table_exists(spark, warehouse, odd_dir):
    warehouse.replace("fact_loan", spark.range(1))
    with pytest.raises(ValueError, match="whole star"):
        marts.dim_age(spark, odd_dir, warehouse)


def test_availability_ratio_publishes_one_unkeyed_message(spark, odd_dir):
    topics = FolderTopics.scratch(spark)
    ratio = ledger.availability_ratio(spark, odd_dir, topics).first().availability
    (message,) = topics.read([feeds.AVAILABILITY_TOPIC]).collect()
    assert (message.msg_key, float(message.msg_value)) == (None, ratio)


def test_feeds_publish_to_shared_topic_store(spark, odd_dir):
    topics = FolderTopics.scratch(spark)
    published_dfs = [
        loading.publish_transactions(spark, odd_dir, topics),
        loading.publish_ratings(spark, odd_dir, {"all": topics}).where(
            "feed_mode = 'all'"
        ),
        loading.publish_customers(spark, odd_dir, topics),
    ]
    assert [topics.read([topic]).count() for topic in TOPICS] == [
        df.count() for df in published_dfs
    ]


def test_csv_export_overwrites_existing_output(spark, odd_dir, tmp_path):
    loading.csv_export(spark, odd_dir, str(tmp_path))
    assert to_multiset(
        loading.csv_export(spark, odd_dir, str(tmp_path))
    ) == run_reference_query(odd_dir, "csv_export")


def test_recovery_keeps_all_rejects_and_marks_recovered_as_resolved(
    spark, warehouse, odd_dir
):
    recovered = staging.recover_rejects(spark, odd_dir, warehouse)
    quarantine = warehouse.read("quarantine")
    assert to_multiset(quarantine.drop("is_resolved")) == run_reference_query(
        odd_dir, "message_rejects"
    )
    assert to_multiset(quarantine.where("is_resolved").select("seq")) == to_multiset(
        recovered.select("seq")
    )


def test_customer_master_writes_customer_to_person_mapping(spark, warehouse, odd_dir):
    core.customer_master(spark, odd_dir, warehouse)
    assert to_multiset(warehouse.read("customer_persons")) == to_multiset(
        [row[:2] for row in run_reference_query(odd_dir, "duplicate_customers")]
    )
