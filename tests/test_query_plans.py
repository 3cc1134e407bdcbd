"""Check the structure of physical plans, which determines how queries perform on a cluster."""

import re

import pytest
from pyspark.sql.functions import col, localtimestamp, md5, when

from lendhouse.operators import star
from lendhouse.operators.tables import skew_aware_join
from lendhouse.plans import ledger, marts, reports, staging
from tests.support import settings

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        ledger.available_copies,
        ledger.open_loans,
        reports.customer_profile,
        reports.integrity_audit,
        reports.late_transactions,
        reports.report_loan_cube,
        reports.swapped_id_audit,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_forced_broadcast(
    spark, odd_dir, thin_slices, plan_of, query
):
    with settings(spark, NO_BROADCAST):
        assert not re.search(
            "Python|Cartesian|Broadcast", plan_of(query(spark, odd_dir))
        )


@pytest.mark.parametrize("query", [ledger.ledger_anomalies, marts.loan_durations])
def test_matching_loans_and_returns_takes_one_shuffle(spark, odd_dir, plan_of, query):
    assert plan_of(query(spark, odd_dir)).count("Exchange") == 1


def test_cleansing_splits_each_message_once_and_never_shuffles(spark, odd_dir, plan_of):
    plan = plan_of(staging.clean_transactions(spark, odd_dir))
    assert (
        plan.count("split(") == 1
        and "Exchange" not in plan
        and "EqualTo(topic,Transaktion)" in plan
    )


def test_customer_lookup_pushes_down_filter_and_prunes_columns(spark, odd_dir, plan_of):
    scans = re.findall(
        "FileScan.*", plan_of(ledger.open_loans(spark, odd_dir, customer_id=3))
    )
    assert scans and all(
        "EqualTo(customer_id,3)" in scan and "interlibrary" not in scan
        for scan in scans
    )


def test_customer_lookup_pushes_down_filter_to_all_stored_ledger_scans(
    spark, warehouse, odd_dir, plan_of
):
    ledger.ledger_merge(spark, odd_dir, warehouse)
    scans = re.findall(
        "FileScan.*",
        plan_of(ledger.open_loans(spark, odd_dir, customer_id=3, warehouse=warehouse)),
    )
    assert scans and all(
        "loan_ledger__" in scan and "EqualTo(customer_id,3)" in scan for scan in scans
    )


def looked_up_in_an_aggregate(loans):
    return skew_aware_join(loans, loans.groupBy("customer_id").count(), "customer_id")


def joined_to_their_customers(loans):
    customers = loans.sparkSession.range(999).selectExpr(
        "id AS customer_id", "30 AS age", "'01067' AS postcode"
    )
    return star.loan_facts(loans, customers)


@pytest.mark.parametrize("join", [looked_up_in_an_aggregate, joined_to_their_customers])
def test_hot_customer_key_triggers_aqe_skew_join(spark, plan_of, join):
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "20",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    customer_id = when(col("id") % 3 == 0, 0).otherwise(col("id") % 999)
    timestamp_columns = dict.fromkeys(["loaned_at", "returned_at"], localtimestamp())
    loans = spark.range(30_000).select(
        customer_id.alias("customer_id"), md5(col("id").cast("string"))
    )
    with settings(spark, NO_BROADCAST | skew_join_conf):
        joined = join(loans.withColumns(timestamp_columns))
        joined.collect()
        assert "skew=true" in plan_of(joined)
