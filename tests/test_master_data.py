"""Incremental and repeated merges produce the same result as a single merge."""

import pytest

from lendhouse.jobs import delivery
from lendhouse.jobs.master_data import AddressHistory, CurrentRatings, Stock
from lendhouse.plans import definitions
from lendhouse.plans.exports import Exports
from tests.support import to_multiset, connect_duckdb


@pytest.mark.parametrize(
    ("job_type", "file", "definition"),
    [
        (CurrentRatings, "ratings", "ratings_upsert"),
        (AddressHistory, "customer_file", "customer_history"),
    ],
)
def test_overlapping_merges_match_reference_query(
    spark, warehouse, odd_dir, job_type, file, definition
):
    exports = Exports(spark, odd_dir)
    job = job_type(warehouse)
    for batch in (
        exports.messages.where("seq < 120"),
        exports.messages,
        exports.messages,
    ):
        job.load(getattr(exports, file))
        job.merge_messages(batch)
    assert to_multiset(job.table.read()) == to_multiset(
        connect_duckdb(odd_dir).sql(definitions.build_sql(definition)).fetchall()
    )


def test_merge_delivery_is_idempotent(spark, warehouse, odd_dir):
    exports = Exports(spark, odd_dir)
    stock = Stock(warehouse)
    stock_file = delivery.find_stock_file(spark, exports.unpack_delivery())
    stock.load(exports.inventory)
    stock.merge_delivery(stock_file)
    merged = to_multiset(stock.table.read())
    quarantined = to_multiset(stock.rejects.read())

    stock.merge_delivery(delivery.find_stock_file(spark, exports.unpack_delivery()))

    assert (
        to_multiset(stock.table.read()) == merged
        and to_multiset(stock.rejects.read()) == quarantined
    )
    assert {
        row.change_kind for row in stock.table.read_with_changes(since=0).collect()
    } == {"unchanged"}
    assert {row.reason for row in stock.rejects.read().collect()} == {
        "field_count",
        "no_copy_id",
    }
