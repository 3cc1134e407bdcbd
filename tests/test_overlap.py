import random
from itertools import combinations

from pyspark.sql.functions import lit

from lendhouse.operators.overlap import find_overlapping_pairs
from lendhouse.reports import popularity
from tests.support import to_multiset, make_df


def test_overlapping_pairs_match_brute_force_with_tiled_groups(spark):
    rng = random.Random(3)
    group_sizes = [60, 60, 45, 30, 30, *[rng.randint(1, 9) for _ in range(60)]]
    memberships = [
        (item, group)
        for group, size in enumerate(group_sizes)
        for item in rng.sample(range(80), size)
    ]
    groups_by_item = {
        item: {group for member, group in memberships if member == item}
        for item in range(80)
    }
    expected = [
        (a, b, len(groups_by_item[a]), len(groups_by_item[b]), shared_count)
        for a, b in combinations(range(80), 2)
        if (shared_count := len(groups_by_item[a] & groups_by_item[b])) >= 4
    ]
    pairs = find_overlapping_pairs(
        make_df(spark, "item int, group int", memberships),
        4,
        lambda size: lit(4),
        lambda *sizes: lit(4),
        tile_size=5,
    )
    assert expected and to_multiset(pairs) == to_multiset(expected)


def test_customers_borrowing_every_book_do_not_cause_pair_explosion(spark):
    """Enumerating all book pairs in these two baskets would produce 40 billion rows."""
    bulk_loans = spark.range(200_000).selectExpr(
        "id AS book_id", "explode(array(-1, -2)) AS customer_id"
    )
    single_book_loans = spark.range(600_000).selectExpr(
        "id div 3 AS book_id", "id AS customer_id"
    )
    co_borrowed_loans = make_df(
        spark, "book_id bigint, customer_id bigint", [(5, -3), (9, -3)]
    )
    loans = (
        bulk_loans.union(single_book_loans)
        .union(co_borrowed_loans)
        .withColumn("event_ts", lit(0))
    )

    assert to_multiset(popularity.borrowed_together(loans).drop("lift")) == {
        (5, 9, 3): 1
    }
    assert to_multiset(popularity.similar_books(loans)) == to_multiset(
        [(5, 9, 3, 3 / 9)]
    )
