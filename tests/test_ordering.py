import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from lendhouse.operators import ordering
from lendhouse.operators.ordering import OrderedGroups, number_rows
from tests.support import to_multiset, make_df


def compute_reference_scan(rows):
    for _, group in groupby(sorted(rows), key=lambda row: row[0]):
        group = list(group)
        values = [row[-1] for row in group]
        for i, row in enumerate(group):
            before, after = values[:i], values[i + 1 :]
            lag_and_lead = before[-1] if before else None, after[0] if after else None
            yield *row, sum(before) + row[-1], min([*before, row[-1]]), max(
                before, default=None
            ), *lag_and_lead


@pytest.mark.parametrize("keys", [["key"], []])
def test_scans_propagate_state_across_slices(spark, thin_slices, keys):
    rng = random.Random(1)
    rows = [
        (
            rng.choice([0, 0, 1, rng.randrange(90)]) if keys else 0,
            rng.choice([5, 5, tiebreaker]),
            tiebreaker,
            rng.randint(-9, 9),
        )
        for tiebreaker in [-(2**63), *range(300), 2**63 - 1]
    ]
    value = col("value")
    groups = OrderedGroups.of(
        make_df(spark, "key int, at bigint, tie bigint, value int", rows),
        keys,
        ["at", "tie"],
    )
    scanned = groups.scan(
        total=ordering.running_sum(value),
        least=ordering.running_min(value),
        record=ordering.max_before(value),
        previous=ordering.lag(value),
        following=ordering.lead(value),
    )
    assert groups.is_cut is not None
    assert to_multiset(scanned.rows) == to_multiset(list(compute_reference_scan(rows)))


def test_skewed_group_is_split_despite_ties_in_first_sort_column(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    df = spark.range(150_000).select(key.alias("key"), lit(1).alias("at"), "id")
    sliced = OrderedGroups.of(df, ["key"], ["at", "id"]).sliced
    assert (
        sliced.groupBy(*sliced.drop("at", "id").columns)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 10_000
    )


def test_balanced_groups_are_not_split(spark):
    df = spark.range(150_000).select((col("id") % 1_000).alias("key"), "id")
    assert OrderedGroups.of(df, ["key"], ["id"]).is_cut is None


@pytest.mark.parametrize(
    ("value_type", "ordered"),
    [
        ("bigint", [-(2**63), *range(0, 900, 7), 2**63 - 1]),
        (
            "string",
            [None, "", *sorted(f"{number}ä" for number in range(100)), "\uffee", "😀"],
        ),
        ("int", [4]),
        ("int", []),
    ],
)
def test_row_numbers_are_consecutive_in_sort_order(
    spark, thin_slices, value_type, ordered
):
    shuffled = random.Random(2).sample(ordered, len(ordered))
    df = make_df(spark, f"value {value_type}", [(value,) for value in shuffled])
    assert to_multiset(number_rows(df, ["value"], "number", 501)) == to_multiset(
        list(enumerate(ordered, 501))
    )
