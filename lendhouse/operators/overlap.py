"""Exact set-similarity join: find item pairs that share many groups without a full self-join of each group.

If an item needs `k` shared groups to match, its `k - 1` largest groups (the suffix) can be skipped: every match must
also share one of the remaining groups (the prefix). Candidates are generated from prefixes only, so a huge group, such
as the books of a shared account, produces none. Suffixes are then checked for the few candidates that could still
qualify. This is prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006).
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from lendhouse.functions.numbers import ceil_div
from lendhouse.operators.tables import skew_aware_join
from lendhouse.runtime import materialize
from lendhouse.session import shuffle_partitions

# Up to this size, self-joining a group is cheaper than moving it to the suffix and verifying it later.
SMALL_GROUP_SIZE = 8

# Groups that remain large after filtering are self-joined in tiles of about this many items per side.
TILE_SIZE = 512

_NO_CUTOFF = 2**63 - 1


def find_overlapping_pairs(
    memberships: DataFrame,
    min_size: int,
    least_overlap: Callable[[Column], Column],
    needed_overlap: Callable[[Column, Column], Column],
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Find the item pairs that share at least `needed_overlap(size_a, size_b)` groups.

    `memberships` holds distinct rows of an `item` and its group key columns, and should be cheap to read twice.
    An item's size is its number of groups; items below `min_size` are excluded. `least_overlap(size)` must be a
    lower bound on the overlap an item of that size needs with any other item. The result has `item_a` < `item_b`,
    their sizes and the `shared` count.
    """
    group_keys = memberships.drop("item").columns
    with_cutoffs = _with_prefix_cutoffs(
        memberships, group_keys, min_size, least_overlap
    )
    in_suffix = col("group_size") >= col("cut")
    overlap_threshold = needed_overlap(col("size"), col("other_size"))

    # `item` has the lower cutoff of the pair, so any shared group not counted here is in its suffix.
    candidates = (
        _generate_candidate_pairs(with_cutoffs.where(~in_suffix), group_keys, tile_size)
        .where(overlap_threshold <= least("size", "other_size"))
        .groupBy("item", "size", "aside_count", "other", "other_size")
        .agg(count("*").alias("counted"))
        .where(col("counted") + col("aside_count") >= overlap_threshold)
    )
    other_memberships = with_cutoffs.select(
        col("item").alias("other"), *group_keys, lit(True).alias("is_shared")
    )
    verified = (
        candidates.join(
            with_cutoffs.where(in_suffix).select("item", *group_keys), "item", "left"
        )
        .join(other_memberships, ["other", *group_keys], "left")
        .groupBy("item", "size", "other", "other_size")
        .agg((F.max("counted") + count("is_shared")).alias("shared"))
        .where(col("shared") >= overlap_threshold)
    )
    is_ordered = col("item") < col("other")
    return verified.select(
        least("item", "other").alias("item_a"),
        greatest("item", "other").alias("item_b"),
        when(is_ordered, col("size")).otherwise(col("other_size")).alias("size_a"),
        when(is_ordered, col("other_size")).otherwise(col("size")).alias("size_b"),
        "shared",
    )


def _with_prefix_cutoffs(
    memberships: DataFrame,
    group_keys: list[str],
    min_size: int,
    least_overlap: Callable[[Column], Column],
) -> DataFrame:
    """Return memberships of multi-item groups with each item's `cut`. Groups of at least that size form its suffix."""
    group_sizes = memberships.groupBy(*group_keys).agg(count("*").alias("group_size"))
    with_group_sizes = skew_aware_join(memberships, group_sizes, group_keys)

    # Pre-aggregate so the windows process one row per item and group size rather than one per group.
    item_window = Window.partitionBy("item")
    in_suffix = (col("group_size") > SMALL_GROUP_SIZE) & (
        col("at_least_as_large") < least_overlap(col("size"))
    )
    item_cutoffs = (
        with_group_sizes.groupBy("item", "group_size")
        .count()
        .withColumn(
            "at_least_as_large",
            F.sum("count").over(item_window.orderBy(desc("group_size"))),
        )
        .withColumn("size", F.sum("count").over(item_window))
        .where(col("size") >= min_size)
        .groupBy("item", "size")
        .agg(
            F.min(when(in_suffix, col("group_size")).otherwise(_NO_CUTOFF)).alias(
                "cut"
            ),
            F.max(when(in_suffix, col("at_least_as_large")).otherwise(0)).alias(
                "aside_count"
            ),
        )
    )
    return materialize(
        skew_aware_join(
            with_group_sizes.where(col("group_size") > 1), item_cutoffs, "item"
        )
    )


def _generate_candidate_pairs(
    prefixes: DataFrame, group_keys: list[str], tile_size: int
) -> DataFrame:
    """Generate one row per item pair and shared prefix group, with the higher-cutoff item as `other`.

    Groups are tiled to limit how much of one a task receives. Only tiles on and above the diagonal are generated.
    """
    large_groups = (
        prefixes.where(col("group_size") > tile_size).groupBy(*group_keys).count()
    )
    num_buckets = ceil_div(coalesce("count", lit(1)), tile_size)
    bucket = pmod(xxhash64("item"), num_buckets)
    member = struct("cut", "item", "size", "aside_count")
    column_indices = explode(sequence(bucket, num_buckets - 1))
    row_indices = explode(sequence(lit(0), bucket))
    with_counts = skew_aware_join(prefixes, large_groups, group_keys, "left")

    tile_keys = [*group_keys, "row", "column"]
    num_partitions = shuffle_partitions(prefixes.sparkSession)
    left = with_counts.select(
        *group_keys,
        bucket.alias("row"),
        column_indices.alias("column"),
        member.alias("in_row"),
    )
    right = with_counts.select(
        *group_keys,
        row_indices.alias("row"),
        bucket.alias("column"),
        member.alias("in_column"),
    )
    # Fix the partition count, because AQE would size partitions by the join's input rather than its output.
    pairs = left.repartition(num_partitions, *tile_keys).join(
        right.repartition(num_partitions, *tile_keys), tile_keys
    )
    lower = least("in_row", "in_column")
    higher = greatest("in_row", "in_column")
    return pairs.where(
        (col("row") < col("column")) | (col("in_row.item") < col("in_column.item"))
    ).select(
        *[lower[field].alias(field) for field in ("item", "size", "aside_count")],
        higher["item"].alias("other"),
        higher["size"].alias("other_size"),
    )
