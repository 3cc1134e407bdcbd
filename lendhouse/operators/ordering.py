"""Skew-aware window functions and gapless row numbering for groups that may be too large for one task.

A standard window processes each group in a single task. Here, large groups are range-partitioned into slices by sort
key. The window runs within each slice, and one summary row per slice propagates values across slice boundaries.

Sampling only determines which groups are split and where. Both become literals in the query plan, so a retried task
sees the same slices, and the result does not depend on the choice of boundaries.
"""

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    from_json,
    get,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from lendhouse.functions.numbers import ceil_div
from lendhouse.operators.tables import with_computed_once
from lendhouse.session import shuffle_partitions

# Session config for the minimum rows per slice. Smaller slices are not worth their overhead.
MIN_SLICE_ROWS_SETTING = "spark.lendhouse.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 5_000

# Slices are hash-partitioned across tasks, so several per task are needed to balance the load.
SLICES_PER_TASK = 4
MAX_SLICES = 32_768
MIN_SLICES_OF_HOT_GROUP = 4
SAMPLES_PER_SLICE = 25

_SLICE = "_slice"
_POSITION = "_position"


@dataclass(frozen=True)
class WindowScan:
    """A window function over a group's preceding or following rows, computed per slice and combined across slices."""

    within_slice: Callable[[WindowSpec], Column]
    slice_summary: Callable[[Column], Column]
    from_other_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> WindowScan:
    """Compute the cumulative sum up to and including the current row. `value` must not be null."""
    return _running_aggregate(
        F.sum, value, lambda partial_sum, offset: partial_sum + coalesce(offset, lit(0))
    )


def running_min(value: Column) -> WindowScan:
    """Compute the minimum non-null value up to and including the current row."""
    return _running_aggregate(F.min, value, least)


def max_before(value: Column) -> WindowScan:
    """Compute the maximum non-null value over the preceding rows."""
    return _running_aggregate(F.max, value, greatest, last_row=-1)


def lag(value: Column) -> WindowScan:
    """Get the previous row's value. `value` must not be null; wrap a nullable column in a struct."""
    return WindowScan(
        within_slice=lambda window: F.lag(value).over(window),
        slice_summary=lambda sort_key: max_by(value, sort_key),
        from_other_slices=lambda summary, summary_window: F.lag(summary).over(
            summary_window
        ),
        combine=coalesce,
    )


def lead(value: Column) -> WindowScan:
    """Get the next row's value. `value` must not be null; wrap a nullable column in a struct."""
    return WindowScan(
        within_slice=lambda window: F.lead(value).over(window),
        slice_summary=lambda sort_key: min_by(value, sort_key),
        from_other_slices=lambda summary, summary_window: F.lead(summary).over(
            summary_window
        ),
        combine=coalesce,
    )


def _running_aggregate(
    aggregate: Callable[[Column], Column],
    value: Column,
    combine: Callable[[Column, Column], Column],
    last_row: int = Window.currentRow,
) -> WindowScan:
    def cumulative_frame(window: WindowSpec, end: int) -> WindowSpec:
        return window.rowsBetween(Window.unboundedPreceding, end)

    return WindowScan(
        within_slice=lambda window: aggregate(value).over(
            cumulative_frame(window, last_row)
        ),
        slice_summary=lambda sort_key: aggregate(value),
        from_other_slices=lambda summary, summary_window: aggregate(summary).over(
            cumulative_frame(summary_window, -1)
        ),
        combine=combine,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null keys and ordered within each group. Successive scans share one shuffle.

    The first sort column must not be null. In the remaining sort columns, nulls sort first.
    """

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_cut: Column | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        sample: DataFrame | None = None,
    ) -> "OrderedGroups":
        """Sample `df` to detect hot groups and split them into slices. Without keys, the whole table is one group.

        Given a `sample` of the key and sort columns from `sample_rows`, this does not read `df`.
        """
        sample = (
            sample_rows(df.select(*dict.fromkeys([*keys, *order_by])))
            if sample is None
            else sample
        )
        is_hot = _hot_group_predicate(sample, keys) if keys else lit(True)
        if is_hot is not None:
            df = _assign_slices(
                df,
                when(is_hot, _position(order_by)),
                _compute_slice_boundaries(sample.where(is_hot), order_by),
            )
        return cls(df, tuple(keys), tuple(order_by), is_hot)

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE)

    def where(self, condition: Column) -> "OrderedGroups":
        return replace(self, sliced=self.sliced.where(condition))

    def subdivided_by(self, *keys: str) -> "OrderedGroups":
        """Add grouping keys for subsequent scans without another shuffle."""
        return replace(self, keys=(*self.keys, *keys))

    def scan(self, **scans: WindowScan) -> "OrderedGroups":
        """Add one column per scan."""
        partition_keys = (
            list(self.keys) if self.is_cut is None else [*self.keys, _SLICE]
        )
        window = Window.partitionBy(*partition_keys).orderBy(*self.order)
        scanned = self.sliced.withColumns(
            {name: scan.within_slice(window) for name, scan in scans.items()}
        )
        if self.is_cut is not None:
            combined = {
                name: scan.combine(col(name), col("_carried")[name])
                for name, scan in scans.items()
            }
            scanned = (
                scanned.join(self._carried(scans), partition_keys, "left")
                .withColumns(combined)
                .drop("_carried")
            )
        return replace(self, sliced=scanned)

    def _carried(self, scans: dict[str, WindowScan]) -> DataFrame:
        """Compute each slice's carry-over from the other slices of its group, at most `MAX_SLICES` rows per group."""
        summaries = (
            self.sliced.where(self.is_cut)
            .groupBy(*self.keys, _SLICE)
            .agg(
                *[
                    scan.slice_summary(_position(self.order)).alias(name)
                    for name, scan in scans.items()
                ]
            )
        )
        summary_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        carry_over = [
            scan.from_other_slices(col(name), summary_window).alias(name)
            for name, scan in scans.items()
        ]
        return summaries.select(
            *self.keys, _SLICE, struct(*carry_over).alias("_carried")
        )


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    start: int,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Prepend a column of gapless row numbers in the given order, beginning at `start`.

    The sort columns are eagerly scanned twice, or once given a `sample` of them from `sample_rows`, so cache the input
    if it is expensive to compute.
    """
    boundaries = _compute_slice_boundaries(
        sample_rows(df.select(*order_by)) if sample is None else sample, order_by
    )
    sliced = _assign_slices(df, _position(order_by), boundaries)
    slice_sizes = dict(sliced.groupBy(_SLICE).count().collect()) if boundaries else {}
    offsets = accumulate(
        (slice_sizes.get(slice_id, 0) for slice_id in range(len(boundaries))),
        initial=start - 1,
    )
    offset = expr(f"array({_bigint_literals(offsets)})")[col(_SLICE)]
    slice_row_number = row_number().over(Window.partitionBy(_SLICE).orderBy(*order_by))
    return sliced.select((offset + slice_row_number).alias(output_col), "*").drop(
        _SLICE
    )


def sample_rows(df: DataFrame) -> DataFrame:
    """Sample rows (1 in 200 by default) to find hot groups and slice boundaries. Cache the result to reuse it."""
    return df.sample(
        _samples_per_slice(df.sparkSession) / _min_slice_rows(df.sparkSession), seed=1
    )


def _min_slice_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))


def _samples_per_slice(spark: SparkSession) -> int:
    """Return the number of sampled rows that represent a minimum-size slice."""
    return min(SAMPLES_PER_SLICE, _min_slice_rows(spark))


def _max_slices(spark: SparkSession) -> int:
    return min(SLICES_PER_TASK * shuffle_partitions(spark), MAX_SLICES)


def _position(order_by: Sequence[str]) -> Column:
    return struct(*order_by) if len(order_by) > 1 else col(order_by[0])


def _hot_group_predicate(sample: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate for groups that exceed one slice's share of the table, or None if there are none."""
    max_slices = _max_slices(sample.sparkSession)
    samples_per_slice = _samples_per_slice(sample.sparkSession)
    hash_expr = f"xxhash64({', '.join(keys)})"
    # The rollup adds the total sample size under the null key. At most `max_slices` groups can exceed their share.
    counts = sample.selectExpr(f"{hash_expr} AS hashed").rollup("hashed").count()
    top_counts = dict(counts.orderBy(desc("count")).limit(max_slices + 1).collect())
    threshold = max(
        top_counts.pop(None, 0) / max_slices,
        MIN_SLICES_OF_HOT_GROUP * samples_per_slice,
    )
    hot_hashes = [
        key_hash for key_hash, count in top_counts.items() if count >= threshold
    ]
    return (
        expr(f"{hash_expr} IN ({_bigint_literals(hot_hashes)})") if hot_hashes else None
    )


def _compute_slice_boundaries(sample: DataFrame, order_by: Sequence[str]) -> list:
    """Return the sort keys, as JSON values, that split the sample into at most `_max_slices` roughly equal slices."""
    max_slices = _max_slices(sample.sparkSession)
    samples_per_slice = _samples_per_slice(sample.sparkSession)
    sort_keys = sample.select(_position(order_by).alias(_POSITION))
    # Keep one random sort key from each of a fixed number of hash buckets to cap the sample size without a count.
    bucket = pmod(xxhash64(_POSITION), lit(SAMPLES_PER_SLICE * MAX_SLICES))
    capped_sample = sort_keys.groupBy(bucket).agg(
        min_by(_POSITION, F.hash(_POSITION)).alias(_POSITION)
    )
    sorted_sample = capped_sample.agg(
        sort_array(collect_list(_POSITION)).alias("sample")
    )
    stride = greatest(lit(samples_per_slice), ceil_div(size("sample"), max_slices))
    boundaries = F.filter(
        "sample", lambda _, index: (index > 0) & (index % stride == 0)
    )
    return json.loads(sorted_sample.select(to_json(boundaries)).first()[0])


def _assign_slices(df: DataFrame, sort_key: Column, boundaries: list) -> DataFrame:
    """Assign each row a slice id: the number of boundaries at or before its sort key. Null keys go to slice 0."""
    sliced = df.withColumns({_POSITION: sort_key, _SLICE: lit(0)})
    boundaries_type = ArrayType(sliced.schema[_POSITION].dataType)
    # Binary search with one projection per level, which keeps it within whole-stage codegen.
    for level in reversed(range(len(boundaries).bit_length())):
        pivots = from_json(
            lit(json.dumps(boundaries[2**level - 1 :: 2 ** (level + 1)])),
            boundaries_type,
        )
        at_or_after_pivot = when(
            get(pivots, col(_SLICE)) <= col(_POSITION), 1
        ).otherwise(0)
        sliced = sliced.withColumn(_SLICE, 2 * col(_SLICE) + at_or_after_pivot)
    return with_computed_once(sliced.drop(_POSITION), **{_SLICE: col(_SLICE)})


def _bigint_literals(values: Iterable[int]) -> str:
    return ", ".join(f"{value}L" for value in values)
