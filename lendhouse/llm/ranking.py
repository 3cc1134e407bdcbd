"""Assign consecutive ranks within arbitrarily large groups, using a uniformly distributed sort key."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, row_number

from lendhouse.operators.ordering import MAX_SLICES, SLICES_PER_TASK
from lendhouse.session import shuffle_partitions


def rank_by_fraction(
    df: DataFrame, group_cols: list[str], tiebreak_cols: list[str]
) -> DataFrame:
    """Add each row's zero-based `rank` within its group, and the group's row count as `total`.

    Rows are ordered by `fraction`, which must be in [0, 1), then by `tiebreak_cols`. Group columns must not be null.
    Each group is split into equal-width slices of `fraction`. A window partition contains either one slice or one
    group's slice counts (at most `MAX_SLICES` rows), so no task has to hold an entire group.
    """
    num_slices = min(SLICES_PER_TASK * shuffle_partitions(df.sparkSession), MAX_SLICES)
    sliced_df = df.withColumn("slice", floor(col("fraction") * num_slices))
    group_window = Window.partitionBy(*group_cols)
    slice_counts_df = sliced_df.groupBy(*group_cols, "slice").count()
    offsets_df = slice_counts_df.select(
        *group_cols,
        "slice",
        (F.sum("count").over(group_window.orderBy("slice")) - col("count")).alias(
            "earlier"
        ),
        F.sum("count").over(group_window).alias("total"),
    )
    slice_row_number = row_number().over(
        Window.partitionBy(*group_cols, "slice").orderBy("fraction", *tiebreak_cols)
    )
    ranked_df = sliced_df.join(offsets_df, [*group_cols, "slice"]).withColumn(
        "rank", col("earlier") + slice_row_number - 1
    )
    return ranked_df.drop("slice", "earlier")
