"""Shard a corpus by proportional stratified interleaving, so each shard matches the overall source distribution."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
)

from lendhouse.llm.columns import hash_to_uniform
from lendhouse.llm.ranking import rank_by_fraction
from lendhouse.runtime import materialize


def assign_shards(
    docs_df: DataFrame, num_shards: int, stratum_col: str = "source", seed: int = 0
) -> DataFrame:
    """Assign each row a `shard` and a consecutive, zero-based `slot` within that shard.

    Rows are ranked within each stratum by a seeded hash of their id. Dividing rank by stratum size spreads every
    stratum evenly over [0, 1), so sorting by that value interleaves strata proportionally and any contiguous range
    matches the overall distribution. The sorted rows are split into shards whose row counts differ by at most one.

    Null is treated as its own stratum. Every row, including duplicates, gets its own slot, and identical texts are not
    co-located. If ids are unique, the result is independent of input partitioning.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    materialized_df = materialize(
        docs_df.drop("shard", "slot").select(
            monotonically_increasing_id().alias("serial"),
            col("doc_id").cast("long"),
            struct(col(stratum_col).cast("string").alias("name")).alias("stratum"),
            struct("*").alias("row"),
        )
    )
    hashed_df = materialized_df.drop("row").withColumn(
        "fraction", hash_to_uniform(lit(seed), coalesce("doc_id", "serial"))
    )
    ranked_df = rank_by_fraction(hashed_df, ["stratum"], ["doc_id", "serial"])

    # Give each stratum its own offset. Otherwise all single-row strata would be assigned to the middle shard.
    stratum_offset = hash_to_uniform(lit(seed), "stratum")
    normalized_df = ranked_df.select(
        "serial",
        "doc_id",
        ((col("rank") + stratum_offset) / col("total")).alias("fraction"),
    )
    interleaved_df = rank_by_fraction(normalized_df, [], ["doc_id", "serial"])

    sharded_df = interleaved_df.withColumn(
        "shard", expr(f"int(rank * {num_shards} div total)")
    )
    slot = expr(f"rank - (shard * total + {num_shards - 1}) div {num_shards}")
    return materialized_df.join(
        sharded_df.select("serial", "shard", slot.alias("slot")), "serial"
    ).select("row.*", "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard. Rows are in slot order when files are read in name order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
