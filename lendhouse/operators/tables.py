"""DataFrame helpers for schema alignment, deduplication, joins and constraint checks."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    min_by,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from lendhouse.schemas import Table

MAX_BROADCAST_KEYS = 500_000


class ConstraintViolation(ValueError):
    """Raised when rows violate a table's primary key or not-null constraint."""


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Align rows to a schema by name: order and cast the columns, drop extra ones, add missing ones as null."""
    missing_columns = set(schema.names) - set(rows.columns)
    return rows.withColumns(dict.fromkeys(missing_columns, lit(None))).to(schema)


def select_rename(
    rows: DataFrame, column_mapping: Mapping[str, str | None]
) -> DataFrame:
    """Select and rename columns using a target-to-source mapping. A missing source yields a null string column."""

    def resolve_column(source: str | None) -> Column:
        return (
            col(f"`{source.replace('`', '``')}`")
            if source in rows.columns
            else lit(None).cast("string")
        )

    return rows.select(
        *[
            resolve_column(source).alias(target)
            for target, source in column_mapping.items()
        ]
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return conform_to_schema(spark.range(0).select().limit(0), schema)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def last_per_key(
    rows: DataFrame,
    key_columns: Sequence[str],
    order_by: Column | str,
    *extra_aggs: Column,
) -> DataFrame:
    """Return the row with the highest `order_by` value for each key, plus `extra_aggs`.

    Uses an aggregate instead of a window, so a hot key is reduced to one row per task before the shuffle.
    """
    return _deduplicate_by_key(
        rows,
        key_columns,
        max_by(_non_key_struct(rows, key_columns), order_by),
        extra_aggs,
    )


def first_per_key(
    rows: DataFrame, key_columns: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the lowest `order_by` value for each key."""
    return _deduplicate_by_key(
        rows, key_columns, min_by(_non_key_struct(rows, key_columns), order_by), ()
    )


def _non_key_struct(rows: DataFrame, key_columns: Sequence[str]) -> Column:
    return struct(*[column for column in rows.columns if column not in key_columns])


def _deduplicate_by_key(
    rows: DataFrame,
    key_columns: Sequence[str],
    row_agg: Column,
    extra_aggs: Sequence[Column],
) -> DataFrame:
    return (
        rows.groupBy(*key_columns)
        .agg(row_agg.alias("chosen"), *extra_aggs)
        .select("*", "chosen.*")
        .drop("chosen")
    )


def skew_aware_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join potentially skewed rows to a lookup table that was just grouped by the join key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from the join's own
    shuffle. A side still partitioned by its grouping key skips that shuffle, so the lookup table is repartitioned by
    a hash that is deterministic across task retries. This also gives Spark runtime size statistics, so it broadcasts
    the lookup table only if it is small.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    repartitioned = lookup.repartition(xxhash64(*join_keys))
    if not nulls_match:
        return rows.join(repartitioned, join_keys, how)
    key_aliases = {key: f"_their_{key}" for key in join_keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(
        repartitioned.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint if `keys` is small, avoiding a shuffle. Rows should be fixed-width and cheap to count."""
    return broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def make_key_filter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that semi-joins rows to `keys`. A small key set filters during the scan, with no shuffle."""
    filter_keys = broadcast_if_small(keys)
    return lambda rows: rows.join(filter_keys, keys.columns, "left_semi").select(
        *rows.columns
    )


def bloom_filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Apply a null-safe Bloom filter on `keys` without shuffling the rows. Keeps all matches and some false positives.

    Use this before an exact join so that it shuffles few non-matching rows. Each key sets two bits in a bitmap that
    stays small enough to broadcast regardless of the key count. The false positive rate rises as the bitmap fills.
    """
    bitmap, word_matches, has_bits = _build_bloom_filter(keys, rows.schema)
    return rows.join(bitmap, word_matches & has_bits, "left_semi")


def bloom_filter_by_any_keys(rows: DataFrame, *key_tables: DataFrame) -> DataFrame:
    """Return the rows that pass `bloom_filter_by_keys` for at least one key table, in a single scan."""
    probed = rows.withColumn("_passes", lit(False))
    for keys in key_tables:
        bitmap, word_matches, has_bits = _build_bloom_filter(keys, rows.schema)
        passes = col("_passes") | has_bits
        probed = probed.join(bitmap, word_matches, "left").select(
            *rows.columns, passes.alias("_passes")
        )
    return probed.where("_passes").drop("_passes")


def _build_bloom_filter(
    keys: DataFrame, schema: StructType
) -> tuple[DataFrame, Column, Column]:
    """Return the broadcast bitmap for `keys`, and the join condition and bit test to probe it with rows of `schema`."""
    key_hash = xxhash64(
        *[col(name).cast(schema[name].dataType) for name in keys.columns]
    )
    first_bit, second_bit = (
        shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (52, 58)
    )
    one = lit(1).cast("long")
    word_index = pmod(key_hash, lit(MAX_BROADCAST_KEYS))
    bitmask = call_function("shiftleft", one, first_bit).bitwiseOR(
        call_function("shiftleft", one, second_bit)
    )
    bitmap = broadcast(
        keys.groupBy(word_index.alias("_word")).agg(bit_or(bitmask).alias("_bits"))
    )
    return (
        bitmap,
        word_index == col("_word"),
        col("_bits").bitwiseAND(bitmask) == bitmask,
    )


def with_computed_once(rows: DataFrame, **values: Column) -> DataFrame:
    """Add columns like `withColumns`, without re-evaluating expensive expressions in downstream filters.

    Catalyst inlines a column's expression into every filter that references it, unless it comes from a generator.
    """
    computed = struct(*[value.alias(name) for name, value in values.items()])
    return rows.select(
        *[column for column in rows.columns if column not in values],
        inline(array(computed)),
    )


def check_constraints(rows: DataFrame, table: Table) -> None:
    """Raise `ConstraintViolation` if the rows have duplicate primary keys or nulls in required columns."""
    required = [*table.key, *table.not_null]
    if not required:
        return
    has_null = reduce(Column.__or__, [col(column).isNull() for column in required])
    key_counts = rows.groupBy(*table.key).agg(
        count("*").alias("rows"), count_if(has_null).alias("incomplete")
    )
    duplicate_key_count, null_row_count = key_counts.agg(
        count_if(col("rows") > 1), F.sum("incomplete")
    ).first()
    if null_row_count:
        raise ConstraintViolation(
            f"{table.name}: {null_row_count} rows have a null in {', '.join(required)}"
        )
    if table.key and duplicate_key_count:
        raise ConstraintViolation(
            f"{table.name}: {duplicate_key_count} values of {', '.join(table.key)} repeat"
        )
