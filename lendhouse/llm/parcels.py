"""Shuffle small per-word records without the overhead of one Spark row per record.

A parcel is a single row containing all records from one block of texts for one bucket. Parcels go through a regular
Spark shuffle, after which each task streams over the parcels in each of its buckets.

Integer columns are serialized as byte planes, with one binary value per byte position. The high-order bytes of small
integers then form long runs of zeros, which compress well in the shuffle.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lendhouse.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    run_offsets,
)
from lendhouse.llm.workers import with_memory_release
from lendhouse.session import shuffle_partitions

# Columns of equal length. The first is always `key`.
Records = dict[str, np.ndarray]

RECORDS_PER_BUCKET = 4_000_000

_RECORDS_PER_BATCH = 500_000


def build_parcel_schema(**byte_widths: int) -> str:
    """Return the DDL schema for parcels whose records have a key followed by integers of the given byte widths."""
    column_widths = {"key": 8, "repeats": 4} | byte_widths
    plane_fields = {
        name: ", ".join(
            f"{_byte_plane_name(byte_index)}: binary" for byte_index in range(width)
        )
        for name, width in column_widths.items()
    }
    return ", ".join(
        [
            "bucket int",
            "records long",
            *(f"{name} struct<{fields}>" for name, fields in plane_fields.items()),
        ]
    )


def compute_bucket_count(spark: SparkSession, num_records: int) -> int:
    """Return a bucket count that fits each bucket's distinct records in memory, with at least one bucket per core."""
    return max(
        -(-num_records // RECORDS_PER_BUCKET), spark.sparkContext.defaultParallelism
    )


def pack_records(bucket_ids: np.ndarray, records: Records) -> pa.RecordBatch:
    """Pack records into one parcel per non-empty bucket, preserving their order and run-length encoding the keys."""
    sort_indices = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    bucket_ids = bucket_ids[sort_indices]
    keys = records["key"][sort_indices]
    bucket_offsets = run_offsets(bucket_ids)
    is_run_start = np.zeros(len(keys) + 1, bool)
    is_run_start[bucket_offsets] = is_run_start[run_offsets(keys)] = True
    run_starts = np.flatnonzero(is_run_start)
    bucket_run_offsets = np.searchsorted(run_starts, bucket_offsets)
    base_columns = {
        "bucket": bucket_ids[bucket_offsets[:-1]].astype(np.int32),
        "records": np.diff(bucket_offsets),
        "key": _to_byte_planes(keys[run_starts[:-1]], bucket_run_offsets),
        "repeats": _to_byte_planes(
            np.diff(run_starts).astype(np.int32), bucket_run_offsets
        ),
    }
    value_columns = {
        name: _to_byte_planes(values[sort_indices], bucket_offsets)
        for name, values in records.items()
        if name != "key"
    }
    return pa.record_batch(base_columns | value_columns)


def unpack_records(parcels: pa.RecordBatch, *column_names: str) -> Records:
    """Decode the keys and the requested columns of all records in a batch of parcels."""
    decoded = {
        name: _from_byte_planes(parcels[name]) for name in ("key", *column_names)
    }
    return decoded | {
        "key": np.repeat(decoded["key"], _from_byte_planes(parcels["repeats"]))
    }


def _byte_plane_name(byte_index: int) -> str:
    return f"byte_{byte_index}"


def _to_byte_planes(values: np.ndarray, offsets: np.ndarray) -> pa.StructArray:
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T.copy()
    names = [_byte_plane_name(byte_index) for byte_index in range(values.itemsize)]
    return pa.StructArray.from_arrays(
        [to_binary_array(plane, offsets) for plane in planes], names
    )


def _from_byte_planes(column: pa.StructArray) -> np.ndarray:
    planes = [get_bytes_and_offsets(plane)[0] for plane in column.flatten()]
    return np.column_stack(planes).view(f"i{len(planes)}").ravel()


def combine_incrementally(
    chunks: Iterable[Records], combiner: Callable[[Records], Records]
) -> Records:
    """Aggregate a stream of records incrementally, so memory scales with distinct records rather than input size."""

    def combine_buffer() -> Records:
        return combiner(
            {
                name: np.concatenate([chunk[name] for chunk in buffer])
                for name in buffer[0]
            }
        )

    buffer: list[Records] = []
    for records in chunks:
        buffer.append(records)
        if sum(len(chunk["key"]) for chunk in buffer[1:]) > max(
            len(buffer[0]["key"]), _RECORDS_PER_BATCH
        ):
            buffer = [combine_buffer()]
    return combine_buffer()


def reduce_buckets(
    parcels_df: DataFrame,
    num_buckets: int,
    reducer: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    *sort_cols: str,
) -> DataFrame:
    """Call `reducer` once per bucket with an iterator over that bucket's parcels, sorted by `sort_cols`."""

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, bucket_batches in groupby(
            _iter_bucket_batches(with_memory_release(batches)),
            key=lambda batch: batch["bucket"][0].as_py(),
        ):
            yield from reducer(bucket_batches)

    partitioned_df = parcels_df.repartitionById(
        min(num_buckets, shuffle_partitions(parcels_df.sparkSession)), "bucket"
    )
    return partitioned_df.sortWithinPartitions("bucket", *sort_cols).mapInArrow(
        reduce_partition, schema
    )


def _iter_bucket_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batches of consecutive parcels, each from a single bucket and with a bounded record count."""
    for batch in batches:
        for bucket_start, bucket_stop in pairwise(
            run_offsets(batch["bucket"].to_numpy()).tolist()
        ):
            parcels = batch[bucket_start:bucket_stop]
            record_offsets = lengths_to_offsets(parcels["records"].to_numpy())[:-1]
            for start, stop in pairwise(
                run_offsets(record_offsets // _RECORDS_PER_BATCH).tolist()
            ):
                yield parcels[start:stop]
