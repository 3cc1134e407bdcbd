"""Run Python functions on executors over size-bounded blocks of texts."""

import gc
import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path
from typing import TypeVar
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

import lendhouse
from lendhouse.llm.arrays import get_bytes_and_offsets, run_offsets
from lendhouse.runtime import create_scratch_folder
from lendhouse.sources.paths import StoragePath

T = TypeVar("T")

# Intermediate arrays take about 30 times the size of the input text. Row indices within a block fit in 16 bits.
BLOCK_BYTES = 2 * 2**20
BLOCK_ROWS = 2**15

# Just under the upper limit of glibc's dynamic mmap threshold.
_REUSED_BYTES = 31 * 2**20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_PREPARED_CONTEXTS: WeakSet[SparkContext] = WeakSet()


def blockwise_udf(
    spark: SparkSession, function: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `function` to blocks of a non-null string or binary column."""
    prepare_session(spark)

    @arrow_udf(return_type)
    def process_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in with_memory_release(batches):
            for block in _iter_block_slices(values):
                yield function(values[block])

    return process_blocks


def map_text_blocks(
    docs: DataFrame,
    function: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `function` to each block of documents using `mapInArrow`. The `text` column must not contain nulls."""
    prepare_session(docs.sparkSession)

    def process_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in with_memory_release(batches):
            for block in _iter_block_slices(batch["text"]):
                yield from function(batch[block])

    return docs.mapInArrow(process_blocks, schema)


def with_memory_release(batches: Iterator[T]) -> Iterator[T]:
    """Yield a task's input batches, then release unused memory.

    Workers are reused across tasks, so Arrow is set to share the system allocator with NumPy.
    """
    pa.set_memory_pool(pa.system_memory_pool())
    yield from batches
    pa.default_memory_pool().release_unused()


def with_memory_reuse(batches: Iterator[T]) -> Iterator[T]:
    """Like `with_memory_release`, but tuned for many short tasks that each allocate many short-lived arrays."""
    _tune_worker_memory()
    return with_memory_release(batches)


@cache
def _tune_worker_memory() -> None:
    """Exclude loaded modules from post-task garbage collection, and let freed arrays be reused within a task.

    Freeing one large allocation raises glibc's mmap threshold. Until then, the kernel maps and zeroes fresh pages for
    smaller allocations too.
    """
    gc.collect()
    gc.freeze()
    np.empty(_REUSED_BYTES, np.uint8)


def _iter_block_slices(values: pa.Array) -> Iterator[slice]:
    """Yield slices of up to `BLOCK_ROWS` values that exceed `BLOCK_BYTES` by at most the size of their last value."""
    _, offsets = get_bytes_and_offsets(values)
    for start, stop in pairwise(run_offsets(offsets[:-1] // BLOCK_BYTES).tolist()):
        for block_start in range(start, stop, BLOCK_ROWS):
            yield slice(block_start, min(block_start + BLOCK_ROWS, stop))


def distribute_file(spark: SparkSession, content: bytes, suffix: str) -> str:
    """Distribute a file to all current and future executors, and return its name for `SparkFiles.get`."""
    path = _write_shared_file(spark, content, suffix)
    spark.sparkContext.addFile(str(path))
    return path.name


def prepare_session(spark: SparkSession) -> None:
    """Distribute the library and limit Arrow batches to one block, unless the session already sets a size.

    Spark's default batch size is about 30 blocks, and each task holds several copies of a batch off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BLOCK_BYTES)
    _distribute_library(spark)


def _distribute_library(spark: SparkSession) -> None:
    """Ship this package to executors when it runs from a directory. Archives are already shipped by `--py-files`."""
    package = Path(lendhouse.__file__).parent
    if spark.sparkContext in _PREPARED_CONTEXTS or not package.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    spark.sparkContext.addPyFile(
        str(_write_shared_file(spark, buffer.getvalue(), ".zip"))
    )
    _PREPARED_CONTEXTS.add(spark.sparkContext)


def _write_shared_file(spark: SparkSession, content: bytes, suffix: str) -> StoragePath:
    path = (
        StoragePath(spark, create_scratch_folder(spark, "shipped"))
        / f"lendhouse-{uuid.uuid4().hex}{suffix}"
    )
    path.write_bytes(content)
    return path
