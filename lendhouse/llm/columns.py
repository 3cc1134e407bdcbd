"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

_FRACTION_BITS = 52


def sanitized_text() -> Column:
    """Return `text` as valid UTF-8, with nulls replaced by an empty string."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def row_key() -> Column:
    """Build a composite key that distinguishes documents with null or duplicate ids. It sorts by id, nulls last."""
    doc_id = col("doc_id").cast("long")
    return struct(
        doc_id.isNull().alias("has_no_id"),
        doc_id.alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def hash_to_uniform(*cols: Column | str) -> Column:
    """Hash columns to a uniform value in [0, 1). It is deterministic, so task retries produce the same value."""
    return shiftrightunsigned(xxhash64(*cols), 64 - _FRACTION_BITS) / float(
        2**_FRACTION_BITS
    )


def in_fold(fold: int, folds: int) -> Column:
    """Check whether the CRC-32 of the id string, modulo `folds`, equals `fold`. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(fold)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row rather than once per array element that `body` visits."""
    return transform(array(value), lambda bound: body(bound))[0]
