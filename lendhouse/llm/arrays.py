"""Small NumPy and Arrow routines for the code that runs inside tasks."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The shifts and multipliers of the SplitMix64 finalizer.
_MIX_ROUNDS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))
_FINAL_SHIFT = 31


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers one to one into 64-bit hashes."""
    bits = values.astype(np.uint64)
    for shift, multiplier in _MIX_ROUNDS:
        bits ^= bits >> np.uint64(shift)
        bits *= np.uint64(multiplier)
    bits ^= bits >> np.uint64(_FINAL_SHIFT)
    return bits.view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive segments of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concatenate_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integer ranges with these starts and lengths, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, and where the last one ends."""
    changes = np.ones(len(values) + 1, bool)
    changes[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and how often each occurs."""
    ordered = np.sort(values)
    offsets = run_offsets(ordered)
    return ordered[offsets[:-1]], np.diff(offsets)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A code from 0 for each value, equal for equal values, and for each code the position of one of its values."""
    encoded = pa.array(values).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    examples = np.empty(len(encoded.dictionary), np.int64)
    examples[codes] = np.arange(len(codes))
    return codes, examples


def index_in(
    values: np.ndarray | pa.Array, members: np.ndarray | pa.Array
) -> np.ndarray:
    """The position of each value among `members`, or -1."""
    return (
        pc.index_in(pa.array(values), value_set=pa.array(members))
        .fill_null(-1)
        .to_numpy()
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Add up the rows between consecutive offsets, which cover all of `values`. An empty segment gives 0."""
    kind = values.dtype if values.dtype.kind == "f" else np.int64
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), kind)
    filled = np.diff(offsets) > 0
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=kind)
    return sums


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an array of strings or binaries without nulls, and the offsets of its values in them."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = values.cast(pa.large_binary())
    _, offset_buffer, data = wide.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(wide) + 1, 8 * wide.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary for each segment of `values`, holding the bytes of its items."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concatenate_segments(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """One binary for each segment of an array of binaries."""
    data, value_offsets = get_bytes_and_offsets(values)
    return to_binary_array(data, value_offsets[offsets])


def apply_by_mask(
    values: pa.Array,
    condition: pa.Array,
    if_true: Callable[[pa.Array], pa.Array],
    if_false: Callable[[pa.Array], pa.Array],
) -> pa.Array:
    """Apply one function to the values where the condition holds and another to the rest, and restore their order."""
    results = pa.concat_arrays(
        [
            if_false(values.filter(pc.invert(condition))),
            if_true(values.filter(condition)),
        ]
    )
    places = np.empty(len(values), np.int64)
    places[np.argsort(condition.to_numpy(zero_copy_only=False), kind="stable")] = (
        np.arange(len(values))
    )
    return results.take(places)
