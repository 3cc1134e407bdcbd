"""Pack documents into training sequences using best-two-fit (Friesen and Langston, "Analysis of a Compound Bin
Packing Algorithm").

Pieces of equal length are interchangeable, so packing is planned on a histogram of lengths. The plan has a few
patterns per possible length regardless of corpus size, and matches the result of packing each piece individually.
Spark then ranks the pieces within each length and looks up the placement for each rank.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from lendhouse.llm.columns import hash_to_uniform, let
from lendhouse.llm.ranking import rank_by_fraction
from lendhouse.llm.tokenizing import ID_TYPE, token_id_to_bytes
from lendhouse.runtime import materialize

# Substitute pieces must be longer than this fraction of the capacity. Short pieces fill gaps best, but may be needed
# in later sequences. Planning is cheap, so every fraction is tried.
MIN_SUBSTITUTE_FRACTIONS = (0, 1 / 24, 1 / 6)

_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def split_into_pieces(tokenized_df: DataFrame, capacity: int, eos_id: int) -> DataFrame:
    """Append `eos_id` to each row's `ids` and return `doc_id`, `piece`, `start`, `length` and `ids` for each piece.

    Only documents longer than `capacity` are split. The first piece holds the remainder and the rest are full. A
    document with no ids produces a single piece containing only `eos_id`.
    """
    bytes_per_id = ID_TYPE.itemsize

    def split_ids(ids: Column) -> Column:
        num_tokens = (F.length(ids) / bytes_per_id).cast("long")
        first_length = (num_tokens - 1) % capacity + 1

        def build_piece(end: Column) -> Column:
            start = greatest(end - capacity, lit(0))
            piece_ids = substr(
                ids,
                (bytes_per_id * start + 1).cast("int"),
                (bytes_per_id * (end - start)).cast("int"),
            )
            return struct(
                start.alias("start"),
                (end - start).alias("length"),
                piece_ids.alias("ids"),
            )

        return transform(sequence(first_length, num_tokens, lit(capacity)), build_piece)

    ids_with_eos = concat(coalesce("ids", lit(b"")), lit(token_id_to_bytes(eos_id)))
    exploded_df = tokenized_df.select(
        "doc_id",
        posexplode_outer(let(ids_with_eos, split_ids)).alias("piece", "content"),
    )
    return exploded_df.select("doc_id", "piece", "content.*")


def pack(pieces_df: DataFrame, capacity: int, seed: int = 0) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and an `offset` within that sequence, leaving no gaps.

    `pieces_df` must have `doc_id`, `piece` and a `length` from 1 to `capacity`. Pieces of equal length are assigned
    in seeded hash order, and duplicate rows each get their own placement.
    """
    input_df = pieces_df.drop("sequence_id", "offset")
    row_id = monotonically_increasing_id().alias("serial")
    materialized_df = materialize(
        input_df.select(row_id, "doc_id", "piece", "length", struct("*").alias("row"))
    )

    valid_length = when(col("length").between(1, capacity), col("length"))
    length_counts = dict(materialized_df.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces do not have a length from 1 to {capacity}"
        )
    plans = (
        plan_packing(length_counts, capacity, int(fraction * capacity) + 1)
        for fraction in MIN_SUBSTITUTE_FRACTIONS
    )
    best_plan = min(plans, key=lambda patterns: sum(repeats for _, repeats in patterns))
    columns = (
        np.array(list(_iter_placements(best_plan)), np.int64)
        .reshape(-1, len(_PLACEMENT_COLUMNS))
        .T
    )
    placements = pa.table(list(columns), names=_PLACEMENT_COLUMNS)

    hashed_df = materialized_df.withColumn(
        "fraction", hash_to_uniform(lit(seed), coalesce("doc_id", "serial"), "piece")
    )
    ranked_df = rank_by_fraction(hashed_df, ["length"], ["doc_id", "piece", "serial"])
    joined_df = ranked_df.join(
        broadcast(pieces_df.sparkSession.createDataFrame(placements)), "length"
    )
    return joined_df.where("rank >= first_rank AND rank < end_rank").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids`, plus its pieces' `doc_ids` and `lengths` for attention masking."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def plan_packing(
    length_counts: Mapping[int, int], capacity: int, min_substitute_length: int = 1
) -> list[tuple[Counter, int]]:
    """Plan a packing from piece counts by length. Return each pattern (a sequence's lengths) with its repeat count.

    Each sequence is filled greedily, longest piece first. If it has multiple pieces and spare capacity, its shortest
    piece is replaced by the best-fitting pair of unpacked pieces of at least `min_substitute_length`, provided the
    pair leaves less unused capacity.

    A pattern repeats until too few pieces of one of its lengths remain. That count is then less than one sequence
    requires and decreases with each later pattern, so the plan size depends only on the capacity.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(length_counts)] = list(length_counts.values())
    patterns = []
    while remaining.any():
        required = _fill_greedily(remaining, capacity)
        selected = required.copy()
        shortest = np.flatnonzero(selected)[0]
        gap = capacity - selected @ np.arange(capacity + 1)
        pair = (
            _find_best_length_pair(
                remaining - selected, min_substitute_length, shortest + gap
            )
            if gap and selected.sum() > 1
            else []
        )
        if sum(pair) > shortest:
            required += np.bincount(pair, minlength=capacity + 1)
            selected = required - (np.arange(capacity + 1) == shortest)
        used_lengths = np.flatnonzero(selected)[::-1]
        repeats = (
            int(((remaining - required)[used_lengths] // selected[used_lengths]).min())
            + 1
        )
        remaining -= repeats * selected
        patterns.append(
            (
                Counter(
                    dict(zip(used_lengths.tolist(), selected[used_lengths].tolist()))
                ),
                repeats,
            )
        )
    return patterns


def _fill_greedily(remaining: np.ndarray, free_capacity: int) -> np.ndarray:
    selected = np.zeros_like(remaining)
    max_length = free_capacity
    while len(candidate_lengths := np.flatnonzero(remaining[: max_length + 1])):
        length = candidate_lengths[-1]
        selected[length] = min(remaining[length], free_capacity // length)
        free_capacity -= selected[length] * length
        max_length = min(free_capacity, length - 1)
    return selected


def _find_best_length_pair(
    remaining: np.ndarray, min_length: int, free_capacity: int
) -> list[int]:
    """Return the two lengths with the largest sum that fits. Ties go to the most even pair, to save short pieces."""
    lengths = np.repeat(
        np.arange(min_length, free_capacity),
        np.minimum(remaining[min_length:free_capacity], 2),
    )
    complement_indices = (
        np.searchsorted(lengths, free_capacity - lengths, side="right") - 1
    )
    shorter_indices = np.flatnonzero(complement_indices > np.arange(len(lengths)))[::-1]
    if not len(shorter_indices):
        return []
    best_index = shorter_indices[
        (
            lengths[shorter_indices] + lengths[complement_indices[shorter_indices]]
        ).argmax()
    ]
    return [lengths[best_index], lengths[complement_indices[best_index]]]


def _iter_placements(patterns: list[tuple[Counter, int]]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and the first piece's sequence and offset for each length in each pattern."""
    next_rank, first_sequence = Counter(), 0
    for pattern, repeats in patterns:
        offset = 0
        for length, per_sequence in pattern.items():
            yield length, next_rank[length], next_rank[
                length
            ] + repeats * per_sequence, per_sequence, first_sequence, offset
            next_rank[length] += repeats * per_sequence
            offset += length * per_sequence
        first_sequence += repeats
