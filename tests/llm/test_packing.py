import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendhouse.llm import packing
from lendhouse.llm.tokenizing import ID_TYPE
from tests.llm.corpus import with_conflicting_columns
from tests.support import to_multiset, make_df

EOS_ID = 2


def pack_reference(lengths, capacity, min_substitute):
    remaining = sorted(lengths, reverse=True)
    sequences = []
    while remaining:
        sequence = []
        for length in list(remaining):
            if sum(sequence) + length <= capacity:
                sequence.append(length)
                remaining.remove(length)
        pairs = combinations(
            [length for length in remaining if length >= min_substitute], 2
        )
        swap_candidates = [
            pair
            for pair in pairs
            if sum(sequence) < sum(sequence[:-1]) + sum(pair) <= capacity
        ]
        if len(sequence) > 1 and swap_candidates:
            remaining.append(sequence.pop())
            for length in max(swap_candidates, key=lambda pair: (sum(pair), min(pair))):
                sequence.append(length)
                remaining.remove(length)
            remaining.sort(reverse=True)
        sequences.append(sorted(sequence))
    return sequences


def plan_packed_sequences(lengths, capacity, min_substitute=1):
    patterns = packing.plan_packing(Counter(lengths), capacity, min_substitute)
    return [
        sorted(pattern.elements())
        for pattern, repeats in patterns
        for _ in range(repeats)
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.dictionaries(st.integers(1, 30), st.integers(1, 9), max_size=8),
    st.integers(1, 6),
)
def test_histogram_based_plan_matches_reference_packing(length_counts, min_substitute):
    lengths = list(Counter(length_counts).elements())
    assert plan_packed_sequences(lengths, 30, min_substitute) == pack_reference(
        lengths, 30, min_substitute
    )


def test_swapping_smallest_piece_for_a_pair_reduces_sequence_count():
    assert plan_packed_sequences([4, 4, 3, 3, 3, 3], 10) == [[3, 3, 4], [3, 3, 4]]


def test_plan_size_is_bounded_regardless_of_corpus_size():
    rng = random.Random(9)
    length_counts = {length: rng.randrange(10**9) for length in range(1, 257)}
    assert len(packing.plan_packing(length_counts, 256)) < 4 * 256


def test_documents_round_trip_through_packed_sequences(spark):
    rng, capacity = random.Random(10), 16
    doc_lengths = (
        [0, 14, 15, 16, 31, 32, 5_000]
        + [7] * 300
        + [rng.randrange(40) for _ in range(300)]
    )
    tokenized_docs = [
        (doc_id, rng.choices(range(3, 2**32), k=length))
        for doc_id, length in enumerate(doc_lengths)
    ]
    tokenized_docs += [(None, [5]), (None, [5]), (7, [6, 7]), tokenized_docs[8]]
    rows = [
        (doc_id, np.array(token_ids, ID_TYPE).tobytes() or None)
        for doc_id, token_ids in tokenized_docs
    ]
    pieces_df = packing.split_into_pieces(
        make_df(spark, "doc_id long, ids binary", rows).repartition(3), capacity, EOS_ID
    )
    conflicting_columns = (
        with_conflicting_columns(spark.range(1))
        .drop(*pieces_df.columns)
        .first()
        .asDict()
    )
    packed_df = packing.pack(
        pieces_df.selectExpr(
            "*", *[f"'x' AS `{name}`" for name in conflicting_columns]
        ),
        capacity,
    )

    sequence_rows = packing.assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, ID_TYPE).tolist()
        for row in sequence_rows
    }
    total_tokens = sum(len(token_ids) + 1 for _, token_ids in tokenized_docs)
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and len(sequences) <= 1.1 * total_tokens / capacity
    )
    assert (
        max(map(len, sequences.values())) == capacity
        and sum(map(len, sequences.values())) == total_tokens
    )

    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            *sequences[row.sequence_id][row.offset : row.offset + row.length],
        )
        for row in packed_df.collect()
    ]
    expected = [
        (
            doc_id,
            piece_index,
            max(end - capacity, 0),
            *[*token_ids, EOS_ID][max(end - capacity, 0) : end],
        )
        for doc_id, token_ids in tokenized_docs
        for piece_index, end in enumerate(
            range(len(token_ids) % capacity + 1, len(token_ids) + 2, capacity)
        )
    ]
    assert to_multiset(actual) == to_multiset(expected)


def test_pack_accepts_empty_input_and_rejects_invalid_lengths(spark):
    schema = "doc_id long, piece int, length long"
    assert packing.pack(make_df(spark, schema, []), 8).isEmpty()
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack(make_df(spark, schema, [(1, 0, 9), (2, 0, None), (3, 0, 8)]), 8)
