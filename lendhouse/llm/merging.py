"""Byte-pair encoding (BPE) merges: repeatedly merge the lowest-ranked adjacent pair, breaking ties leftmost first."""

import heapq
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from lendhouse.llm.arrays import (
    apply_by_mask,
    to_binary_array,
    lengths_to_offsets,
    concatenate_ranges,
    get_bytes_and_offsets,
)
from lendhouse.llm.tokenizing import ID_TYPE

# Vectorized merging takes one pass per byte, so longer words are merged individually.
MAX_SHORT_BYTES = 64


@dataclass(frozen=True)
class MergeTable:
    """Token ids for each byte, plus id pairs (packed as `left << 32 | right`) and their merged ids, indexed by rank."""

    byte_ids: np.ndarray
    pairs: np.ndarray
    results: np.ndarray

    def apply(self, words: pa.Array) -> pa.Array:
        """Return the token ids for each word. Words must be non-empty."""

        def merge_long_words(long_words: pa.Array) -> pa.Array:
            return pa.array(
                map(
                    self._merge_with_heap,
                    long_words.cast(pa.large_binary()).to_pylist(),
                ),
                pa.large_binary(),
            )

        is_long = pc.greater(pc.binary_length(words), MAX_SHORT_BYTES)
        return apply_by_mask(words, is_long, merge_long_words, self._merge_side_by_side)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.pairs)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or `len(self.pairs)` for pairs with no merge rule."""
        return self._index.get_indexer(left << 32 | right) % (len(self.pairs) + 1)

    def _merge_side_by_side(self, short_words: pa.Array) -> pa.Array:
        """Apply one merge per word in each vectorized pass, removing finished words from the working set."""
        (data, offsets), no_merge_rank = get_bytes_and_offsets(short_words), len(
            self.pairs
        )
        merged = np.zeros(len(data), ID_TYPE)
        merged_lengths = np.diff(offsets)
        word_indices = np.arange(len(offsets) - 1)
        lengths = np.diff(offsets)
        symbols = self.byte_ids[data]
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        while len(word_indices):
            boundaries = lengths_to_offsets(lengths)
            ranks[boundaries[1:] - 1] = no_merge_rank
            min_ranks, positions = np.divmod(
                np.minimum.reduceat(
                    ranks << 32 | np.arange(len(ranks)), boundaries[:-1]
                ),
                2**32,
            )
            is_done = min_ranks == no_merge_rank
            done_positions = concatenate_ranges(
                boundaries[:-1][is_done], lengths[is_done]
            )
            merged[
                concatenate_ranges(offsets[word_indices[is_done]], lengths[is_done])
            ] = symbols[done_positions]
            merged_lengths[word_indices[is_done]] = lengths[is_done]

            word_indices = word_indices[~is_done]
            lengths = lengths[~is_done] - 1
            positions = positions[~is_done]
            symbols[positions] = self.results[min_ranks[~is_done]]
            ranks[positions] = self._ranks(
                symbols[positions], symbols.take(positions + 2, mode="clip")
            )
            ranks[positions - 1] = self._ranks(
                symbols[positions - 1], symbols[positions]
            )
            keep_mask = np.ones(len(symbols), bool)
            keep_mask[done_positions] = keep_mask[positions + 1] = False
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
        return to_binary_array(
            merged[concatenate_ranges(offsets[:-1], merged_lengths)],
            lengths_to_offsets(merged_lengths),
        )

    def _merge_with_heap(self, word: bytes) -> bytes:
        """Merge one word using a min-heap and a linked list with sentinel ends. Stale heap entries are skipped."""
        symbols = [None, *self.byte_ids[list(word)].tolist(), None]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))

        def get_pair_rank(pos: int) -> int | None:
            left, right = symbols[pos], symbols[next_pos[pos]]
            if (
                left is None
                or right is None
                or (pair := left << 32 | right) not in self._index
            ):
                return None
            return self._index.get_loc(pair)

        heap = sorted(
            (rank, pos)
            for pos in range(len(word))
            if (rank := get_pair_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank != get_pair_rank(pos):
                continue
            right_pos = next_pos[pos]
            symbols[pos], symbols[right_pos] = int(self.results[rank]), None
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for changed_pos in (prev_pos[pos], pos):
                if (rank := get_pair_rank(changed_pos)) is not None:
                    heapq.heappush(heap, (rank, changed_pos))
        return np.array(
            [symbol for symbol in symbols if symbol is not None], ID_TYPE
        ).tobytes()
