"""Dictionary-encode the words in a block of texts, so that each distinct word is processed only once."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from lendhouse.llm.arrays import (
    mix64,
    lengths_to_offsets,
    concatenate_ranges,
    segment_sums,
)


@dataclass(frozen=True)
class TextSegments:
    """Dictionary-encoded words or lines. Segment `i` is `distinct[codes[i]]`; `offsets` delimit each text's segments."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of segments in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each segment belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def places(self) -> np.ndarray:
        """The zero-based position of each segment within its text."""
        return concatenate_ranges(np.zeros_like(self.counts), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct segment."""
        values = self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, values), np.uint64, len(values)).view(
            np.int64
        )

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over the segments of each text, given one value per distinct segment."""
        return segment_sums(values.take(self.codes, axis=0), self.offsets)


def split_words(texts: pa.Array) -> TextSegments:
    """Split texts into words on ASCII whitespace."""
    return _encode_non_blank_segments(pc.ascii_split_whitespace(texts))


def split_lines(texts: pa.Array) -> TextSegments:
    """Split texts into non-blank lines. Only a line feed counts as a line separator."""
    return _encode_non_blank_segments(pc.split_pattern(texts, "\n"))


def _encode_non_blank_segments(segments: pa.ListArray) -> TextSegments:
    encoded = segments.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_non_blank = (
        pc.binary_length(pc.ascii_ltrim_whitespace(encoded.dictionary)).to_numpy() > 0
    )[codes]
    counts = segment_sums(
        is_non_blank, lengths_to_offsets(pc.list_value_length(segments).to_numpy())
    )
    return TextSegments(
        encoded.dictionary,
        codes[is_non_blank].astype(np.int64),
        lengths_to_offsets(counts),
    )


def iter_ngram_hashes(
    hashes: np.ndarray, positions: np.ndarray, max_n: int
) -> Iterator[np.ndarray]:
    """For n from 1 to `max_n`, yield the hashes of the n-grams ending at each word. N-grams never span texts."""
    combined = np.zeros_like(hashes)
    for distance in range(max_n):
        combined = mix64(
            combined + np.where(positions >= distance, np.roll(hashes, distance), 1)
        )
        yield combined
