"""A lexicon mapping words to token ids, stored as a minimal acyclic finite-state transducer in one flat file.

Words share states for common prefixes and, because ids are emitted as soon as they are unambiguous, also for common
suffixes (Mihov and Maurel, "Direct Construction of Minimal Acyclic Subsequential Transducers").
"""

from collections.abc import Mapping
from dataclasses import dataclass, fields
from itertools import chain, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from lendhouse.llm.arrays import (
    to_binary_array,
    concatenate_segments,
    lengths_to_offsets,
    get_bytes_and_offsets,
)
from lendhouse.llm.tokenizing import ID_TYPE

Ids = tuple[int, ...]

# Arc keys are 256 * state + byte and must fit in 32 bits.
MAX_STATES = 2**24 - 1

# Output 0 is empty and also serves as the sentinel for non-final states.
_NOT_FINAL = 0


def compile_lexicon(entries: Mapping[bytes, Ids]) -> bytes:
    """Build and serialize the minimal transducer that maps exactly the given words to their token ids."""
    states: dict[tuple, int] = {}

    def build_state(words: list[bytes], depth: int) -> tuple[Ids, int]:
        """Return the common output prefix of `words` and the state that emits their remaining ids.

        `words` must be sorted and share their first `depth` bytes.
        """
        final_outputs = [entries[word] for word in words[:1] if len(word) == depth]
        branches = groupby(words[len(final_outputs) :], key=lambda word: word[depth])
        arcs = [
            (byte, *build_state(list(branch), depth + 1)) for byte, branch in branches
        ]
        output_prefix = tuple(
            commonprefix([*final_outputs, *(ids for _, ids, _ in arcs)])
        )
        signature = (
            final_outputs[0][len(output_prefix) :] if final_outputs else None,
            tuple(
                (byte, ids[len(output_prefix) :], target) for byte, ids, target in arcs
            ),
        )
        return output_prefix, states.setdefault(signature, len(states))

    initial_output, _ = build_state(sorted(entries), 0)
    if len(states) > MAX_STATES:
        raise ValueError(f"The lexicon needs more than {MAX_STATES} states")
    return _serialize(initial_output, list(states))


def _serialize(initial_output: Ids, states: list[tuple]) -> bytes:
    """Serialize the `Lexicon` arrays, preceded by a header of their lengths."""
    outputs: dict[Ids | None, int] = {None: _NOT_FINAL}

    def intern_output(ids: Ids | None) -> int:
        return outputs.setdefault(ids, len(outputs))

    arcs = [
        (256 * state + byte, target, intern_output(ids))
        for state, (_, outgoing_arcs) in enumerate(states)
        for byte, ids, target in outgoing_arcs
    ]
    # A trailing sentinel arc keeps every binary search result in bounds.
    arrays = [
        *zip(*arcs, (256 * len(states), 0, 0)),
        [intern_output(final) for final, _ in states],
        [intern_output(initial_output)],
    ]
    arrays += [
        lengths_to_offsets([len(ids or ()) for ids in outputs]),
        list(chain.from_iterable(filter(None, outputs))),
    ]
    return b"".join(
        np.array(values, ID_TYPE).tobytes()
        for values in ([len(array) for array in arrays], *arrays)
    )


@dataclass(frozen=True)
class Lexicon:
    """Array views into a memory-mapped file shared by all workers on a host. The last state is the initial state."""

    arc_keys: np.ndarray
    arc_targets: np.ndarray
    arc_outputs: np.ndarray
    final_outputs: np.ndarray
    opening_output: np.ndarray
    output_offsets: np.ndarray
    output_ids: np.ndarray

    @classmethod
    def map(cls, path: str) -> "Lexicon":
        lengths, content = np.split(
            np.asarray(np.memmap(path, ID_TYPE, mode="r")), [len(fields(cls))]
        )
        return cls(*np.split(content, lengths_to_offsets(lengths)[1:-1]))

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return a mask of the words found and their token ids, which are only valid where the mask is true.

        The traversal is vectorized across words and consumes one byte per step.
        """
        data, offsets = get_bytes_and_offsets(words)
        # Each word has one slot for the initial output, one per byte, and one for the final output.
        slot_offsets = offsets + 2 * np.arange(len(offsets))
        emitted = np.zeros(slot_offsets[-1], ID_TYPE)
        states = np.full(len(words), len(self.final_outputs) - 1, ID_TYPE)
        lengths = np.diff(offsets)
        is_match = np.ones(len(words), bool)

        active, depth = np.flatnonzero(lengths), 0
        while len(active):
            keys = 256 * states[active] + data[offsets[active] + depth]
            arcs = np.searchsorted(self.arc_keys, keys)
            depth += 1
            is_match[active] = self.arc_keys[arcs] == keys
            states[active] = self.arc_targets[arcs]
            emitted[slot_offsets[active] + depth] = self.arc_outputs[arcs]
            active = active[is_match[active] & (lengths[active] > depth)]

        emitted[slot_offsets[:-1]] = self.opening_output
        emitted[slot_offsets[1:] - 1] = self.final_outputs[states]
        outputs = to_binary_array(self.output_ids, self.output_offsets).take(emitted)
        return is_match & (
            self.final_outputs[states] != _NOT_FINAL
        ), concatenate_segments(outputs, slot_offsets)
