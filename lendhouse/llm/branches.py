"""N-gram counting, smoothing and scoring for one suffix tree branch, the partition handled by a single task.

`words` holds equal-length hash arrays: the target tokens, the words at lag 1, the words at lag 2, and so on. A branch
stores its distinct `token`s, its contexts ordered by length, and its entries grouped by context. An entry is a token
observed after a context, and its `code` is that token's index in `token`.

`shared` describes the few contexts that span multiple branches, starting with the empty context.
"""

from itertools import pairwise

import numpy as np
import pandas as pd

from lendhouse.llm.arrays import (
    mix64,
    lengths_to_offsets,
    index_in,
    concatenate_ranges,
    run_offsets,
    segment_sums,
    count_values,
)

Arrays = dict[str, np.ndarray]

# The hash of the empty context, and its index in every context array.
ROOT = 0

# Fixed-point resolution of score terms. Integer multiples sum exactly, regardless of aggregation order.
SCORE_UNIT = 2.0**-34


def to_fixed_point_log10(factor: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(factor) / SCORE_UNIT).astype(np.int64)


def count_branch(
    words: list[np.ndarray], shared_contexts: np.ndarray, min_count: int
) -> Arrays:
    """Count the entries of contexts that are shared or occur at least `min_count` times.

    Each context also records the index of its `suffix`.
    """
    codes, tokens = pd.factorize(words[0])
    positions = np.arange(len(codes))
    nodes = np.full(len(codes), ROOT)
    contexts = [[ROOT]]
    suffixes = [[ROOT]]
    entries = [(np.arange(len(tokens)), np.bincount(codes))]
    for lagged_words in words[1:]:
        shorter_contexts = np.concatenate(contexts)
        context_codes, context_keys = pd.factorize(
            shorter_contexts[nodes] + lagged_words[positions]
        )
        hashes = mix64(context_keys)
        context_mask = (np.bincount(context_codes) >= min_count) | (
            index_in(hashes, shared_contexts) >= 0
        )
        active_idx = np.flatnonzero(context_mask[context_codes])
        context_idx = (np.cumsum(context_mask) - 1)[context_codes[active_idx]]
        contexts.append(hashes[context_mask])
        suffixes.append(np.empty_like(contexts[-1]))
        suffixes[-1][context_idx] = nodes[active_idx]
        positions = positions[active_idx]
        nodes = len(shorter_contexts) + context_idx
        entries.append(count_values(nodes * len(tokens) + codes[positions]))
    keys, counts = map(np.concatenate, zip(*entries))
    nodes = keys // len(tokens)
    return {
        "token": tokens,
        "context": np.concatenate(contexts),
        "suffix": np.concatenate(suffixes),
        "depth": np.repeat(np.arange(len(contexts)), list(map(len, contexts))),
        "entries": np.bincount(nodes),
        "code": keys - nodes * len(tokens),
        "count": counts,
    }


def get_shared_entries(branch: Arrays, shared_contexts: np.ndarray) -> Arrays:
    """Return the branch's entries that belong to shared contexts.

    Each has its index in the branch (`place`), its context's index in `shared_contexts` (`node`) and a join `key`.
    """
    shared_idx = index_in(branch["context"], shared_contexts)
    local_idx = np.flatnonzero(shared_idx >= 0)
    entry_idx = concatenate_ranges(
        lengths_to_offsets(branch["entries"])[local_idx], branch["entries"][local_idx]
    )
    nodes = np.repeat(shared_idx[local_idx], branch["entries"][local_idx])
    return {
        "place": entry_idx,
        "node": nodes,
        "key": shared_contexts[nodes] ^ branch["token"][branch["code"][entry_idx]],
    }


class _SmoothedDistributions:
    """The smoothed distributions of a branch. Entries of shared contexts use `whole_count`, summed over all branches."""

    def __init__(self, branch: Arrays, shared: Arrays, discount: float):
        entries = branch["entries"]
        vocab_size = len(branch["token"])
        offsets = lengths_to_offsets(entries)
        shared_idx = index_in(branch["context"], shared["context"])
        self.is_shared = shared_idx >= 0
        totals = np.where(
            self.is_shared,
            shared["total"][shared_idx],
            segment_sums(branch["count"], offsets),
        )
        followers = np.where(self.is_shared, shared["followers"][shared_idx], entries)
        self.backoffs = to_fixed_point_log10(discount * followers / totals)

        self._discount = discount
        self._words = slice(vocab_size)
        self._mass = shared["total"][ROOT] + 0.5 * (shared["followers"][ROOT] + 1)
        self._levels = [
            slice(*bounds)
            for bounds in pairwise(offsets[run_offsets(branch["depth"])[1:]])
        ]
        self._totals, self._followers = (
            np.repeat(values.astype(float), entries) for values in (totals, followers)
        )
        self._counts = branch["count"].astype(float)
        self._counts[np.repeat(self.is_shared, entries)] = branch["whole_count"]
        # Index of the same token's entry in the suffix context. For the empty context, this is the token's code.
        self._shorter = (
            np.repeat(branch["suffix"] * vocab_size, entries) + branch["code"]
        )
        higher_order = self._shorter[offsets[np.searchsorted(branch["depth"], 2)] :]
        higher_order[:] = np.searchsorted(
            np.repeat(np.arange(len(entries)) * vocab_size, entries) + branch["code"],
            higher_order,
        )

    def factors(self) -> np.ndarray:
        """Return the ratio of each entry's smoothed probability to its backoff-only probability."""
        probs, ratios = np.empty((2, len(self._counts)))
        probs[self._words] = (self._counts[self._words] + 0.5) / self._mass
        ratios[self._words] = 2 * self._counts[self._words] + 1
        for level in self._levels:
            discounted = self._counts[level] - self._discount
            backoff_mass = (
                self._discount * self._followers[level] * probs[self._shorter[level]]
            )
            probs[level] = (discounted + backoff_mass) / self._totals[level]
            ratios[level] = 1 + discounted / backoff_mass
        return ratios

    def bits(self) -> np.ndarray:
        """Return each entry's leave-one-out log-likelihood gain over its suffix context, in bits."""
        loo_probs = np.empty(len(self._counts))
        loo_probs[self._words] = (self._counts[self._words] - 0.5) / (self._mass - 1)
        for level in self._levels:
            count = self._counts[level]
            backoff_mass = (
                self._discount
                * (self._followers[level] - (count == 1))
                * loo_probs[self._shorter[level]]
            )
            loo_probs[level] = (
                np.maximum(count - 1 - self._discount, 0) + backoff_mass
            ) / (self._totals[level] - 1)
        return np.log2(loo_probs / loo_probs[self._shorter])


def smooth_branch(
    branch: Arrays,
    global_counts: Arrays,
    shared: Arrays,
    discount: float,
    min_divergence: float,
) -> Arrays:
    """Compute each context's divergence in `bits`, and prune unshared contexts that do not lead to a state.

    `global_counts` has the `whole_count` of each shared-context entry, identified by `place`. The branch flagged
    `is_first` for such an entry also exports its gain for other branches to look up. For a shared context, `bits` is
    only this branch's contribution. Entries store counts, which take far less space than the gains derived from them.
    """
    shared_entries = get_shared_entries(branch, shared["context"])
    order = np.argsort(global_counts["place"])
    whole_counts = global_counts["whole_count"][order]
    first_idx = np.flatnonzero(global_counts["is_first"][order])
    smoothed = _SmoothedDistributions(
        branch | {"whole_count": whole_counts}, shared, discount
    )

    divergence = segment_sums(
        branch["count"] * smoothed.bits(), lengths_to_offsets(branch["entries"])
    )
    context_mask = (divergence >= min_divergence) | smoothed.is_shared
    for _ in range(branch["depth"][-1]):
        context_mask[branch["suffix"][context_mask]] = True
    entry_mask = np.repeat(context_mask, branch["entries"])
    exported_idx = shared_entries["place"][first_idx]
    return {
        "token": branch["token"],
        "context": branch["context"][context_mask],
        "suffix": (np.cumsum(context_mask) - 1)[branch["suffix"][context_mask]],
        "depth": branch["depth"][context_mask],
        "entries": branch["entries"][context_mask],
        "code": branch["code"][entry_mask],
        "count": branch["count"][entry_mask],
        "whole_count": whole_counts,
        "bits": divergence[context_mask],
        "listed_key": shared_entries["key"][first_idx],
        "listed_depth": np.repeat(branch["depth"], branch["entries"])[exported_idx],
        "listed_gain": to_fixed_point_log10(smoothed.factors()[exported_idx]),
    }


class BranchScorer:
    """Scores tokens against a smoothed branch and all shared contexts."""

    def __init__(
        self, branch: Arrays, shared: Arrays, discount: float, min_divergence: float
    ):
        smoothed = _SmoothedDistributions(branch, shared, discount)
        vocab_size = len(branch["token"])
        is_local = ~smoothed.is_shared
        gains = to_fixed_point_log10(smoothed.factors())
        self._shared_contexts = shared["context"]
        self._tokens = pd.Index(branch["token"])
        self._contexts = pd.Index(
            np.concatenate([shared["context"], branch["context"][is_local]])
        )
        nodes = np.repeat(
            self._contexts.get_indexer(branch["context"]), branch["entries"]
        )
        self._entries = pd.Index(
            self._keys(nodes[vocab_size:], branch["code"][vocab_size:])
        )
        # Each array ends with a sentinel for failed lookups (index -1).
        self._is_state = np.concatenate(
            [shared["is_state"], branch["bits"][is_local] >= min_divergence, [False]]
        )
        self._backoffs = np.concatenate(
            [shared["backoff"], smoothed.backoffs[is_local], [0]]
        )
        self._base_gains = np.append(gains[:vocab_size], 0)
        self._gains = np.append(gains[vocab_size:], 0)

    def terms(
        self, tokens: np.ndarray, max_depths: np.ndarray, contexts: list[np.ndarray]
    ) -> tuple[Arrays, np.ndarray, np.ndarray]:
        """Return partial scores per token, plus the sorted token positions and entry keys to look up in other branches.

        For each depth from 1, `contexts` has the context hashes of tokens whose `max_depths` value is at least that depth.
        """
        codes = self._tokens.get_indexer(tokens)
        base_scores = self._base_gains[codes]
        unknown = np.flatnonzero(codes < 0)
        has_state = np.zeros(len(codes), bool)
        scores = base_scores.copy()
        lookup_positions = [unknown]
        keys = [tokens[unknown]]
        for depth, hashes in reversed(list(enumerate(contexts, 1))):
            positions = np.flatnonzero(max_depths >= depth)
            nodes = self._contexts.get_indexer(hashes)
            active_idx = np.flatnonzero(has_state[positions] | self._is_state[nodes])
            positions = positions[active_idx]
            nodes = nodes[active_idx]
            entry_idx = self._entries.get_indexer(self._keys(nodes, codes[positions]))
            has_state[positions] = True
            scores[positions] += self._backoffs[nodes] + self._gains[entry_idx]
            missing = np.flatnonzero(
                (entry_idx < 0) & (nodes < len(self._shared_contexts))
            )
            lookup_positions.append(positions[missing])
            keys.append(
                self._shared_contexts[nodes[missing]] ^ tokens[lookup_positions[-1]]
            )
        order = np.argsort(np.concatenate(lookup_positions), kind="stable")
        per_token = {"n_known": codes >= 0, "base_score": base_scores, "score": scores}
        return (
            per_token,
            np.concatenate(lookup_positions)[order],
            np.concatenate(keys)[order],
        )

    def _keys(self, nodes: np.ndarray, codes: np.ndarray) -> np.ndarray:
        return mix64(nodes * (len(self._tokens) + 1) + codes)
