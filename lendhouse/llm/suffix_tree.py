"""Language-model scoring with a probabilistic suffix tree (Ron, Singer and Tishby, "The Power of Amnesia").

Tokens are words, with A to Z lowercased, plus one end token per text. They are identified by 64-bit hashes.

The tree grows with the corpus and has no size limit, so it is stored in tables. A token's log probability is summed
along the path from the empty context to its state: each context adds its `backoff`, plus a `gain` if the token was
seen after it.

The tree is partitioned into branches of bounded size. Each token is shuffled once, to the branch that holds all its
contexts. Only entries of shared contexts, which span several branches, are aggregated and joined across branches.
A shuffled token is far larger than its text, so branches are processed in successive groups (waves), each of which
releases its shuffle files.

Spark converts array columns element by element at every step, but copies binary values in bulk. Long arrays that only
NumPy reads are therefore stored as binary columns.
"""

import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    shiftright,
    when,
    zeroifnull,
)

from lendhouse.llm.arrays import (
    to_binary_array,
    mix64,
    lengths_to_offsets,
    index_in,
    get_bytes_and_offsets,
    run_offsets,
    segment_sums,
)
from lendhouse.llm.branches import (
    ROOT,
    SCORE_UNIT,
    Arrays,
    BranchScorer,
    count_branch,
    to_fixed_point_log10,
    get_shared_entries,
    smooth_branch,
)
from lendhouse.llm.columns import sanitized_text
from lendhouse.llm.words import TextSegments, split_words
from lendhouse.llm.workers import BLOCK_ROWS, map_text_blocks, with_memory_reuse
from lendhouse.operators.tables import union_all
from lendhouse.runtime import discard, materialize, shuffles_released

_SCORE_COLUMNS = ("n_known", "base_score", "score")
_BLOCK_COLUMNS = ("n_tokens", "hashes", "low", "high")
_COUNT_COLUMNS = ("token", "context", "suffix", "depth", "entries", "code", "count")
_SHARED_SUM_COLUMNS = ("place", "whole_count", "is_first")
_SMOOTHED_COLUMNS = (*_COUNT_COLUMNS, "whole_count", "bits")
_LISTED_COLUMNS = ("listed_key", "listed_depth", "listed_gain")

# Element dtypes of the binary columns. Numbered columns, such as `word_2`, are looked up without the number.
_BINARY_COLUMN_DTYPES = {
    **dict.fromkeys(
        (
            "hashes",
            "token",
            "word_",
            "context_",
            "key",
            "whole_count",
            "base_score",
            "score",
        ),
        np.int64,
    ),
    **dict.fromkeys(("code", "count", "place", "node", "n_known"), np.int32),
    **dict.fromkeys(("row", "asking", "reach", "low"), np.uint16),
    "high": np.uint8,
    "is_first": np.bool_,
}

_TOKENS_PER_BRANCH = 500_000
_BRANCHES_PER_BUCKET = 4
# Task startup is expensive relative to processing a branch, so each task handles up to this many in sequence.
_GROUPS_PER_TASK = 4
# Wave count and wave size grow at the same rate until the count reaches this limit. Each wave rescans the tokens.
_MAX_WAVES = 8
_TOKENS_OF_ONE_WAVE = 2_000_000
_FILTER_WORDS = 2**19

_ZSTD_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}
# 1 MB row groups let each wave skip rows that belong to other waves.
_DATA_SKIPPING_OPTIONS = _ZSTD_OPTIONS | {
    "parquet.block.size": str(2**20),
    "parquet.page.size.row.check.min": "1",
}


@dataclass(frozen=True)
class SuffixTreeConfig:
    """Context pruning and smoothing settings.

    A context of up to `max_depth` tokens must occur at least `min_count` times. It is kept if its next-token
    distribution diverges from that of its suffix by at least `min_divergence` bits, summed over its occurrences.
    Divergence uses leave-one-out counts, since otherwise every sparse context would appear to diverge. The `discount`
    is subtracted from each count and redistributed according to the suffix's distribution.

    `min_share` does not affect scores. Contexts with at least that share of all tokens are broadcast, so that the
    tree can be partitioned evenly.
    """

    max_depth: int = 4
    min_share: float = 2e-5
    min_count: int = 8
    min_divergence: float = 16.0
    discount: float = 0.9

    def __post_init__(self):
        if self.min_count < 2 or not 0 < self.discount < 1 or self.min_share <= 0:
            raise ValueError("Need min_count >= 2, 0 < discount < 1 and min_share > 0")

    def broadcast_floor(self, num_tokens: int) -> float:
        return max(self.min_count, self.min_share * num_tokens / 2)


class _TokenSelection(NamedTuple):
    """A subset of a block's tokens, at the sorted positions `at`. Their one-word contexts are `contexts[numbers]`."""

    at: np.ndarray
    numbers: np.ndarray
    contexts: np.ndarray


class _TokenBlock:
    """A decoded row from `_materialize_blocks`. Tokens are addressed by their position in the code array."""

    def __init__(self, row: pa.RecordBatch, max_depth: int):
        lengths, self._hashes, low, high = _decode_columns(row, _BLOCK_COLUMNS).values()
        self._codes = (
            np.left_shift(
                high.view(np.min_scalar_type(len(self._hashes) >> 16)),
                16,
                dtype=np.uint32,
            )
            | low
        )
        self._offsets = lengths_to_offsets(lengths + max(max_depth, 1))
        self.n_tokens = lengths.sum()
        self.depths = range(1, max_depth + 1)

    def of_wave(self, wave: int, num_waves: int) -> _TokenSelection:
        return self._after(_fast_mod(mix64(self._hashes), num_waves) == wave)

    def after_frequent_words(self, min_count: float) -> _TokenSelection:
        """Select the tokens that follow a word occurring at least `min_count` times in the block."""
        return self._after(
            np.bincount(self._codes, minlength=len(self._hashes)) >= min_count
        )

    def rows(self, at: np.ndarray) -> np.ndarray:
        """Return the row index of the text containing each token. The positions in `at` must be sorted."""
        return np.repeat(
            np.arange(len(self._offsets) - 1),
            np.diff(np.searchsorted(at, self._offsets)),
        )

    def words(self, at: np.ndarray, distance: int) -> np.ndarray:
        """Return the hash of the word `distance` positions before each token."""
        return self._hashes.take(self._codes.take(at - distance))

    def contexts(self, at: np.ndarray, depth: int, suffixes: np.ndarray) -> np.ndarray:
        """Compute each token's context hash at `depth` from its context hash at `depth - 1`."""
        return mix64(suffixes + self.words(at, depth))

    def _after(self, word_mask: np.ndarray) -> _TokenSelection:
        """Select the tokens that follow the given words. None follows an end or padding, the last two codes."""
        word_mask = np.append(word_mask[:-2], [False, False])
        word_codes = np.flatnonzero(word_mask)
        word_positions = np.flatnonzero(word_mask.take(self._codes))
        context_indices = np.empty(len(word_mask), np.int64)
        context_indices[word_codes] = np.arange(len(word_codes))
        return _TokenSelection(
            word_positions + 1,
            context_indices.take(self._codes.take(word_positions)),
            mix64(self._hashes[word_codes]),
        )


@dataclass(frozen=True)
class BranchLayout:
    """Partitioning of tokens into branches. A token's wave is determined by the preceding word.

    Each frequent context gets a range of slots in its wave, roughly one per token, which contains the ranges of the
    contexts that extend it. The first `widths` slots are for tokens with no longer frequent context, which are
    assigned by the hash of their shortest rare context. All occurrences of a rare context are therefore co-located,
    and are too few to cause skew. A branch is `size` consecutive slots, and `branches` is the branch count per wave.
    """

    contexts: np.ndarray
    starts: np.ndarray
    widths: np.ndarray
    is_shared: np.ndarray
    size: int
    branches: list[int]

    @cached_property
    def shared_contexts(self) -> np.ndarray:
        return self.contexts[self.is_shared]

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.contexts)

    def deal(self, block: _TokenBlock, wave: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a block's token positions for a wave and their branch ids, set by the shortest non-shared context."""
        positions, context_indices, contexts = block.of_wave(wave, len(self.branches))
        branch_ids, pending, nodes = (
            np.empty_like(positions),
            np.arange(len(positions)),
            ROOT,
        )
        for depth in block.depths:
            if depth == 1:
                branch_ids, nodes = (
                    per_word.take(context_indices)
                    for per_word in self._descend(nodes, contexts)
                )
            else:
                contexts = block.contexts(
                    positions[pending], depth, self.contexts[nodes]
                )
                branch_ids[pending], nodes = self._descend(nodes, contexts)
            shared_indices = np.flatnonzero(nodes != ROOT)
            pending, nodes = pending[shared_indices], nodes[shared_indices]
        branch_ids[pending] = self._branch(nodes, mix64(pending))
        return positions, branch_ids

    def _descend(
        self, suffix_nodes: np.ndarray | int, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each context's branch id and node index (0 unless shared), given the node index of its suffix."""
        nodes = np.maximum(self._index.get_indexer(contexts), ROOT)
        # A frequent context has a higher node index than its suffix.
        return (
            self._branch(np.maximum(nodes, suffix_nodes), contexts),
            nodes * self.is_shared[nodes],
        )

    def _branch(self, nodes: np.ndarray | int, hashes: np.ndarray) -> np.ndarray:
        return (self.starts[nodes] + np.abs(hashes) % self.widths[nodes]) // self.size


@dataclass(frozen=True)
class BroadcastIndex:
    """The size-bounded part of a model that is broadcast to every task.

    `shared` holds the frequent contexts that span several branches. `state_filter` is a bitmap whose length is a power
    of two, with a bit set for each state and its suffixes. If a context's bit is clear, neither it nor its extensions
    need a lookup. A set bit may be a false positive, which the branch lookup resolves.
    """

    layout: BranchLayout
    shared: Arrays
    state_filter: np.ndarray

    def may_lead_to_state(self, contexts: np.ndarray) -> np.ndarray:
        return (
            self.state_filter[(contexts >> 6) & (len(self.state_filter) - 1)]
            >> (contexts & 63)
            & 1
            == 1
        )


@dataclass(frozen=True)
class SuffixTreeModel:
    """A fitted suffix tree, stored as one table per wave with one row per branch.

    `states` holds each state's `context`. `gains` holds the `depth` and `gain` of each shared-context entry, whose
    `key` is the XOR of the context and token hashes. `unseen_score` is the score of an out-of-vocabulary token.
    """

    growth: SuffixTreeConfig
    train_tokens: int
    unseen_score: float
    waves: list[DataFrame]
    states: DataFrame
    gains: DataFrame
    shortcuts: BroadcastIndex


def fit_suffix_tree(
    docs: DataFrame, config: SuffixTreeConfig = SuffixTreeConfig()
) -> SuffixTreeModel:
    """Fit a suffix tree on every token of every text, including duplicates. A null or empty text is one end token."""
    spark = docs.sparkSession
    with shuffles_released(spark):
        blocks = _materialize_blocks(
            docs.select(lit(None).alias("doc_id"), "text"), config
        )
        frequent, num_tokens = _find_frequent_contexts(blocks, config)
        layout = _plan_branch_layout(
            frequent, num_tokens, spark.sparkContext.defaultParallelism
        )
        layout_broadcast = spark.sparkContext.broadcast(layout)
        wave_ids = range(len(layout.branches))
        counts_by_wave = [
            materialize(
                _count_contexts(blocks, layout_broadcast, config, wave), **_ZSTD_OPTIONS
            )
            for wave in wave_ids
        ]
        discard(blocks)

        shared_sums = materialize(
            _sum_shared_entries(counts_by_wave, layout_broadcast).sortWithinPartitions(
                "wave"
            ),
            **_DATA_SKIPPING_OPTIONS,
        )
        shared = _shared_contexts(shared_sums, layout, config)
        waves = []
        shared_broadcast = spark.sparkContext.broadcast(shared)
        for wave, counts in enumerate(counts_by_wave):
            wave_sums = shared_sums.where(col("wave") == wave)
            waves.append(
                materialize(
                    _smooth_branches(
                        counts,
                        wave_sums,
                        shared_broadcast,
                        config,
                        layout.branches[wave],
                    ),
                    **_ZSTD_OPTIONS,
                )
            )
            discard(counts)
        discard(shared_sums)

        tree = union_all(*waves).coalesce(
            _compute_task_count(docs, max(layout.branches))
        )
        states = _select_states(tree, config)
        shared_df = broadcast(
            spark.createDataFrame(pa.table({"context": shared["context"]}))
        )
        is_state = np.isin(
            shared["context"],
            _collect_arrays(states.join(shared_df, "context", "semi"))["context"],
        )
        broadcast_index = BroadcastIndex(
            layout, shared | {"is_state": is_state}, _build_state_filter(tree)
        )
    gains = tree.select(inline(arrays_zip(*_LISTED_COLUMNS))).toDF(
        "key", "depth", "gain"
    )
    unseen_score = float(np.log10(1 / (2 * num_tokens + shared["followers"][ROOT] + 1)))
    return SuffixTreeModel(
        config, num_tokens, unseen_score, waves, states, gains, broadcast_index
    )


def score_documents(docs: DataFrame, model: SuffixTreeModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` per row. A null or empty text is one end token.

    `score` is the log10 probability of the text, with each token predicted by the longest state that precedes it.
    `base_score` uses only the empty context: (c + 0.5) / (N + 0.5 * (V + 1)) for a token seen c times among N training
    tokens with vocabulary size V. `n_known` counts the tokens with c > 0. Without training tokens both scores are 0.
    """
    broadcast_index = docs.sparkSession.sparkContext.broadcast(model.shortcuts)
    with shuffles_released(docs.sparkSession):
        blocks = _materialize_blocks(docs, model.growth)
        wave_ids = range(len(model.waves))
        num_cores = docs.sparkSession.sparkContext.defaultParallelism
        num_tasks = _compute_task_count(
            blocks,
            max(
                _count_tokens(blocks) // (len(wave_ids) * _TOKENS_PER_BRANCH) + 1,
                num_cores,
            ),
        )
        terms_by_wave = [
            materialize(
                _compute_score_terms(
                    blocks.coalesce(num_tasks), model, broadcast_index, wave
                ),
                **_ZSTD_OPTIONS,
            )
            for wave in wave_ids
        ]
    terms = union_all(*terms_by_wave).coalesce(num_tasks)
    texts = blocks.select(
        "block", posexplode(arrays_zip("doc_id", "n_tokens")).alias("row", "text")
    )

    lookup_keys = terms.where(col("key").isNotNull()).select("block", "row", "key")
    shared_terms = lookup_keys.join(model.gains, "key").select(
        "block",
        "row",
        (col("depth") == 0).cast("long").alias("n_known"),
        when(col("depth") == 0, col("gain")).alias("base_score"),
        col("gain").alias("score"),
    )
    all_terms = union_all(
        texts.select("block", "row", "text.*"),
        terms.where(col("key").isNull()),
        shared_terms,
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("n_tokens", *_SCORE_COLUMNS)]
    doc_totals = all_terms.groupBy("block", "row").agg(
        F.max("doc_id").alias("doc_id"), *sum_exprs
    )
    unseen_baseline = col("n_tokens") * model.unseen_score
    scores = [
        (unseen_baseline + col(name) * SCORE_UNIT).alias(name)
        for name in ("base_score", "score")
    ]
    return doc_totals.select("doc_id", "n_tokens", "n_known", *scores)


def _tokens(texts: pa.Array, prefix_length: int) -> TextSegments:
    """Encode each text as `prefix_length` markers that do not count as tokens, then its words and an end token.

    The prefix is padding followed by a start marker, so no context crosses a text boundary. Start, end and padding are
    the last dictionary entries. They cannot collide with a word: start and end are line feeds, and padding is a space.
    """
    words = split_words(pc.ascii_lower(texts))
    dictionary = pa.concat_arrays(
        [words.distinct, pa.array(["\n", "\n", " "], words.distinct.type)]
    )
    start_code, end_code, pad_code = range(len(words.distinct), len(dictionary))
    insert_positions = np.column_stack(
        [*[words.offsets[:-1]] * prefix_length, words.offsets[1:]]
    ).ravel()
    padded_codes = np.insert(
        words.codes.astype(np.uint32),
        insert_positions,
        np.tile([*[pad_code] * (prefix_length - 1), start_code, end_code], len(texts)),
    )
    return TextSegments(
        dictionary, padded_codes, lengths_to_offsets(words.counts + prefix_length + 1)
    )


def _materialize_blocks(docs: DataFrame, config: SuffixTreeConfig) -> DataFrame:
    """Tokenize and materialize the texts once for all waves. Each `block` is dictionary-encoded against its `hashes`.

    The `low` 16 bits of the codes are stored separately from the mostly zero `high` bits, so both decompress quickly.
    """
    prefix_length = max(config.max_depth, 1)

    def tokenize_block(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(block["text"], prefix_length)
        doc_columns = {
            "doc_id": block["doc_id"],
            "n_tokens": tokens.counts - prefix_length,
        }
        high = (
            (tokens.codes >> 16)
            .astype(np.min_scalar_type(len(tokens.hashes) >> 16))
            .view(np.uint8)
        )
        yield pa.record_batch(
            _encode_single_row(
                doc_columns
                | {"hashes": tokens.hashes, "low": tokens.codes & 0xFFFF, "high": high}
            )
        )

    texts = docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
    blocks = map_text_blocks(
        texts, tokenize_block, _build_array_schema("doc_id", *_BLOCK_COLUMNS)
    )
    return materialize(
        blocks.withColumn("block", monotonically_increasing_id()), **_ZSTD_OPTIONS
    )


def _count_tokens(blocks: DataFrame) -> int:
    return (
        blocks.select(explode("n_tokens").alias("n"))
        .agg(zeroifnull(F.sum("n")))
        .first()[0]
    )


def _find_frequent_contexts(
    blocks: DataFrame, config: SuffixTreeConfig
) -> tuple[Arrays, int]:
    """Return a superset of the contexts reaching `min_share` (at most 2 / `min_share` per depth) and the token count.

    Each block emits the contexts that reach half of `min_share` locally. A context is thus undercounted by less than
    half of `min_share`, so the aggregated count of a frequent context exceeds that half, as does that of its suffix.
    """

    def count_frequent_per_block(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in _iter_single_rows(batches):
            block = _TokenBlock(row, config.max_depth)
            threshold = config.min_share / 2 * block.n_tokens
            positions, codes, hashes = block.after_frequent_words(threshold)
            suffixes = np.full(len(positions), ROOT)
            for depth in block.depths:
                if depth > 1:
                    codes, hashes = pd.factorize(
                        block.contexts(positions, depth, suffixes)
                    )
                counts = np.bincount(codes)
                suffix_by_code = np.empty_like(hashes)
                suffix_by_code[codes] = suffixes
                frequent_codes = np.flatnonzero(counts >= threshold)
                keep_indices = np.flatnonzero((counts >= threshold)[codes])
                columns = {
                    "context": hashes[frequent_codes],
                    "suffix": suffix_by_code[frequent_codes],
                    "count": counts[frequent_codes],
                }
                yield pa.record_batch(
                    {"depth": np.full(len(frequent_codes), depth)} | columns
                )
                positions = positions[keep_indices]
                suffixes = hashes[codes[keep_indices]]

    num_tokens = _count_tokens(blocks)
    partial_counts = blocks.mapInArrow(
        count_frequent_per_block, "depth long, context long, suffix long, count long"
    )
    total_counts = partial_counts.groupBy("depth", "context", "suffix").agg(
        F.sum("count").alias("count")
    )
    frequent_df = total_counts.where(
        (col("depth") > 0) & (col("count") >= config.broadcast_floor(num_tokens))
    )
    frequent_table = frequent_df.toArrow().sort_by(
        [("depth", "ascending"), ("context", "ascending")]
    )
    root = {"depth": 0, "context": ROOT, "suffix": ROOT, "count": num_tokens}
    return {
        name: np.concatenate([[value], frequent_table[name].to_numpy()])
        for name, value in root.items()
    }, num_tokens


def _plan_branch_layout(
    frequent: Arrays, num_tokens: int, num_cores: int
) -> BranchLayout:
    """Partition the tree by the estimated context counts, with at least one branch per core in each wave."""
    num_waves = min(
        max(math.ceil(math.sqrt(num_tokens / _TOKENS_OF_ONE_WAVE)), 1), _MAX_WAVES
    )
    branch_size = min(num_tokens // (num_waves * num_cores) + 1, _TOKENS_PER_BRANCH)
    contexts = frequent["context"]
    parents = index_in(frequent["suffix"], frequent["context"])
    widths = frequent["count"].copy()
    np.subtract.at(widths, parents[1:], frequent["count"][1:])
    widths[ROOT] //= num_waves
    widths = np.maximum(widths, 1)
    subtree_sizes = widths.copy()
    for node in reversed(range(1, len(contexts))):
        subtree_sizes[parents[node]] += subtree_sizes[node]

    starts = np.zeros_like(widths)
    node_ends = widths.copy()
    wave_ends = np.full(num_waves, widths[ROOT])
    for node in range(1, len(contexts)):
        ends, end_index = (
            (wave_ends, contexts[node] % num_waves)
            if parents[node] == ROOT
            else (node_ends, parents[node])
        )
        starts[node] = ends[end_index]
        node_ends[node] += starts[node]
        ends[end_index] += subtree_sizes[node]
    is_shared = (
        starts // branch_size != (starts + subtree_sizes - 1) // branch_size
    ) | (frequent["depth"] == 0)
    return BranchLayout(
        contexts,
        starts,
        widths,
        is_shared,
        branch_size,
        (-(-wave_ends // branch_size)).tolist(),
    )


def _count_contexts(
    blocks: DataFrame, layout: Broadcast, config: SuffixTreeConfig, wave: int
) -> DataFrame:
    """Return one row per branch of a wave, with its contexts and their next-token counts."""
    word_columns = [f"word_{distance}" for distance in range(config.max_depth + 1)]

    def partition_by_branch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in _iter_single_rows(batches):
            block = _TokenBlock(row, config.max_depth)
            positions, branch_ids = layout.value.deal(block, wave)
            branches, order, offsets = _group_indices(branch_ids)
            positions = positions[order]
            words = {
                name: block.words(positions, distance)
                for distance, name in enumerate(word_columns)
            }
            yield pa.record_batch(
                {"branch": branches} | _encode_columns(words, offsets)
            )

    def count_next_tokens(rows: pa.Table) -> pa.Table:
        counts = count_branch(
            list(_decode_columns(rows, word_columns).values()),
            layout.value.shared_contexts,
            config.min_count,
        )
        return pa.table({"branch": rows["branch"][:1]} | _encode_single_row(counts))

    num_tasks = _compute_task_count(blocks, layout.value.branches[wave])
    branch_tokens = (
        blocks.drop("doc_id")
        .coalesce(num_tasks)
        .mapInArrow(
            partition_by_branch, f"branch int, {_build_array_schema(*word_columns)}"
        )
    )
    by_branch = branch_tokens.repartitionById(num_tasks, "branch").groupBy("branch")
    return by_branch.applyInArrow(
        count_next_tokens, f"branch int, {_build_array_schema(*_COUNT_COLUMNS)}"
    )


def _sum_shared_entries(
    counts_by_wave: list[DataFrame], layout: Broadcast
) -> DataFrame:
    """Return each branch's shared-context entries, with their local index (`place`) and global total (`whole_count`).

    Entries are bucketed by key. Each branch emits an entry only once, so no key can skew a bucket.
    """
    num_buckets = max(
        sum(layout.value.branches) // _BRANCHES_PER_BUCKET, *layout.value.branches
    )

    def partition_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_single_rows(batches):
            branch = _decode_columns(row, _COUNT_COLUMNS)
            entries = get_shared_entries(branch, layout.value.shared_contexts)
            entries["count"] = branch["count"][entries["place"]]
            bucket_ids, order, offsets = _group_indices(
                _fast_mod(entries["key"], num_buckets)
            )
            source_columns = {
                name: pa.repeat(row[name][0], len(bucket_ids))
                for name in ("wave", "branch")
            }
            entry_columns = _encode_columns(
                {name: values[order] for name, values in entries.items()}, offsets
            )
            yield pa.record_batch(
                {"bucket": bucket_ids} | source_columns | entry_columns
            )

    def sum_by_key(rows: pa.Table) -> pa.Table:
        keys, counts = _decode_columns(rows, ("key", "count")).values()
        # Codes are assigned in order of first appearance.
        codes, _ = pd.factorize(keys)
        is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
        sums = _encode_columns(
            {"whole_count": _sum_by_group(codes, counts)[codes], "is_first": is_first},
            _offsets(rows, "key"),
        )
        return pa.table(
            {name: rows[name] for name in ("wave", "branch", "place", "node")} | sums
        )

    branches = union_all(
        *[df.withColumn("wave", lit(wave)) for wave, df in enumerate(counts_by_wave)]
    )
    passthrough_schema = f"wave int, branch int, {_build_array_schema('place', 'node')}"
    num_tasks = _compute_task_count(branches, num_buckets)
    bucketed_entries = branches.coalesce(num_tasks).mapInArrow(
        partition_by_key,
        f"bucket int, {passthrough_schema}, {_build_array_schema('key', 'count')}",
    )
    by_bucket = bucketed_entries.repartitionById(num_tasks, "bucket").groupBy("bucket")
    return by_bucket.applyInArrow(
        sum_by_key,
        f"{passthrough_schema}, {_build_array_schema('whole_count', 'is_first')}",
    )


def _shared_contexts(
    shared_sums: DataFrame, layout: BranchLayout, config: SuffixTreeConfig
) -> Arrays:
    """Compute each shared context's `backoff`, `total` next-token count and distinct next-token count (`followers`)."""

    def aggregate_by_node(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in with_memory_reuse(batches):
            nodes, counts, is_first = _decode_columns(
                batch, batch.schema.names
            ).values()
            totals = _sum_by_group(nodes[is_first], counts[is_first])
            distinct_counts = np.bincount(nodes[is_first])
            seen_nodes = np.flatnonzero(distinct_counts)
            yield pa.record_batch(
                {
                    "node": seen_nodes,
                    "total": totals[seen_nodes],
                    "followers": distinct_counts[seen_nodes],
                }
            )

    partial_sums = shared_sums.select("node", "whole_count", "is_first").mapInArrow(
        aggregate_by_node, "node long, total long, followers long"
    )
    node_sums = partial_sums.groupBy("node").agg(
        F.sum("total").alias("total"), F.sum("followers").alias("followers")
    )
    stats, (total, followers, backoff) = _collect_arrays(node_sums), np.zeros(
        (3, len(layout.shared_contexts)), np.int64
    )
    total[stats["node"]], followers[stats["node"]] = stats["total"], stats["followers"]
    backoff[1:] = to_fixed_point_log10(config.discount * followers[1:] / total[1:])
    return {
        "context": layout.shared_contexts,
        "total": total,
        "followers": followers,
        "backoff": backoff,
    }


def _smooth_branches(
    counts: DataFrame,
    shared_sums: DataFrame,
    shared: Broadcast,
    config: SuffixTreeConfig,
    num_branches: int,
) -> DataFrame:
    def smooth(row: pa.Table, sums: pa.Table) -> pa.Table:
        branch = _decode_columns(row, _COUNT_COLUMNS)
        global_counts = _decode_columns(sums, _SHARED_SUM_COLUMNS)
        smoothed = smooth_branch(
            branch, global_counts, shared.value, config.discount, config.min_divergence
        )
        return pa.table({"branch": row["branch"]} | _encode_single_row(smoothed))

    inputs = counts, shared_sums.select("branch", *_SHARED_SUM_COLUMNS)
    grouped_counts, grouped_sums = (
        df.repartitionById(_compute_task_count(counts, num_branches), "branch").groupBy(
            "branch"
        )
        for df in inputs
    )
    return grouped_counts.cogroup(grouped_sums).applyInArrow(
        smooth,
        f"branch int, {_build_array_schema(*_SMOOTHED_COLUMNS, *_LISTED_COLUMNS)}",
    )


def _select_states(tree: DataFrame, config: SuffixTreeConfig) -> DataFrame:
    """Return the non-root contexts whose total divergence is at least `min_divergence`."""
    partial_divergences = tree.select(inline(arrays_zip("context", "bits"))).where(
        col("context") != ROOT
    )
    divergences = partial_divergences.groupBy("context").agg(
        F.sum("bits").alias("bits")
    )
    return divergences.where(col("bits") >= config.min_divergence).select("context")


def _build_state_filter(tree: DataFrame) -> np.ndarray:
    contexts = tree.select(explode("context").alias("context"))
    word_index = pmod(shiftright("context", 6), lit(_FILTER_WORDS)).alias("word")
    nonzero_words = _collect_arrays(
        contexts.groupBy(word_index).agg(
            expr("bit_or(shiftleft(1L, int(context & 63))) AS bits")
        )
    )
    bitmap = np.zeros(_FILTER_WORDS, np.int64)
    bitmap[nonzero_words["word"]] = nonzero_words["bits"]
    return bitmap


def _compute_score_terms(
    blocks: DataFrame, model: SuffixTreeModel, shortcuts: Broadcast, wave: int
) -> DataFrame:
    """Score one wave. Each output row has either partial sums or a `key` to look up, for the text at (`block`, `row`)."""
    config = model.growth
    token_columns = [
        "row",
        "token",
        "reach",
        *(f"context_{depth}" for depth in range(1, config.max_depth + 1)),
    ]

    def partition_by_branch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Group tokens by branch, along with the contexts that pass the state filter. `reach` is their maximum depth."""
        for row in _iter_single_rows(batches):
            block = _TokenBlock(row, config.max_depth)
            positions, branch_ids = shortcuts.value.layout.deal(block, wave)
            branches, order, offsets = _group_indices(branch_ids)
            tokens = {
                "row": block.rows(positions)[order],
                "token": block.words(positions, 0)[order],
                "reach": np.zeros_like(positions),
            }
            positions, active, hashes, contexts = (
                positions[order],
                np.arange(len(positions)),
                np.full(len(positions), ROOT),
                {},
            )
            for depth in block.depths:
                hashes = block.contexts(positions[active], depth, hashes)
                keep_indices = np.flatnonzero(shortcuts.value.may_lead_to_state(hashes))
                active = active[keep_indices]
                hashes = hashes[keep_indices]
                tokens["reach"][active] = depth
                contexts |= _encode_columns(
                    {f"context_{depth}": hashes}, np.searchsorted(active, offsets)
                )
            id_columns = {
                "block": pa.repeat(row["block"][0], len(branches)),
                "branch": branches,
            }
            yield pa.record_batch(
                id_columns | _encode_columns(tokens, offsets) | contexts
            )

    def score_batch(
        token_batch: pa.RecordBatch, scorer: BranchScorer
    ) -> pa.RecordBatch:
        """Score tokens and pre-aggregate, so that one sum per text is shuffled instead of one term per token."""
        (rows, tokens, depths, *contexts), offsets = _decode_columns(
            token_batch, token_columns
        ).values(), _offsets(token_batch, "row")
        scores, lookup_indices, keys = scorer.terms(tokens, depths, contexts)
        text_offsets = run_offsets(
            np.repeat(np.arange(len(token_batch)) * BLOCK_ROWS, np.diff(offsets)) + rows
        )
        sums = {"row": rows[text_offsets[:-1]]} | {
            name: segment_sums(scores[name], text_offsets) for name in _SCORE_COLUMNS
        }
        lookup_columns = _encode_columns(
            {"asking": rows[lookup_indices], "key": keys},
            np.searchsorted(lookup_indices, offsets),
        )
        return pa.record_batch(
            {"block": token_batch["block"]}
            | _encode_columns(sums, np.searchsorted(text_offsets, offsets))
            | lookup_columns
        )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Score each branch's tokens. Its model row comes first, but is absent if the branch had no training tokens."""
        for _, branch_batches in groupby(
            _iter_branch_batches(batches), key=lambda batch: batch["branch"][0].as_py()
        ):
            scorer, shared = None, shortcuts.value.shared
            for batch in branch_batches:
                model_row = batch[: batch["block"].null_count]
                token_batch = batch[batch["block"].null_count :]
                scorer = scorer or BranchScorer(
                    _decode_columns(model_row, _SMOOTHED_COLUMNS),
                    shared,
                    config.discount,
                    config.min_divergence,
                )
                yield score_batch(token_batch, scorer)

    def sum_by_text(block_scores: pa.Table) -> pa.Table:
        terms = _decode_columns(block_scores, block_scores.schema.names[1:])
        text_indices = np.flatnonzero(np.bincount(terms["row"]))
        sums = {
            name: _sum_by_group(terms["row"], terms[name])[text_indices]
            for name in _SCORE_COLUMNS
        }
        sums_and_lookups = {"row": text_indices} | sums, {
            "row": terms["asking"].astype(np.int64),
            "key": terms["key"],
        }
        rows = pa.concat_tables(
            map(pa.table, sums_and_lookups), promote_options="default"
        )
        return rows.append_column(
            "block", pa.repeat(block_scores["block"][0], len(rows))
        )

    num_tasks = _compute_task_count(blocks, model.shortcuts.layout.branches[wave])
    branch_tokens = blocks.drop("doc_id").mapInArrow(
        partition_by_branch,
        f"block long, branch int, {_build_array_schema(*token_columns)}",
    )
    model_and_tokens = union_all(
        model.waves[wave].drop(*_LISTED_COLUMNS), branch_tokens
    )
    by_branch = model_and_tokens.repartitionById(
        num_tasks, "branch"
    ).sortWithinPartitions("branch", "block")
    partial_scores = by_branch.mapInArrow(
        score_partition,
        f"block long, {_build_array_schema('row', *_SCORE_COLUMNS, 'asking', 'key')}",
    )
    schema = ", ".join(
        f"{name} long" for name in ("row", *_SCORE_COLUMNS, "key", "block")
    )
    return partial_scores.groupBy("block").applyInArrow(sum_by_text, schema)


def _compute_task_count(df: DataFrame, num_groups: int) -> int:
    """Return a task count for branches or buckets: a multiple of the core count, capped so that no task is empty."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return min(
        num_groups, num_cores * math.ceil(num_groups / (num_cores * _GROUPS_PER_TASK))
    )


def _fast_mod(values: np.ndarray, divisor: int) -> np.ndarray:
    """Compute `values % divisor` using floor division, which NumPy vectorizes better than modulo."""
    return values - values // divisor * divisor


def _group_indices(group_ids: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct group ids, the indices that sort by group, and each group's offset in that order."""
    order = np.argsort(
        group_ids.astype(np.min_scalar_type(group_ids.max(initial=0))), kind="stable"
    )
    counts = np.bincount(group_ids)
    return (
        pa.array(np.flatnonzero(counts), pa.int32()),
        order,
        lengths_to_offsets(counts[counts > 0]),
    )


def _sum_by_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the exact integer sum of the values for each group id from 0 to the maximum."""
    sums = np.zeros(int(group_ids.max(initial=0)) + 1, np.int64)
    np.add.at(sums, group_ids, values.astype(np.int64, copy=False))
    return sums


def _get_item_dtype(name: str) -> type | None:
    """Return the element dtype of a binary column, or None for an array column."""
    return _BINARY_COLUMN_DTYPES.get(name.rstrip(string.digits))


def _build_array_schema(*names: str) -> str:
    sql_types = (
        (
            "binary"
            if _get_item_dtype(name)
            else f"array<{'double' if name == 'bits' else 'long'}>"
        )
        for name in names
    )
    return ", ".join(f"{name} {sql_type}" for name, sql_type in zip(names, sql_types))


def _encode_columns(columns: Arrays, offsets: np.ndarray) -> dict[str, pa.Array]:
    return {
        name: _encode_column(name, values, offsets) for name, values in columns.items()
    }


def _encode_single_row(columns: Arrays) -> dict[str, pa.Array]:
    return {
        name: _encode_column(name, values, lengths_to_offsets([len(values)]))
        for name, values in columns.items()
    }


def _encode_column(name: str, values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    if dtype := _get_item_dtype(name):
        return to_binary_array(np.ascontiguousarray(values, dtype), offsets).cast(
            pa.binary()
        )
    return pa.ListArray.from_arrays(offsets, values)


def _decode_columns(rows: pa.Table | pa.RecordBatch, names: Iterable[str]) -> Arrays:
    return {name: _decode_column(name, rows[name]) for name in names}


def _decode_column(name: str, column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if not _get_item_dtype(name):
        return pc.list_flatten(column).to_numpy()
    if isinstance(column, pa.ChunkedArray):
        return np.concatenate([_decode_column(name, chunk) for chunk in column.chunks])
    return get_bytes_and_offsets(column)[0].view(_get_item_dtype(name))


def _offsets(rows: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    """Return each row's start offset in a binary column, in elements, followed by the last row's end offset."""
    return (
        lengths_to_offsets(pc.binary_length(rows[name]).to_numpy())
        // np.dtype(_get_item_dtype(name)).itemsize
    )


def _iter_single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(index, 1)
        for batch in with_memory_reuse(batches)
        for index in range(len(batch))
    )


def _iter_branch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in with_memory_reuse(batches):
        yield from (
            batch[start:stop]
            for start, stop in pairwise(
                run_offsets(batch["branch"].to_numpy()).tolist()
            )
        )


def _collect_arrays(df: DataFrame) -> Arrays:
    table = df.toArrow()
    return {name: table[name].to_numpy() for name in table.schema.names}
