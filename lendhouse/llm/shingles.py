"""Build word-shingle sets for documents and prune those that cannot have a near-duplicate, with no false negatives.

Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer words than the shingle width has a
single shingle containing all its words. Shingles are identified by 64-bit hashes, and sets by 128-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    monotonically_increasing_id,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from lendhouse.llm import parcels
from lendhouse.llm.arrays import (
    factorize,
    lengths_to_offsets,
    run_offsets,
    segment_sums,
    count_values,
)
from lendhouse.llm.parcels import Records
from lendhouse.llm.words import split_words, iter_ngram_hashes
from lendhouse.llm.workers import blockwise_udf, map_text_blocks
from lendhouse.operators.tables import broadcast_if_small
from lendhouse.runtime import materialize

# Percentage points by which the sample rate of `find_candidate_sets` exceeds the allowed rate of unmatched shingles.
PREFILTER_MARGIN_PERCENT = 15


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle width in `words`, and the Jaccard threshold: sets match if 100 * intersection >= `percent` * union."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 50 < self.percent <= 100:
            raise ValueError(
                "Need shingles of at least one word, and a similarity above 50 and up to 100 percent"
            )

    def slack(self, size: Column) -> Column:
        """Return how many shingles of a set of this size can be missing from a matching set."""
        return floor(size * (100 - self.percent) / 100)

    def holds(
        self, intersection_size: Column | np.ndarray, size_sum: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Return whether two sets meet the threshold, given their intersection size and the sum of their sizes."""
        return 100 * intersection_size >= self.percent * (size_sum - intersection_size)


def fingerprint_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each text's `key`, shingle set `size`, and the two halves of the set's hash, `digest` and `check`."""

    def fingerprint_block(block: pa.Array) -> pa.Array:
        shingles, offsets = build_shingle_sets(block, similarity.words)
        digests, checks = _compute_digests(shingles, offsets)
        return pa.record_batch(
            {"size": np.diff(offsets), "digest": digests, "check": checks}
        ).to_struct_array()

    fingerprint_udf = blockwise_udf(
        texts.sparkSession, fingerprint_block, "size long, digest long, check long"
    )
    return texts.select("key", fingerprint_udf(col("text")).alias("set")).select(
        "key", "set.*"
    )


def find_candidate_sets(
    texts: DataFrame, distinct_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Materialize the distinct sets that may match another set, each with a `node` id and its sorted `shingles`.

    A shingle unique to one set is missing from every other, so a set with more unique shingles than its slack cannot
    match. Any sample of the shingles gives a lower bound on that count. A sample slightly larger than the slack
    prunes most of a corpus at a fraction of the shuffle cost, and the remaining sets go on to the similarity join.
    """
    unique_counts = _count_unique_shingles(texts, distinct_sets, similarity)
    # Counts are keyed by `digest`, which is only half of the hash, so they are invalid for sets that collide on it.
    has_digest_collision = count("*").over(Window.partitionBy("digest")) > 1
    sets_with_counts = distinct_sets.withColumn(
        "shares_digest", has_digest_collision
    ).join(unique_counts, "digest", "left")
    is_candidate = col("shares_digest") | (
        zeroifnull("unique") <= similarity.slack(col("size"))
    )
    candidate_keys = materialize(
        sets_with_counts.where(is_candidate).select("key", "size")
    )

    def list_shingles(block: pa.Array) -> pa.Array:
        shingles, offsets = build_shingle_sets(block, similarity.words)
        return pa.ListArray.from_arrays(offsets, shingles)

    shingles = blockwise_udf(texts.sparkSession, list_shingles, "array<long>")(
        col("text")
    ).alias("shingles")
    candidate_texts = texts.join(
        broadcast_if_small(candidate_keys), "key"
    ).dropDuplicates(["key"])
    return materialize(
        candidate_texts.select(
            monotonically_increasing_id().alias("node"), "key", "size", shingles
        )
    )


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, deduplicated shingle hashes as a flat array with per-text offsets."""
    words = split_words(pc.ascii_lower(texts))
    *_, hashes = iter_ngram_hashes(words.hashes[words.codes], words.places, width)
    ends_shingle = words.places >= np.repeat(
        np.minimum(words.counts, width) - 1, words.counts
    )
    shingles = hashes[ends_shingle]
    offsets = lengths_to_offsets(segment_sums(ends_shingle, words.offsets))
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first = np.zeros(len(shingles) + 1, bool)
    is_first[offsets] = is_first[run_offsets(shingles)] = True
    return shingles[is_first[:-1]], lengths_to_offsets(
        segment_sums(is_first[:-1], offsets)
    )


def _compute_digests(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    hashes = b"".join(
        xxh3_128_digest(shingles[start:stop].tobytes())
        for start, stop in pairwise(offsets.tolist())
    )
    return np.frombuffer(hashes, np.int64).reshape(-1, 2).T.copy()


def _count_unique_shingles(
    texts: DataFrame, distinct_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """For each `digest`, count the shingles in a sampled hash range that are `unique` to that set."""
    sample_fraction = (100 - similarity.percent + PREFILTER_MARGIN_PERCENT) / 100
    total_shingles = distinct_sets.agg(zeroifnull(F.sum("size"))).first()[0]
    # Nearly every record here is distinct, so size each bucket for a quarter of the usual record count.
    num_buckets = parcels.compute_bucket_count(
        texts.sparkSession, int(4 * sample_fraction * total_shingles)
    )

    def sample_shingles(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        shingles, offsets = build_shingle_sets(block["text"], similarity.words)
        set_digests = np.repeat(
            _compute_digests(shingles, offsets)[0], np.diff(offsets)
        )
        is_sampled = shingles.view(np.uint64) < int(sample_fraction * 2**64)
        records = _limit_to_two_sets_per_shingle(
            {"key": set_digests[is_sampled], "shingle": shingles[is_sampled]}
        )
        yield parcels.pack_records(records["shingle"] % num_buckets, records)

    def count_unique(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = parcels.combine_incrementally(
            (parcels.unpack_records(batch, "shingle") for batch in batches),
            _limit_to_two_sets_per_shingle,
        )
        order = np.argsort(records["shingle"])
        offsets = run_offsets(records["shingle"][order])
        digests, counts = count_values(
            records["key"][order[offsets[:-1][np.diff(offsets) == 1]]]
        )
        yield parcels.pack_records(
            digests % num_buckets, {"key": digests, "unique": counts.astype(np.int32)}
        )

    def sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = parcels.combine_incrementally(
            (parcels.unpack_records(batch, "unique") for batch in batches), _sum_by_set
        )
        yield pa.record_batch({"digest": totals["key"], "unique": totals["unique"]})

    sampled_shingles = map_text_blocks(
        texts.select("text"), sample_shingles, parcels.build_parcel_schema(shingle=8)
    )
    partial_counts = parcels.reduce_buckets(
        sampled_shingles,
        num_buckets,
        count_unique,
        parcels.build_parcel_schema(unique=4),
    )
    return parcels.reduce_buckets(
        partial_counts, num_buckets, sum_counts, "digest long, unique long"
    )


def _sum_by_set(records: Records) -> Records:
    codes, key_indices = factorize(records["key"])
    return {
        "key": records["key"][key_indices],
        "unique": np.bincount(codes, records["unique"]).astype(np.int64),
    }


def _limit_to_two_sets_per_shingle(records: Records) -> Records:
    """Keep one record per shingle, plus a second if another set contains it, so common shingles cannot cause skew."""
    order = np.argsort(records["shingle"])
    offsets = run_offsets(records["shingle"][order])
    run_starts = np.repeat(offsets[:-1], np.diff(offsets))
    set_digests = records["key"][order]
    other_set_indices = np.flatnonzero(set_digests != set_digests[run_starts])
    keep_mask = np.zeros(len(order), bool)
    keep_mask[order[offsets[:-1]]] = keep_mask[
        order[other_set_indices[run_offsets(run_starts[other_set_indices])[:-1]]]
    ] = True
    return {name: values[keep_mask] for name, values in records.items()}
