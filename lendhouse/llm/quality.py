"""Quality filtering with two heuristic rules followed by boosted trees over document statistics."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from lendhouse.llm.arrays import factorize, get_bytes_and_offsets, segment_sums
from lendhouse.llm.boosting import BoostedTrees, fit_trees
from lendhouse.llm.columns import hash_to_uniform, sanitized_text
from lendhouse.llm.words import TextSegments, split_lines, split_words
from lendhouse.llm.workers import blockwise_udf

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3

# Characters that are common in markup and spam, and rare in prose.
SYMBOLS = "#*$%&|<>"

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_upper_words",
    "n_punctuation",
    "n_digits",
)

# Ratio features as (numerator, denominator, monotonic constraint). The quality score is constrained to be
# non-decreasing (1) or non-increasing (-1) in the feature, or is unconstrained (0).
FEATURES = (
    ("n_symbols", "word_chars", -1),
    ("n_punctuation", "word_chars", -1),
    ("n_upper_words", "n_words", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_distinct_words", "n_words", 1),
    ("n_digits", "word_chars", 0),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
)

_STATISTICS_TYPE = ", ".join(f"{name} long" for name in STATISTICS)


def fit_quality_model(
    docs_df: DataFrame, labels_df: DataFrame, max_training_rows: int = 50_000
) -> BoostedTrees:
    """Train a quality classifier on `labels_df`, where `quality` is 1 for a good `doc_id` and 0 for a bad one.

    At most `max_training_rows` labelled documents are sampled by a hash of their id, and only their statistics are
    collected to the driver. Label rows with nulls are dropped, and the minimum is used when an id has multiple
    labels. With no labels, every document scores 0.5.
    """
    valid_labels_df = labels_df.select("doc_id", "quality").dropna()
    # Sample about twice the target size before the exact limit, so tasks send little more than the final sample.
    oversampled_df = valid_labels_df.where(
        hash_to_uniform("doc_id") * valid_labels_df.count() < 2 * max_training_rows
    )
    deduplicated_df = oversampled_df.groupBy("doc_id").agg(
        F.min("quality").alias("quality")
    )
    sample_df = deduplicated_df.orderBy(hash_to_uniform("doc_id")).limit(
        max_training_rows
    )
    stats_udf = blockwise_udf(
        docs_df.sparkSession,
        lambda texts: _to_struct_array(compute_text_statistics(texts)),
        _STATISTICS_TYPE,
    )
    labelled_df = docs_df.select("doc_id", "text").join(broadcast(sample_df), "doc_id")
    stats_df = labelled_df.select(
        "doc_id", "quality", stats_udf(sanitized_text()).alias("measures")
    )
    # Documents may have duplicate ids, so reapply the limit after the join.
    examples = (
        stats_df.orderBy("doc_id", "measures")
        .limit(max_training_rows)
        .select("quality", "measures.*")
        .toArrow()
    )
    return fit_trees(
        _build_feature_matrix({name: examples[name].to_numpy() for name in STATISTICS}),
        examples["quality"].to_numpy() > 0,
        np.array([constraint for _, _, constraint in FEATURES]),
    )


def assess_quality(
    docs_df: DataFrame, model: BoostedTrees, min_score: float = 0.5
) -> DataFrame:
    """Add the `STATISTICS` columns, the model's `quality_score`, and `base_failed` and `kept` flags, without a shuffle.

    `base_failed` flags texts with fewer than `MIN_WORDS` words or with more than `MAX_REPEATED_PERCENT` percent of
    their words in repeated n-grams. This includes null and empty texts, whose statistics are all 0. `kept` is true
    when `base_failed` is false and the score is at least `min_score`.
    """
    return docs_df.withColumns(
        _build_quality_columns(docs_df.sparkSession, model, min_score)
    )


def filter_by_quality(
    docs_df: DataFrame, model: BoostedTrees, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that `assess_quality` flags as `kept`, preserving the input schema."""
    return docs_df.where(
        _build_quality_columns(docs_df.sparkSession, model, min_score)["kept"]
    )


def _build_quality_columns(
    spark: SparkSession, model: BoostedTrees, min_score: float
) -> dict[str, Column]:
    def score_texts(texts: pa.Array) -> pa.Array:
        stats = compute_text_statistics(texts)
        return _to_struct_array(
            stats | {"quality_score": model.probability(_build_feature_matrix(stats))}
        )

    metrics = blockwise_udf(
        spark, score_texts, f"{_STATISTICS_TYPE}, quality_score double"
    )(sanitized_text())
    is_repetitive = (
        100 * metrics["n_repeat_words"] > MAX_REPEATED_PERCENT * metrics["n_words"]
    )
    base_failed = (metrics["n_words"] < MIN_WORDS) | is_repetitive
    flags = {
        "base_failed": base_failed,
        "kept": ~base_failed & (metrics["quality_score"] >= min_score),
    }
    return {name: metrics[name] for name in (*STATISTICS, "quality_score")} | flags


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the `STATISTICS` for each text. Lengths are in code points, and words and lines are compared exactly."""
    words = split_words(texts)
    lines = split_lines(texts)
    return {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(words.distinct).to_numpy()),
        "n_symbols": _count_characters(words, SYMBOLS),
        "n_dup_lines": lines.counts - _count_distinct(lines),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": lines.counts,
        "n_distinct_words": _count_distinct(words),
        "n_upper_words": words.total(
            pc.utf8_is_upper(words.distinct).to_numpy(zero_copy_only=False)
        ),
        "n_punctuation": _count_characters(words, string.punctuation),
        "n_digits": _count_characters(words, string.digits),
    }


def _count_characters(words: TextSegments, ascii_characters: str) -> np.ndarray:
    is_target_byte = np.zeros(256, bool)
    is_target_byte[list(ascii_characters.encode("ascii"))] = True
    data, offsets = get_bytes_and_offsets(words.distinct)
    return words.total(segment_sums(is_target_byte[data], offsets))


def _count_distinct(parts: TextSegments) -> np.ndarray:
    sorted_keys = np.sort(parts.owners * len(parts.distinct) + parts.codes)
    return segment_sums(np.diff(sorted_keys, prepend=-1) > 0, parts.offsets)


def _count_repeated_words(words: TextSegments) -> np.ndarray:
    """Count the words covered by n-grams that repeat within a text. Each step extends only the repeated prefixes."""
    starts = np.flatnonzero(words.places + REPEAT_WINDOW <= words.counts[words.owners])
    ngram_ids = words.owners[starts]
    for step in range(REPEAT_WINDOW):
        ngram_ids, _ = factorize(
            ngram_ids * len(words.distinct) + words.codes[starts + step]
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(words.codes), bool)
    is_covered[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return segment_sums(is_covered, words.offsets)


def _build_feature_matrix(stats: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            stats[numerator] / np.maximum(stats[denominator], 1)
            for numerator, denominator, _ in FEATURES
        ]
    )


def _to_struct_array(columns: dict[str, np.ndarray]) -> pa.Array:
    return pa.record_batch(columns).to_struct_array()
