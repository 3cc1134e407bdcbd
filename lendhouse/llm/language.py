"""Language identification using averaged hashed subword embeddings and a linear softmax, with calibrated rejection
(based on Joulin et al., "Bag of Tricks for Efficient Text Classification").
"""

import string
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, greatest, lit, substr, when

from lendhouse.llm.arrays import (
    factorize,
    lengths_to_offsets,
    get_bytes_and_offsets,
    segment_sums,
)
from lendhouse.llm.columns import hash_to_uniform, sanitized_text
from lendhouse.llm.words import split_words
from lendhouse.llm.workers import blockwise_udf

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000

# Subwords are byte n-grams of these lengths, taken from a lowercased word padded with a space on each side.
SUBWORD_BYTES = (2, 3, 4)

# Train on excerpts of these lengths from anywhere in each text, so that the model also learns from short inputs.
EXCERPT_LENGTHS = (12, 40, 120, 400)
CALIBRATION_FRACTION = 0.15

_SPACE_BYTE = 0x20
# Non-letter ASCII characters carry little language signal, so they are mapped to spaces and act as word separators.
_BYTE_NORMALIZATION_TABLE = np.arange(256, dtype=np.uint32)
_BYTE_NORMALIZATION_TABLE[
    [byte for byte in range(128) if chr(byte) not in string.ascii_letters]
] = _SPACE_BYTE

# Multiplier for 32-bit Fibonacci hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. `max_rows` caps the labelled documents sampled and is split evenly across languages.

    `steps` is a minimum. A small sample is trained for more epochs, so it is fitted as well as a large one. A large
    sample takes as many steps as needed to complete one epoch.
    """

    max_rows: int = 8_000
    bucket_bits: int = 17
    dimensions: int = 16
    steps: int = 900
    batch_size: int = 32
    learning_rate: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one embedding per hash bucket and a linear softmax layer.

    Logits are multiplied by `sharpness * n / (n + half_evidence)` for a text of n subwords. This calibrates the
    softmax output to the probability of being correct, for both short and long texts.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    half_evidence: float = 1.0

    def logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the uncalibrated logits and the subword count of each text."""
        words = split_words(texts)
        buckets, offsets = _hash_subwords(words.distinct, len(self.embeddings))
        # The model is linear, so the weights can be applied before averaging if that leaves fewer columns.
        project_first = len(self.languages) < self.embeddings.shape[1]
        columns = (
            self.weights.T @ self.embeddings.T if project_first else self.embeddings.T
        )
        sums = np.column_stack(
            [
                words.total(segment_sums(column.take(buckets), offsets))
                for column in columns
            ]
        )
        subword_counts = words.total(np.diff(offsets))
        means = sums / np.maximum(subword_counts, 1)[:, None]
        return (means if project_first else means @ self.weights), subword_counts

    def probabilities(
        self, logits: np.ndarray, subword_counts: np.ndarray
    ) -> np.ndarray:
        return _softmax(
            logits
            * (self.sharpness * subword_counts / (subword_counts + self.half_evidence))[
                :, None
            ]
        )


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on the `text` and `lang` of a bounded sample of the labelled rows that contain at least one letter.

    Sampling uses a hash of the text, so the sample is independent of partitioning and contains each text once. Part
    of it is held out for calibration. If no rows qualify, the model has no languages.
    """
    sample = _sample_training_data(docs, config)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    is_holdout = sample["held_back"].to_numpy()
    # Always train on each language's first row, so that no language ends up only in the calibration set.
    is_holdout = is_holdout & ~np.isin(
        np.arange(len(labels)), np.unique(labels, return_index=True)[1]
    )

    def select_examples(mask: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        excerpts = pc.list_flatten(sample["excerpts"].filter(mask)).combine_chunks()
        return excerpts, np.repeat(labels[mask], len(EXCERPT_LENGTHS))

    model = LanguageModel(
        tuple(languages),
        *_descend(*select_examples(~is_holdout), len(languages), config),
    )
    return (
        _calibrate(model, *select_examples(is_holdout)) if is_holdout.any() else model
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, min_confidence: float = 0.6
) -> DataFrame:
    """Add the most likely language of each full text as `lang_pred`, its probability as `score`, and a `rejected` flag.

    A row is rejected if its score is below `min_confidence`. A text that is null or has no letters is labelled `und`
    with a score of 0 and is rejected. A model with no languages labels every text `und`, but rejects only those that
    are null or have no letters. Ties go to the first language by name. No shuffle is required.
    """
    return docs.withColumns(
        _build_prediction_columns(docs.sparkSession, model, min_confidence)
    )


def filter_by_language_confidence(
    docs: DataFrame, model: LanguageModel, min_confidence: float = 0.6
) -> DataFrame:
    """Return the rows that `identify_language` does not reject, with their columns unchanged."""
    return docs.where(
        ~_build_prediction_columns(docs.sparkSession, model, min_confidence)["rejected"]
    )


def _build_prediction_columns(
    spark: SparkSession, model: LanguageModel, min_confidence: float
) -> dict[str, Column]:
    broadcast_model = spark.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        local_model = broadcast_model.value
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        best_index = np.full(len(texts), -1)
        score = np.zeros(len(texts))
        rejected = ~has_letter
        if local_model.languages:
            probs = local_model.probabilities(*local_model.logits(texts))
            best_index = np.where(has_letter, probs.argmax(axis=1), -1)
            score = has_letter * probs.max(axis=1)
            rejected |= score < min_confidence
        predicted_langs = pa.array(
            np.array([*local_model.languages, UNDETERMINED], object)[best_index],
            pa.string(),
        )
        return pa.record_batch(
            {"lang_pred": predicted_langs, "score": score, "rejected": rejected}
        ).to_struct_array()

    prediction = blockwise_udf(
        spark, predict, "lang_pred string, score double, rejected boolean"
    )(sanitized_text())
    return {name: prediction[name] for name in ("lang_pred", "score", "rejected")}


def _sample_training_data(docs: DataFrame, config: TrainingConfig) -> pa.Table:
    """Sample at most `max_rows` rows, returning `lang`, `held_back` and `excerpts`."""
    labelled = docs.select(
        col("lang").cast("string"), sanitized_text().alias("text")
    ).where(col("lang").isNotNull())
    lang_counts = labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).toArrow()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")

    # A row's uniform hash times its language's row count approximates its rank within that language, so the lowest
    # ranks form a balanced sample. Oversample by 2x before applying the exact limit, to allow for duplicates.
    seed = lit(config.seed)
    with_counts = labelled.join(
        broadcast(docs.sparkSession.createDataFrame(lang_counts)), "lang"
    )
    ranked = with_counts.withColumn(
        "rank", hash_to_uniform(seed, "text") * col("count")
    )
    candidates = ranked.where(
        when(
            col("rank") * len(lang_counts) < 2 * config.max_rows,
            col("text").rlike(r"\p{L}"),
        )
    )

    def extract_excerpt(length: int) -> Column:
        start = hash_to_uniform("rank", lit(length)) * greatest(
            F.length("text") - length + 1, lit(1)
        )
        return substr("text", start.cast("int") + 1, lit(length))

    excerpts = candidates.select(
        "rank", "lang", array(*map(extract_excerpt, EXCERPT_LENGTHS)).alias("excerpts")
    ).distinct()
    sample = excerpts.orderBy("rank", "lang").limit(config.max_rows)
    return sample.select(
        "lang",
        "excerpts",
        (hash_to_uniform("rank") < CALIBRATION_FRACTION).alias("held_back"),
    ).toArrow()


def _hash_subwords(texts: pa.Array, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each subword's hash bucket and the offsets of each text's subwords. `num_buckets` must be a power of two."""
    space, separator = (pa.scalar(value, texts.type) for value in (" ", ""))
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, separator)
    )
    normalized_bytes = _BYTE_NORMALIZATION_TABLE.take(data)
    is_letter = normalized_bytes != _SPACE_BYTE
    packed = normalized_bytes
    is_valid = is_letter | np.roll(is_letter, -1)
    hashes, valid_masks = [], []
    for length in range(2, max(SUBWORD_BYTES) + 1):
        packed = packed << 8 | np.roll(normalized_bytes, 1 - length)
        if length in SUBWORD_BYTES:
            hashes.append(packed * _HASH_MULTIPLIER >> 33 - num_buckets.bit_length())
            valid_masks.append(is_valid)
        is_valid = is_valid & np.roll(is_letter, 1 - length)
    is_subword = np.column_stack(valid_masks).ravel()
    return np.column_stack(hashes).ravel()[is_subword], lengths_to_offsets(
        segment_sums(is_subword, offsets * len(hashes))
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _descend(
    texts: pa.Array, labels: np.ndarray, num_languages: int, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Fit embeddings and weights by stochastic gradient descent on cross-entropy, with linear learning rate decay."""
    rng = np.random.default_rng(config.seed)
    shape = (2**config.bucket_bits, config.dimensions)
    embeddings = np.zeros(shape, np.float32)
    weights = rng.normal(
        0, config.dimensions**-0.5, (config.dimensions, num_languages)
    ).astype(np.float32)
    total_examples = (
        max(config.steps * config.batch_size, len(texts)) if len(texts) else 0
    )
    order = np.resize(rng.permutation(len(texts)), total_examples)

    for start in range(0, len(order), config.batch_size):
        batch = order[start : start + config.batch_size]
        buckets, offsets = _hash_subwords(texts.take(batch), len(embeddings))
        columns, unique_indices = factorize(buckets)
        active_buckets = buckets[unique_indices]
        subword_counts = np.diff(offsets)
        flat_indices = (
            np.repeat(np.arange(len(batch)), subword_counts) * len(active_buckets)
            + columns
        )
        counts = np.bincount(
            flat_indices, minlength=len(batch) * len(active_buckets)
        ).reshape(len(batch), len(active_buckets))
        frequencies = (counts / np.maximum(subword_counts, 1)[:, None]).astype(
            np.float32
        )

        hidden = frequencies @ embeddings[active_buckets]
        errors = _softmax(hidden @ weights)
        errors[np.arange(len(batch)), labels[batch]] -= 1
        errors *= config.learning_rate * (1 - start / len(order))
        embeddings[active_buckets] -= frequencies.T @ (errors @ weights.T)
        weights -= hidden.T @ errors / len(batch)
    return embeddings, weights


def _calibrate(
    model: LanguageModel, texts: pa.Array, labels: np.ndarray
) -> LanguageModel:
    """Grid search for the calibration parameters that maximize the log-likelihood of the held-out labels."""
    logits, subword_counts = model.logits(texts)

    def log_likelihood(candidate: LanguageModel) -> float:
        return np.log(
            candidate.probabilities(logits, subword_counts)[
                np.arange(len(labels)), labels
            ]
            + 1e-12
        ).sum()

    grid = product(
        np.geomspace(0.1, 1000, 41).tolist(), np.geomspace(1, 256, 9).tolist()
    )
    return max(
        (
            replace(model, sharpness=sharpness, half_evidence=half_evidence)
            for sharpness, half_evidence in grid
        ),
        key=log_likelihood,
    )
