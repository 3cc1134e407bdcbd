"""Tokenize text using a `tokenizers` definition file.

Token ids are stored as one binary value per text, packed as little-endian unsigned 32-bit integers. Trainers can
memory-map this format, and Spark can measure, slice and hash it without deserializing it.
"""

import json
import os
import string
from collections.abc import Callable
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from lendhouse.llm.arrays import (
    apply_by_mask,
    to_binary_array,
    concatenate_segments,
    lengths_to_offsets,
    index_in,
    get_bytes_and_offsets,
    run_offsets,
)
from lendhouse.llm.columns import sanitized_text
from lendhouse.llm.workers import blockwise_udf

ID_TYPE = np.dtype("<u4")
MAX_REMEMBERED_BYTES = 48 * 2**20

# Maps an array of strings to the packed token ids of each string.
Encoder = Callable[[pa.Array], pa.Array]

_BYTES_PER_CALL = 4_096

# The character that represents a space in a byte-level vocabulary.
_BYTE_LEVEL_SPACE = "Ġ"

# Tokenizer step configs under which no token depends on text across a boundary from `_find_chunk_boundaries`.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
BYTE_LEVEL_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}
_WORD_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

_LETTER, _PAUSE = 1, 2
_BYTE_CLASSES = np.zeros(256, np.uint8)
_BYTE_CLASSES[list(string.ascii_letters.encode())] = _LETTER
_BYTE_CLASSES[list(b".,;:!?")] = _PAUSE


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of `name` in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def tokenize(docs: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Add each text's token `ids`, without added special tokens, truncation or padding. Does not shuffle.

    Null or empty texts produce no ids. A special token that appears literally in a text is encoded as its id.
    """
    encode = blockwise_udf(
        docs.sparkSession,
        create_broadcast_encoder(docs.sparkSession, tokenizer_path),
        "binary",
    )
    return docs.withColumn("ids", encode(sanitized_text()))


def create_broadcast_encoder(
    spark: SparkSession, tokenizer_path: str | Path
) -> Encoder:
    """Return an encoder for use on executors.

    The tokenizer file, whose size is bounded by its vocabulary, is read on the driver and broadcast.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    broadcast_definition = spark.sparkContext.broadcast(definition)
    if can_be_chunked(json.loads(definition)):
        return ChunkEncoder(
            lambda chunks: _load_tokenizer(broadcast_definition.value).encode_chunks(
                chunks
            )
        )
    return lambda texts: _load_tokenizer(broadcast_definition.value).encode_texts(texts)


def can_be_chunked(definition: dict) -> bool:
    """Return whether the tokenizer is known to produce the same ids for chunked and unchunked text."""

    def get_steps(stage: str, list_key: str) -> list[dict]:
        return (
            definition[stage].get(list_key, [definition[stage]])
            if definition[stage]
            else []
        )

    pre_tokenizer = [*get_steps("pre_tokenizer", "pretokenizers"), {}][0]
    added_tokens = definition["added_tokens"]
    added_boundaries = _find_chunk_boundaries(
        *get_bytes_and_offsets(
            pa.array([token["content"] for token in added_tokens], pa.string())
        )
    )
    return (
        all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and any(
            supported.items() <= pre_tokenizer.items()
            for supported in (BYTE_LEVEL_PRE_TOKENIZER, _WORD_PRE_TOKENIZER)
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and len(added_boundaries) == len(added_tokens) + 1
    )


class ChunkEncoder:
    """Encoder that splits texts into roughly word-sized chunks and caches their token ids per task.

    The cache is capped at `MAX_REMEMBERED_BYTES`. Frequent chunks tend to be cached early; once the cache is full,
    uncached chunks are encoded once per block.
    """

    def __init__(self, encode_chunks: Encoder):
        self._encode_chunks = encode_chunks
        self._chunks = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_binary())

    def __call__(self, texts: pa.Array) -> pa.Array:
        chunks, offsets = split_into_chunks(texts)
        encoded = chunks.dictionary_encode()
        return concatenate_segments(
            self._ids_of(encoded.dictionary).take(encoded.indices), offsets
        )

    def _ids_of(self, distinct_chunks: pa.Array) -> pa.Array:
        match_indices = index_in(self._chunks, distinct_chunks)
        cache_indices = np.full(len(distinct_chunks), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        uncached = distinct_chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._ids) + np.arange(len(uncached))
        ids = pa.concat_arrays(
            [self._ids, self._encode_chunks(uncached.cast(pa.large_string()))]
        )
        if self._chunks.nbytes + ids.nbytes <= MAX_REMEMBERED_BYTES:
            self._chunks, self._ids = pa.concat_arrays([self._chunks, uncached]), ids
        return ids.take(cache_indices)


def split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat binary array of chunks and the offsets that delimit each text's chunks."""
    data, offsets = get_bytes_and_offsets(texts)
    boundaries = _find_chunk_boundaries(data, offsets)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def _find_chunk_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of pre-tokenizer word boundaries that can be detected from ASCII characters alone."""
    visible = (data > 0x20) & (data < 0x7F)
    space = data == 0x20
    newline = data == 0x0A
    classes = _BYTE_CLASSES.take(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = space[:-1] & visible[1:]
    # The lookahead above is invalid at the last byte of a text, where it reads into the next one.
    is_boundary[offsets - 1] = False
    is_boundary[1:-1] |= visible[:-1] & (space | newline)[1:]
    is_boundary[1:-1] |= (classes[:-1] == _LETTER) & (classes[1:] == _PAUSE)
    is_boundary[2:-1] |= visible[:-2] & newline[1:-1] & visible[2:]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class _BatchTokenizer:
    """Tokenizer wrapper that encodes many strings per call and splits the resulting ids by input string."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocab = self._tokenizer.get_vocab()
        self._marks_word = np.zeros(max(vocab.values()) + 1, bool)
        self._marks_word[list(vocab.values())] = [
            (
                token.endswith(self._suffix)
                if self._suffix
                else token.startswith(_BYTE_LEVEL_SPACE)
            )
            for token in vocab
        ]

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        return _encode_in_batches(self._encode_separately, texts)

    def encode_chunks(self, chunks: pa.Array) -> pa.Array:
        is_word = pc.match_substring_regex(chunks, r"\A \p{L}+\z")
        return apply_by_mask(
            chunks,
            is_word,
            partial(_encode_in_batches, self._encode_words),
            self.encode_texts,
        )

    def _encode_separately(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE), np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(texts)
        )

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words as one concatenated string, which is twice as fast as encoding them separately.

        Every word has at least one token with a start- or end-of-word marker. If the marker count equals the word
        count, the markers give the exact word boundaries. Otherwise, fall back to encoding separately.
        """
        ids = np.array(
            self._tokenizer.encode_batch_fast(
                ["".join(words)], add_special_tokens=False
            )[0].ids,
            ID_TYPE,
        )
        marker_indices = np.flatnonzero(self._marks_word[ids])
        if len(marker_indices) != len(words):
            return self._encode_separately(words)
        return ids, (
            np.diff(marker_indices, prepend=-1)
            if self._suffix
            else np.diff(marker_indices, append=len(ids))
        )


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> _BatchTokenizer:
    return _BatchTokenizer(definition)


def _encode_in_batches(
    encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], texts: pa.Array
) -> pa.Array:
    """Encode texts in batches of a few kilobytes. `encode` returns flattened ids and a token count per string."""
    strings = texts.to_numpy(zero_copy_only=False).tolist()
    batch_indices = get_bytes_and_offsets(texts)[1][:-1] // _BYTES_PER_CALL
    encoded = [
        encode(strings[start:stop])
        for start, stop in pairwise(run_offsets(batch_indices).tolist())
    ]
    ids, counts = map(
        np.concatenate, zip(*encoded, (np.zeros(0, ID_TYPE), np.zeros(0, np.int64)))
    )
    return to_binary_array(ids, lengths_to_offsets(counts))


def token_id_to_bytes(token_id: int) -> bytes:
    """Serialize a token id as a little-endian unsigned 32-bit integer."""
    return np.array(token_id, ID_TYPE).tobytes()
