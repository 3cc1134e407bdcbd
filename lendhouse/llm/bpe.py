"""Byte-level byte-pair encoding (BPE) and decoding, with a transducer lexicon to speed up encoding of frequent words.

Spark counts words across the corpus. The most frequent are compiled with their token ids into a file that every
executor memory-maps. Other words fall back to exact BPE merging, so the lexicon affects speed but never the output.
"""

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, floor, length, lit, log2
from tokenizers import Regex, normalizers

from lendhouse.llm.arrays import (
    concatenate_segments,
    lengths_to_offsets,
    index_in,
    get_bytes_and_offsets,
)
from lendhouse.llm.columns import sanitized_text
from lendhouse.llm.merging import MAX_SHORT_BYTES, MergeTable
from lendhouse.llm.tokenizing import (
    BYTE_LEVEL_PRE_TOKENIZER,
    ID_TYPE,
    ChunkEncoder,
    can_be_chunked,
    split_into_chunks,
)
from lendhouse.llm.transducer import Lexicon, compile_lexicon
from lendhouse.llm.workers import blockwise_udf, map_text_blocks, distribute_file
from lendhouse.runtime import materialize

# Bytes that a byte-level vocabulary maps to their own code points. The rest map, in order, to code points from 256.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# The byte-level pre-tokenization regex, with placeholders for the letter, number and whitespace classes.
_WORD_PATTERN_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_CHARACTER_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token bytes indexed by id, the merge table, and the special token ids."""

    tokens: pa.Array
    merges: MergeTable
    special_ids: dict[str, int]

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Load a plain byte-level BPE vocabulary from a `tokenizers` JSON file."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        if (
            model["type"] != "BPE"
            or config["normalizer"]
            or any(map(model.get, _UNSUPPORTED_OPTIONS))
            or not can_be_chunked(config)
            or config["pre_tokenizer"]["type"] != BYTE_LEVEL_PRE_TOKENIZER["type"]
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE")

        unprintable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
            chr(256 + n): byte for n, byte in enumerate(unprintable)
        }
        ids = model["vocab"]
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in ids.items()
            if token not in special_ids
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in special_ids.items()
        }
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        merges = MergeTable(
            byte_ids=np.array(
                [
                    ids[character]
                    for character in sorted(char_to_byte, key=char_to_byte.get)
                ],
                np.int64,
            ),
            pairs=np.array(
                [ids[left] << 32 | ids[right] for left, right in pairs], np.int64
            ),
            results=np.array([ids[left + right] for left, right in pairs], np.int64),
        )
        # Append an empty sentinel token for out-of-range ids.
        tokens = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 2)
            ],
            pa.large_binary(),
        )
        return cls(tokens, merges, special_ids)

    def split(self, chunks: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize chunks into a flat word array and per-chunk offsets. Each special token counts as one word."""
        strings = chunks.to_numpy(zero_copy_only=False)
        combined_text = "".join(strings)
        find_words = _compile_word_pattern(combined_text).findall
        special_tokens = sorted(
            (token for token in self.special_ids if token in combined_text),
            key=len,
            reverse=True,
        )
        special_pattern = re.compile(f"({'|'.join(map(re.escape, special_tokens))})")

        def find_words_and_special_tokens(chunk: str) -> list[str]:
            parts = (
                [part] if part in self.special_ids else find_words(part)
                for part in special_pattern.split(chunk)
            )
            return list(chain.from_iterable(parts))

        words = list(
            map(
                find_words_and_special_tokens if special_tokens else find_words, strings
            )
        )
        return pa.array(
            chain.from_iterable(words), pa.large_string()
        ), lengths_to_offsets(list(map(len, words)))

    def decode(self, ids: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(ids)
        tokens = self.tokens.take(np.minimum(data.view(ID_TYPE), len(self.tokens) - 1))
        texts = concatenate_segments(tokens, offsets // ID_TYPE.itemsize).to_numpy(
            zero_copy_only=False
        )
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _compile_word_pattern(text: str) -> re.Pattern:
    """Compile the pre-tokenization regex for the characters in `text`.

    Characters are classified by `tokenizers`, because its Unicode version may differ from Python's.
    """
    alphabet = "".join(sorted({"a", "0", " ", *text}))
    chars_by_class = {
        name: re.escape(
            normalizers.Replace(Regex(f"[^{char_class}]"), "").normalize_str(alphabet)
        )
        for name, char_class in _CHARACTER_CLASSES.items()
    }
    return re.compile(_WORD_PATTERN_TEMPLATE.format(**chars_by_class))


def build_lexicon(
    docs: DataFrame, vocabulary: Vocabulary, max_words: int = 100_000
) -> bytes:
    """Build a serialized lexicon of the special tokens and the `max_words` most frequent short words in the corpus."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count_words(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        chunks = pc.value_counts(split_into_chunks(block["text"])[0])
        words, offsets = broadcast_vocab.value.split(
            chunks.field("values").cast(pa.large_string())
        )
        counts = np.repeat(chunks.field("counts").to_numpy(), np.diff(offsets))
        yield pa.record_batch({"word": words.cast(pa.binary()), "count": counts})

    word_counts = map_text_blocks(
        docs.select(sanitized_text().alias("text")),
        count_words,
        "word binary, count long",
    )
    short_words = word_counts.where(length("word") <= MAX_SHORT_BYTES)
    top_words = _get_most_frequent_words(
        materialize(short_words.groupBy("word").agg(F.sum("count").alias("count"))),
        max_words,
    )
    ids = (
        tuple(np.frombuffer(merged, ID_TYPE).tolist())
        for merged in vocabulary.merges.apply(top_words).to_pylist()
    )
    special_entries = {
        token.encode(): (token_id,)
        for token, token_id in vocabulary.special_ids.items()
    }
    return compile_lexicon(dict(zip(top_words.to_pylist(), ids)) | special_entries)


def _get_most_frequent_words(word_counts: DataFrame, max_words: int) -> pa.Array:
    """Return the `max_words` most frequent words.

    Candidates are prefiltered with a log2 histogram of the counts; otherwise every task would send a full top-k list.
    """
    bucket = floor(log2("count"))
    min_bucket, num_candidates = 0, 0
    for min_bucket, num_words in sorted(
        word_counts.groupBy(bucket).count().collect(), reverse=True
    ):
        if (num_candidates := num_candidates + num_words) >= max_words:
            break
    top_words = (
        word_counts.where(bucket >= min_bucket)
        .orderBy(desc("count"), "word")
        .limit(max_words)
    )
    return top_words.toArrow()["word"].combine_chunks()


def encode(docs: DataFrame, vocabulary: Vocabulary, lexicon: bytes) -> DataFrame:
    """Encode each full text into an `ids` column that matches the output of `tokenize`, without a shuffle.

    `lexicon` must come from `build_lexicon` with the same vocabulary, on any corpus. Null or empty text yields no ids.
    """
    spark = docs.sparkSession
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)
    lexicon_name = distribute_file(spark, lexicon, ".lexicon")

    def encode_chunks(chunks: pa.Array) -> pa.Array:
        words, offsets = broadcast_vocab.value.split(chunks)
        is_known, ids = Lexicon.map(SparkFiles.get(lexicon_name)).look_up(words)
        unknown_words = words.filter(~is_known).unique()
        indices = np.where(
            is_known, np.arange(len(words)), len(words) + index_in(words, unknown_words)
        )
        return concatenate_segments(
            pa.concat_arrays(
                [ids, broadcast_vocab.value.merges.apply(unknown_words)]
            ).take(indices),
            offsets,
        )

    return docs.withColumn(
        "ids",
        blockwise_udf(spark, ChunkEncoder(encode_chunks), "binary")(sanitized_text()),
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `ids` into a `decoded` text column, keeping special tokens.

    Null ids decode to an empty string, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)
    decode_udf = blockwise_udf(
        df.sparkSession, lambda ids: broadcast_vocab.value.decode(ids), "string"
    )
    return df.withColumn("decoded", decode_udf(coalesce("ids", lit(b""))))
