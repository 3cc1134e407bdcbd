"""Queries that run each corpus operator on a full table with production settings, returning digests of large outputs.

Like the queries in `lendhouse.plans`, each takes a Spark session and the directory containing the Parquet tables.
"""

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from lendhouse.llm import (
    bpe,
    embedding_dedup,
    jaccard,
    language,
    packing,
    pii,
    quality,
    sharding,
    suffix_tree,
)
from lendhouse.llm.arrays import lengths_to_offsets
from lendhouse.llm.columns import in_fold
from lendhouse.llm.shingles import SimilarityConfig
from lendhouse.llm.token_store import read_tokens, write_tokens
from lendhouse.llm.tokenizing import ID_TYPE, tokenize, resolve_tokenizer_path
from lendhouse.runtime import create_scratch_folder

NUM_SHARDS = 8
SEQUENCE_LENGTH = 1_024

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PACKED_END_ID = 2
STORED_END_ID = 1


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def interleaved_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing the source distribution and row count across shards.

    `size` is the text length in bytes plus one for a separator. `law` names the balancing criterion. `grown_shard` is
    null because assignments are not stable when a shard is added.
    """
    text_bytes = coalesce(col("text").cast("binary"), lit(b""))
    metadata_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return sharding.assign_shards(metadata_df, NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def quality_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the heuristic rules and the trained quality model."""
    docs_df = read_table(spark, data_dir, "documents")
    assessed_df = quality.assess_quality(
        docs_df,
        quality.fit_quality_model(docs_df, read_table(spark, data_dir, "labels")),
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return assessed_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "quality_score"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with counts and a digest of the validated formats only."""

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    docs_df = read_table(spark, data_dir, "documents")
    return pii.find_personal_data(docs_df.select("doc_id", "text")).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.FORMAT_PATTERNS
        ],
        sha2(format_spans(filter_spans(*pii.FORMAT_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document using the corpus lexicon, decode it, and return digests of the ids and decoded text."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    vocabulary = bpe.Vocabulary.load(
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    )
    encoded_df = bpe.encode(docs_df, vocabulary, bpe.build_lexicon(docs_df, vocabulary))
    return bpe.decode(encoded_df, vocabulary).select(
        "doc_id",
        (length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label matches with cosine similarity of at least 0.98, and its near-duplicate group."""
    return embedding_dedup.near_duplicates(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.98
    )


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under suffix tree and unigram models, holding out 20% from training."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(1, folds=5)
    model = suffix_tree.fit_suffix_tree(docs_df.where(~is_held_out))
    return suffix_tree.score_documents(docs_df, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the placement of every document piece in 1,024-token sequences."""
    return build_packing_layout(read_table(spark, data_dir, "documents"), tokenizer_dir)


def build_packing_layout(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize, split and pack documents, returning each piece's placement and the CRC-32 of its token ids."""
    tokenized_df = tokenize(
        docs_df.select("doc_id", "text"),
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
    )
    pieces_df = packing.split_into_pieces(tokenized_df, SEQUENCE_LENGTH, PACKED_END_ID)
    return packing.pack(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its probability, holding out 25% from training."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(2, folds=4)
    predictions_df = language.identify_language(
        docs_df, language.fit_language_model(docs_df.where(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids as ORC (to scratch space by default) and read back each document's token range and CRC-32."""

    @arrow_udf("long")
    def checksum(ids: pa.Array) -> pa.Array:
        flat_ids = ids.flatten().to_numpy().view(ID_TYPE)
        offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
        return pa.array(
            [
                zlib.crc32(flat_ids[start:stop])
                for start, stop in pairwise(offsets.tolist())
            ],
            pa.int64(),
        )

    store_path = output_path or f"{create_scratch_folder(spark, 'tokens')}/store"
    docs_df = read_table(spark, data_dir, "documents")
    write_tokens(
        docs_df,
        store_path,
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        STORED_END_ID,
    )
    return read_tokens(spark, store_path).select(
        "doc_id", "start", "n_tokens", checksum("ids").alias("ids_crc32")
    )


def shingle_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.9 on three-word shingles."""
    return jaccard.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(words=3, percent=90)
    )
