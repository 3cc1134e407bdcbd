"""Pipeline from raw documents to packed training sequences, built on the `lendhouse.llm` operators.

Each stage takes a session, the previous stage's output, and the input table directory. The filters train on the
labelled tables in that directory and score the input documents. All stages but the last preserve the input columns.
See the individual operators for how nulls, duplicate rows, empty tables and extra columns are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from lendhouse.llm import jaccard, language, packing, pii, quality
from lendhouse.llm.queries import (
    BYTE_TOKENIZER,
    PACKED_END_ID,
    SEQUENCE_LENGTH,
    read_table,
)
from lendhouse.llm.shingles import SimilarityConfig
from lendhouse.llm.tokenizing import tokenize, resolve_tokenizer_path
from lendhouse.runtime import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short or repetitive texts, and those the gradient-boosted tree model classifies as low quality."""
    model = quality.fit_quality_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return quality.filter_by_quality(docs, model)


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that contain no letters or cannot be confidently classified as one of the corpus languages."""
    return language.filter_by_language_confidence(
        docs, language.fit_language_model(read_table(spark, sf_dir, "documents"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per connected component, using a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard.drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. No rows are dropped."""
    return pii.redact(docs).withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token `ids`, their CRC-32 and its position in a sequence.

    This is the only input `packing.assemble_sequences` needs to build one row per sequence. A null or empty text
    becomes a single end token.
    """
    tokenized = tokenize(
        docs.select("doc_id", "text"), resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    packed = packing.pack(
        packing.split_into_pieces(tokenized, SEQUENCE_LENGTH, PACKED_END_ID),
        SEQUENCE_LENGTH,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("quality", filter_quality),
    ("language", filter_language),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
