"""Read and write token ids as ORC files sorted by document id.

The ids are an array column, which ORC stores as one run-length-encoded integer stream per stripe. Stripes are read in
parallel. Stripe statistics, a row index and Bloom filters on `doc_id` let readers skip rows that do not match a filter.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from lendhouse.llm.arrays import get_bytes_and_offsets
from lendhouse.llm.columns import sanitized_text
from lendhouse.llm.tokenizing import (
    ID_TYPE,
    Encoder,
    token_id_to_bytes,
    create_broadcast_encoder,
)
from lendhouse.llm.workers import map_text_blocks
from lendhouse.operators.tables import broadcast_if_small
from lendhouse.sources.paths import StoragePath

_DOCUMENTS_SCHEMA = (
    "doc_id long, part int, start_in_part long, n_tokens long, ids array<int>"
)
_PARTS_SCHEMA = "part int, part_start long"


@dataclass(frozen=True)
class OrcLayout:
    """ORC writer settings. Reads are parallelized by stripe and skip data by index entry (at least 1,000 rows)."""

    stripe_bytes: int = 16 * 2**20
    rows_per_index_entry: int = 1_000
    bloom_false_positives: float = 0.01
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str | int | float]:
        return {
            "compression": self.compression,
            # This format version enables the more compact RLEv2 integer encoding.
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": self.rows_per_index_entry,
            "orc.create.index": "true",
            "orc.row.index.stride": self.rows_per_index_entry,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | Path,
    eos_token_id: int,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize each full text, append `eos_token_id`, and write the ids to a new directory by ascending `doc_id`.

    A null or empty text is stored as just the EOS token. Null document ids sort first, and ties are ordered by text.
    The texts are shuffled once, to range-partition them by `doc_id`. Each partition is one `part`, and a separate
    table holds the starting token offset of each part.
    """
    spark = docs.sparkSession
    store_dir = StoragePath(spark, path)
    texts = docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    encoder = _PartitionEncoder(
        create_broadcast_encoder(spark, tokenizer_path), eos_token_id
    )
    encoded = map_text_blocks(
        sorted_texts.withColumn("part", spark_partition_id()),
        encoder,
        _DOCUMENTS_SCHEMA,
    )
    encoded.write.options(**layout.writer_options()).orc(str(store_dir / "documents"))

    part_sizes = (
        _read_orc(spark, store_dir / "documents", _DOCUMENTS_SCHEMA)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
    )
    # An unpartitioned window is safe here because its input has only one row per shuffle partition.
    part_start = F.sum("size").over(Window.orderBy("part")) - col("size")
    part_sizes.select("part", part_start.alias("part_start")).write.orc(
        str(store_dir / "parts")
    )
    store_dir.mark()


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Return each stored document's `doc_id`, global token offset (`start`), `n_tokens` and `ids`.

    Filters on `doc_id` are pushed down to the ORC scan. Raises FileNotFoundError if the write did not complete.
    """
    store_dir = StoragePath(spark, path)
    if not store_dir.is_marked():
        raise FileNotFoundError(f"{store_dir} holds no finished token store")
    part_offsets = broadcast_if_small(
        _read_orc(spark, store_dir / "parts", _PARTS_SCHEMA)
    )
    start = (col("part_start") + col("start_in_part")).alias("start")
    return (
        _read_orc(spark, store_dir / "documents", _DOCUMENTS_SCHEMA)
        .join(part_offsets, "part")
        .select("doc_id", start, "n_tokens", "ids")
    )


def _read_orc(spark: SparkSession, path: StoragePath, schema: str) -> DataFrame:
    return spark.read.schema(schema).orc(path.literal)


class _PartitionEncoder:
    """Encodes a partition's blocks in order, tracking the running token offset. Each task gets its own copy."""

    def __init__(self, encoder: Encoder, eos_token_id: int):
        self._encode = encoder
        self._ending = [
            pa.scalar(value, pa.large_binary())
            for value in (token_id_to_bytes(eos_token_id), b"")
        ]
        self._written = 0

    def __call__(self, block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        data, byte_offsets = get_bytes_and_offsets(
            pc.binary_join_element_wise(self._encode(block["text"]), *self._ending)
        )
        offsets = byte_offsets // ID_TYPE.itemsize
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "part": block["part"],
                "start_in_part": self._written + offsets[:-1],
                "n_tokens": offsets[1:] - offsets[:-1],
                "ids": pa.ListArray.from_arrays(offsets, data.view("<i4")),
            }
        )
        self._written += int(offsets[-1])
