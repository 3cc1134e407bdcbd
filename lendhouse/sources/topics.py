"""Topics of text messages, backed by a Kafka broker or a folder.

Both backends return the same columns: `seq`, `arrived_at`, `topic`, `msg_key` and `msg_value`.
"""

import uuid
from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    localtimestamp,
    make_valid_utf8,
    shiftleft,
)
from pyspark.sql.types import StructType

from lendhouse.operators.tables import conform_to_schema
from lendhouse.runtime import create_scratch_folder
from lendhouse.schemas import TOPIC_MESSAGES
from lendhouse.sources.paths import StoragePath

# Number of low bits in a message's seq that hold its partition. The higher bits hold its offset.
PARTITION_BITS = 16


class Topics(Protocol):
    def publish(self, messages_df: DataFrame, publication: str | None = None) -> None:
        """Send each message to its `topic`. `publication` is an idempotency key, where the backend supports one."""

    def subscribe(self, topics: Sequence[str]) -> DataFrame:
        """Return the topics' messages as a streaming DataFrame."""

    def read(self, topics: Sequence[str]) -> DataFrame:
        """Return the topics' current messages as a batch DataFrame."""


class FolderStream:
    """An append-only folder of Parquet files that can be read as a stream.

    Each append is staged under a hidden name and then renamed. On a file system with atomic renames, a micro-batch
    therefore never sees an append's later rows without its earlier ones. With `split_by`, each file holds a single
    value of that column, so filters on it can skip the other files using Parquet statistics.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        split_by: str | None = None,
    ):
        self._spark = spark
        self._split_by = split_by
        self._schema = schema
        self._folder = StoragePath(spark, folder)
        self._folder.make_folder()

    def append(self, df: DataFrame, publication: str | None = None) -> None:
        target = self._folder / (publication or uuid.uuid4().hex)
        if not target.exists():
            partition_cols = (
                {f"of_{self._split_by}": col(self._split_by)} if self._split_by else {}
            )
            target.fill(
                conform_to_schema(df, self._schema)
                .withColumns(partition_cols)
                .write.partitionBy(*partition_cols)
                .parquet
            )

    def stream(self) -> DataFrame:
        return self._spark.readStream.schema(self._schema).parquet(
            str(self._folder), recursiveFileLookup=True
        )

    def read(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            self._folder.literal, recursiveFileLookup=True
        )


class FolderTopics:
    """Topics in a folder of Parquet files, for use without a broker. The producer must supply an increasing `seq`."""

    def __init__(self, spark: SparkSession, folder: str):
        self._messages = FolderStream(
            spark, folder, TOPIC_MESSAGES.schema, split_by="topic"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "FolderTopics":
        """Create empty, temporary topics that last until the application exits."""
        return cls(spark, create_scratch_folder(spark, "topics"))

    def publish(self, messages_df: DataFrame, publication: str | None = None) -> None:
        if "arrived_at" not in messages_df.columns:
            messages_df = messages_df.withColumn("arrived_at", localtimestamp())
        self._messages.append(messages_df, publication)

    def subscribe(self, topics: Sequence[str]) -> DataFrame:
        return self._messages.stream().where(col("topic").isin(*topics))

    def read(self, topics: Sequence[str]) -> DataFrame:
        return self._messages.read().where(col("topic").isin(*topics))


class KafkaTopics:
    """Topics on a Kafka broker, with at-least-once publishing. Requires Spark's `spark-sql-kafka-0-10` package.

    A subscription without a checkpoint starts at the latest offsets. `options` are passed to the connector, such as
    `startingOffsets`, `maxOffsetsPerTrigger` or the `kafka.` security settings.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        options: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        self._options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            "startingOffsets": "latest",
            **(options or {}),
        }

    def publish(self, messages_df: DataFrame, publication: str | None = None) -> None:
        to_kafka_records(messages_df).write.save(format="kafka", **self._options)

    def subscribe(self, topics: Sequence[str]) -> DataFrame:
        records_df = self._spark.readStream.load(
            format="kafka", subscribe=",".join(topics), **self._options
        )
        return from_kafka_records(records_df)

    def read(self, topics: Sequence[str]) -> DataFrame:
        options = {**self._options, "startingOffsets": "earliest"}
        return from_kafka_records(
            self._spark.read.load(format="kafka", subscribe=",".join(topics), **options)
        )


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to Kafka sink records, ordered by `seq` within each key, as the ledger requires."""
    conformed_df = conform_to_schema(messages_df, TOPIC_MESSAGES.schema)
    sorted_df = conformed_df.repartition(
        coalesce("msg_key", col("seq").cast("string"))
    ).sortWithinPartitions("seq")
    return sorted_df.select(
        "topic", col("msg_key").alias("key"), col("msg_value").alias("value")
    )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. `seq` is unique within a topic and preserves per-partition order."""
    return records_df.select(
        (shiftleft("offset", PARTITION_BITS) + col("partition")).alias("seq"),
        col("timestamp").cast("timestamp_ntz").alias("arrived_at"),
        "topic",
        make_valid_utf8(col("key").cast("string")).alias("msg_key"),
        make_valid_utf8(col("value").cast("string")).alias("msg_value"),
    )
