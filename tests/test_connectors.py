"""Tests for the options and data passed to the Kafka and JDBC connectors. No broker or database runs; addresses are fake."""

from unittest.mock import MagicMock

import pytest

from lendhouse import schemas
from lendhouse.sources.database import Database
from lendhouse.sources.topics import KafkaTopics, to_kafka_records
from tests.support import (
    day,
    make_df,
    make_messages_df,
    parse_loan_events,
    make_transaction_message,
)

KAFKA_RECORD_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
JDBC_URL = "jdbc:mysql://database.example/library"


def test_kafka_subscription_preserves_order_within_partition(spark):
    sent = [(3, 9, "Rückgabe".encode()), (0, 9, None), (3, 2, b"Leihe\xff")]
    records = [
        (b"41", value, "Transaktion", partition, offset, day(0))
        for partition, offset, value in sent
    ]
    mock_spark = MagicMock()
    mock_spark.readStream.load.return_value = make_df(
        spark, KAFKA_RECORD_SCHEMA, records
    )

    messages_df = KafkaTopics(
        mock_spark, "broker.example:9092", {"maxOffsetsPerTrigger": "180"}
    ).subscribe(["a", "b"])

    assert mock_spark.readStream.load.call_args.kwargs == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "a,b",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "180",
    }
    assert (
        messages_df.schema.simpleString()
        == schemas.TOPIC_MESSAGES.schema.simpleString()
    )
    assert [row.msg_value for row in messages_df.orderBy("seq").collect()] == [
        "Leihe\ufffd",
        None,
        "Rückgabe",
    ]


def test_kafka_records_are_ordered_within_key(spark):
    sent = [
        make_transaction_message(row) for row in parse_loan_events("L1 R2 L3 R4 L5")
    ]
    records_df = to_kafka_records(make_messages_df(spark, sent[::-1]))
    assert [tuple(record) for record in records_df.collect()] == [
        message[2:] for message in sent
    ]


@pytest.mark.parametrize(
    ("bounds", "ranges"),
    [
        (
            (0, 99),
            {
                "partitionColumn": "seq",
                "lowerBound": "0",
                "upperBound": "99",
                "numPartitions": 4,
            },
        ),
        ((None, None), {}),
    ],
)
def test_jdbc_read_is_partitioned_by_column_bounds(bounds, ranges):
    mock_spark = MagicMock()
    mock_spark.read.load.return_value.first.return_value = bounds
    Database(mock_spark, JDBC_URL, connections=4).read("loans", split_by="seq")
    bounds_options, scan_options = [
        call.kwargs for call in mock_spark.read.load.call_args_list
    ]
    assert bounds_options["query"] == "SELECT MIN(seq) AS lo, MAX(seq) AS hi FROM loans"
    assert {
        name: value
        for name, value in scan_options.items()
        if name not in bounds_options
    } == {"dbtable": "loans", **ranges}


@pytest.mark.parametrize(
    ("write", "mode"),
    [("replace", "overwrite"), ("append", "append"), ("write_if_absent", "ignore")],
)
def test_jdbc_write_uses_expected_save_mode(write, mode):
    mock_df = MagicMock()
    getattr(Database(MagicMock(), JDBC_URL), write)("copies", mock_df)
    expected = {"format": "jdbc", "url": JDBC_URL, "dbtable": "copies", "mode": mode}
    assert expected.items() <= mock_df.write.save.call_args.kwargs.items()
