"""Encode, decode and validate the delimited text messages of the three topics."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    size,
    trim,
    when,
)

from lendhouse.functions.dates import parse_event_time
from lendhouse.functions.text import to_integer, to_wire_text
from lendhouse.operators.tables import with_computed_once
from lendhouse.schemas import CATALOGUE_TEXT_COLUMNS, CUSTOMER_TEXT_COLUMNS, REJECTS

# Fields are written with a space after the separator and without quoting.
SEPARATOR = ";"


@dataclass(frozen=True)
class MessageLayout:
    """The message schema of a topic: its ordered fields and which of them are required."""

    topic: str
    fields: tuple[str, ...]
    ids: tuple[str, ...]
    times: tuple[str, ...] = ()
    ends_in_free_text: bool = False

    def split(self, value: Column) -> Column:
        return F.split(
            value, SEPARATOR, len(self.fields) if self.ends_in_free_text else -1
        )

    def field(self, parts: Column, name: str) -> Column:
        return trim(get(parts, self.fields.index(name)))


TRANSACTIONS = MessageLayout(
    "Transaktion",
    (
        "action_type",
        "event_ts",
        "interlibrary",
        "customer_id",
        "copy_id",
        *CATALOGUE_TEXT_COLUMNS,
    ),
    ids=("customer_id", "copy_id"),
    times=("event_ts",),
)
RATINGS = MessageLayout(
    "Bewertung",
    ("action_type", "customer_id", "book_id", "score", "review"),
    ids=("customer_id", "book_id"),
    ends_in_free_text=True,
)
REGISTRATIONS = MessageLayout(
    "Neukunden",
    ("action_type", "customer_id", "source_id", *CUSTOMER_TEXT_COLUMNS),
    ids=("customer_id",),
)

# Layout for producers that write the copy id before the customer id.
COPY_FIRST_TRANSACTIONS = replace(
    TRANSACTIONS,
    fields=(
        "action_type",
        "event_ts",
        "interlibrary",
        "copy_id",
        "customer_id",
        *CATALOGUE_TEXT_COLUMNS,
    ),
)

LAYOUTS = (TRANSACTIONS, RATINGS, REGISTRATIONS)
TOPICS = tuple(layout.topic for layout in LAYOUTS)


def encode(df: DataFrame, layout: MessageLayout, seq: str, key: str) -> DataFrame:
    """Serialize the layout's columns into one message per row. Fields are never omitted."""
    fields = [
        to_wire_text(col(name), df.schema[name].dataType) for name in layout.fields
    ]
    return df.select(
        col(seq).alias("seq"),
        lit(layout.topic).alias("topic"),
        col(key).cast("string").alias("msg_key"),
        concat_ws(f"{SEPARATOR} ", *fields).alias("msg_value"),
    )


def decode(
    messages: DataFrame, layout: MessageLayout, keep: Sequence[str] = ("seq",)
) -> DataFrame:
    """Parse a topic's messages into trimmed string fields. Those with the wrong field count are left to `rejects`."""
    topic_messages = messages.where(col("topic") == layout.topic)
    parts = col("parts")
    return (
        with_computed_once(topic_messages, parts=layout.split(col("msg_value")))
        .where(size(parts) == len(layout.fields))
        .select(
            *keep, *[layout.field(parts, name).alias(name) for name in layout.fields]
        )
    )


def decode_with_extra_fields(
    messages: DataFrame, layout: MessageLayout, overflow_field: str
) -> DataFrame:
    """Parse a topic's messages that have too many fields, treating all extra separators as part of `overflow_field`."""
    parts = col("parts")
    extra_count = size("parts") - len(layout.fields)
    overflow_index = layout.fields.index(overflow_field)
    merged_parts = concat(
        F.slice(parts, 1, overflow_index),
        array(
            array_join(F.slice(parts, overflow_index + 1, extra_count + 1), SEPARATOR)
        ),
        F.slice(parts, overflow_index + extra_count + 2, len(layout.fields)),
    )
    topic_messages = messages.where(col("topic") == layout.topic)
    with_extra_fields = with_computed_once(
        topic_messages, parts=layout.split(col("msg_value"))
    ).where(extra_count > 0)
    fields = [layout.field(parts, name).alias(name) for name in layout.fields]
    return with_computed_once(with_extra_fields, parts=merged_parts).select(
        "seq", *fields
    )


def rejects(
    messages: DataFrame, layouts: Sequence[MessageLayout] = LAYOUTS
) -> DataFrame:
    """Return the messages on the layouts' topics that fail validation, each with its first rejection reason.

    All other messages on these topics pass both `decode` and their topic's cleansing step.
    """
    topic, value = col("topic"), col("msg_value")
    parts = coalesce(
        *[when(topic == layout.topic, layout.split(value)) for layout in layouts]
    )
    reason = coalesce(
        *[
            when(topic == layout.topic, _reject_reason(layout, col("parts")))
            for layout in layouts
        ]
    )
    return (
        messages.where(topic.isin([layout.topic for layout in layouts]))
        .transform(with_computed_once, parts=parts)
        .withColumn("reason", when(value.isNull(), "no_value").otherwise(reason))
        .where(col("reason").isNotNull())
        .select(*REJECTS.schema.names)
    )


def _reject_reason(layout: MessageLayout, parts: Column) -> Column:
    reason = when(size(parts) != len(layout.fields), "field_count")
    for name in layout.ids:
        reason = reason.when(to_integer(layout.field(parts, name)).isNull(), "bad_id")
    for name in layout.times:
        reason = reason.when(
            parse_event_time(layout.field(parts, name)).isNull(), "bad_time"
        )
    return reason
