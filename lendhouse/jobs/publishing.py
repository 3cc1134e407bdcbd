"""Publish a loaded delivery to the topics idempotently.

Messages are staged in the source warehouse's `OUTBOX` table. The outbox continues the sequence numbers from the last
publication and records each message's origin, so that previously sent messages are not sent again.
"""

from collections.abc import Mapping, Sequence
from itertools import chain, count, repeat

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, col, lit, substring_index, when, xxhash64

from lendhouse import schemas
from lendhouse.functions.text import to_integer, to_wire_text
from lendhouse.jobs.delivery import LoadedFile, bulk_load
from lendhouse.operators import feeds, messages
from lendhouse.operators.ordering import number_rows
from lendhouse.operators.tables import select_rename, union_all
from lendhouse.runtime import cached
from lendhouse.schemas import BIGINT, TEXT, Table
from lendhouse.sources.batches import BatchTable
from lendhouse.sources.topics import Topics
from lendhouse.sources.warehouse import POSITION, Warehouse

# Delivery table names, as used by the library branches.
CATALOGUE_TABLE = "Katalog"
CUSTOMER_TABLE = "Kunde"
RATING_TABLE = "Bewertung"
REVIEW_TABLE = "Rezensionen"

# Maps transaction message fields to their source columns in the catalogue.
CATALOGUE_COLUMNS = {
    "copy_id": "ID_Bestand",
    "title": "Titel",
    "author": "Autoren",
    "pub_year": "Jahr",
    "genre": "Gattung",
    "copy_label": "Kennung",
    "copy_location": "Zugriffsort",
}

# `origin` is the checksum of a message's source file or log row. The table name cannot collide with a loaded file's.
OUTBOX = Table(
    "sent__outbox",
    schemas.columns(
        seq=BIGINT,
        topic=TEXT,
        msg_key=TEXT,
        msg_value=TEXT,
        origin=BIGINT,
        place=BIGINT,
    ),
)


class IncompleteDeliveryError(RuntimeError):
    """Raised when a file in the delivery fails to load."""


def load_and_publish(
    warehouse: Warehouse,
    folder: str,
    transactions: DataFrame,
    topics: Topics,
    mode: str = feeds.REVIEWS_WITH_SCORES,
) -> list[LoadedFile]:
    """Load a delivery, then publish its ratings, its customers and the transactions of its catalogued copies.

    Nothing is published if any file cannot be read or stored. Missing tables are skipped, as are files and log events
    that this warehouse has already published. New customer ids and `seq` continue from the last publication. An
    interrupted run is completed by the next run.
    """
    load_results = bulk_load(warehouse, folder)
    if failures := [
        f"{result.stem}: {result.error}" for result in load_results if result.error
    ]:
        raise IncompleteDeliveryError("\n".join(failures))
    tables = {
        result.stem: warehouse.read_with_positions(result.table)
        for result in load_results
    }

    outbox = BatchTable(warehouse, OUTBOX)
    outbox_folder = warehouse.folder(OUTBOX.name)

    def publish_batch(batch_id: int) -> None:
        batch = outbox.read_batches(batch_id)
        topics.publish(
            batch, publication=f"delivery-{batch_id}-{_compute_checksum(batch)}"
        )
        outbox_folder.mark(f"SENT_{batch_id}")

    batch_id = next(
        candidate_id
        for candidate_id in count()
        if not outbox_folder.is_marked(f"SENT_{candidate_id}")
    )
    if outbox.has_batch(batch_id):
        publish_batch(batch_id)
        batch_id += 1
    if _append_to_outbox(outbox, batch_id, tables, transactions, mode):
        publish_batch(batch_id)
    return load_results


def _append_to_outbox(
    outbox: BatchTable,
    batch_id: int,
    tables: Mapping[str, DataFrame],
    transactions: DataFrame,
    mode: str,
) -> bool:
    """Append the messages that are not in an earlier batch. Return whether any were written."""
    feed_dfs = []
    if (
        ratings := tables.get(
            RATING_TABLE if mode == feeds.ALL_RATINGS else REVIEW_TABLE
        )
    ) is not None:
        feed_dfs.append(_build_rating_feed(ratings, mode))
    if CUSTOMER_TABLE in tables:
        feed_dfs.append(
            _build_registration_feed(
                tables[CUSTOMER_TABLE], _get_next_customer_id(outbox, batch_id)
            )
        )
    if CATALOGUE_TABLE in tables:
        feed_dfs.append(_build_transaction_feed(tables[CATALOGUE_TABLE], transactions))
    if not feed_dfs:
        return False

    candidates = union_all(*feed_dfs).withColumnRenamed("seq", "place")
    with cached(
        candidates.join(outbox.read(), ["topic", "origin", "place"], "left_anti")
    ) as unsent:
        if unsent.isEmpty():
            return False
        last_seq = outbox.highest(col("seq"), before=batch_id) or 0
        outbox.write(
            number_rows(unsent, ["topic", "place"], "seq", last_seq + 1), batch_id
        )
    return True


def _get_next_customer_id(outbox: BatchTable, batch_id: int) -> int:
    layout = messages.REGISTRATIONS
    customer_id = to_integer(
        layout.field(layout.split(col("msg_value")), "customer_id")
    )
    last_id = outbox.highest(
        when(col("topic") == layout.topic, customer_id), before=batch_id
    )
    return feeds.FIRST_NEW_CUSTOMER_ID if last_id is None else last_id + 1


def _build_rating_feed(source_df: DataFrame, mode: str) -> DataFrame:
    ratings = _select_with_row_numbers(
        source_df, ["customer_id", "book_id", "score", "review"]
    )
    if mode == feeds.REVIEWS_ONLY:
        ratings = ratings.withColumn("score", lit(None).cast("int"))
    # The library branch has already filtered its review table, so publish every row.
    return feeds.build_rating_feed(ratings, feeds.ALL_RATINGS).withColumn(
        "origin", lit(_compute_checksum(ratings))
    )


def _build_registration_feed(source_df: DataFrame, first_id: int) -> DataFrame:
    customers = _select_with_row_numbers(source_df, schemas.CUSTOMER_FILE.names)
    return feeds.build_registration_feed(customers, first_id).withColumn(
        "origin", lit(_compute_checksum(customers))
    )


def _build_transaction_feed(source_df: DataFrame, transactions: DataFrame) -> DataFrame:
    catalogue = select_rename(source_df, {"row_no": POSITION, **CATALOGUE_COLUMNS})
    copy_id = to_integer(
        to_wire_text(col("copy_id"), catalogue.schema["copy_id"].dataType)
    )
    feed = feeds.build_transaction_feed(
        transactions, catalogue.withColumn("copy_id", copy_id)
    )
    # Hash only the event's own fields, so that a catalogue correction does not republish the event.
    num_event_fields = len(messages.TRANSACTIONS.fields) - len(
        schemas.CATALOGUE_TEXT_COLUMNS
    )
    return feed.withColumn(
        "origin",
        xxhash64(substring_index("msg_value", messages.SEPARATOR, num_event_fields)),
    )


def _select_with_row_numbers(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Select a loaded table's leading columns as `column_names`, and add `row_no` in source file order."""
    column_mapping = dict(
        zip(column_names, chain(df.drop(POSITION).columns, repeat(None)))
    )
    return number_rows(
        select_rename(df, {"line": POSITION, **column_mapping}), ["line"], "row_no", 1
    ).drop("line")


def _compute_checksum(df: DataFrame) -> int:
    """Return the XOR of all row hashes. Rows must be distinct, because duplicate pairs cancel out."""
    return df.agg(bit_xor(xxhash64(*df.columns))).first()[0] or 0
