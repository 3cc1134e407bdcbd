"""Transformations that build the normalized core tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from lendhouse import schemas
from lendhouse.operators import cleansing
from lendhouse.operators.ordering import number_rows
from lendhouse.operators.tables import conform_to_schema, last_per_key, skew_aware_join
from lendhouse.runtime import materialize
from lendhouse.schemas import LOAN, RETURN

# Record sources. All file records predate all stream records, and these values sort in that order.
SOURCE_FILE = "file"
SOURCE_STREAM = "stream"


def clean_file_customers(file_customers: DataFrame) -> DataFrame:
    """Clean the customer file and tag each row with its source."""
    return _tag_source(cleansing.clean_customers(file_customers), SOURCE_FILE, "row_no")


def clean_streamed_customers(topic_messages: DataFrame) -> DataFrame:
    """Clean the streamed registrations and tag each row with its source."""
    return _tag_source(cleansing.registrations_of(topic_messages), SOURCE_STREAM, "seq")


def _tag_source(df: DataFrame, source_kind: str, position_col: str) -> DataFrame:
    return df.withColumn("source_kind", lit(source_kind)).withColumnRenamed(
        position_col, "source_pos"
    )


def build_customer_records(
    file_customers: DataFrame, topic_messages: DataFrame
) -> DataFrame:
    """Union the file and stream customer records without deduplicating, so an id may have several records."""
    schema = schemas.CUSTOMER_RECORDS.schema
    return conform_to_schema(clean_file_customers(file_customers), schema).union(
        conform_to_schema(clean_streamed_customers(topic_messages), schema)
    )


def latest_customers(customers: DataFrame, *attributes: str) -> DataFrame:
    """Deduplicate a customer file by customer id, keeping the given attributes of the last record."""
    with_id = customers.where(col("customer_id").isNotNull()).select(
        "customer_id", "row_no", *attributes
    )
    return last_per_key(with_id, ["customer_id"], "row_no").drop("row_no")


def split_event_time(transactions: DataFrame) -> DataFrame:
    """Copy the event time to `loaned_at` for loans and `returned_at` for returns. Both are null for other actions."""
    action = col("action_type")
    event_ts = col("event_ts")
    return transactions.withColumns(
        {
            "loaned_at": when(action == LOAN, event_ts),
            "returned_at": when(action == RETURN, event_ts),
        }
    )


def loan_events(transactions: DataFrame, first_id: int = 0) -> DataFrame:
    """Build one event per transaction, assigning sequential event ids in arrival order."""
    numbered = number_rows(transactions, ["seq"], "event_id", first_id)
    return conform_to_schema(split_event_time(numbered), schemas.LOAN_EVENTS.schema)


def build_authors(inventory: DataFrame) -> DataFrame:
    """Return distinct (author, origin) pairs with zero-based ids, in order of first appearance in the inventory."""
    first_seen = inventory.groupBy("author", "origin").agg(
        F.min("row_no").alias("first_row")
    )
    return number_rows(materialize(first_seen), ["first_row"], "author_id", 0).drop(
        "first_row"
    )


def build_books(inventory: DataFrame, authors: DataFrame) -> DataFrame:
    """Join distinct books to author ids by author name. A name with two origins yields two rows per book.

    Copies are deduplicated to books first. The join is null-safe, so books without an author match unnamed authors.
    """
    books = cleansing.clean_inventory(inventory).select(
        "author", "book_id", "title", "pub_year", "genre"
    )
    joined = skew_aware_join(books.distinct(), authors, "author", nulls_match=True)
    return conform_to_schema(joined, schemas.BOOKS.schema)
