"""Ingestion queries: load delivered files into tables and publish tables to topics."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from lendhouse import schemas
from lendhouse.jobs import delivery, publishing
from lendhouse.operators import feeds, messages
from lendhouse.operators.ordering import number_rows
from lendhouse.operators.tables import empty_table, union_all
from lendhouse.plans.exports import Exports
from lendhouse.runtime import cached, run_concurrently, create_scratch_folder
from lendhouse.sources import delimited
from lendhouse.sources.topics import FolderTopics, Topics
from lendhouse.sources.warehouse import Warehouse


def bulk_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load each delivered CSV file into its own table and return a report of the loaded columns."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return delivery.build_column_report(
        warehouse,
        delivery.bulk_load(warehouse, Exports(spark, data_dir).unpack_delivery()),
    )


def load_and_publish(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    topics: Topics | None = None,
) -> DataFrame:
    """Load the delivery, publish it to the three topics, and return the total message count per topic."""
    warehouse = warehouse or Warehouse.scratch(spark)
    exports = Exports(spark, data_dir)
    topics = topics or FolderTopics(spark, str(warehouse.location / "topics.d"))
    publishing.load_and_publish(
        warehouse, exports.unpack_delivery(), exports.log, topics
    )
    counts = [count_if(col("topic") == topic).alias(topic) for topic in messages.TOPICS]
    return (
        topics.read(messages.TOPICS)
        .agg(*counts)
        .unpivot([], None, "topic", "message_count")
    )


def csv_scan(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Read the delivered stock file with its known CSV dialect and declared schema, quarantining malformed lines."""
    warehouse = warehouse or Warehouse.scratch(spark)
    stock_file = delivery.find_stock_file(
        spark, Exports(spark, data_dir).unpack_delivery()
    )
    if stock_file is None:
        return empty_table(spark, schemas.STOCK_FILE)
    warehouse.replace(delivery.get_rejects_table_name("stock_file"), stock_file.rejects)
    return stock_file.records.select(
        *delimited.cast_fields_to_schema(schemas.STOCK_FILE)
    )


def csv_scan_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the values in each column of the delivered files, auto-detecting delimiters and encodings."""
    return delivery.profile_delivery(spark, Exports(spark, data_dir).unpack_delivery())


def csv_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the staged transactions to CSV with a leading row index, and read them back."""
    folder = folder or create_scratch_folder(spark, "export")
    with cached(
        messages.decode(Exports(spark, data_dir).messages, messages.TRANSACTIONS)
    ) as staged:
        indexed = number_rows(staged, ["seq"], "row_index", 0).drop("seq")
        delimited.export_csv(indexed, folder)
    return delimited.read_export(spark, folder, indexed.schema)


def trial_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the first five rows of the customer file to a sample table, and read them back."""
    warehouse = warehouse or Warehouse.scratch(spark)
    sample = delivery.load_sample(
        warehouse, "customers_trial", Exports(spark, data_dir).customer_file
    )
    return sample.select("row_no", "customer_id", "last_name", "postcode", "birth_date")


def publish_transactions(
    spark: SparkSession, data_dir: str, topics: Topics | None = None
) -> DataFrame:
    """Publish the loan and return events enriched with each copy's catalogue fields, and read the topic back."""
    exports = Exports(spark, data_dir)
    return _publish_and_read_back(
        feeds.build_transaction_feed(exports.log, exports.inventory),
        messages.TRANSACTIONS,
        topics,
    )


def rating_feed(
    spark: SparkSession, data_dir: str, mode: str = feeds.REVIEWS_WITH_SCORES
) -> DataFrame:
    """Preview the ratings that a feed mode would publish. Defaults to reviews with their scores."""
    return feeds.select_ratings(Exports(spark, data_dir).ratings, mode)


def publish_ratings(
    spark: SparkSession, data_dir: str, topics: Mapping[str, Topics] | None = None
) -> DataFrame:
    """Publish the ratings in each feed mode to that mode's topics, and read them back."""
    ratings = Exports(spark, data_dir).ratings

    def publish(mode: str) -> DataFrame:
        published = _publish_and_read_back(
            feeds.build_rating_feed(ratings, mode),
            messages.RATINGS,
            (topics or {}).get(mode),
        )
        return published.select(lit(mode).alias("feed_mode"), "*")

    mode_results = run_concurrently(
        spark, *[partial(publish, mode) for mode in feeds.FEED_MODES]
    )
    return union_all(*mode_results).withColumnRenamed("seq", "row_no")


def publish_customers(
    spark: SparkSession, data_dir: str, topics: Topics | None = None
) -> DataFrame:
    """Publish the customer file as registrations with new sequential ids, and read the topic back."""
    layout = messages.REGISTRATIONS
    new_id = layout.field(layout.split(col("msg_value")), "customer_id").cast("bigint")
    published = _publish_and_read_back(
        feeds.build_registration_feed(Exports(spark, data_dir).customer_file),
        layout,
        topics,
    )
    return published.select(
        col("seq").alias("row_no"),
        new_id.alias("new_id"),
        "topic",
        "msg_key",
        "msg_value",
    )


def _publish_and_read_back(
    feed: DataFrame, layout: messages.MessageLayout, topics: Topics | None
) -> DataFrame:
    topics = topics or FolderTopics.scratch(feed.sparkSession)
    topics.publish(feed)
    return topics.read([layout.topic]).drop("arrived_at")
