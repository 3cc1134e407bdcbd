"""Staging and cleansing: parse messages into named fields and convert strings to typed columns."""

from pyspark.sql import DataFrame, SparkSession

from lendhouse.jobs import core, quarantine
from lendhouse.operators import author_names, cleansing, messages
from lendhouse.plans.exports import Exports
from lendhouse.reports import audits
from lendhouse.sources.warehouse import Warehouse


def decode_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode transaction messages into 11 string columns."""
    return messages.decode(Exports(spark, data_dir).messages, messages.TRANSACTIONS)


def decode_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode rating messages into 5 string columns, preserving semicolons in the review text."""
    return messages.decode(Exports(spark, data_dir).messages, messages.RATINGS)


def decode_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode registration messages into 19 string columns."""
    return messages.decode(Exports(spark, data_dir).messages, messages.REGISTRATIONS)


def message_rejects(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine invalid messages with their rejection reason."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return core.quarantine_new_messages(warehouse, Exports(spark, data_dir).messages)


def recover_rejects(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Recover transactions quarantined only because of a semicolon in the title, which producers never quote."""
    warehouse = warehouse or Warehouse.scratch(spark)
    exports = Exports(spark, data_dir)
    core.quarantine_new_messages(warehouse, exports.messages)
    return quarantine.recover_transactions(warehouse, exports.inventory)


def clean_transactions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Cast staged transactions to typed columns and quarantine those missing either ID or the timestamp."""
    warehouse = warehouse or Warehouse.scratch(spark)
    topic_messages = Exports(spark, data_dir).messages
    core.quarantine_new_messages(warehouse, topic_messages, only=messages.TRANSACTIONS)
    return cleansing.transactions_of(topic_messages)


def clean_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean customer numbers, names, salutations and gender, and replace missing-value markers with null."""
    return cleansing.clean_customers(Exports(spark, data_dir).customer_file).select(
        "row_no",
        "customer_id",
        "customer_no",
        "first_name",
        "middle_name",
        "last_name",
        "salutation",
        "honorific",
        "gender",
        "email",
        "phone",
        "occupation",
        "id_card_no",
    )


def clean_customer_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore leading zeros in postcodes and split house numbers out of the street column."""
    cleaned = cleansing.clean_customers(Exports(spark, data_dir).customer_file)
    return cleaned.select("row_no", "customer_id", "postcode", "street", "house_number")


def clean_customer_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse mixed-format birth dates and ID card expiry dates, and derive each customer's age."""
    return Exports(spark, data_dir).customers.select(
        "row_no", "customer_id", "birth_date", "id_card_valid_to", "age"
    )


def cleansing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unchanged, rewritten, missing and unparseable values for each column of the customer file."""
    return audits.cleansing_audit(Exports(spark, data_dir).customer_file)


def clean_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the inventory file's publication years into a typed column."""
    return cleansing.clean_inventory(Exports(spark, data_dir).inventory)


def split_author_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the inventory file's author field into individual authors with given and family names."""
    return author_names.split_author_names(Exports(spark, data_dir).inventory)
