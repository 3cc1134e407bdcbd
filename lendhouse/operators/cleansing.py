"""Clean staged text and cast it to typed columns. Every step is row-wise, so it works for batch and streaming."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, trim

from lendhouse.functions import people
from lendhouse.functions.dates import parse_event_time, parse_mixed_date
from lendhouse.functions.text import clean_text, to_flag, to_integer
from lendhouse.operators import messages
from lendhouse.operators.tables import with_computed_once
from lendhouse.schemas import (
    CATALOGUE_TEXT_COLUMNS,
    CUSTOMER_TEXT_COLUMNS,
    LOAN_TRANSACTIONS,
)


def clean_transactions(staged: DataFrame) -> DataFrame:
    """Clean and cast staged transactions, dropping rows that lack either id or the timestamp."""
    return _filter_required_fields(staged, messages.TRANSACTIONS).withColumns(
        {
            **{
                name: clean_text(col(name))
                for name in ("action_type", *CATALOGUE_TEXT_COLUMNS)
            },
            "pub_year": to_integer(col("pub_year"), "int"),
            "interlibrary": to_flag(col("interlibrary")),
        }
    )


def clean_ratings(staged: DataFrame) -> DataFrame:
    """Clean and cast staged ratings, dropping rows that lack either id. Scores are not range-checked."""
    return _filter_required_fields(staged, messages.RATINGS).withColumns(
        {"score": to_integer(col("score"), "int"), "review": clean_text(col("review"))}
    )


def clean_customers(customers: DataFrame) -> DataFrame:
    """Normalize manually entered customer data from files or messages. No rows are dropped."""
    trim_rules, normalization_rules = _customer_cleansing_rules()
    return customers.withColumns(trim_rules).withColumns(normalization_rules)


@cache
def _customer_cleansing_rules() -> tuple[dict[str, Column], dict[str, Column]]:
    """Return the trimming and normalization expressions.

    Cached because building them takes longer than applying them to a micro-batch.
    """
    trim_rules = {name: clean_text(col(name)) for name in CUSTOMER_TEXT_COLUMNS}
    normalization_rules = {
        "customer_no": to_integer(col("customer_no")),
        "salutation": people.normalize_salutation(col("salutation")),
        "gender": people.normalize_gender(col("gender")),
        "postcode": people.pad_postcode(col("postcode")),
        "street": people.clean_street(col("street")),
        "house_number": people.fill_house_number(col("house_number"), col("street")),
        "birth_date": parse_mixed_date(col("birth_date")),
        "id_card_valid_to": parse_mixed_date(col("id_card_valid_to")),
    }
    return trim_rules, normalization_rules


def clean_inventory(inventory: DataFrame) -> DataFrame:
    """Cast the publication year to an integer, which may be negative (BCE)."""
    return inventory.withColumn(
        "pub_year", to_integer(col("pub_year").cast("string"), "int")
    )


def transactions_of(
    topic_messages: DataFrame, layout: messages.MessageLayout = messages.TRANSACTIONS
) -> DataFrame:
    """Parse raw messages into typed transactions."""
    return clean_transactions(messages.decode(topic_messages, layout))


def extract_circulation_events(topic_messages: DataFrame) -> DataFrame:
    """Parse transactions and project them to the circulation log schema, dropping the catalogue fields."""
    return transactions_of(topic_messages).select(*LOAN_TRANSACTIONS.schema.names)


def recovered_transactions(
    rejected_messages: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Recover transactions rejected only for a semicolon in the title, if the copy and title match the inventory."""
    staged = messages.decode_with_extra_fields(
        rejected_messages, messages.TRANSACTIONS, "title"
    )
    titles = inventory.where(col("title").contains(messages.SEPARATOR)).withColumn(
        "title", trim("title")
    )
    return (
        clean_transactions(staged)
        .join(titles, ["copy_id", "title"], "left_semi")
        .select(*staged.columns)
    )


def ratings_of(topic_messages: DataFrame) -> DataFrame:
    """Parse raw messages into typed ratings."""
    return clean_ratings(messages.decode(topic_messages, messages.RATINGS))


def registrations_of(topic_messages: DataFrame) -> DataFrame:
    """Parse raw messages into cleaned registrations with their arrival time, dropping those without a customer id."""
    staged = messages.decode(
        topic_messages, messages.REGISTRATIONS, keep=("seq", "arrived_at")
    )
    return clean_customers(_filter_required_fields(staged, messages.REGISTRATIONS))


def _filter_required_fields(
    staged: DataFrame, layout: messages.MessageLayout
) -> DataFrame:
    required_columns = {
        **{name: to_integer(col(name)) for name in layout.ids},
        **{name: parse_event_time(col(name)) for name in layout.times},
    }
    return (
        with_computed_once(staged, **required_columns)
        .dropna(subset=list(required_columns))
        .select(*staged.columns)
    )
