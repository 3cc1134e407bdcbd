"""Source-side message feeds for each topic."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from lendhouse.functions.text import is_missing, to_wire_text
from lendhouse.operators import messages
from lendhouse.operators.ordering import number_rows
from lendhouse.operators.tables import first_per_key, skew_aware_join
from lendhouse.schemas import CATALOGUE_TEXT_COLUMNS, LOAN, RETURN

# Action types for rating and registration messages, and the first id assigned to a new customer.
RATING = "Bewertung"
REGISTRATION = "Neukunde"
FIRST_NEW_CUSTOMER_ID = 501

# Rating feed modes: all ratings, reviews with their scores, or reviews without scores.
ALL_RATINGS = "all"
REVIEWS_WITH_SCORES = "RB"
REVIEWS_ONLY = "R"
FEED_MODES = (ALL_RATINGS, REVIEWS_WITH_SCORES, REVIEWS_ONLY)

AVAILABILITY_TOPIC = "availability"


def build_transaction_feed(transactions: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Build loan and return messages for catalogued copies, enriched with each copy's first catalogue row.

    Messages are keyed by copy id, so the broker preserves event order for each customer-copy pair.
    """
    copies = first_per_key(
        catalogue.select("row_no", "copy_id", *CATALOGUE_TEXT_COLUMNS),
        ["copy_id"],
        "row_no",
    )
    events = transactions.where(col("action_type").isin(LOAN, RETURN)).withColumn(
        "interlibrary", when(col("action_type") == LOAN, col("interlibrary"))
    )
    return messages.encode(
        skew_aware_join(events, copies, "copy_id"),
        messages.TRANSACTIONS,
        seq="seq",
        key="copy_id",
    )


def select_ratings(ratings: DataFrame, mode: str = REVIEWS_WITH_SCORES) -> DataFrame:
    """Select the ratings for a feed mode. A review that is only a missing-value marker is treated as null."""
    if mode not in FEED_MODES:
        raise ValueError(
            f"Unknown feed mode {mode!r}; choose from {', '.join(FEED_MODES)}"
        )
    has_review = ~is_missing(col("review"))
    if mode == ALL_RATINGS:
        return ratings.withColumn("review", when(has_review, col("review")))
    reviews = ratings.where(has_review)
    return (
        reviews.withColumn("score", lit(None).cast("int"))
        if mode == REVIEWS_ONLY
        else reviews
    )


def build_rating_feed(ratings: DataFrame, mode: str = REVIEWS_WITH_SCORES) -> DataFrame:
    """Build one message per rating selected by `mode`, keyed by row number."""
    selected = select_ratings(ratings, mode).withColumn("action_type", lit(RATING))
    return messages.encode(selected, messages.RATINGS, seq="row_no", key="row_no")


def build_registration_feed(
    customers: DataFrame, first_id: int = FIRST_NEW_CUSTOMER_ID
) -> DataFrame:
    """Build one registration per customer row, with sequential ids in row order and the original id as `source_id`."""
    tagged = customers.withColumnRenamed("customer_id", "source_id").withColumn(
        "action_type", lit(REGISTRATION)
    )
    registrations = number_rows(tagged, ["row_no"], "customer_id", first_id)
    return messages.encode(
        registrations, messages.REGISTRATIONS, seq="row_no", key="row_no"
    )


def build_availability_feed(
    availability: DataFrame, topic: str = AVAILABILITY_TOPIC
) -> DataFrame:
    """Build a single unkeyed message containing only the stock availability ratio."""
    value = to_wire_text(
        col("availability"), availability.schema["availability"].dataType
    )
    return availability.select(lit(topic).alias("topic"), value.alias("msg_value"))
