"""Deduplicate master data into current records or a version history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from lendhouse import schemas
from lendhouse.functions.text import clean_text
from lendhouse.operators import ledger
from lendhouse.operators.ordering import OrderedGroups, lead, lag, running_sum
from lendhouse.operators.tables import (
    conform_to_schema,
    first_per_key,
    last_per_key,
    union_all,
)

ADDRESS = ("postcode", "street", "house_number")
PERSONAL_DETAILS = (
    "first_name",
    "last_name",
    "email",
    "phone",
    "birth_date",
    "id_card_no",
)
RATING_KEY = list(schemas.CURRENT_RATINGS.key)

# Valid score range, inclusive.
LOWEST_SCORE = 1
HIGHEST_SCORE = 10


def deduplicate_copies(inventory: DataFrame, *attributes: str) -> DataFrame:
    """Return one row per copy id, with the attributes of its first row in the inventory file."""
    copies = inventory.where(col("copy_id").isNotNull()).select(
        "copy_id", "row_no", *attributes
    )
    return first_per_key(copies, ["copy_id"], "row_no").drop("row_no")


def build_master_records(
    records: DataFrame, persons: DataFrame, log: DataFrame
) -> DataFrame:
    """Build one row per person, with each attribute's latest non-null value and a loan count across their customer ids.

    The whole address comes from the latest record with any address field set, so two addresses are never mixed.
    """
    has_address = coalesce(
        *[col(field).cast("string") for field in ADDRESS]
    ).isNotNull()
    attributes = {name: col(name) for name in PERSONAL_DETAILS} | {
        "address": when(has_address, struct(*ADDRESS))
    }
    recency = struct("source_kind", "source_pos")
    loan_counts = (
        ledger.loans(log).groupBy("customer_id").agg(count("*").alias("loans"))
    )
    return (
        union_all(records, loan_counts)
        .join(persons, "customer_id")
        .groupBy("person_id")
        .agg(
            *[
                max_by(value, when(value.isNotNull(), recency)).alias(name)
                for name, value in attributes.items()
            ],
            count("source_kind").alias("record_count"),
            zeroifnull(F.sum("loans")).alias("loan_count"),
        )
        .select(
            "person_id", *PERSONAL_DETAILS, "address.*", "record_count", "loan_count"
        )
    )


def get_latest_ratings(ratings: DataFrame, order_by: str) -> DataFrame:
    """Return the latest rating per customer and book, with the number of ratings for that key as `version_count`."""
    keyed_ratings = ratings.dropna(subset=RATING_KEY).select(
        *RATING_KEY, order_by, "score", "review"
    )
    latest = last_per_key(
        keyed_ratings, RATING_KEY, order_by, count("*").alias("version_count")
    )
    return latest.withColumn("review", clean_text(col("review")))


def valid_score() -> Column:
    """Return the rating's score, or null if it is outside the valid range."""
    return when(col("score").between(LOWEST_SCORE, HIGHEST_SCORE), col("score"))


def get_latest_valid_scores(ratings: DataFrame, *attributes: str) -> DataFrame:
    """Return the latest in-range score per customer and book from a ratings file."""
    valid_ratings = ratings.dropna(subset=RATING_KEY).where(
        col("score").between(LOWEST_SCORE, HIGHEST_SCORE)
    )
    return last_per_key(
        valid_ratings.select(*RATING_KEY, "row_no", "score", *attributes),
        RATING_KEY,
        "row_no",
    )


def build_address_versions(
    records: DataFrame, current_versions: DataFrame
) -> DataFrame:
    """Build the SCD Type 2 address versions that new customer records add or supersede.

    `records` are ordered by `source_pos` and have a `valid_from`. `current_versions` holds the current version for
    each existing customer in `records`. A record starts a new version unless it repeats the previous address.
    """
    incoming = records.where(col("customer_id").isNotNull()).select(
        "customer_id", "source_pos", *ADDRESS, "valid_from"
    )
    existing = current_versions.select(
        "customer_id", "version_no", *ADDRESS, "valid_from"
    )
    entries = union_all(
        existing.withColumn("is_new", lit(False)),
        incoming.withColumn("is_new", lit(True)),
    )
    address = struct(*ADDRESS)
    versions = (
        OrderedGroups.of(entries, ["customer_id"], ["is_new", "source_pos"])
        .scan(previous_address=lag(address))
        .where(~address.eqNullSafe(col("previous_address")))
        .scan(
            number=running_sum(coalesce("version_no", lit(1))),
            successor=lead(struct("valid_from")),
        )
        .rows.where(col("is_new") | col("successor").isNotNull())
        .withColumns(
            {
                "version_no": col("number"),
                "valid_to": col("successor.valid_from"),
                "is_current": col("successor").isNull(),
            }
        )
    )
    return conform_to_schema(versions, schemas.ADDRESS_HISTORY.schema)
