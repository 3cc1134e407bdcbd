"""The loan star schema: loan durations by book, borrower age, postcode and loan date."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_format, month, quarter, when, year

from lendhouse import schemas
from lendhouse.functions.dates import age_years, duration_days
from lendhouse.operators.ordering import number_rows
from lendhouse.operators.tables import (
    conform_to_schema,
    skew_aware_join,
    with_computed_once,
)
from lendhouse.schemas import PAIR_KEY, Table


@dataclass(frozen=True)
class Dimension:
    """A dimension that assigns a surrogate key to each distinct value of one attribute."""

    table: Table
    attribute: str

    @property
    def key(self) -> str:
        return self.table.key[0]

    def members(self, df: DataFrame) -> DataFrame:
        """Return the attribute's distinct values, including null unless the column has a not-null constraint."""
        values = df.select(self.attribute)
        if self.attribute in self.table.not_null:
            values = values.where(col(self.attribute).isNotNull())
        return values.distinct()

    def number(self, members: DataFrame, first_id: int = 1) -> DataFrame:
        """Build the dimension rows, assigning sequential surrogate keys in attribute order."""
        return conform_to_schema(
            self.describe(number_rows(members, [self.attribute], self.key, first_id)),
            self.table.schema,
        )

    def describe(self, members: DataFrame) -> DataFrame:
        """Add the columns derived from the attribute."""
        return members


class DateDimension(Dimension):
    """A dimension of calendar attributes with one row per loan timestamp, not per day."""

    def describe(self, members: DataFrame) -> DataFrame:
        loan_date = col(self.attribute).cast("date")
        return members.withColumns(
            {
                "loan_month": month(loan_date),
                "month_name": date_format(loan_date, "MMMM"),
                "loan_quarter": quarter(loan_date),
                "loan_year": year(loan_date),
            }
        )


AGES = Dimension(schemas.DIM_AGE, "age")
LOCATIONS = Dimension(schemas.DIM_LOCATION, "postcode")
DATES = DateDimension(schemas.DIM_DATE, "loaned_at")
NUMBERED_DIMENSIONS = (AGES, LOCATIONS, DATES)


def classify_copies(copies: DataFrame, books: DataFrame) -> DataFrame:
    """Return one row per copy id with its book and genre. `violation` flags a null id or multiple books or genres."""
    has_book = col("book_id").isNotNull()
    per_copy = (
        copies.where(has_book)
        .groupBy("copy_id")
        .agg(
            F.min("book_id").alias("book_id"),
            (F.min("book_id") != F.max("book_id")).alias("several_books"),
        )
    )
    genre_partly_null = count("genre").between(1, count("*") - 1)
    per_book = (
        books.where(has_book)
        .groupBy("book_id")
        .agg(
            F.min("genre").alias("genre"),
            ((F.min("genre") != F.max("genre")) | genre_partly_null).alias(
                "several_genres"
            ),
        )
    )
    violation = (
        when(col("copy_id").isNull(), "no_copy_id")
        .when(col("several_books"), "several_books")
        .when(col("several_genres"), "several_genres")
    )
    return skew_aware_join(per_copy, per_book, "book_id").select(
        "copy_id", "book_id", "genre", violation.alias("violation")
    )


def dim_book(classified_copies: DataFrame) -> DataFrame:
    """Build the book dimension from the copies with exactly one book and one (possibly null) genre."""
    return classified_copies.where(col("violation").isNull()).drop("violation")


def dim_book_violations(classified_copies: DataFrame, copies: DataFrame) -> DataFrame:
    """Return the (copy, book) pairs excluded from the book dimension, with the reason."""
    violations = classified_copies.where(col("violation").isNotNull()).select(
        "copy_id", "violation"
    )
    copy_book_pairs = copies.where(col("book_id").isNotNull()).select(
        "copy_id", "book_id"
    )
    return skew_aware_join(
        copy_book_pairs, violations, "copy_id", nulls_match=True
    ).distinct()


def with_age(customers: DataFrame, as_of: date) -> DataFrame:
    """Add `age` to cleaned customers. The star schema uses the age on `as_of`, not the age at loan time."""
    return with_computed_once(customers, age=age_years(col("birth_date"), as_of))


def get_latest_per_pair(loan_events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest loan and return times per (customer, copy), computed independently, plus `extra_aggs`."""
    return (
        loan_events.where(col("customer_id").isNotNull() & col("copy_id").isNotNull())
        .groupBy(*PAIR_KEY)
        .agg(
            F.max("loaned_at").alias("loaned_at"),
            F.max("returned_at").alias("returned_at"),
            *extra_aggs
        )
    )


def with_duration(loans: DataFrame) -> DataFrame:
    """Add `duration_days`. It is null without a return, and negative if the return belongs to an earlier loan."""
    return loans.withColumn(
        "duration_days", duration_days(col("loaned_at"), col("returned_at"))
    )


def has_fact_attributes() -> Column:
    """Check that a customer record has the attributes required for a fact row: age and postcode."""
    return col("age").isNotNull() & col("postcode").isNotNull()


def loan_facts(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Build one fact row per loan and valid customer record, with attribute values instead of surrogate keys.

    `loans` is the output of `get_latest_per_pair`, or ledger rows for facts at the grain of individual loans.
    """
    loans_with_duration = with_duration(loans.where(col("loaned_at").isNotNull()))
    return loans_with_duration.join(
        customers.where(has_fact_attributes()), "customer_id"
    )


def keyed_facts(
    loans: DataFrame,
    customers: DataFrame,
    dim_age: DataFrame,
    dim_location: DataFrame,
    dim_date: DataFrame,
) -> DataFrame:
    """Build `loan_facts` with surrogate keys. Age and location are looked up per customer, before the large join."""
    keyed_customers = customers.join(dim_age, "age").join(dim_location, "postcode")
    return loan_facts(loans, keyed_customers).join(
        dim_date.select("date_id", "loaned_at"), "loaned_at"
    )


def denormalize_facts(
    facts: DataFrame, dim_age: DataFrame, dim_location: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Join stored facts to their dimensions to add the attribute values."""
    joined = (
        facts.join(dim_age, "age_id")
        .join(dim_location, "location_id")
        .join(dim_date, "date_id")
    )
    return joined.select(
        *schemas.FACT_LOAN.schema.names, "age", "postcode", "loaned_at"
    )


def build_per_loan_facts(
    ledger: DataFrame, latest_customers: DataFrame, book_dimension: DataFrame
) -> DataFrame:
    """Build one fact row per ledger row, so repeat loans of a (customer, copy) pair each keep their own duration."""
    facts = skew_aware_join(
        with_duration(ledger),
        latest_customers.where(has_fact_attributes()),
        "customer_id",
    )
    return skew_aware_join(facts, book_dimension, "copy_id", "left").select(
        "loan_seq",
        "copy_id",
        "genre",
        "age",
        "postcode",
        "loaned_at",
        "interlibrary",
        "duration_days",
    )
