"""Star schema data marts for loans, availability and payments, and ad hoc SQL over warehouse tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from lendhouse import schemas
from lendhouse.jobs.star import (
    rebuild_dim_book,
    rebuild_dimension,
    rebuild_star,
    get_or_create_star,
)
from lendhouse.operators import cleansing, star
from lendhouse.plans.exports import AS_OF, FIRST_DAY, LAST_DAY, Exports
from lendhouse.reports import accounts, stock
from lendhouse.schemas import PAIR_KEY
from lendhouse.sources.warehouse import Warehouse

# A self-join on (customer, copy) repeats each event once per event of that pair, so multiplying counts is enough.
# Adding the hash to the join key lets Spark split a skewed pair across tasks, as in `skew_aware_join`.
EVENT_PAIRING_SQL = """
    SELECT customer_id, copy_id, loaned_at, returned_at, equal_events * event_count AS row_count
    FROM (
        SELECT customer_id, copy_id, loaned_at, returned_at, count(*) AS equal_events, hash(copy_id) AS hashed
        FROM loan_events
        GROUP BY customer_id, copy_id, loaned_at, returned_at
    )
    JOIN (SELECT *, hash(copy_id) AS hashed FROM events_per_pair) USING (customer_id, copy_id, hashed)
"""


def fact_loan(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Rebuild the loan star: how long copies were kept, by borrower age, postcode and loan date."""
    warehouse = warehouse or Warehouse.scratch(spark)
    exports = Exports(spark, data_dir)
    customers = cleansing.clean_customers(exports.customer_file)
    facts = rebuild_star(
        warehouse,
        exports.loan_events,
        customers,
        exports.inventory,
        exports.inventory,
        as_of,
    )
    return facts.drop("customer_id")


def dim_book(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the book dimension: one row per copy with its book and genre."""
    warehouse = warehouse or Warehouse.scratch(spark)
    inventory = Exports(spark, data_dir).inventory
    return rebuild_dim_book(warehouse, inventory, inventory)


def dim_book_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the copies excluded from the book dimension, with the reason, so that the catalogue can be corrected."""
    inventory = Exports(spark, data_dir).inventory
    return star.dim_book_violations(
        star.classify_copies(inventory, inventory), inventory
    )


def dim_age(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the age dimension from the customers' birth dates."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return rebuild_dimension(warehouse, star.AGES, Exports(spark, data_dir).customers)


def dim_location(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the location dimension from the customers' postcodes."""
    warehouse = warehouse or Warehouse.scratch(spark)
    customers = cleansing.clean_customers(Exports(spark, data_dir).customer_file)
    return rebuild_dimension(warehouse, star.LOCATIONS, customers)


def dim_date(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the date dimension: one row per loan timestamp, with its calendar attributes."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return rebuild_dimension(
        warehouse, star.DATES, Exports(spark, data_dir).loan_events
    )


def loan_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest loan time, latest return time and days between them for each (customer, copy) pair."""
    return star.with_duration(
        star.get_latest_per_pair(Exports(spark, data_dir).loan_events)
    )


def fact_loan_per_loan(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the loan fact table from the ledger, so that repeat loans each keep their own duration."""
    warehouse = warehouse or Warehouse.scratch(spark)
    exports = Exports(spark, data_dir)
    facts = star.build_per_loan_facts(
        exports.ledger, exports.latest_customers("age", "postcode"), exports.dim_book
    )
    return warehouse.replace("fact_loan_per_loan", facts)


def mart_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the star schema from the log if missing, then merge in the messages, preserving existing surrogate keys."""
    warehouse = warehouse or Warehouse.scratch(spark)
    exports = Exports(spark, data_dir)
    loan_mart = get_or_create_star(
        warehouse, exports.log, exports.customer_file, exports.inventory, AS_OF
    )
    loan_mart.merge_messages(exports.messages)
    return loan_mart.read()


def availability_mart(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the availability mart: a daily snapshot of on-loan and available copies by genre."""
    warehouse = warehouse or Warehouse.scratch(spark)
    exports = Exports(spark, data_dir)
    snapshots = stock.daily_availability(
        exports.dim_book, exports.ledger, FIRST_DAY, LAST_DAY
    )
    return warehouse.replace("fact_availability", snapshots)


def payment_mart(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the payment mart: membership fees and loan payments by type, date, and the payer's age and postcode."""
    warehouse = warehouse or Warehouse.scratch(spark)
    exports = Exports(spark, data_dir)
    facts = accounts.payment_facts(
        exports.read(schemas.FEE_RECEIPTS),
        exports.read(schemas.LOAN_RECEIPTS),
        exports.log,
        exports.latest_customers("age", "postcode"),
    )
    return warehouse.replace("fact_payment", facts)


def query_scan(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    question: str = EVENT_PAIRING_SQL,
) -> DataFrame:
    """Run a SQL query against the `loan_events` table and the `events_per_pair` temporary view."""
    warehouse = warehouse or Warehouse.scratch(spark)
    events = Exports(spark, data_dir).loan_events.select(
        *PAIR_KEY, "loaned_at", "returned_at"
    )
    stored_events = warehouse.replace(schemas.LOAN_EVENTS.name, events)
    stored_events.groupBy(*PAIR_KEY).agg(
        count("*").alias("event_count")
    ).createOrReplaceTempView("events_per_pair")
    return warehouse.sql(question)
