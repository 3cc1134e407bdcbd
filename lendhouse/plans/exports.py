"""Access to a library's exported tables and the intermediate DataFrames shared across queries."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lendhouse import schemas
from lendhouse.operators import cleansing, core, ledger, star
from lendhouse.reports.popularity import with_books
from lendhouse.runtime import create_scratch_folder
from lendhouse.schemas import Table
from lendhouse.sources import delimited

# The exports cover two years of circulation and are a snapshot as of the start of the following day.
FIRST_DAY = date(2022, 10, 1)
LAST_DAY = date(2024, 9, 30)
AS_OF = date(2024, 10, 1)


class Exports:
    """Reads the Parquet tables in a directory using their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def read(self, table: Table) -> DataFrame:
        return self._spark.read.schema(table.schema).parquet(
            f"{self._folder}/{table.name}.parquet"
        )

    def unpack_delivery(self) -> str:
        """Restore the archived delivery files to a scratch directory and return its path."""
        folder = f"{create_scratch_folder(self._spark, 'delivery')}/files"
        delimited.restore_delivery_files(self.read(schemas.CSV_LINES), folder)
        return folder

    @cached_property
    def log(self) -> DataFrame:
        return self.read(schemas.LOAN_TRANSACTIONS)

    @cached_property
    def messages(self) -> DataFrame:
        return self.read(schemas.TOPIC_MESSAGES)

    @cached_property
    def inventory(self) -> DataFrame:
        return self.read(schemas.INVENTORY)

    @cached_property
    def customer_file(self) -> DataFrame:
        return self.read(schemas.EXISTING_CUSTOMERS)

    @cached_property
    def ratings(self) -> DataFrame:
        return self.read(schemas.BOOK_RATINGS)

    @cached_property
    def customers(self) -> DataFrame:
        """All records from the customer file, cleaned and with an `age` column."""
        return star.with_age(cleansing.clean_customers(self.customer_file), AS_OF)

    @cached_property
    def loan_events(self) -> DataFrame:
        return core.split_event_time(self.log)

    @cached_property
    def ledger(self) -> DataFrame:
        return ledger.replay_log(self.log)

    @cached_property
    def open_loans(self) -> DataFrame:
        return ledger.filter_open_loans(self.ledger)

    @cached_property
    def dim_book(self) -> DataFrame:
        return star.dim_book(star.classify_copies(self.inventory, self.inventory))

    @cached_property
    def book_loans(self) -> DataFrame:
        return with_books(ledger.loans(self.log), self.dim_book)

    @cached_property
    def loan_facts(self) -> DataFrame:
        return star.loan_facts(
            star.get_latest_per_pair(self.loan_events), self.customers
        )

    def latest_customers(self, *attributes: str) -> DataFrame:
        return core.latest_customers(self.customers, *attributes)
