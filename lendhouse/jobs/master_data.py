"""Master data tables. Ratings, addresses and stock are initialized from a file and then upserted incrementally.
The customer master is fully rebuilt from all records.

Loads and merges are idempotent.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from lendhouse import schemas
from lendhouse.operators import cleansing, core, master_data
from lendhouse.operators.master_data import RATING_KEY
from lendhouse.operators.ordering import number_rows
from lendhouse.operators.tables import last_per_key
from lendhouse.reports import accounts
from lendhouse.runtime import cached, discard, materialize, run_concurrently
from lendhouse.schemas import TEXT, Table
from lendhouse.sources.batches import BatchTable, KeyedTable
from lendhouse.sources.delimited import ParsedFile, cast_fields_to_schema
from lendhouse.sources.journal import MergeJournal
from lendhouse.sources.versioning import INITIAL_LOAD, INSERTED, UPDATED
from lendhouse.sources.warehouse import Warehouse

STOCK_REJECTS = Table("stock_rejects", schemas.columns(line=TEXT, reason=TEXT))
CUSTOMER_MASTER = "customer_master"
CUSTOMER_PERSONS = "customer_persons"


def rebuild_customer_master(
    warehouse: Warehouse, records: DataFrame, transaction_log: DataFrame
) -> DataFrame:
    """Rebuild the master record for each person, along with the mapping from customer id to person."""
    with cached(records), warehouse.replacement() as staging:
        person_mapping = staging.write(
            CUSTOMER_PERSONS, accounts.duplicate_customers(records).drop("id_count")
        )
        staging.write(
            CUSTOMER_MASTER,
            master_data.build_master_records(records, person_mapping, transaction_log),
        )
    return warehouse.read(CUSTOMER_MASTER)


class CurrentRatings:
    """The latest rating per customer and book. A newer rating overwrites both the score and the review."""

    def __init__(self, warehouse: Warehouse):
        self.table = KeyedTable(warehouse, schemas.CURRENT_RATINGS)
        self._journal = MergeJournal(warehouse.folder(schemas.CURRENT_RATINGS.name))

    def load(self, ratings: DataFrame) -> None:
        latest = master_data.get_latest_ratings(ratings, "row_no").withColumn(
            "source_kind", lit(core.SOURCE_FILE)
        )
        if self.table.is_blank():
            self.table.upsert(latest, INITIAL_LOAD)

    def merge_messages(self, topic_messages: DataFrame) -> None:
        self._journal.merge_new(topic_messages, self._merge)

    def _merge(self, batch: DataFrame, batch_id: int) -> None:
        with cached(
            master_data.get_latest_ratings(cleansing.ratings_of(batch), "seq")
        ) as latest:
            existing_ratings = self.table.read(
                batch_id,
                lambda versions: versions.join(latest, RATING_KEY, "left_semi"),
            )
            prior_counts = existing_ratings.select(
                *RATING_KEY, col("version_count").alias("earlier_count")
            )
            merged = latest.join(prior_counts, RATING_KEY, "left").withColumns(
                {
                    "source_kind": lit(core.SOURCE_STREAM),
                    "version_count": col("version_count")
                    + coalesce("earlier_count", lit(0)),
                    "change_kind": when(
                        col("earlier_count").isNull(), INSERTED
                    ).otherwise(UPDATED),
                }
            )
            self.table.upsert(merged, batch_id)


class AddressHistory:
    """Customer address history (SCD Type 2), with a validity interval for each version."""

    def __init__(self, warehouse: Warehouse):
        self.table = KeyedTable(warehouse, schemas.ADDRESS_HISTORY)
        self._journal = MergeJournal(warehouse.folder(schemas.ADDRESS_HISTORY.name))

    def load(self, existing_customers: DataFrame) -> None:
        initial_records = core.clean_file_customers(existing_customers).withColumn(
            "valid_from", lit(None).cast(schemas.TIME)
        )
        if self.table.is_blank():
            self._apply(initial_records, INITIAL_LOAD)

    def merge_messages(self, topic_messages: DataFrame) -> None:
        def merge_batch(batch: DataFrame, batch_id: int) -> None:
            self._apply(
                core.clean_streamed_customers(batch).withColumnRenamed(
                    "arrived_at", "valid_from"
                ),
                batch_id,
            )

        self._journal.merge_new(topic_messages, merge_batch)

    def _apply(self, records: DataFrame, batch_id: int) -> None:
        existing_addresses = self.table.read(
            batch_id,
            lambda versions: versions.join(records, "customer_id", "left_semi"),
        )
        with cached(existing_addresses.where("is_current")) as current_addresses:
            self.table.upsert(
                master_data.build_address_versions(records, current_addresses), batch_id
            )


class Stock:
    """Stock table with one row per physical copy. Deliveries upsert copies and never delete them."""

    ATTRIBUTES = [
        name for name in schemas.STOCK.schema.names if name not in schemas.STOCK.key
    ]

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        self.table = KeyedTable(warehouse, schemas.STOCK)
        self.rejects = BatchTable(warehouse, STOCK_REJECTS)
        self._journal = MergeJournal(warehouse.folder(schemas.STOCK.name))

    def load(self, inventory: DataFrame) -> None:
        copies = master_data.deduplicate_copies(inventory, *self.ATTRIBUTES)
        if self.table.is_blank():
            self.table.upsert(copies, INITIAL_LOAD)

    def merge_delivery(self, stock_file: ParsedFile) -> None:
        """Upsert a delivered stock file, keeping the last line per copy. Invalid lines are quarantined.

        The file is skipped if its lines are identical to those of the most recently merged file.
        """
        materialized_file = replace(stock_file, lines=materialize(stock_file.lines))
        lines = number_rows(materialized_file.lines, ["position"], "seq", 1).select(
            "seq", "line"
        )
        self._journal.merge_unless_repeated(
            lines, partial(self._merge, materialized_file)
        )
        discard(materialized_file.lines)

    def _merge(self, stock_file: ParsedFile, batch_id: int) -> None:
        records = stock_file.records.select(
            "position", "line", *cast_fields_to_schema(schemas.STOCK_FILE)
        )
        missing_id_rejects = records.where(col("copy_id").isNull()).select(
            "line", lit("no_copy_id").alias("reason")
        )
        valid_records = records.where(col("copy_id").isNotNull()).select(
            "copy_id", "position", *self.ATTRIBUTES
        )

        attributes = struct(*self.ATTRIBUTES)
        existing_copies = self.table.read(before=batch_id).select(
            "copy_id", attributes.alias("stored")
        )
        changes = (
            last_per_key(valid_records, ["copy_id"], "position")
            .join(existing_copies, "copy_id", "left")
            .where(~attributes.eqNullSafe(col("stored")))
            .withColumn(
                "change_kind", when(col("stored").isNull(), INSERTED).otherwise(UPDATED)
            )
        )
        run_concurrently(
            self._spark,
            lambda: self.table.upsert(changes, batch_id),
            lambda: self.rejects.write(
                stock_file.rejects.union(missing_id_rejects), batch_id
            ),
        )
