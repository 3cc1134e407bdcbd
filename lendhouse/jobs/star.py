"""Persist the loan star schema through full rebuilds and incremental updates that keep surrogate keys stable."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit, monotonically_increasing_id

from lendhouse import schemas
from lendhouse.operators import cleansing, core, star
from lendhouse.operators.star import Dimension
from lendhouse.operators.tables import (
    check_constraints,
    bloom_filter_by_keys,
    bloom_filter_by_any_keys,
)
from lendhouse.runtime import cached, run_concurrently
from lendhouse.schemas import PAIR_KEY
from lendhouse.sources.batches import BatchTable, KeyedTable
from lendhouse.sources.journal import MergeJournal
from lendhouse.sources.versioning import INITIAL_LOAD
from lendhouse.sources.warehouse import StagedReplacement, TableFolders, Warehouse

DIM_BOOK_VIOLATIONS = "dim_book_violations"


def rebuild_dim_book(
    warehouse: Warehouse, copies: DataFrame, books: DataFrame
) -> DataFrame:
    """Replace the book dimension, and quarantine the copies that would violate its key constraint."""
    with warehouse.replacement() as staged:
        _write_dim_book(staged, copies, books)
    return warehouse.read(schemas.DIM_BOOK.name)


def _write_dim_book(
    staged: StagedReplacement, copies: DataFrame, books: DataFrame
) -> None:
    with cached(star.classify_copies(copies, books)) as classified:
        run_concurrently(
            staged.spark,
            lambda: staged.load(schemas.DIM_BOOK, star.dim_book(classified)),
            lambda: staged.write(
                DIM_BOOK_VIOLATIONS, star.dim_book_violations(classified, copies)
            ),
        )


def rebuild_dimension(
    warehouse: Warehouse, dimension: Dimension, df: DataFrame
) -> DataFrame:
    """Rebuild a dimension from its attribute's values in `df`, assigning new surrogate keys.

    Raises `ValueError` if the fact table exists, since it references the current keys.
    """
    if warehouse.exists(schemas.FACT_LOAN.name):
        raise ValueError(
            f"The stored facts refer to the keys of {dimension.table.name}; rebuild the whole star"
        )
    with cached(dimension.members(df)) as members:
        return warehouse.rebuild(dimension.table, dimension.number(members))


def rebuild_star(
    warehouse: Warehouse,
    loan_events: DataFrame,
    customers: DataFrame,
    copies: DataFrame,
    books: DataFrame,
    as_of: date,
) -> DataFrame:
    """Replace the four dimensions and the fact table, and return the denormalized facts.

    Surrogate keys are reassigned, so either all five tables are replaced or, if anything fails, none are.
    """
    with warehouse.replacement() as staged:
        run_concurrently(
            warehouse.spark,
            lambda: _write_dim_book(staged, copies, books),
            lambda: RunningStar(staged, as_of).apply(
                loan_events, customers, INITIAL_LOAD
            ),
        )
    return RunningStar(warehouse, as_of).read()


def rebuild_star_from_core(
    mart: Warehouse, core_tables: Warehouse, as_of: date
) -> DataFrame:
    """Rebuild the star schema from stored core tables. The two warehouses may be the same."""
    sources = (schemas.LOAN_EVENTS, schemas.CUSTOMERS, schemas.COPIES, schemas.BOOKS)
    return rebuild_star(
        mart, *[core_tables.read(table.name) for table in sources], as_of
    )


def get_or_create_star(
    warehouse: Warehouse,
    event_log: DataFrame,
    existing_customers: DataFrame,
    inventory: DataFrame,
    as_of: date,
) -> "RunningStar":
    """Return the warehouse's star schema, first building it from the given inputs if it is not yet initialized."""
    if (
        not warehouse.exists(schemas.FACT_LOAN.name)
        or RunningStar(warehouse, as_of).facts.is_blank()
    ):
        customers = cleansing.clean_customers(existing_customers)
        rebuild_star(
            warehouse,
            core.split_event_time(event_log),
            customers,
            inventory,
            inventory,
            as_of,
        )
    return RunningStar(warehouse, as_of)


class RunningStar:
    """An incrementally updated loan star schema. Surrogate keys are stable, and only changed facts are written.

    State tables hold the customer records and each batch's latest loan and return per pair, so a pair without a fact
    gets one when its loan or customer arrives late. Each batch writes its facts last and atomically, so a failed batch
    leaves the star schema unchanged, except for new dimension members that are not yet referenced.
    """

    def __init__(self, tables: TableFolders, as_of: date):
        self._spark = tables.spark
        self._as_of = as_of
        self._dimensions = [
            BatchTable(tables, dimension.table)
            for dimension in star.NUMBERED_DIMENSIONS
        ]
        self._pairs = BatchTable(tables, schemas.STAR_PAIRS)
        self._customers = BatchTable(tables, schemas.STAR_CUSTOMERS)
        self._journal = MergeJournal(tables.folder(schemas.KEYED_FACT_LOAN.name))
        self.facts = KeyedTable(tables, schemas.KEYED_FACT_LOAN)

    def merge_messages(self, topic_messages: DataFrame) -> None:
        """Merge the transactions and registrations that have not been processed yet."""

        def merge_batch(batch: DataFrame, batch_id: int) -> None:
            events = core.split_event_time(cleansing.transactions_of(batch))
            self.apply(events, cleansing.registrations_of(batch), batch_id)

        self._journal.merge_new(topic_messages, merge_batch)

    def read(self) -> DataFrame:
        """Return the current facts joined with their dimension attributes."""
        return star.denormalize_facts(
            self.facts.read(), *[table.read() for table in self._dimensions]
        )

    def apply(
        self, loan_events: DataFrame, customers: DataFrame, batch_id: int
    ) -> None:
        """Apply a batch of loan events and cleaned customer records."""
        *_, dates = self._dimensions
        steps = (
            lambda: self._pairs.write(star.get_latest_per_pair(loan_events), batch_id),
            lambda: self._add_customers(customers, batch_id),
        )
        if batch_id == INITIAL_LOAD:
            run_concurrently(
                self._spark,
                *steps,
                lambda: _extend_dimension(dates, star.DATES, loan_events, batch_id),
            )
            self._write_facts(
                self._pairs.read_batches(batch_id), dates.read(), batch_id
            )
            return
        run_concurrently(self._spark, *steps)
        with cached(self._affected_pairs(batch_id)) as pairs:
            # Materialize the cache, or Spark overestimates its size and rescans the dates for a Bloom filter.
            pairs.count()
            # A single scan of the existing dates both identifies new timestamps and provides the facts' date keys.
            loan_times = loan_events.select("loaned_at").union(
                pairs.select("loaned_at")
            )
            with cached(
                bloom_filter_by_keys(
                    dates.read(before=batch_id).select("date_id", "loaned_at"),
                    loan_times,
                )
            ) as existing:
                _extend_dimension(dates, star.DATES, loan_events, batch_id, existing)
                self._write_facts(
                    pairs,
                    existing.union(
                        dates.read_batches(batch_id).select(*existing.columns)
                    ),
                    batch_id,
                )

    def _write_facts(self, pairs: DataFrame, dates: DataFrame, batch_id: int) -> None:
        ages, locations, _ = self._dimensions
        facts = star.keyed_facts(
            pairs, self._customers.read(), ages.read(), locations.read(), dates
        )
        self.facts.upsert(facts, batch_id)

    def _add_customers(self, customers: DataFrame, batch_id: int) -> None:
        id_columns = {
            "record_batch": lit(batch_id),
            "record_no": monotonically_increasing_id(),
        }
        self._customers.write(
            star.with_age(customers, self._as_of).withColumns(id_columns), batch_id
        )
        batch_customers, (ages, locations, _) = (
            self._customers.read_batches(batch_id),
            self._dimensions,
        )
        run_concurrently(
            self._spark,
            lambda: _extend_dimension(ages, star.AGES, batch_customers, batch_id),
            lambda: _extend_dimension(
                locations, star.LOCATIONS, batch_customers, batch_id
            ),
        )

    def _affected_pairs(self, batch_id: int) -> DataFrame:
        """Get the latest loan and return for each pair with an event or a new customer record in this batch."""
        batch_pairs = self._pairs.read_batches(batch_id)
        affected_flag = {"is_affected": lit(True)}
        customer_ids = (
            self._customers.read_batches(batch_id)
            .where(star.has_fact_attributes())
            .select("customer_id")
        )
        prior_pairs = bloom_filter_by_any_keys(
            self._pairs.read(before=batch_id),
            batch_pairs.select(*PAIR_KEY),
            customer_ids,
        )
        prior_pairs = prior_pairs.join(
            customer_ids.withColumns(affected_flag), "customer_id", "left"
        )
        # The aggregation merges each pair's prior and new rows, and identifies Bloom filter false positives.
        candidates = batch_pairs.withColumns(affected_flag).unionByName(prior_pairs)
        latest = star.get_latest_per_pair(
            candidates, bool_or("is_affected").alias("is_affected")
        )
        return latest.where("is_affected").drop("is_affected")


def _extend_dimension(
    table: BatchTable,
    dimension: Dimension,
    df: DataFrame,
    batch_id: int,
    existing: DataFrame | None = None,
) -> None:
    """Append the new members in `df`, with surrogate keys continuing from the current maximum.

    Constraints are also checked on the initial load. A caller that has already read the existing members can pass
    them as `existing`, which must include at least those referenced by `df`.
    """
    if existing is None:
        existing = bloom_filter_by_keys(
            table.read(before=batch_id), df.select(dimension.attribute)
        )
    existing = existing.select(col(dimension.attribute).alias("known"))
    max_key = table.highest(col(dimension.key), before=batch_id) or 0
    new_members = dimension.members(df).join(
        existing, col(dimension.attribute).eqNullSafe(col("known")), "left_anti"
    )
    with cached(new_members) as members:
        table.write(dimension.number(members, max_key + 1), batch_id)
    if batch_id == INITIAL_LOAD:
        check_constraints(table.read_batches(batch_id), dimension.table)
