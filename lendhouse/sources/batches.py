"""Idempotent batch writes to warehouse tables.

Each batch atomically commits its own folder and reads only the output of earlier batches. Streaming batch IDs
start at 0. A rebuild or any other initial load precedes them, with the batch ID `INITIAL_LOAD`.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    last,
    lit,
    min_by,
    row_number,
    when,
)
from pyspark.sql.types import StructType

from lendhouse.operators.tables import conform_to_schema, empty_table
from lendhouse.runtime import current_stream_id
from lendhouse.schemas import BIGINT, Table, columns
from lendhouse.sources import versioning
from lendhouse.sources.paths import StoragePath
from lendhouse.sources.versioning import (
    DELETED,
    INITIAL_LOAD,
    INSERTED,
    UNCHANGED,
    Epoch,
    get_batch_folder,
)
from lendhouse.sources.warehouse import TableFolders

# Compact the change log into a new snapshot once it reaches this fraction of the snapshot's size in bytes, which bounds
# write amplification by a constant factor. The batch limits set the minimum and maximum interval between compactions.
COMPACTION_RATIO = 0.25
MIN_BATCHES_PER_EPOCH = 16
MAX_BATCHES_PER_EPOCH = 1_024


class BatchOrderError(RuntimeError):
    """Raised when a batch is out of sequence, for example after a stream's checkpoint was lost or replaced."""


class BatchDirectory:
    """A folder partitioned by batch ID. Writes never list other partitions, so they stay fast as batches accumulate."""

    def __init__(
        self,
        spark: SparkSession,
        folder: StoragePath,
        schema: StructType,
        first: int = INITIAL_LOAD,
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._first = first

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return get_batch_folder(self._folder, batch_id).exists()

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch. Skip the write if an earlier attempt by the same stream or job already committed it."""
        folder = get_batch_folder(self._folder, batch_id)
        writer_marker = f"WRITER_{current_stream_id(self._spark) or 'job'}"
        if batch_id != INITIAL_LOAD:
            if folder.exists() and not folder.is_marked(writer_marker):
                raise BatchOrderError(f"{folder} belongs to another stream or job")
            if self.has_batch(batch_id + 1):
                raise BatchOrderError(
                    f"{self._folder} has a later batch already and cannot take batch {batch_id}"
                )
        if not folder.exists():
            folder.fill(
                conform_to_schema(df, self._schema).write.parquet, writer_marker
            )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an ID less than `before`."""
        if before == self._first:
            return empty_table(self._spark, self._schema)
        partitioned_schema = StructType([*self._schema, *columns(batch_id=BIGINT)])
        df = self._spark.read.schema(partitioned_schema).parquet(self._folder.literal)
        return (df if before is None else df.where(col("batch_id") < before)).drop(
            "batch_id"
        )

    def read_batches(self, *batch_ids: int) -> DataFrame:
        """Read the given batches, skipping any that do not exist."""
        paths = [
            get_batch_folder(self._folder, batch_id).literal
            for batch_id in filter(self.has_batch, batch_ids)
        ]
        if not paths:
            return empty_table(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def highest(self, column: Column, before: int) -> int | None:
        """Return the maximum of a monotonically increasing column, such as an ID. Scans back only as far as needed."""
        remaining_ids = range(self._first, before)
        lookback = 1
        while remaining_ids:
            recent_ids = list(filter(self.has_batch, remaining_ids[-lookback:]))
            max_value = (
                self.read_batches(*recent_ids).agg(F.max(column)).first()[0]
                if recent_ids
                else None
            )
            if max_value is not None:
                return max_value
            remaining_ids = remaining_ids[:-lookback]
            lookback = lookback * 2
        return None


class BatchTable(BatchDirectory):
    """An append-only table. The catalog exposes only the declared columns."""

    def __init__(self, tables: TableFolders, table: Table):
        super().__init__(tables.spark, tables.folder(table.name), table.schema)
        self.table = table
        _ensure_table(tables, table, versioned=False)


class KeyedTable:
    """A merge-on-read table that supports inserts, updates and deletes by key.

    Parquet files are immutable, so each batch appends only its changed rows to a change log, which is periodically
    compacted into a new snapshot. Reads scan the latest snapshot with predicate pushdown and deduplicate only the
    changes written since that snapshot.
    """

    def __init__(self, tables: TableFolders, table: Table):
        self.table = table
        self._tables = tables
        self._folder = tables.folder(table.name)
        _ensure_table(tables, table, versioned=True)

    def is_blank(self, before: int | None = None) -> bool:
        """Return whether the table has no committed batches, or none earlier than `before` if given."""
        if before == INITIAL_LOAD:
            return True
        epoch = self._epoch(before)
        has_changes = before != 0 and self._changes(epoch).has_batch(0)
        return not (has_changes or self._snapshot(epoch).has_batch(epoch.batch_id))

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Write one new version per key. An optional `change_kind` column gives the change type, such as `DELETED`."""
        changes = conform_to_schema(
            df.withColumn("version", lit(batch_id)),
            versioning.build_change_schema(self.table),
        )
        if batch_id == INITIAL_LOAD:
            self._write_snapshot(changes.where(~_is_deletion()), batch_id)
            return
        epoch = self._epoch(batch_id)
        self._changes(epoch).write(changes, batch_id)
        batches_in_epoch = batch_id - epoch.batch_id
        if batches_in_epoch >= MAX_BATCHES_PER_EPOCH or (
            batches_in_epoch >= MIN_BATCHES_PER_EPOCH
            and epoch.changes.size() >= COMPACTION_RATIO * epoch.snapshot.size()
        ):
            self._write_snapshot(
                self.read(batch_id + 1).sortWithinPartitions(*self.table.key), batch_id
            )
            self._tables.refresh(self.table.name)

    def read(
        self,
        before: int | None = None,
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the current table state, or the state just before the given batch.

        `prefilter` filters rows before any shuffle. If it keeps a version of a key, it must keep all later versions.
        """
        if before == INITIAL_LOAD:
            return empty_table(self._tables.spark, self.table.schema)
        epoch = self._epoch(before)
        snapshot = self._snapshot(epoch).read_batches(epoch.batch_id)
        changes = self._changes(epoch).read(before)
        if prefilter:
            snapshot = prefilter(snapshot)
            changes = prefilter(changes)
        if not self._changes(epoch).has_batch(epoch.batch_id + 1):
            return snapshot
        return self._match(snapshot, changes, "left_anti").union(
            self._newest(changes).select(*self.table.schema.names)
        )

    def read_with_changes(self, since: int = INITIAL_LOAD) -> DataFrame:
        """Read the current rows, with `change_kind` set to each key's first change after batch `since`."""
        epoch = self._epoch(None)
        if since >= epoch.batch_id:
            return self._read_epoch_with_changes(epoch, since)
        paths = [
            Epoch.after(self._folder, epoch_id).changes.literal
            for epoch_id in versioning.list_epoch_ids(self._folder)
        ]
        reader = self._tables.spark.read.schema(
            versioning.build_change_schema(self.table)
        )
        changes = reader.parquet(*paths, recursiveFileLookup=True).where(
            col("version") > since
        )
        first_changes = changes.groupBy(*self.table.key).agg(
            min_by("change_kind", "version").alias("change_kind")
        )
        change_kind = coalesce("change_kind", lit(UNCHANGED)).alias("change_kind")
        return self._match(self.read(), first_changes, "left").select(
            "stored.*", change_kind
        )

    def changes_of(self, batch_id: int) -> DataFrame:
        """Read the change records, including `change_kind`, written by one batch after the initial load."""
        return self._changes(self._epoch(batch_id)).read_batches(batch_id)

    def highest(self, column: str, before: int) -> int | None:
        """Return the maximum of a column that increases with every insert, such as an ID."""
        if self.is_blank(before):
            return None
        epoch = self._epoch(before)
        max_value = self._changes(epoch).highest(
            when(col("change_kind") == INSERTED, col(column)), before
        )
        return (
            self._snapshot(epoch).highest(col(column), epoch.batch_id + 1)
            if max_value is None
            else max_value
        )

    def _read_epoch_with_changes(self, epoch: Epoch, since: int) -> DataFrame:
        """Find each key's latest row and first change with one sort. Changes after `since` must be uncompacted."""
        snapshot = self._snapshot(epoch).read_batches(epoch.batch_id)
        changes = self._changes(epoch).read()
        version_window = self._newest_first().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        change_kind = when(
            col("version") > since, coalesce("change_kind", lit(UNCHANGED))
        )
        latest = self._newest(
            changes.withColumn(
                "first_kind", last(change_kind, ignorenulls=True).over(version_window)
            )
        )
        unchanged = self._match(snapshot, changes, "left_anti").withColumn(
            "change_kind", lit(UNCHANGED)
        )
        return unchanged.union(
            latest.select(
                *self.table.schema.names, coalesce("first_kind", lit(UNCHANGED))
            )
        )

    def _newest(self, changes: DataFrame) -> DataFrame:
        version_rank = row_number().over(self._newest_first())
        return changes.withColumn("recency", version_rank).where(
            (col("recency") == 1) & ~_is_deletion()
        )

    def _newest_first(self) -> WindowSpec:
        return Window.partitionBy(*self.table.key).orderBy(desc("version"))

    def _match(self, existing: DataFrame, changes: DataFrame, how: str) -> DataFrame:
        return existing.alias("stored").join(
            changes.alias("changed"),
            expr(versioning.build_key_match_sql(self.table)),
            how,
        )

    def _epoch(self, before: int | None) -> Epoch:
        epoch = Epoch.newest(self._folder, before)
        if (
            before is not None
            and before - 1 != epoch.batch_id
            and not self._changes(epoch).has_batch(before - 1)
        ):
            raise BatchOrderError(
                f"{self.table.name} does not hold what batch {before} has to start from"
            )
        return epoch

    def _snapshot(self, epoch: Epoch) -> BatchDirectory:
        return BatchDirectory(
            self._tables.spark, epoch.snapshot, self.table.schema, first=epoch.batch_id
        )

    def _changes(self, epoch: Epoch) -> BatchDirectory:
        return BatchDirectory(
            self._tables.spark,
            epoch.changes,
            versioning.build_change_schema(self.table),
            epoch.batch_id + 1,
        )

    def _write_snapshot(self, df: DataFrame, batch_id: int) -> None:
        epoch = Epoch.after(self._folder, batch_id)
        epoch.make_folders()
        self._snapshot(epoch).write(df, batch_id)


def _ensure_table(tables: TableFolders, table: Table, versioned: bool) -> None:
    if tables.folder(table.name).is_marked():
        raise BatchOrderError(
            f"{table.name} was not written under its declared layout and takes no batches"
        )
    tables.ensure(table, versioned)


def _is_deletion() -> Column:
    return col("change_kind").eqNullSafe(DELETED)
