"""A namespace of Parquet tables in the session's catalog."""

import atexit
import json
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendhouse.operators.tables import check_constraints, conform_to_schema
from lendhouse.runtime import create_scratch_folder
from lendhouse.schemas import Table
from lendhouse.sources import versioning
from lendhouse.sources.paths import ManagedFolder, StoragePath
from lendhouse.sources.versioning import INITIAL_LOAD, Epoch

# A column with this name is stored in a table's data files but omitted from its catalog schema.
POSITION = "__position"

_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_]*")
_TABLE_DEFINITION_FILE = "_table.json"


class TableFolders:
    """Tables in subfolders of a location. Each stores its definition, so the catalog can be rebuilt from the files."""

    def __init__(self, spark: SparkSession, location: StoragePath):
        self.spark = spark
        self.location = location

    def folder(self, name: str) -> StoragePath:
        return self.location / _validate_identifier(name).lower()

    def ensure(self, table: Table, versioned: bool = False) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        folder = self.folder(table.name)
        if not _contains_table(folder):
            _check_location_available(folder)
            metadata = {
                "schema": table.schema.jsonValue(),
                "key": table.key,
                "not_null": table.not_null,
            }
            (folder / _TABLE_DEFINITION_FILE).write_text(
                json.dumps(metadata | {"versioned": versioned})
            )
        if versioned:
            Epoch.after(folder, INITIAL_LOAD).make_folders()

    def refresh(self, name: str) -> None:
        """Make the latest writes visible to readers. A no-op here, since plain folders have no catalog to refresh."""


class StagedReplacement(TableFolders):
    """A staging area for new tables until `Warehouse.replacement` commits them all."""

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Stage `df` as a table with its own schema. The result is readable until the replacement ends."""
        df.write.parquet(str(self.folder(name)))
        self.folder(name).mark()
        self.ensure(Table(name, df.drop(POSITION).schema))
        return self.spark.read.schema(df.schema).parquet(self.folder(name).literal)

    def load(self, table: Table, df: DataFrame) -> None:
        """Stage `df` as the table's initial load, and raise if it violates the key or not-null constraints."""
        self.ensure(table)
        folder = versioning.get_batch_folder(self.folder(table.name), INITIAL_LOAD)
        conform_to_schema(df, table.schema).write.parquet(str(folder))
        check_constraints(
            self.spark.read.schema(table.schema).parquet(folder.literal), table
        )


class Warehouse(TableFolders):
    """The tables of one namespace, each stored in a folder named after it under `location`.

    The namespace is created if it is missing. Tables that an earlier application wrote to the location are registered
    in the catalog, so a warehouse works with or without a persistent metastore. Stored tables are never deleted:
    replaced ones are archived under `_retired`.
    """

    def __init__(
        self, spark: SparkSession, namespace: str, location: str | None = None
    ):
        self.namespace = _validate_identifier(namespace)
        super().__init__(spark, _ensure_namespace(spark, namespace, location))
        self._pending = self.location / "_replacements"
        for name in self._pending.entry_names():
            if (self._pending / name).is_marked():
                self._put_in_place(self._pending / name)
        for name in self._table_names():
            if not self.exists(name):
                self._register(name)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty, temporary warehouse whose files and namespace last until the application exits."""
        warehouse = cls(
            spark,
            f"lendhouse_{uuid.uuid4().hex}",
            create_scratch_folder(spark, "warehouse"),
        )
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(_drop_scratch_namespace, spark, warehouse.namespace)
        return warehouse

    def qualified(self, name: str) -> str:
        return f"`{self.namespace}`.`{_validate_identifier(name)}`"

    def exists(self, name: str) -> bool:
        """Return whether the table exists in the catalog. An interrupted first write does not count."""
        return self.spark.catalog.tableExists(self.qualified(name))

    def ensure(self, table: Table, versioned: bool = False) -> None:
        if not self.exists(table.name):
            super().ensure(table, versioned)
            self._register(table.name)

    def refresh(self, name: str) -> None:
        if not self.exists(f"{name}__changes"):
            self.spark.catalog.refreshTable(self.qualified(name))
            return
        # Update the snapshot location first, because a newer snapshot with older changes still yields correct rows.
        epoch = Epoch.newest(self.folder(name))
        for suffix, folder in (
            ("snapshot", epoch.snapshot),
            ("changes", epoch.changes),
        ):
            table = self.qualified(f"{name}__{suffix}")
            self.spark.sql(
                f"ALTER TABLE {table} SET LOCATION :folder",
                args={"folder": str(folder)},
            )

    def read(self, name: str) -> DataFrame:
        """Refresh and return the table, including any batches added since the session last read it."""
        self.refresh(name)
        return self.spark.table(self.qualified(name))

    def read_with_positions(self, name: str) -> DataFrame:
        """Read a table written by a replacement, including its stored `POSITION` column."""
        return self.spark.read.parquet(self.folder(name).literal)

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query, resolving unqualified names to this namespace's tables or the session's temporary views."""
        catalog = self.spark.catalog
        for name in self._table_names():
            if name in query.lower() and self.exists(name):
                self.refresh(name)
        previous_database = catalog.currentDatabase()
        catalog.setCurrentDatabase(self.namespace)
        try:
            return self.spark.sql(query)
        finally:
            catalog.setCurrentDatabase(previous_database)

    @contextmanager
    def replacement(self) -> Iterator[StagedReplacement]:
        """Replace all tables written inside the block, or none of them if the block fails.

        Once everything is staged, the commit only renames folders. If the application crashes mid-commit, the next
        one to open the warehouse completes it.
        """
        pending_folder = ManagedFolder(self._pending, "replacement")
        staged = StagedReplacement(self.spark, pending_folder / "new")
        try:
            yield staged
            for name in staged.location.entry_names():
                if not _contains_table(self.folder(name)):
                    _check_location_available(
                        self.folder(name), is_in_catalog=self.exists(name)
                    )
        except BaseException:
            pending_folder.remove()
            raise
        pending_folder.mark()
        self._put_in_place(pending_folder)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table's schema and data with `df` and return the table. On failure, the old table is kept."""
        with self.replacement() as staged:
            staged.write(name, df)
        return self.spark.table(self.qualified(name))

    def rebuild(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace the table if `df` satisfies its key and not-null constraints. Batches can be added afterwards."""
        with self.replacement() as staged:
            staged.load(table, df)
        return self.spark.table(self.qualified(table.name))

    def append(self, table: Table, df: DataFrame) -> None:
        """Atomically append `df`, conformed to the declared schema. The table is created on first use."""
        self.ensure(table)
        self.folder(table.name).mark()
        (self.folder(table.name) / uuid.uuid4().hex).fill(
            conform_to_schema(df, table.schema).write.parquet
        )
        self.refresh(table.name)

    def write_if_absent(
        self, table: Table, build_df: Callable[[], DataFrame]
    ) -> DataFrame:
        """Return the stored table, building and writing it only if it does not exist."""
        if self.exists(table.name):
            return self.read(table.name)
        return self.replace(table.name, conform_to_schema(build_df(), table.schema))

    def _put_in_place(self, pending_folder: StoragePath) -> None:
        """Commit a staged replacement. Every step is idempotent, so this also completes an interrupted commit."""
        new_folder = pending_folder / "new"
        old_folder = pending_folder / "old"
        old_folder.make_folder()
        for name in new_folder.entry_names():
            self._unregister(name)
            if self.folder(name).exists():
                self.folder(name).rename(old_folder / name)
        for name in new_folder.entry_names():
            (new_folder / name).rename(self.folder(name))
            self._register(name)
        (self.location / "_retired").make_folder()
        pending_folder.rename(self.location / "_retired" / pending_folder.name)

    def _table_names(self) -> list[str]:
        return [
            name
            for name in filter(is_identifier, self.location.entry_names())
            if _contains_table(self.folder(name))
        ]

    def _register(self, name: str) -> None:
        def create_external_table(
            table_name: str, folder: StoragePath, schema: StructType
        ) -> str:
            qualified_name = self.qualified(table_name)
            self.spark.catalog.createTable(
                qualified_name,
                str(folder),
                "parquet",
                schema,
                recursiveFileLookup="true",
            )
            return qualified_name

        metadata = json.loads((self.folder(name) / _TABLE_DEFINITION_FILE).read_text())
        table = Table(
            name,
            StructType.fromJson(metadata["schema"]),
            tuple(metadata["key"]),
            tuple(metadata["not_null"]),
        )
        if not metadata["versioned"]:
            create_external_table(name, self.folder(name), table.schema)
            return
        epoch = Epoch.newest(self.folder(name))
        snapshot_table = create_external_table(
            f"{name}__snapshot", epoch.snapshot, table.schema
        )
        changes_table = create_external_table(
            f"{name}__changes", epoch.changes, versioning.build_change_schema(table)
        )
        self.spark.sql(
            f"CREATE VIEW {self.qualified(name)} AS {versioning.build_current_rows_sql(table, snapshot_table, changes_table)}"
        )

    def _unregister(self, name: str) -> None:
        """Drop a table from the catalog. The table is external, so its files are kept."""
        for entry in filter(
            self.exists, (name, f"{name}__snapshot", f"{name}__changes")
        ):
            table_type = self.spark.catalog.getTable(self.qualified(entry)).tableType
            self.spark.sql(
                f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {self.qualified(entry)}"
            )


def is_identifier(name: str) -> bool:
    """Return whether `name` is a valid table or namespace name in every catalog and file system."""
    return _IDENTIFIER_PATTERN.fullmatch(name) is not None


def _ensure_namespace(
    spark: SparkSession, namespace: str, location: str | None
) -> StoragePath:
    """Create the namespace if it is missing, and return its folder."""
    requested_location = location and str(StoragePath(spark, location))
    location_clause = "LOCATION :wanted" if requested_location else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{namespace}` {location_clause}",
        args={"wanted": requested_location},
    )
    actual_location = StoragePath(
        spark, unquote(spark.catalog.getDatabase(namespace).locationUri)
    )
    if requested_location and str(actual_location) != requested_location:
        raise ValueError(
            f"The namespace {namespace} lives at {actual_location}, not at {requested_location}"
        )
    return actual_location


def _drop_scratch_namespace(spark: SparkSession, namespace: str) -> None:
    if SparkSession.getActiveSession() is not None:
        spark.sql(f"DROP DATABASE IF EXISTS `{namespace}` CASCADE")


def _contains_table(folder: StoragePath) -> bool:
    return (folder / _TABLE_DEFINITION_FILE).exists()


def _check_location_available(folder: StoragePath, is_in_catalog: bool = False) -> None:
    if is_in_catalog or (folder.entry_names() and not folder.is_marked()):
        raise FileExistsError(
            f"{folder} is taken by something other than a table of this library, and is left alone"
        )


def _validate_identifier(name: str) -> str:
    if not is_identifier(name):
        raise ValueError(
            f"{name!r} is no valid name: use letters, digits and, after the first character, underscores"
        )
    return name
