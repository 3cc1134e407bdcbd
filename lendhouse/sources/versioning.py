"""Merge-on-read tables, stored as a snapshot plus a change log and exposed through a view.

A versioned table's folder holds one epoch per snapshot. Readers need only the latest.
"""

from dataclasses import dataclass

from pyspark.sql.types import StructType

from lendhouse.schemas import BIGINT, TEXT, Table, columns
from lendhouse.sources.paths import StoragePath

INITIAL_LOAD = -1

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
UNCHANGED = "unchanged"

_EPOCH_PREFIX = "since_"


def get_batch_folder(parent: StoragePath, batch_id: int) -> StoragePath:
    return parent / f"batch_id={batch_id}"


def build_change_schema(table: Table) -> StructType:
    """Return the table schema extended with `version` (the id of the batch that wrote the row) and `change_kind`."""
    return StructType([*table.schema, *columns(version=BIGINT, change_kind=TEXT)])


@dataclass(frozen=True)
class Epoch:
    """A table snapshot as of one batch, plus the changes from later batches. The first snapshot may be empty."""

    batch_id: int
    snapshot: StoragePath
    changes: StoragePath

    @classmethod
    def after(cls, folder: StoragePath, batch_id: int) -> "Epoch":
        return cls(
            batch_id,
            *(
                folder / f"{_EPOCH_PREFIX}{batch_id}/{part}"
                for part in ("snapshot", "changes")
            ),
        )

    @classmethod
    def newest(cls, folder: StoragePath, before: int | None = None) -> "Epoch":
        """Return the current epoch or, if `before` is given, the one that was current when that batch started."""
        for batch_id in reversed(list_epoch_ids(folder)):
            epoch = cls.after(folder, batch_id)
            if (before is None or batch_id < before) and get_batch_folder(
                epoch.snapshot, batch_id
            ).exists():
                return epoch
        return cls.after(folder, INITIAL_LOAD)

    def make_folders(self) -> None:
        self.snapshot.make_folder()
        self.changes.make_folder()


def list_epoch_ids(folder: StoragePath) -> list[int]:
    return sorted(
        int(name.removeprefix(_EPOCH_PREFIX)) for name in folder.entry_names()
    )


def build_key_match_sql(table: Table) -> str:
    """Build the key join condition for `stored` and `changed`. Only plain `=` allows filter pushdown to both sides."""
    return " AND ".join(
        f"stored.{name} {'=' if name in table.not_null else '<=>'} changed.{name}"
        for name in table.key
    )


def build_current_rows_sql(
    table: Table, snapshot_table: str, changes_table: str
) -> str:
    """Build a query for the unchanged snapshot rows plus the latest version of each changed key, excluding deletes."""
    select_list = ", ".join(table.schema.names)
    return f"""
        SELECT {select_list} FROM {snapshot_table} AS stored LEFT ANTI JOIN {changes_table} AS changed ON {build_key_match_sql(table)}
        UNION ALL
        SELECT {select_list}
        FROM (
            SELECT *, row_number() OVER (PARTITION BY {", ".join(table.key)} ORDER BY version DESC) AS recency
            FROM {changes_table}
        )
        WHERE recency = 1 AND change_kind IS DISTINCT FROM '{DELETED}'
    """
