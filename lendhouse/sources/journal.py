"""Checkpointing for batch jobs: assigns each run a batch id and tracks the input it consumed."""

from collections.abc import Callable
from functools import reduce
from operator import xor
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, lit, xxhash64

from lendhouse.sources.batches import BatchOrderError
from lendhouse.sources.paths import StoragePath


class _MessageRangeSummary(NamedTuple):
    """The sequence bounds, count and checksum of a range of messages."""

    first_seq: int
    last_seq: int
    messages: int
    checksum: int


class MergeJournal:
    """Records each run as an empty file named after its input summary, plus a marker once the run has finished.

    An interrupted run is retried with the same messages and batch id. The journal is stored inside its table's
    folder, so rebuilding the table resets it.
    """

    def __init__(self, table_folder: StoragePath):
        self._folder = table_folder / "_journal"

    def merge_new(
        self, messages_df: DataFrame, merge: Callable[[DataFrame, int], None]
    ) -> None:
        """Call `merge(new_messages, batch_id)` with the messages that arrived after those of the last run, if any.

        `seq` must increase in arrival order, as it does in an archive. Older messages may be replayed if they exactly
        match the input of earlier runs. Otherwise, `BatchOrderError` is raised and nothing is merged.
        """
        runs = self._runs()
        is_new = col("seq") > runs[-1].last_seq if runs else lit(True)
        summaries = {
            row[0]: _MessageRangeSummary(*row[1:])
            for row in _summarize_groups(messages_df.withColumn("_group", is_new))
        }
        old = summaries.get(False)
        new = summaries.get(True)
        replayed_runs = [
            run
            for run in runs
            if old and run.first_seq <= old.last_seq and old.first_seq <= run.last_seq
        ]
        if None in summaries or old != _merge_summaries(replayed_runs):
            raise BatchOrderError(
                f"Some messages have no seq above those in {self._folder}, yet were not merged so"
            )

        if runs and not self._is_finished(len(runs) - 1):
            if runs[-1] not in replayed_runs:
                raise BatchOrderError(
                    f"The last run in {self._folder} broke off; offer its messages again"
                )
            self._run(len(runs) - 1, runs[-1], messages_df, merge)
        if new:
            self._run(len(runs), new, messages_df, merge)

    def merge_unless_repeated(
        self, lines_df: DataFrame, merge: Callable[[int], None]
    ) -> None:
        """Call `merge(batch_id)` for a delivery (`seq` and content columns), unless the last run already merged it."""
        runs = self._runs()
        for row in _summarize_groups(lines_df.withColumn("_group", lit(True))):
            summary = _MessageRangeSummary(*row[1:])
            batch_id = len(runs) - (runs[-1:] == [summary])
            if batch_id and not self._is_finished(batch_id - 1):
                raise BatchOrderError(
                    f"The last run in {self._folder} broke off; offer its delivery again"
                )
            if not self._is_finished(batch_id):
                self._run(
                    batch_id,
                    summary,
                    lines_df,
                    lambda _, run_batch_id: merge(run_batch_id),
                )

    def _run(
        self,
        batch_id: int,
        summary: _MessageRangeSummary,
        messages_df: DataFrame,
        merge: Callable[[DataFrame, int], None],
    ) -> None:
        (self._folder / "_".join(map(str, (batch_id, *summary)))).touch()
        merge(
            messages_df.where(col("seq").between(summary.first_seq, summary.last_seq)),
            batch_id,
        )
        self._folder.mark(f"FINISHED_{batch_id}")

    def _runs(self) -> list[_MessageRangeSummary]:
        entries = sorted(
            tuple(map(int, name.split("_"))) for name in self._folder.entry_names()
        )
        return [_MessageRangeSummary(*entry[1:]) for entry in entries]

    def _is_finished(self, batch_id: int) -> bool:
        return self._folder.is_marked(f"FINISHED_{batch_id}")


def _summarize_groups(df: DataFrame) -> list:
    checksum = bit_xor(xxhash64(*df.drop("_group").columns))
    return (
        df.groupBy("_group")
        .agg(F.min("seq"), F.max("seq"), count("*"), checksum)
        .collect()
    )


def _merge_summaries(runs: list[_MessageRangeSummary]) -> _MessageRangeSummary | None:
    if not runs:
        return None
    checksum = reduce(xor, (run.checksum for run in runs))
    return _MessageRangeSummary(
        runs[0].first_seq,
        runs[-1].last_seq,
        sum(run.messages for run in runs),
        checksum,
    )
