"""Helpers to start streaming queries, process a backlog in bounded cycles, and replay an archive through a stream."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from lendhouse.operators.ordering import OrderedGroups, running_sum, sample_rows
from lendhouse.runtime import cached, create_scratch_folder, temporary_folder
from lendhouse.sources.journal import MergeJournal
from lendhouse.sources.paths import StoragePath
from lendhouse.sources.topics import FolderStream

DEFAULT_CYCLE_LIMIT = 50_000_000


@dataclass(frozen=True)
class Cycle:
    """A size-limited batch, numbered from 0 over the stream's lifetime, with the remaining backlog per topic."""

    rows: DataFrame
    batch_id: int
    waiting: Mapping[str, int]


@dataclass(frozen=True)
class StreamRun:
    """Streaming query settings: checkpoint location, trigger interval and maximum rows per topic in a cycle.

    Without `every` (such as "1 minute"), the query processes all available data and stops. The limit may change between
    runs, but a partially processed micro-batch is completed with its original limit.
    """

    progress: str
    every: str | None = None
    limit: int = DEFAULT_CYCLE_LIMIT

    def __post_init__(self):
        if self.limit < 1:
            raise ValueError("A cycle must take at least one row")

    def start(
        self,
        stream: DataFrame,
        handle_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(output_mode)
            .trigger(**trigger)
            .foreachBatch(handle_batch)
        )
        return writer.option("checkpointLocation", self.progress).start()

    def start_stateful(
        self,
        stream: DataFrame,
        handle_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start an aggregation or join. Every batch is materialized to advance the state, even if already written."""

        def materialize_and_handle(batch: DataFrame, batch_id: int) -> None:
            with cached(batch):
                batch.count()
                handle_batch(batch, batch_id)

        return self.start(stream, materialize_and_handle, output_mode)

    def start_in_cycles(
        self,
        stream: DataFrame,
        handle_cycle: Callable[[Cycle], None],
        topics: Sequence[str] | None = None,
    ) -> StreamingQuery:
        """Process the stream in `seq` order, in cycles of at most `limit` rows per topic.

        Without `topics` the stream is treated as one topic. Sources can limit a batch only by files or offsets, and file
        limits ignore `seq`, so oversized batches are split here. After a restart, only the unfinished cycle is retried.
        """

        def handle_batch(batch: DataFrame, epoch_id: int) -> None:
            spark = batch.sparkSession
            cycles_dir = StoragePath(batch.sparkSession, self.progress) / "cycles"
            first_id = (
                int((cycles_dir / f"end_of_{epoch_id - 1}").read_text())
                if epoch_id
                else 0
            )
            limit = self.remembered(spark, f"cycles/limit_of_{epoch_id}", self.limit)
            num_cycles = 0
            for num_cycles, cycle in enumerate(
                _split_into_cycles(batch, ["topic"] if topics else [], limit, first_id),
                1,
            ):
                if not cycles_dir.is_marked(f"FINISHED_{cycle.batch_id}"):
                    handle_cycle(cycle)
                    cycles_dir.mark(f"FINISHED_{cycle.batch_id}")
            self.remembered(spark, f"cycles/end_of_{epoch_id}", first_id + num_cycles)

        return self.start(
            stream.where(col("topic").isin(*topics)) if topics else stream, handle_batch
        )

    def remembered(self, spark: SparkSession, name: str, value: int) -> int:
        """Return the setting stored under `name`, saving `value` on first use so it stays fixed for this checkpoint."""
        file = StoragePath(spark, self.progress) / name
        if not file.exists():
            file.write_text(str(value))
        return int(file.read_text())


def _split_into_cycles(
    batch: DataFrame, group_cols: list[str], limit: int, first_id: int
) -> Iterator[Cycle]:
    """Split a batch by row number within each topic. An oversized batch is first staged, partitioned by cycle."""
    row_counts = {
        "".join(row[:-1]): row[-1]
        for row in batch.groupBy(*group_cols).count().collect()
    }
    num_cycles = -(-max(row_counts.values(), default=0) // limit)
    if num_cycles == 1:
        yield Cycle(batch, first_id, dict.fromkeys(row_counts, 0))
    if num_cycles <= 1:
        return
    with temporary_folder(batch.sparkSession, "backlog") as folder:
        reader = batch.sparkSession.read.schema(batch.schema)
        batch.write.parquet(f"{folder}/whole")
        # A broker's seq is unique only within a topic.
        order_cols = [
            column
            for column in ("seq", "topic")
            if column in batch.columns and column not in group_cols
        ]
        staged = reader.parquet(f"{folder}/whole")
        with cached(sample_rows(staged.select(*group_cols, *order_cols))) as sample:
            numbered = OrderedGroups.of(staged, group_cols, order_cols, sample).scan(
                place=running_sum(lit(1))
            )
        with_cycle = numbered.rows.withColumn("cycle", expr(f"(place - 1) div {limit}"))
        with_cycle.write.partitionBy("cycle").parquet(f"{folder}/cut")
        for index in range(num_cycles):
            backlog = {
                topic: max(count - (index + 1) * limit, 0)
                for topic, count in row_counts.items()
            }
            yield Cycle(
                reader.parquet(f"{folder}/cut/cycle={index}"), first_id + index, backlog
            )


def replay(
    archive: DataFrame,
    job: Callable[[DataFrame, StreamRun], StreamingQuery],
    folder: StoragePath | None = None,
    batches: int = 2,
    limit: int = DEFAULT_CYCLE_LIMIT,
) -> None:
    """Replay archived rows through a streaming job in `seq` order, in batches covering equal `seq` ranges.

    The job stops after each batch and resumes from its checkpoint, as it would under a scheduler. The source files and
    checkpoint are stored in `folder` (scratch space by default). A second replay there processes only new rows.
    """
    spark = archive.sparkSession
    folder = folder or StoragePath(spark, create_scratch_folder(spark, "replay"))
    source = FolderStream(spark, str(folder / "source"), archive.schema)
    run, num_runs = StreamRun(str(folder / "progress"), limit=limit), 0

    def run_job() -> None:
        nonlocal num_runs
        job(source.stream(), run).awaitTermination()
        num_runs += 1

    def replay_rows(new_rows: DataFrame, merge_id: int) -> None:
        min_seq, max_seq = new_rows.agg(F.min("seq"), F.max("seq")).first()
        boundaries = sorted(
            {
                min_seq + (max_seq + 1 - min_seq) * step // batches
                for step in range(batches + 1)
            }
        )
        for start, stop in pairwise(boundaries):
            source.append(
                new_rows.where(col("seq").between(start, stop - 1)),
                publication=f"{merge_id}-from-{start}",
            )
            run_job()

    MergeJournal(folder).merge_new(archive, replay_rows)
    if not num_runs:
        run_job()
