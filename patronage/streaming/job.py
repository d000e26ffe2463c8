"""Shared infrastructure for streaming jobs: checkpointing, idempotent batch writes, and replay of historical data."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patronage.paths import ScratchFolder, SharedPath
from patronage.session import run_concurrently, default_options, overriding_options
from patronage.sources.tables import UpsertTable
from patronage.workspace import materialized

# Arbitrarily late rows are accepted, so state is never evicted and must be stored on disk rather than on the heap.
STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
MIN_ROWS_PER_FILE = 20_000
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_LAST_ARRIVAL_FILE = "_last_arrival"


class StreamJob(ABC):
    """Base class for a streaming job that keeps its output tables and checkpoint in ``folder``.

    After a failure, Spark retries the unfinished micro-batch with the same batch ID. Tables use that
    ID as their commit ID, so every row is written exactly once.
    """

    output_mode = "append"

    def __init__(self, folder: SharedPath) -> None:
        self.folder = folder
        self.spark = folder.spark

    @abstractmethod
    def plan(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming transformation of the raw input."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the plan's output to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the output tables."""

    def start(
        self,
        *streams: DataFrame,
        state_partitions: int | None = None,
        **trigger: object,
    ) -> StreamingQuery:
        """Start or resume the query. ``trigger`` is forwarded to the writer, e.g. ``processingTime="1 minute"``.

        ``state_partitions`` cannot be changed after the first start. It defaults to the session's shuffle
        partition count or, in local mode when that is unset, to the number of cores.
        """
        return self.start_plan(self.plan(*streams), state_partitions, **trigger)

    def start_plan(
        self, plan: DataFrame, state_partitions: int | None = None, **trigger: object
    ) -> StreamingQuery:
        """Like ``start``, but take a prebuilt plan that can be reused across restarts."""
        writer = plan.writeStream.outputMode(self.output_mode).foreachBatch(self.handle)
        if trigger:
            writer = writer.trigger(**trigger)
        sc = self.spark.sparkContext
        local_defaults = (
            {_SHUFFLE_PARTITIONS_KEY: str(sc.defaultParallelism)}
            if sc.master.startswith("local")
            else {}
        )
        overrides = (
            {_SHUFFLE_PARTITIONS_KEY: str(state_partitions)} if state_partitions else {}
        )
        with default_options(
            self.spark, STATE_OPTIONS | local_defaults
        ), overriding_options(self.spark, overrides):
            return writer.option(
                "checkpointLocation", str(self.folder / "checkpoint")
            ).start()

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Materialize the micro-batch exactly once, which updates the state store, and pass it to ``store``.

        The result is read through the job's own session because stateful streams disable adaptive query execution.
        """
        with materialized(batch_df, self.spark) as materialized_df:
            self.store(materialized_df, batch_id)


class AggregateJob(StreamJob):
    """A streaming aggregation that upserts its updated rows into a single table."""

    output_mode = "update"

    def __init__(self, folder: SharedPath, keys: Sequence[str]) -> None:
        super().__init__(folder)
        self.table = UpsertTable(folder / "table", keys)

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store the micro-batch directly, since a single write needs no materialization.

        A batch that is already committed is still evaluated to update the state store.
        """
        if batch_id in self.table.commits():
            batch_df.count()
        else:
            self.store(batch_df, batch_id)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class ReplayFeed:
    """Replays a table as a file stream by splitting it into batches and moving them to an inbox in arrival order.

    ``arrival`` names a monotonically increasing integer column. Each time a feed is opened, rows above the
    previous high-water mark are staged as batches in a new intake folder.
    """

    def __init__(
        self, df: DataFrame, folder: SharedPath, arrival: str, num_batches: int
    ) -> None:
        self._intakes = folder / "intakes"
        self._inbox = folder / "inbox"
        intakes = self._intakes.names()
        last_arrival = (
            json.loads((self._intakes / intakes[-1] / _LAST_ARRIVAL_FILE).read_bytes())
            if intakes
            else None
        )
        new_df = (
            df if last_arrival is None else df.filter(F.col(arrival) > last_arrival)
        )
        if not intakes or not new_df.isEmpty():
            staging_folder = ScratchFolder(folder, "_staging")
            _write_deliveries(new_df, arrival, num_batches, staging_folder)
            staging_folder.move_to(self._intakes / f"intake-{len(intakes)}")
        self._inbox.make_folder()
        reader = df.sparkSession.readStream.schema(df.schema).option(
            "recursiveFileLookup", True
        )
        self.stream = reader.parquet(self._inbox.pattern)

    def waiting(self) -> list[tuple[str, str]]:
        """Return the intake and batch folder names of each pending batch, oldest first."""
        return [
            (intake, name)
            for intake in self._intakes.names()
            for name in (self._intakes / intake).names()
        ]

    def release(self) -> None:
        """Move the next pending batch, if any, into the inbox."""
        for intake, name in self.waiting()[:1]:
            (self._intakes / intake / name).move_to(self._inbox / f"{intake}-{name}")


def _write_deliveries(
    df: DataFrame, arrival: str, num_batches: int, folder: SharedPath
) -> None:
    """Range-partition by ``arrival`` into similarly sized batch folders, each with enough files to use every core."""
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    row_count, bounds, max_arrival = df.agg(
        F.count("*"), F.percentile_approx(arrival, quantiles, 100), F.max(arrival)
    ).first()
    rows_per_file = max(
        row_count // (num_batches * folder.spark.sparkContext.defaultParallelism),
        MIN_ROWS_PER_FILE,
    )
    writes = []
    for index, upper_bound in enumerate(
        [*bounds[:-1], max_arrival] if row_count else [0]
    ):
        writer = df.filter(F.col(arrival) <= upper_bound).write.option(
            "maxRecordsPerFile", rows_per_file
        )
        writes.append(partial(writer.parquet, str(folder / f"delivery-{index}")))
        df = df.filter(F.col(arrival) > upper_bound)
    run_concurrently(folder.spark, writes)
    (folder / _LAST_ARRIVAL_FILE).write_bytes(json.dumps(max_arrival).encode())


def replay(
    job: StreamJob,
    *tables: DataFrame,
    arrival: str = "row_seq",
    batches: int = 3,
    state_partitions: int | None = None,
) -> None:
    """Replay the unprocessed rows of ``tables`` through a job, restarting it from its checkpoint after each batch."""
    folders = [job.folder / "feeds" / str(index) for index in range(len(tables))]
    feeds = run_concurrently(
        job.spark,
        (
            partial(ReplayFeed, *source, arrival, batches)
            for source in zip(tables, folders)
        ),
    )
    plan = job.plan(*(feed.stream for feed in feeds))
    # Run at least once even if nothing is pending: the last batch may have been released just before a crash.
    for _ in range(max(1, *(len(feed.waiting()) for feed in feeds))):
        for feed in feeds:
            feed.release()
        job.start_plan(plan, state_partitions, availableNow=True).awaitTermination()
