"""Lifecycle management for streaming jobs: startup, triggers, finalization and shutdown."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.functions.times import to_epoch_millis, to_millis
from tallyhouse.operators.rows import union_all
from tallyhouse.operators.skew import get_rows_per_task, get_task_count
from tallyhouse.session import (
    SHUFFLE_PARTITIONS_CONF,
    apply_defaults,
    get_state_partitions,
    temporary_setting,
)
from tallyhouse.sources.channels import (
    Channel,
    open_record_channel,
    open_source,
    publish_by_topic,
)
from tallyhouse.sources.console import print_batch
from tallyhouse.sources.files import SharedPath
from tallyhouse.sources.scratch import cached, create_scratch_dir
from tallyhouse.streaming.event_time import (
    END_OF_STREAM_MS,
    HEARTBEAT_COLUMN,
    with_event_time,
)
from tallyhouse.streaming.state import with_duplicate_markers, drop_marked_duplicates

BatchHandler = Callable[[DataFrame, str], None]

_UNLOAD_STATE_CONF = "spark.sql.streaming.stateStore.unloadOnCommit"

# A join writes a row to the state store on arrival, and again when it is first matched.
_WRITES_PER_STATE_ROW = 2


@dataclass(frozen=True)
class RunConfig:
    """Run settings for a job. Restarting with the same ``checkpoint`` resumes the job.

    Without an ``interval`` the job processes the available input and stops; with one it keeps
    running at that trigger interval. ``batch_size`` caps the files or Kafka messages per batch.
    ``final`` declares the input complete: once it is processed, all pending state is flushed, and
    the job treats any further row as late. With a ``tap`` label, output records are also printed
    to the console under that label: all of them, or the first ``tap_rows`` of each batch.
    """

    checkpoint: str
    interval: timedelta | None = None
    batch_size: int | None = None
    final: bool = False
    tap: str | None = None
    tap_rows: int | None = None

    def __post_init__(self) -> None:
        if self.final and self.interval is not None:
            raise ValueError("a final run stops when it has taken its input")


class Job:
    """A group of streaming queries managed as one job, each with its own checkpoint."""

    def __init__(self, spark: SparkSession, name: str, run: RunConfig):
        self.spark = apply_defaults(spark)
        self.name = name
        self.run = run
        self.queries: list[StreamingQuery] = []
        self.folder = f"{run.checkpoint}/{name}"
        self._clocks: dict[str, SharedPath] = {}
        self._late_notes = SharedPath(spark, f"{run.checkpoint}/late_rows")
        self._state_settings = {
            SHUFFLE_PARTITIONS_CONF: str(get_state_partitions(spark))
        }

    def pin(self, name: str, value) -> None:
        """Persist a setting that the state layout depends on, and raise if it later changes."""
        settings_dir = SharedPath(self.spark, f"{self.folder}/settings")
        requested = json.dumps(value)
        settings_dir.add_file(name, requested)
        if (stored := (settings_dir / name).read_text()) != requested:
            self.stop()
            raise ValueError(
                f"{self.folder} was started with {name} = {stored}, not {requested}"
            )

    def pinned(self, name: str):
        """Return the value persisted by :meth:`pin` in this run or an earlier one, if any."""
        setting_path = SharedPath(self.spark, f"{self.folder}/settings/{name}")
        return json.loads(setting_path.read_text()) if setting_path.exists() else None

    def expect_state(self, row_count: int) -> None:
        """Size the state partitions of subsequent queries for a final batch of ``row_count`` rows.

        A state store slows down as it grows. Each is unloaded as soon as its task ends, since
        loaded stores would together hold the whole batch in memory. Incremental runs need their
        stores loaded, so their settings are left unchanged.
        """
        if (
            self.run.final
            and not self.run.batch_size
            and row_count > get_rows_per_task(self.spark)
        ):
            num_partitions = get_task_count(
                self.spark, _WRITES_PER_STATE_ROW * row_count
            )
            self._state_settings = {
                SHUFFLE_PARTITIONS_CONF: str(num_partitions),
                _UNLOAD_STATE_CONF: "true",
            }

    def read(
        self, source: Channel | str, schema: StructType, paced: bool = True
    ) -> DataFrame:
        """Read a source as a stream, rate-limited to this run's batch size if ``paced``."""
        batch_size = self.run.batch_size if paced else None
        return open_source(source).stream(self.spark, schema, batch_size)

    def clocked(
        self, df: DataFrame, time_column: str, allowed_delay: timedelta | None
    ) -> DataFrame:
        """Add ``event_time``, with a watermark that heartbeats can also advance.

        Heartbeats come from :meth:`advance_clock` and from a final run. They keep an idle source
        from stalling operators that emit only when the watermark advances.
        The query that reads the result must be the next one started.
        """
        heartbeat_dir = SharedPath(self.spark, f"{self.folder}/clock")
        heartbeat_dir.make_folder()
        self._clocks[self.name] = heartbeat_dir
        heartbeats = self.spark.readStream.option("maxFileAge", "36500d").text(
            str(heartbeat_dir)
        )
        heartbeats = heartbeats.select(
            col("value").cast("long").alias(HEARTBEAT_COLUMN)
        )
        if allowed_delay is None:
            heartbeats = heartbeats.filter(col(HEARTBEAT_COLUMN) == END_OF_STREAM_MS)
        return with_event_time(union_all([df, heartbeats]), time_column, allowed_delay)

    def advance_clock(self, event_time: datetime) -> None:
        """Emit a heartbeat that advances the watermark as if a row at ``event_time`` had arrived."""
        for heartbeat_dir in self._clocks.values():
            heartbeat_dir.add_file(uuid.uuid4().hex, str(to_epoch_millis(event_time)))

    def sink(self, location: str, name: str) -> BatchHandler:
        """Create the named record channel and return a handler that appends batches to it."""
        channel = open_record_channel(location, name)
        channel.create(self.spark)
        return self.tapped(name, channel.append)

    def topics(self, location: str) -> BatchHandler:
        """Return a handler that publishes each message to the topic in its ``_topic`` column."""
        return self.tapped(
            self.name,
            lambda batch_df, batch_id: publish_by_topic(batch_df, location, batch_id),
        )

    def tapped(self, name: str, handler: BatchHandler) -> BatchHandler:
        """Wrap ``handler`` to also print each batch it writes, if this run has a ``tap`` label."""

        def write_and_print(batch_df: DataFrame, batch_id: str) -> None:
            with cached(batch_df):
                handler(batch_df, batch_id)
                print_batch(
                    batch_df, f"{self.run.tap} {name}", batch_id, self.run.tap_rows
                )

        return handler if self.run.tap is None else write_and_print

    def write(
        self, step: str, df: DataFrame, handler: BatchHandler, mode: str = "append"
    ) -> Job:
        """Start a query that passes each batch to ``handler``, with an ID stable across retries."""

        def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
            spark = batch_df.sparkSession
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            self._note_late_rows(self.spark.streams.get(query_id))
            # Stateful queries disable adaptive execution, but the joins on their output need it.
            with temporary_setting(spark, "spark.sql.adaptive.enabled", "true"):
                handler(batch_df, f"{query_id}-{epoch_id:010d}")

        writer = df.writeStream.outputMode(mode).foreachBatch(process_batch)
        if self.run.final and self.name in self._clocks:
            if self.run.batch_size:
                self.start(step, writer).catch_up()
            self._clocks[self.name].add_file("end", str(END_OF_STREAM_MS))
        return self.start(step, writer)

    def write_once(
        self,
        step: str,
        df: DataFrame,
        keys: Sequence[str],
        event_time_ms: Column,
        retention: timedelta | None,
        handler: BatchHandler,
    ) -> Job:
        """Like :meth:`write`, but deduplicate on ``keys``, keeping the first row to arrive.

        Keys stay in state for at least ``retention``, measured by ``event_time_ms``, so the result
        does not depend on when the job runs. A zero retention skips deduplication, for sources
        that have no duplicates.
        """
        if retention == timedelta(0):
            return self.write(step, df, handler)

        def write_deduplicated(marked_df: DataFrame, batch_id: str) -> None:
            handler(drop_marked_duplicates(marked_df, keys), batch_id)

        return self.write(
            step,
            with_duplicate_markers(df, keys, event_time_ms, retention),
            write_deduplicated,
            "update",
        )

    def quarantine(self, name: str, rejected_df: DataFrame, output: str) -> Job:
        """Start a query that writes rejected rows to ``quarantine_NAME`` at ``output``."""
        return self.write(
            f"quarantine_{name}", rejected_df, open_quarantine(output, name).append
        )

    def start(self, step: str, writer: DataStreamWriter) -> Job:
        """Start a configured stream writer as a step of this job."""
        if self.run.interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{to_millis(self.run.interval)} milliseconds"
            )
        writer = writer.option("checkpointLocation", f"{self.folder}/{step}")
        writer = writer.queryName(f"{self.name}.{step}.{uuid.uuid4().hex[:6]}")
        with ExitStack() as stack:
            for key, value in self._state_settings.items():
                stack.enter_context(temporary_setting(self.spark, key, value))
            self.queries.append(writer.start())
        return self

    def include(self, *jobs: Job) -> Job:
        """Add other jobs' queries to this job, so they are awaited and stopped together."""
        for job in jobs:
            self.queries += job.queries
            self._clocks.update(job._clocks)
        return self

    def catch_up(self) -> Job:
        """In an ``availableNow`` run, await the started steps so later ones see all their output."""
        if self.run.interval is None:
            self.await_termination()
        return self

    def process_available(self) -> None:
        """In a long-running job, block until every step has processed the available input."""
        for query in self.queries:
            query.processAllAvailable()

    def await_termination(self) -> Job:
        """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
        try:
            running = self.queries
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            self.stop()
        return self

    def stop(self) -> None:
        """Stop all queries. Any in-flight batch is reprocessed when the job restarts."""
        for query in self.queries:
            query.stop()
            self._note_late_rows(query)

    def late_rows(self) -> int:
        """Count the rows (or pre-aggregated groups) dropped by the watermark across all runs."""
        for query in self.queries:
            self._note_late_rows(query)
        query_ids = tuple(str(query.id) for query in self.queries)
        metric_files = [
            name for name in self._late_notes.names() if name.startswith(query_ids)
        ]
        return sum(int((self._late_notes / name).read_text()) for name in metric_files)

    def _note_late_rows(self, query: StreamingQuery | None) -> None:
        """Persist the last completed batch's late-row count, as Spark keeps only recent progress."""
        progress = query and query.lastProgress
        operators = progress.stateOperators if progress else []
        if dropped_count := sum(
            operator.numRowsDroppedByWatermark for operator in operators
        ):
            self._late_notes.add_file(
                f"{query.id}-{progress.batchId}", str(dropped_count)
            )


def open_quarantine(output: str, name: str) -> Channel:
    """Open the channel at ``output`` that holds the rejected rows for ``name``."""
    return open_record_channel(output, f"quarantine_{name}")


def prepare_replay(spark: SparkSession, label: str) -> tuple[str, RunConfig]:
    """Return a new scratch output location and a final run config for replaying stored tables."""
    scratch_dir = create_scratch_dir(spark, label)
    return f"{scratch_dir}/output", RunConfig(f"{scratch_dir}/checkpoints", final=True)
