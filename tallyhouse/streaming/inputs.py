"""Read the warehouse's input streams from typed Parquet directories or JSON topics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    unix_millis,
    when,
)
from pyspark.sql.types import StructType

from tallyhouse.functions.documents import get_map
from tallyhouse.functions.times import DAY_MS
from tallyhouse.operators.changes import CHANGE_MESSAGE, records_from_messages
from tallyhouse.operators.logs import log_field, parse_lines
from tallyhouse.operators.orders import validate_fact_times, decode_facts
from tallyhouse.operators.rows import union_all
from tallyhouse.operators.skew import find_hot_keys
from tallyhouse.schemas import (
    CHANGE_FEED_SCHEMA,
    LONG,
    PAGE_VIEW_SCHEMA,
    RAW_LOG_SCHEMA,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from tallyhouse.sources.channels import MESSAGE_SCHEMA, Channel, Topic, open_source
from tallyhouse.sources.scratch import cached
from tallyhouse.streaming.event_time import (
    HEARTBEAT_COLUMN,
    is_valid_time,
    with_event_time,
)
from tallyhouse.streaming.hand_over import HandOver
from tallyhouse.streaming.job import BatchHandler, Job, open_quarantine

# How long deduplication state is retained, measured in event time.
DEDUP_RETENTION = timedelta(days=3)


def _is_topic(source: Channel | str) -> bool:
    return isinstance(open_source(source), Topic)


def read_log_lines(job: Job, source: Channel | str) -> DataFrame:
    """Read raw log lines from a table or from the raw log topic."""
    if not _is_topic(source):
        return job.read(source, RAW_LOG_SCHEMA)
    messages = job.read(source, build_schema(MESSAGE_SCHEMA, received_at=TIMESTAMP))
    return messages.withColumnRenamed("value", "line").select(*RAW_LOG_SCHEMA.names)


def read_changes(job: Job, source: Channel | str, paced: bool = True) -> DataFrame:
    """Read change records from the CDC feed or from a topic of change messages."""
    if _is_topic(source):
        return records_from_messages(job.read(source, CHANGE_MESSAGE, paced))
    return job.read(source, CHANGE_FEED_SCHEMA, paced)


def write_changes(
    job: Job,
    step: str,
    records: DataFrame,
    dedup_retention: timedelta | None,
    handler: BatchHandler,
) -> Job:
    """Deduplicate change records across batches and pass them to ``handler``."""
    captured_at_ms = unix_millis("captured_at")
    return job.write_once(
        step, records, ["topic", "seq"], captured_at_ms, dedup_retention, handler
    )


def read_page_views(
    job: Job,
    source: Channel | str | DataFrame,
    allowed_delay: timedelta | None,
    quarantine: str | None = None,
    needs_device: bool = True,
    is_shared: bool = False,
) -> DataFrame:
    """Read page views with a device ID and a valid timestamp, along with heartbeats.

    Invalid rows go to ``quarantine``. Views read from a topic keep the full record in ``value``, so
    unknown fields are preserved. With ``is_shared``, other jobs can use the result as their source
    without revalidating it.
    """
    if isinstance(source, DataFrame):
        return source
    rejection_reason = (
        when(col("mid").isNull() & lit(needs_device), "no_device")
        .when(col("ts").isNull(), "no_time")
        .when(~is_valid_time(col("ts")), "impossible_time")
        .when(_is_far_future(col("ts"), allowed_delay), "future_time")
    )
    if _is_topic(source):
        fields = [log_field(name) for name in PAGE_VIEW_SCHEMA.names if name != "seq"]
        page_views = parse_lines(job.read(source, MESSAGE_SCHEMA), "value").select(
            "*", *fields
        )
        rejection_reason = rejection_reason.when(
            get_map(col("record"), "page").isNull(), "no_page"
        )
    else:
        page_views = job.read(source, PAGE_VIEW_SCHEMA)
    checked_df = page_views.withColumn("problem", rejection_reason).drop("record")
    skip_staging = allowed_delay is None and not is_shared
    staging = (
        None if skip_staging else HandOver(job, job.name, "ts", "mid", allowed_delay)
    )
    valid_df = _quarantine_invalid_rows(job, job.name, checked_df, quarantine, staging)
    if staging:
        job.catch_up()
    return valid_df


@dataclass(frozen=True)
class FactReader:
    """Reader for a job's order and payment streams, whose timestamps are local to ``time_zone``."""

    job: Job
    allowed_delay: timedelta | None
    time_zone: str

    def checked(self, source: Channel | str, schema: StructType) -> DataFrame:
        """Read all rows, adding ``create_ts`` and a ``problem`` column that flags invalid ones."""
        if _is_topic(source):
            facts = decode_facts(
                self.job.read(source, MESSAGE_SCHEMA), schema, time_zone=self.time_zone
            )
        else:
            facts = validate_fact_times(self.job.read(source, schema), self.time_zone)
        future_time_reason = when(
            _is_far_future(col("create_ts"), self.allowed_delay), "future_time"
        )
        return facts.withColumn("problem", coalesce("problem", future_time_reason))

    def timed(
        self,
        name: str,
        source: Channel | str,
        schema: StructType,
        quarantine: str | None = None,
    ) -> DataFrame:
        """Read valid rows with a watermarked ``event_time``. Invalid rows go to ``quarantine``."""
        staging = None if self.allowed_delay is None else self._hand_over(name, schema)
        valid_df = _quarantine_invalid_rows(
            self.job, name, self.checked(source, schema), quarantine, staging
        )
        if staging:
            self.job.catch_up()
        return with_event_time(valid_df, "create_ts", self.allowed_delay)

    def first_rows(
        self,
        name: str,
        checked_df: DataFrame,
        keys: Sequence[str],
        dedup_retention: timedelta | None,
    ) -> DataFrame:
        """Return the first row to arrive for each key, if it is valid, along with heartbeats.

        The rows are staged because Spark allows no stateful operator after this deduplication.
        """
        staging = self._hand_over(name, checked_df.schema)

        def stage_valid_rows(batch_df: DataFrame, batch_id: str) -> None:
            staging.append(_filter_valid_rows(batch_df), batch_id)

        self.job.write_once(
            name, checked_df, keys, col("create_ts"), dedup_retention, stage_valid_rows
        )
        return staging.stream(_filter_valid_rows(checked_df).schema)

    def lay_out_join(
        self, salts: Sequence[int], *sides: tuple[Channel | str, str]
    ) -> list[int] | None:
        """Pin a join's state partitioning and return the order IDs to salt, or ``None`` for all.

        Each side is a source and its order ID column. Hot keys can be detected only if the job's
        first run is final, meaning its input is complete; otherwise any order may still become one.
        Later runs reuse the first run's choice because it determines how state is partitioned.
        """
        job, hot_keys = self.job, None
        if job.run.final:
            order_ids = union_all(
                self._order_ids(source, order_id_col) for source, order_id_col in sides
            )
            row_count = order_ids.count()
            job.expect_state(row_count)
            if job.pinned("salts") is None:
                hot_keys = sorted(
                    set(find_hot_keys(order_ids, col("order_id"), row_count)) - {None}
                )
        job.pin("salts", salts)
        if hot_keys is not None:
            job.pin("crowded_orders", hot_keys)
        return job.pinned("crowded_orders")

    def _order_ids(self, source: Channel | str, order_id_col: str) -> DataFrame:
        # Topic messages may encode numbers as JSON strings.
        schema = build_schema(**{order_id_col: TEXT if _is_topic(source) else LONG})
        df = open_source(source).read(self.job.spark, schema)
        return df.select(col(order_id_col).try_cast(LONG).alias("order_id"))

    def _hand_over(self, name: str, schema: StructType) -> HandOver:
        order_id_col = "order_id" if "order_id" in schema.names else "id"
        return HandOver(self.job, name, "create_ts", order_id_col, self.allowed_delay)


def _is_far_future(epoch_ms: Column, allowed_delay: timedelta | None) -> Column:
    """Check whether a timestamp is over a day in the future. Always false with unbounded delay."""
    has_bounded_delay = lit(allowed_delay is not None)
    return has_bounded_delay & (epoch_ms > unix_millis(current_timestamp()) + DAY_MS)


def _filter_valid_rows(df: DataFrame) -> DataFrame:
    return df.filter(col("problem").isNull()).drop("problem")


def _quarantine_invalid_rows(
    job: Job, name: str, df: DataFrame, quarantine: str | None, staging: HandOver | None
) -> DataFrame:
    """Quarantine rows that have a ``problem`` and return the valid rows with a heartbeat column."""
    job.pin(f"{name}_has_limited_delay", staging is not None)
    is_invalid = col("problem").isNotNull()
    if staging is None:
        if quarantine is not None:
            job.quarantine(name, df.filter(is_invalid), quarantine)
        return _filter_valid_rows(df).withColumn(HEARTBEAT_COLUMN, lit(None).cast(LONG))

    def split_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df):
            if quarantine is not None:
                open_quarantine(quarantine, name).append(
                    batch_df.filter(is_invalid), batch_id
                )
            staging.append(_filter_valid_rows(batch_df), batch_id)

    job.write(f"screen_{name}", df, split_batch)
    return staging.stream(_filter_valid_rows(df).schema)
