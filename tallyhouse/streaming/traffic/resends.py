"""Deduplicate resent page views, which would otherwise inflate counts and cause false bounces."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import PAGE_VIEW_SCHEMA
from tallyhouse.sources.channels import Channel, open_record_channel
from tallyhouse.sources.tables import table_path
from tallyhouse.streaming.event_time import with_event_time
from tallyhouse.streaming.inputs import DEDUP_RETENTION, read_page_views
from tallyhouse.streaming.job import Job, RunConfig, prepare_replay
from tallyhouse.streaming.state import deduplicate_stream

CLEAN_PAGE_VIEWS = "dwd_page_log_clean"


def start_page_dedup(
    spark: SparkSession,
    source: Channel | str,
    output: str,
    run: RunConfig,
    allowed_delay: timedelta | None = DEDUP_RETENTION,
) -> Job:
    """Append the first occurrence of each page view to ``dwd_page_log_clean``.

    Duplicates match on every column except ``seq``. Full values are compared rather than hashes.
    """
    job = Job(spark, "page_dedup", run)
    append_batch = job.sink(output, CLEAN_PAGE_VIEWS)
    views = read_page_views(job, source, allowed_delay, quarantine=output)
    dedup_keys = [name for name in PAGE_VIEW_SCHEMA.names if name != "seq"]
    watermarked = with_event_time(views, "ts", allowed_delay)
    deduplicated = deduplicate_stream(watermarked, [*dedup_keys, "event_time"]).drop(
        "event_time"
    )
    return job.write("first_copies", deduplicated, append_batch, "update")


def page_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored page views and return the first occurrence of each."""
    output, run = prepare_replay(spark, "page-dedup")
    source = table_path(data_dir, "dwd_page_log")
    start_page_dedup(spark, source, output, run, allowed_delay=None).await_termination()
    return open_record_channel(output, CLEAN_PAGE_VIEWS).read(spark, PAGE_VIEW_SCHEMA)
