"""Sessionize each device's page views using an inactivity gap."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from tallyhouse.functions.times import to_millis
from tallyhouse.operators.visits import SESSION_GAP, UNIQUE_VISIT_DELAY, is_entry
from tallyhouse.schemas import LONG, TEXT, build_schema
from tallyhouse.sources.channels import Channel, open_record_channel
from tallyhouse.sources.tables import table_path
from tallyhouse.streaming.inputs import read_page_views
from tallyhouse.streaming.job import Job, RunConfig, prepare_replay

SESSIONS_TABLE = "dwm_device_session"
SESSION_SCHEMA = build_schema(
    mid=TEXT, start_ts=LONG, end_ts=LONG, n_views=LONG, n_entries=LONG
)


def start_device_sessions(
    spark: SparkSession,
    source: Channel | str,
    output: str,
    run: RunConfig,
    gap: timedelta = SESSION_GAP,
    allowed_delay: timedelta | None = UNIQUE_VISIT_DELAY,
) -> Job:
    """Append each session to ``dwm_device_session`` after more than ``gap`` of inactivity.

    Each task merges its views into partial sessions before the shuffle, so a high-volume device
    shuffles a few rows per task instead of all its views.
    """
    job = Job(spark, "device_sessions", run)
    append_batch = job.sink(output, SESSIONS_TABLE)
    views = read_page_views(job, source, allowed_delay, quarantine=output)
    views = job.clocked(views, "ts", allowed_delay)
    session_window = F.session_window("event_time", f"{to_millis(gap)} milliseconds")
    sessions = views.groupBy("mid", session_window).agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        count("*").alias("n_views"),
        count_if(is_entry()).alias("n_entries"),
    )
    return job.write("sessions", sessions.select(*SESSION_SCHEMA.names), append_batch)


def device_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored page views and return the sessions for every device."""
    output, run = prepare_replay(spark, "device-sessions")
    source = table_path(data_dir, "dwd_page_log")
    start_device_sessions(
        spark, source, output, run, allowed_delay=None
    ).await_termination()
    return open_record_channel(output, SESSIONS_TABLE).read(spark, SESSION_SCHEMA)
