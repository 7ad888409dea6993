"""End-to-end log pipeline that derives unique visits and bounces from raw lines in one job."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.operators.logs import PAGE_TOPIC
from tallyhouse.operators.visits import BOUNCE_DELAY, UNIQUE_VISIT_DELAY
from tallyhouse.schemas import LONG, TEXT, build_schema
from tallyhouse.sources.channels import Channel, open_record_channel, open_topic
from tallyhouse.sources.tables import table_path
from tallyhouse.streaming.job import Job, RunConfig, prepare_replay
from tallyhouse.streaming.logs.split import start_log_split
from tallyhouse.streaming.traffic.bounces import BOUNCES, start_bounces
from tallyhouse.streaming.traffic.unique_visits import (
    UNIQUE_VISITS,
    start_unique_visits,
)


def start_log_chain(
    spark: SparkSession,
    source: Channel | str,
    output: str,
    run: RunConfig,
    visit_delay: timedelta | None = UNIQUE_VISIT_DELAY,
    bounce_delay: timedelta | None = BOUNCE_DELAY,
) -> Job:
    """Start the log split job, then the unique visit and bounce jobs that consume its page topic.

    Each job has its own checkpoint, so any of the three can also be restarted independently.
    """
    pipeline = Job(spark, "log_chain", run)
    pipeline.include(start_log_split(spark, source, output, run)).catch_up()
    page_topic = open_topic(output, PAGE_TOPIC)
    return pipeline.include(
        start_unique_visits(spark, page_topic, output, run, allowed_delay=visit_delay),
        start_bounces(spark, page_topic, output, run, allowed_delay=bounce_delay),
    )


def log_to_visits_and_bounces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored raw log and return one row per visit and per bounce (match or timeout)."""
    output, run = prepare_replay(spark, "log-chain")
    source = table_path(data_dir, "ods_base_log")
    pipeline = start_log_chain(
        spark, source, output, run, visit_delay=None, bounce_delay=None
    )
    pipeline.await_termination()
    entry_schema = build_schema(seq=LONG, mid=TEXT, ts=LONG, page_id=TEXT, is_new=TEXT)
    visits = open_record_channel(output, UNIQUE_VISITS).read(spark, entry_schema)
    bounces = open_record_channel(output, BOUNCES).read(
        spark, build_schema(entry_schema, reason=TEXT)
    )
    return visits.select(lit("visit").alias("kind"), *entry_schema.names).union(
        bounces.select("reason", *entry_schema.names)
    )
