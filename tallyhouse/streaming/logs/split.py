"""Validate raw logs, correct repeated new-visitor flags, and route the logs to four topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    count_if,
    isnotnull,
    lit,
    spark_partition_id,
    when,
)

from tallyhouse.operators.logs import (
    LOG_MESSAGE,
    LOG_TOPICS,
    good_lines,
    log_field,
    may_claim_new_visitor,
    parse_lines,
    route_log_lines,
)
from tallyhouse.operators.rows import union_all
from tallyhouse.sources.channels import Channel, open_topic
from tallyhouse.sources.scratch import cached
from tallyhouse.sources.tables import ensure_parallelism, table_path
from tallyhouse.streaming.inputs import read_log_lines
from tallyhouse.streaming.job import Job, RunConfig, prepare_replay
from tallyhouse.streaming.state import deduplicate_stream

# Each marker is a single number, so this limit caps the broadcast at a few dozen megabytes.
_MAX_BROADCAST_ROWS = 1_000_000


def start_log_split(
    spark: SparkSession, source: Channel | str, output: str, run: RunConfig
) -> Job:
    """Split raw lines into the launch, page, impression and dirty topics at ``output``.

    A device that clears its storage reports ``is_new`` again, so only its first new-visitor event
    keeps the flag. The state holds one small row per flagged device, and emits only a marker with
    the ``seq`` of that first event. The lines bypass the state store and are never grouped by
    device, so a high-volume device cannot cause skew.
    """
    job = Job(spark, "log_split", run)
    for topic in LOG_TOPICS:
        open_topic(output, topic).create(spark)
    publish_batch = job.topics(output)
    lines = read_log_lines(job, source).select("seq", "line")
    new_visitor_events = good_lines(lines.filter(may_claim_new_visitor())).filter(
        log_field("is_new") == "1"
    )
    first_events = deduplicate_stream(
        new_visitor_events.select(log_field("mid"), "seq"), ["mid"]
    )
    markers = first_events.select("seq", lit(True).alias("is_first_claim"))

    def route_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df):
            parsed = parse_lines(_join_markers_to_lines(batch_df))
            publish_batch(
                route_log_lines(parsed, isnotnull("is_first_claim")), batch_id
            )

    return job.write("split", union_all([lines, markers]), route_batch, "update")


def _join_markers_to_lines(batch_df: DataFrame) -> DataFrame:
    """Left-join a batch's lines to its markers, broadcasting small marker sets to avoid a shuffle."""
    is_marker = isnotnull("is_first_claim")
    partition_ids = batch_df.select(
        "is_first_claim", when(~is_marker, spark_partition_id()).alias("task")
    )
    num_markers, num_partitions = partition_ids.agg(
        count_if(is_marker), approx_count_distinct("task")
    ).first()
    lines = ensure_parallelism(
        batch_df.filter(~is_marker).select("seq", "line"), num_partitions
    )
    markers = batch_df.filter(is_marker).drop("line")
    return lines.join(
        broadcast(markers) if num_markers <= _MAX_BROADCAST_ROWS else markers,
        "seq",
        "left",
    )


def read_log_topics(spark: SparkSession, output: str) -> DataFrame:
    """Read all four log topics, with each message's ``topic`` and its record as ``payload``."""
    messages = union_all(
        open_topic(output, topic)
        .read(spark, LOG_MESSAGE)
        .select(lit(topic).alias("topic"), "*")
        for topic in LOG_TOPICS
    )
    return messages.withColumnRenamed("value", "payload")


def log_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the stored raw log and return every record written."""
    output, run = prepare_replay(spark, "log-split")
    start_log_split(
        spark, table_path(data_dir, "ods_base_log"), output, run
    ).await_termination()
    return read_log_topics(spark, output)
