"""Copy typed records between channels: publish to a topic, consume one, or echo to the console."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, json_object_keys
from pyspark.sql.types import StructType

from tallyhouse.schemas import INT, PAGE_VIEW_SCHEMA, PAYMENT_SCHEMA, build_schema
from tallyhouse.sources.channels import (
    MESSAGE_SCHEMA,
    Channel,
    decode_messages,
    open_record_channel,
    open_source,
    open_topic,
)
from tallyhouse.sources.tables import table_path
from tallyhouse.streaming.job import Job, RunConfig, prepare_replay


def start_relay(
    spark: SparkSession,
    source: Channel | str,
    target: Channel | str,
    schema: StructType,
    run: RunConfig,
) -> Job:
    """Append every record of ``source`` to ``target``, serialized as JSON if it is a topic."""
    job = Job(spark, "relay", run)
    target = open_source(target)
    target.create(spark)
    return job.write(
        "records", job.read(source, schema), job.tapped(job.name, target.append)
    )


def start_consumer(
    spark: SparkSession,
    location: str,
    topic: str,
    target: Channel | str,
    schema: StructType,
    run: RunConfig,
    group: str = "default",
) -> Job:
    """Decode a topic's messages into ``target``, adding each one's JSON key count as ``n_fields``.

    Each consumer ``group`` tracks its own offsets in the topic.
    """
    job = Job(spark, f"consumer_{group}", run)
    target = open_source(target)
    target.create(spark)
    decoded = decode_messages(
        job.read(open_topic(location, topic), MESSAGE_SCHEMA), schema
    )
    with_field_count = decoded.withColumn(
        "n_fields", array_size(json_object_keys("value"))
    ).drop("value")
    return job.write(topic, with_field_count, target.append)


def topic_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored payments to a topic as JSON, then consume and return them."""
    output, run = prepare_replay(spark, "topic")
    name = "dwd_payment_info"
    topic = open_topic(output, name)
    target = open_record_channel(output, "consumed")
    start_relay(
        spark, table_path(data_dir, name), topic, PAYMENT_SCHEMA, run
    ).await_termination()
    start_consumer(spark, output, name, target, PAYMENT_SCHEMA, run).await_termination()
    return target.read(spark, build_schema(PAYMENT_SCHEMA, n_fields=INT))


def console_tap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay all stored page views with console output enabled and return the written records."""
    output, run = prepare_replay(spark, "console-tap")
    source = table_path(data_dir, "dwd_page_log")
    target = open_record_channel(output, "page_views")
    start_relay(
        spark, source, target, PAGE_VIEW_SCHEMA, replace(run, tap="page views")
    ).await_termination()
    return target.read(spark, PAGE_VIEW_SCHEMA)
