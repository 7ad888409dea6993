"""End-to-end CDC pipeline that builds dimensions and wide tables in a single job."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.orders import LINE_JOIN_TOLERANCE, ORDER_DELAY, STREAM_SALTS
from tallyhouse.periods import REPORT_TIME
from tallyhouse.schemas import WIDE_ORDER_SCHEMA, WIDE_PAYMENT_SCHEMA
from tallyhouse.sources.channels import (
    Channel,
    FolderTopic,
    open_record_channel,
    open_topic,
)
from tallyhouse.sources.tables import table_path
from tallyhouse.streaming.changes.ingest import CHANGE_TOPIC, start_change_ingest
from tallyhouse.streaming.changes.router import start_router
from tallyhouse.streaming.inputs import DEDUP_RETENTION
from tallyhouse.streaming.job import Job, RunConfig, prepare_replay, open_quarantine
from tallyhouse.streaming.orders.wide import (
    WIDE_ORDERS_TABLE,
    WIDE_PAYMENTS_TABLE,
    start_wide_orders,
    start_wide_payments,
)

FACT_TOPICS = ("dwd_order_info", "dwd_order_detail", "dwd_payment_info")


def start_live_orders(
    spark: SparkSession,
    source: Channel | str,
    dimensions: str,
    output: str,
    run: RunConfig,
    allowed_delay: timedelta | None = ORDER_DELAY,
    remember: timedelta | None = DEDUP_RETENTION,
    as_of: datetime | None = None,
    salts: Sequence[int] = STREAM_SALTS,
    time_zone: str = "UTC",
) -> Job:
    """Route CDC events and incrementally build wide orders from the routed facts.

    The router updates the dimensions before it publishes a batch's facts, so an order line
    reflects all earlier dimension changes and may also reflect some later ones.
    """
    job = Job(spark, "live_orders", run)
    headers_topic, lines_topic, _ = _open_fact_topics(spark, output)
    join_options = {
        "allowed_delay": allowed_delay,
        "salts": salts,
        "time_zone": time_zone,
    }
    job.include(
        start_router(spark, source, output, run, dimensions, remember=remember)
    ).catch_up()
    return job.include(
        start_wide_orders(
            spark,
            headers_topic,
            lines_topic,
            dimensions,
            output,
            run,
            as_of=as_of,
            **join_options,
        )
    )


def start_warehouse(
    spark: SparkSession,
    source: Channel | str,
    dimensions: str,
    output: str,
    run: RunConfig,
    allowed_delay: timedelta | None = ORDER_DELAY,
    remember: timedelta | None = DEDUP_RETENTION,
    as_of: datetime | None = None,
    salts: Sequence[int] = STREAM_SALTS,
    time_zone: str = "UTC",
) -> Job:
    """Run the ingest, routing, dimension, wide order and wide payment stages as one pipeline.

    The router reads only its rules directly from the CDC feed. In a bounded run, each stage
    finishes before the next reads its output, which amounts to a rebuild. Every stage has its own
    checkpoint and resumes from it after an interruption.
    """
    job = Job(spark, "warehouse", run)
    changes_topic = open_topic(output, CHANGE_TOPIC)
    headers_topic, lines_topic, payments_topic = _open_fact_topics(spark, output)
    join_options = {
        "allowed_delay": allowed_delay,
        "salts": salts,
        "time_zone": time_zone,
    }

    ingest_job = start_change_ingest(spark, source, output, run, remember=remember)
    job.include(ingest_job).catch_up()
    router_job = start_router(
        spark,
        changes_topic,
        output,
        run,
        dimensions,
        rule_source=source,
        # Ingest has already deduplicated the events, and a folder topic adds no duplicates.
        remember=timedelta(0) if isinstance(changes_topic, FolderTopic) else remember,
        shared_positions=True,
        salvage_from=open_quarantine(output, ingest_job.name),
    )
    job.include(router_job).catch_up()
    job.include(
        start_wide_orders(
            spark,
            headers_topic,
            lines_topic,
            dimensions,
            output,
            run,
            as_of=as_of,
            **join_options,
        )
    ).catch_up()

    if allowed_delay is not None:
        join_options["allowed_delay"] += 2 * LINE_JOIN_TOLERANCE
    wide_orders = open_record_channel(output, WIDE_ORDERS_TABLE)
    return job.include(
        start_wide_payments(
            spark, payments_topic, wide_orders, output, run, **join_options
        )
    )


def _open_fact_topics(spark: SparkSession, output: str) -> list[Channel]:
    topics = [open_topic(output, name) for name in FACT_TOPICS]
    for topic in topics:
        topic.create(spark)
    return topics


def rebuild_in_scratch(spark: SparkSession, feed_path: str) -> str:
    """Rebuild the warehouse from a stored CDC feed alone and return the output path."""
    output, run = prepare_replay(spark, "warehouse")
    lossless_options = {"allowed_delay": None, "remember": None, "as_of": REPORT_TIME}
    job = start_warehouse(
        spark, feed_path, f"{output}/dimensions", output, run, **lossless_options
    )
    job.await_termination()
    return output


def warehouse_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse from the stored CDC feed and return the wide orders table."""
    output = rebuild_in_scratch(spark, table_path(data_dir, "cdc_feed"))
    return open_record_channel(output, WIDE_ORDERS_TABLE).read(spark, WIDE_ORDER_SCHEMA)


def warehouse_rebuild_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse from the stored CDC feed and return the wide payments table."""
    output = rebuild_in_scratch(spark, table_path(data_dir, "cdc_feed"))
    return open_record_channel(output, WIDE_PAYMENTS_TABLE).read(
        spark, WIDE_PAYMENT_SCHEMA
    )
