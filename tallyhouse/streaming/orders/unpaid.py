"""Alerts for orders that are not paid within the payment window."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallyhouse.functions.times import to_millis
from tallyhouse.operators.joins import interval_join
from tallyhouse.operators.orders import ORDER_DELAY, PAYMENT_WINDOW
from tallyhouse.schemas import (
    LONG,
    MONEY,
    ORDER_HEADER_SCHEMA,
    PAYMENT_SCHEMA,
    build_schema,
)
from tallyhouse.sources.channels import Channel, open_record_channel
from tallyhouse.sources.tables import table_path
from tallyhouse.streaming.inputs import DEDUP_RETENTION, FactReader
from tallyhouse.streaming.job import Job, RunConfig, prepare_replay

UNPAID_ALERTS_TABLE = "dwm_unpaid_order"
UNPAID_ALERT_SCHEMA = build_schema(
    order_id=LONG, user_id=LONG, total_amount=MONEY, deadline_ts=LONG
)


def start_unpaid_alerts(
    spark: SparkSession,
    headers: Channel | str,
    payments: Channel | str,
    output: str,
    run: RunConfig,
    window: timedelta = PAYMENT_WINDOW,
    allowed_delay: timedelta | None = ORDER_DELAY,
    remember: timedelta | None = DEDUP_RETENTION,
    time_zone: str = "UTC",
) -> Job:
    """Append an order to ``dwm_unpaid_order`` once ``window`` has passed without a payment.

    The first valid header of each order is used. Both sides are deduplicated before the join, so
    a burst of duplicates is reduced in parallel instead of creating a hot key in the join state.
    """
    job = Job(spark, "unpaid_alerts", run)
    append_batch = job.sink(output, UNPAID_ALERTS_TABLE)
    reader = FactReader(job, allowed_delay, time_zone)

    def read_valid_rows(
        source: Channel | str, schema: StructType, *columns: Column | str
    ) -> DataFrame:
        valid_df = reader.checked(source, schema).filter(col("problem").isNull())
        return valid_df.select("seq", "create_ts", "problem", *columns)

    orders_df = read_valid_rows(
        headers,
        ORDER_HEADER_SCHEMA,
        col("id").alias("order_id"),
        "user_id",
        "total_amount",
    )
    payments_df = read_valid_rows(payments, PAYMENT_SCHEMA, "order_id")
    orders_df = reader.first_rows("headers", orders_df, ["order_id"], remember)
    payments_df = reader.first_rows(
        "payments", payments_df, ["order_id", "create_ts"], remember
    )
    orders_df, payments_df = (
        job.clocked(df, "create_ts", allowed_delay) for df in (orders_df, payments_df)
    )
    payments_df = payments_df.select(
        "order_id", col("create_ts").alias("paid_ts"), "event_time"
    )
    joined_df = interval_join(
        orders_df, payments_df, "order_id", timedelta(0), window, how="left"
    )
    unpaid_df = joined_df.filter(col("paid_ts").isNull())
    alerts_df = unpaid_df.withColumn(
        "deadline_ts", col("create_ts") + to_millis(window)
    )
    return job.catch_up().write(
        "alerts", alerts_df.select(*UNPAID_ALERT_SCHEMA.names), append_batch
    )


def unpaid_orders_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored headers and payments and return the orders not paid within 30 minutes."""
    output, run = prepare_replay(spark, "unpaid-alerts")
    headers, payments = (
        table_path(data_dir, table) for table in ("dwd_order_info", "dwd_payment_info")
    )
    start_unpaid_alerts(
        spark, headers, payments, output, run, allowed_delay=None, remember=None
    ).await_termination()
    return open_record_channel(output, UNPAID_ALERTS_TABLE).read(
        spark, UNPAID_ALERT_SCHEMA
    )
