"""Streaming jobs that build the wide order and wide payment tables.

Stream-stream joins do not handle skew automatically, so both jobs salt the join key. ``salts``
gives the number of salt buckets for an order's lines, and for its headers or payments. These
counts determine the state layout, so they cannot change after a checkpoint's first run.
Salting one side replicates the other, so a job whose input is complete at startup salts only
the hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.operators.orders import (
    LINE_JOIN_TOLERANCE,
    ORDER_DELAY,
    PAYMENT_WINDOW,
    STREAM_SALTS,
    enrich_order_lines,
    join_order_lines,
    join_payments,
)
from tallyhouse.periods import REPORT_TIME
from tallyhouse.schemas import (
    ORDER_HEADER_SCHEMA,
    ORDER_LINE_SCHEMA,
    PAYMENT_SCHEMA,
    WIDE_ORDER_SCHEMA,
    WIDE_PAYMENT_SCHEMA,
)
from tallyhouse.sources.channels import Channel, open_record_channel
from tallyhouse.sources.dimensions import read_dimensions
from tallyhouse.sources.scratch import cached
from tallyhouse.sources.tables import table_path
from tallyhouse.streaming.inputs import FactReader
from tallyhouse.streaming.job import Job, RunConfig, prepare_replay

WIDE_ORDERS_TABLE = "dwm_order_wide"
WIDE_PAYMENTS_TABLE = "dwm_payment_wide"


def start_wide_orders(
    spark: SparkSession,
    headers: Channel | str,
    lines: Channel | str,
    dimensions: str,
    output: str,
    run: RunConfig,
    join_tolerance: timedelta = LINE_JOIN_TOLERANCE,
    allowed_delay: timedelta | None = ORDER_DELAY,
    as_of: datetime | None = None,
    salts: Sequence[int] = STREAM_SALTS,
    time_zone: str = "UTC",
) -> Job:
    """Join headers and lines created within ``join_tolerance``, then enrich and append the result.

    A row is evicted from the join state once the watermark rules out further matches. Dimensions
    are reloaded for each batch, so updates apply without a restart. Ages are computed at
    ``as_of``, which defaults to the batch's processing time.
    """
    job = Job(spark, "wide_orders", run)
    reader = FactReader(job, allowed_delay, time_zone)
    hot_keys = reader.lay_out_join(salts, (lines, "order_id"), (headers, "id"))
    append_batch = job.sink(output, WIDE_ORDERS_TABLE)
    joined = join_order_lines(
        reader.timed("order_headers", headers, ORDER_HEADER_SCHEMA, quarantine=output),
        reader.timed("order_lines", lines, ORDER_LINE_SCHEMA, quarantine=output),
        join_tolerance,
        salts,
        time_zone,
        hot_keys,
    )

    def enrich_and_write(batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df):
            # count() materializes the cache, which gives the planner the batch's actual size.
            if not batch_df.count():
                return
            current_dimensions = read_dimensions(
                batch_df.sparkSession,
                dimensions,
                dim_user_info=batch_df.select(col("user_id").cast("string")).distinct(),
                dim_sku_info=batch_df.select(col("sku_id").cast("string")).distinct(),
            )
            reference_time = as_of or datetime.now(timezone.utc)
            append_batch(
                enrich_order_lines(batch_df, current_dimensions, reference_time),
                batch_id,
            )

    return job.write("join", joined, enrich_and_write)


def start_wide_payments(
    spark: SparkSession,
    payments: Channel | str,
    wide_orders: Channel | str,
    output: str,
    run: RunConfig,
    window: timedelta = PAYMENT_WINDOW,
    allowed_delay: timedelta | None = ORDER_DELAY + 2 * LINE_JOIN_TOLERANCE,
    salts: Sequence[int] = STREAM_SALTS,
    time_zone: str = "UTC",
) -> Job:
    """Join each payment made within ``window`` after its order to that order's wide rows.

    Wide rows can be out of order by the upstream join interval, which the default delay allows for.
    """
    job = Job(spark, "wide_payments", run)
    reader = FactReader(job, allowed_delay, time_zone)
    hot_keys = reader.lay_out_join(
        salts, (wide_orders, "order_id"), (payments, "order_id")
    )
    append_batch = job.sink(output, WIDE_PAYMENTS_TABLE)
    joined = join_payments(
        reader.timed("payments", payments, PAYMENT_SCHEMA, quarantine=output),
        reader.timed("wide_orders", wide_orders, WIDE_ORDER_SCHEMA),
        window,
        salts,
        crowded=hot_keys,
    )
    return job.write("join", joined, append_batch)


def _replay_wide_orders(
    spark: SparkSession, data_dir: str, output: str, run: RunConfig
) -> Channel:
    start_wide_orders(
        spark,
        table_path(data_dir, "dwd_order_info"),
        table_path(data_dir, "dwd_order_detail"),
        data_dir,
        output,
        run,
        allowed_delay=None,
        as_of=REPORT_TIME,
    ).await_termination()
    return open_record_channel(output, WIDE_ORDERS_TABLE)


def order_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored headers and lines and return the 35-column wide order rows."""
    output, run = prepare_replay(spark, "wide-orders")
    return _replay_wide_orders(spark, data_dir, output, run).read(
        spark, WIDE_ORDER_SCHEMA
    )


def payment_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored orders, then the payments, and return the 36-column wide payment rows."""
    output, run = prepare_replay(spark, "wide-payments")
    wide_orders = _replay_wide_orders(spark, data_dir, output, run)
    payments = table_path(data_dir, "dwd_payment_info")
    job = start_wide_payments(
        spark, payments, wide_orders, output, run, allowed_delay=None
    )
    job.await_termination()
    return open_record_channel(output, WIDE_PAYMENTS_TABLE).read(
        spark, WIDE_PAYMENT_SCHEMA
    )
