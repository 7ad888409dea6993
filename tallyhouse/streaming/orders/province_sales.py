"""Hourly orders and revenue per province."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window
from pyspark.sql.types import StructType

from tallyhouse.functions.numbers import sum_amounts
from tallyhouse.operators.joins import interval_join, lookup_dimension
from tallyhouse.operators.orders import LINE_JOIN_TOLERANCE, ORDER_DELAY, STREAM_SALTS
from tallyhouse.schemas import (
    LONG,
    MONEY_SUM,
    ORDER_HEADER_SCHEMA,
    ORDER_LINE_SCHEMA,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from tallyhouse.sources.channels import Channel, open_record_channel
from tallyhouse.sources.dimensions import read_dimension
from tallyhouse.sources.tables import table_path
from tallyhouse.streaming.event_time import from_event_time
from tallyhouse.streaming.inputs import DEDUP_RETENTION, FactReader
from tallyhouse.streaming.job import Job, RunConfig, prepare_replay

PROVINCE_SALES_TABLE = "dws_province_sales"
PROVINCE_SALES_SCHEMA = build_schema(
    window_start=TIMESTAMP,
    province_id=LONG,
    province_name=TEXT,
    n_orders=LONG,
    n_lines=LONG,
    revenue=MONEY_SUM,
)


def start_province_sales(
    spark: SparkSession,
    headers: Channel | str,
    lines: Channel | str,
    dimensions: str,
    output: str,
    run: RunConfig,
    allowed_delay: timedelta | None = ORDER_DELAY,
    remember: timedelta | None = DEDUP_RETENTION,
    salts: Sequence[int] = STREAM_SALTS,
    time_zone: str = "UTC",
) -> Job:
    """Append sales per province to ``dws_province_sales`` as each hourly window closes.

    Headers and lines are deduplicated by ID, keeping the first row, so redeliveries and later
    corrections are ignored. State is aggregated per order, so the distinct order count is exact.
    """
    job = Job(spark, "province_sales", run)
    reader = FactReader(job, allowed_delay, time_zone)
    hot_keys = reader.lay_out_join(salts, (lines, "order_id"), (headers, "id"))
    append_batch = job.sink(output, PROVINCE_SALES_TABLE)

    def read_deduplicated(
        step: str, source: Channel | str, schema: StructType, *columns: str
    ) -> DataFrame:
        validated = reader.checked(source, schema).select(
            "id", "seq", "create_ts", "problem", *columns
        )
        return reader.first_rows(step, validated, ["id"], remember)

    orders = read_deduplicated("headers", headers, ORDER_HEADER_SCHEMA, "province_id")
    order_lines = read_deduplicated(
        "lines", lines, ORDER_LINE_SCHEMA, "order_id", "split_total_amount"
    )
    orders, order_lines = (
        job.clocked(df, "create_ts", allowed_delay) for df in (orders, order_lines)
    )
    sales = interval_join(
        order_lines.drop("create_ts"),
        orders.select(col("id").alias("order_id"), "province_id", "event_time"),
        "order_id",
        -LINE_JOIN_TOLERANCE,
        LINE_JOIN_TOLERANCE,
        salts=salts,
        crowded=hot_keys,
    )
    order_totals = sales.groupBy(
        window("event_time", "1 hour"), "province_id", "order_id"
    ).agg(count("*").alias("n_lines"), F.sum("split_total_amount").alias("revenue"))

    def write_province_totals(batch_df: DataFrame, batch_id: str) -> None:
        window_start = from_event_time(col("window.start")).alias("window_start")
        totals = batch_df.groupBy(window_start, "province_id").agg(
            count("*").alias("n_orders"),
            F.sum("n_lines").alias("n_lines"),
            sum_amounts("revenue").alias("revenue"),
        )
        provinces = read_dimension(
            batch_df.sparkSession, dimensions, "dim_base_province"
        )
        enriched = lookup_dimension(
            totals, provinces, "province_id", {"province_name": "name"}
        )
        append_batch(enriched.select(*PROVINCE_SALES_SCHEMA.names), batch_id)

    return job.catch_up().write("hours", order_totals, write_province_totals)


def province_sales_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored headers and lines and return one row per hour and province with sales."""
    output, run = prepare_replay(spark, "province-sales")
    start_province_sales(
        spark,
        table_path(data_dir, "dwd_order_info"),
        table_path(data_dir, "dwd_order_detail"),
        data_dir,
        output,
        run,
        allowed_delay=None,
        remember=None,
    ).await_termination()
    return open_record_channel(output, PROVINCE_SALES_TABLE).read(
        spark, PROVINCE_SALES_SCHEMA
    )
