"""Decode order headers, order lines and payments from JSON row images in the CDC feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when
from pyspark.sql.types import StructType

from tallyhouse.operators.changes import WRITE_OPS, filter_by_sources
from tallyhouse.operators.orders import date_and_hour, decode_facts, sound_facts
from tallyhouse.schemas import ORDER_HEADER_SCHEMA, ORDER_LINE_SCHEMA, PAYMENT_SCHEMA
from tallyhouse.sources.scratch import materialize, create_scratch_dir
from tallyhouse.sources.tables import read_table


def decode_table(
    feed: DataFrame, table: str, schema: StructType, quarantine: str
) -> DataFrame:
    """Deduplicate and decode a table's inserts and updates into ``schema`` plus ``create_ts``.

    ``table`` is a qualified ``database.table`` name. Invalid records are written unchanged to the
    ``quarantine`` path, with the reason in the ``problem`` column.
    """
    records = (
        filter_by_sources(feed, table).filter(col("op").isin(*WRITE_OPS)).distinct()
    )
    invalid_record = when(col("problem").isNotNull(), struct(*feed.columns)).alias(
        "record"
    )
    decoded = decode_facts(records, schema, "after_image")
    decoded = materialize(
        decoded.select(*schema.names, "create_ts", "problem", invalid_record),
        "decoded-facts",
    )
    invalid_rows = decoded.filter(col("problem").isNotNull())
    invalid_rows.select("record.*", "problem").write.parquet(quarantine)
    return sound_facts(decoded).drop("record")


def order_info_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode order headers from ``cdc_feed``, adding date, hour and event time."""
    feed = read_table(spark, data_dir, "cdc_feed")
    quarantine = f"{create_scratch_dir(spark, 'order-headers')}/quarantine"
    headers = decode_table(feed, "shop.order_info", ORDER_HEADER_SCHEMA, quarantine)
    return headers.select(*ORDER_HEADER_SCHEMA.names, *date_and_hour(), "create_ts")


def order_detail_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode order lines from ``cdc_feed``, adding event time."""
    feed = read_table(spark, data_dir, "cdc_feed")
    quarantine = f"{create_scratch_dir(spark, 'order-lines')}/quarantine"
    return decode_table(feed, "shop.order_detail", ORDER_LINE_SCHEMA, quarantine)


def payment_info_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode payments and their confirmations from ``cdc_feed``, adding event time."""
    feed = read_table(spark, data_dir, "cdc_feed")
    quarantine = f"{create_scratch_dir(spark, 'payments')}/quarantine"
    return decode_table(feed, "shop.payment_info", PAYMENT_SCHEMA, quarantine)
