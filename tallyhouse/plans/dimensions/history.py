"""SCD Type 2 history of the product dimension, which the current-state table does not retain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, timestamp_millis, when

from tallyhouse.functions.times import parse_time
from tallyhouse.operators.changes import (
    image_columns,
    is_delete,
    keyed_changes,
    filter_by_sources,
)
from tallyhouse.operators.joins import as_of_join, skew_join
from tallyhouse.operators.ordered import next_value, previous_value, ordered_scan
from tallyhouse.operators.rows import latest_per_key
from tallyhouse.schemas import (
    LONG,
    MONEY,
    TEXT,
    TIMESTAMP,
    build_schema,
    build_string_schema,
)
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.scratch import materialize, create_scratch_dir
from tallyhouse.sources.tables import read_table, read_tables

SKU_TABLE = "shop.sku_info"
SKU_TRACKED_COLUMNS = ("sku_name", "category3_id", "spu_id", "tm_id")

_VALIDITY_SCHEMA = build_schema(
    id=TEXT, from_seq=LONG, to_seq=LONG, valid_from=TIMESTAMP, valid_to=TIMESTAMP
)


def update_scd2_history(
    records: DataFrame, path: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Merge one table's new changes into its SCD Type 2 history at ``path`` and return the history.

    A version is valid until one of ``tracked_columns`` changes or the row is deleted. Only new and
    newly closed versions are written. Records at or before a row's latest version boundary are
    ignored, so replays are idempotent.
    """
    schema = build_schema(_VALIDITY_SCHEMA, build_string_schema(*tracked_columns))
    history = KeyedTable(records.sparkSession, path, schema, _deduplicate_versions)
    changes = keyed_changes(records.distinct()).select(
        col("row_id").alias("id"),
        "seq",
        "captured_at",
        when(
            ~is_delete(), struct(*image_columns(build_string_schema(*tracked_columns)))
        ).alias("state"),
    )
    changes = materialize(changes, "history-changes")

    stored = history.read(only=changes.select("id").distinct())
    latest_versions = latest_per_key(stored.withColumnRenamed("from_seq", "seq"), "id")
    boundaries = latest_versions.select(
        "id", coalesce("to_seq", "seq").alias("boundary")
    )
    new_changes = skew_join(changes, boundaries, ["id"], "left").filter(
        col("boundary").isNull() | (col("seq") > col("boundary"))
    )
    # Convert each open version back to the event that opened it, so a new change can close it.
    open_versions = latest_versions.filter(col("to_seq").isNull())
    opening_events = open_versions.select(
        "id", "seq", "valid_from", struct(*tracked_columns)
    )
    events = materialize(
        new_changes.drop("boundary").union(opening_events), "history-events"
    )

    with_previous = ordered_scan(
        events, ["id"], ["seq"], previous=previous_value(struct("state"))
    )
    transitions = with_previous.filter(
        ~col("state").eqNullSafe(col("previous.state"))
    ).drop("previous")
    closing_event = next_value(struct("seq", "captured_at"))
    intervals = ordered_scan(
        materialize(transitions, "history-turns"),
        ["id"],
        ["seq"],
        closing=closing_event,
    )
    versions = intervals.filter(col("state").isNotNull()).select(
        "id", "seq", "closing.seq", "captured_at", "closing.captured_at", "state.*"
    )
    history.upsert(versions.toDF(*schema.names))
    return history.read()


def _deduplicate_versions(versions: DataFrame) -> DataFrame:
    """Merge each version's rows, which differ only in that the open row's end columns are null."""
    keys = ("id", "from_seq")
    aggregations = [
        F.max(name).alias(name) for name in versions.columns if name not in keys
    ]
    return versions.groupBy(*keys).agg(*aggregations)


def join_products_as_of(lines: DataFrame, feed: DataFrame) -> DataFrame:
    """Join each order line to its product name, category and list price as of its creation time."""
    name, category, price = image_columns(
        build_schema(sku_name=TEXT, category3_id=LONG, price=MONEY)
    )
    product = struct(
        col("seq").alias("sku_seq"), name, category, price.alias("list_price")
    )
    versions = keyed_changes(filter_by_sources(feed, SKU_TABLE).distinct()).select(
        "row_id", "seq", "captured_at", when(~is_delete(), product).alias("product")
    )
    latest_lines = latest_per_key(lines, "id").select(
        col("id").alias("detail_id"),
        "sku_id",
        "order_price",
        "seq",
        col("sku_id").cast("string").alias("row_id"),
        timestamp_millis(parse_time(col("create_time"))).alias("captured_at"),
    )
    return as_of_join(
        latest_lines, versions, ["row_id"], "captured_at", "version"
    ).select(
        "detail_id",
        "sku_id",
        "order_price",
        col("version.product").isNotNull().alias("sku_found"),
        "version.product.*",
    )


def sku_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product history table from the stored CDC feed and read it back."""
    records = filter_by_sources(read_table(spark, data_dir, "cdc_feed"), SKU_TABLE)
    return update_scd2_history(
        records, create_scratch_dir(spark, "sku-history"), SKU_TRACKED_COLUMNS
    )


def order_lines_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the stored order lines to point-in-time product versions from the stored CDC feed."""
    return join_products_as_of(
        *read_tables(spark, data_dir, "dwd_order_detail", "cdc_feed")
    )
