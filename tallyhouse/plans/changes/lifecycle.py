"""Accumulating snapshot of each order's current status and when it first reached each stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, when

from tallyhouse.operators.changes import is_delete, keyed_changes, filter_by_sources
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.scratch import create_scratch_dir
from tallyhouse.sources.tables import read_table

ORDER_STAGES = ("created", "paid", "shipped", "delivered", "cancelled", "refunded")


def update_order_lifecycle(feed: DataFrame, path: str) -> DataFrame:
    """Upsert the feed's order changes into the table at ``path`` and return the table.

    The merge keeps the latest status and the earliest timestamp of each stage, so it is idempotent
    and tolerates out-of-order records.
    """
    status = col("image")["order_status"]
    stage_times = [
        when(~is_delete() & (status == stage), col("captured_at")).alias(f"{stage}_at")
        for stage in ORDER_STAGES
    ]
    changes = keyed_changes(filter_by_sources(feed, "shop.order_info")).select(
        col("row_id").alias("order_id"),
        status.alias("order_status"),
        is_delete().alias("is_deleted"),
        *stage_times,
        "seq",
    )
    table = KeyedTable(feed.sparkSession, path, changes.schema, _merge_lifecycle_rows)
    table.upsert(changes)
    return table.read().drop("seq")


def _merge_lifecycle_rows(rows: DataFrame) -> DataFrame:
    return rows.groupBy("order_id").agg(
        *[
            max_by(name, "seq").alias(name)
            for name in ("order_status", "is_deleted", "seq")
        ],
        *[F.min(f"{stage}_at").alias(f"{stage}_at") for stage in ORDER_STAGES],
    )


def order_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order lifecycle table from the stored CDC feed."""
    path = create_scratch_dir(spark, "order-lifecycle")
    return update_order_lifecycle(read_table(spark, data_dir, "cdc_feed"), path)
