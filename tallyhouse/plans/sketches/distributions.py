"""Approximate quantiles and heavy hitters in bounded memory."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    try_subtract,
    unix_millis,
)

from tallyhouse.functions.times import to_millis, utc_date
from tallyhouse.operators.logs import received_date, good_lines, log_field
from tallyhouse.operators.visits import BOUNCE_DELAY, UNIQUE_VISIT_DELAY
from tallyhouse.sources.tables import read_table

# With this many counters, the error in a value's count is below 0.05% of the row count.
_MAX_TRACKED_VALUES = 6_000

# Per-partition sketches are first merged in this many groups, so no single task merges them all.
_MERGE_GROUPS = 32


def _percentile_columns(
    column: str, percentiles: Sequence[int], rank_error: float
) -> list[Column]:
    """Build one ``pNN_ms`` column per percentile, all from the same quantile sketch."""
    quantiles = [p / 100 for p in percentiles]
    # Request extra accuracy because merging sketches loosens their error bound.
    estimates = percentile_approx(column, quantiles, math.ceil(10 / rank_error))
    return [estimates[index].alias(f"p{p}_ms") for index, p in enumerate(percentiles)]


def estimate_dwell_quantiles(
    page_log: DataFrame, rank_error: float = 0.01
) -> DataFrame:
    """Estimate p50, p90 and p99 dwell time per page type and UTC day."""
    return (
        page_log.filter(col("ts").isNotNull() & (col("dwell_ms") >= 0))
        .groupBy(utc_date(col("ts")).alias("dt"), "page_id")
        .agg(
            count("*").alias("n_views"),
            *_percentile_columns("dwell_ms", (50, 90, 99), rank_error),
        )
    )


def summarize_arrival_lag(log_lines: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Compute arrival lag percentiles and counts over each watermark delay, by date received."""
    lag = try_subtract(unix_millis("received_at"), log_field("ts"))
    return (
        good_lines(log_lines)
        .select(received_date(), lag.alias("lag"))
        .filter(col("lag").isNotNull())
        .groupBy("dt")
        .agg(
            count("*").alias("n_lines"),
            count_if(col("lag") > to_millis(BOUNCE_DELAY)).alias("n_over_2s"),
            count_if(col("lag") > to_millis(UNIQUE_VISIT_DELAY)).alias("n_over_100s"),
            *_percentile_columns("lag", (50, 95, 99), rank_error),
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.0045
) -> DataFrame:
    """Find values estimated to be at least ``min_share`` of a column's non-nulls, in one pass."""
    column_map = map_from_arrays(
        lit(list(columns)), array(*[col(name).cast("string") for name in columns])
    )
    values = df.select(
        (spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
        explode(column_map).alias("key_name", "key_value"),
    )
    capacity = lit(_MAX_TRACKED_VALUES)
    sketches = (
        values.filter(col("key_value").isNotNull())
        .groupBy("key_name", "merge_group")
        .agg(
            call_function("approx_top_k_accumulate", col("key_value"), capacity).alias(
                "sketch"
            ),
            count("*").alias("total_rows"),
        )
        .groupBy("key_name")
        .agg(
            call_function("approx_top_k_combine", col("sketch"), capacity).alias(
                "sketch"
            ),
            F.sum("total_rows").alias("total_rows"),
        )
    )
    # At most 1 / min_share values can reach the threshold; double that to allow for overestimates.
    k = lit(math.ceil(2 / min_share))
    top_k = call_function("approx_top_k_estimate", col("sketch"), k)
    estimates = sketches.select(
        "key_name", inline(top_k).alias("key_value", "approx_rows"), "total_rows"
    )
    return estimates.filter(col("approx_rows") >= min_share * col("total_rows"))


def approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate dwell time quantiles per day and page from the stored page views."""
    return estimate_dwell_quantiles(read_table(spark, data_dir, "dwd_page_log"))


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival lag quantiles from the stored raw log, for tuning watermark delays."""
    return summarize_arrival_lag(read_table(spark, data_dir, "ods_base_log"))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices, users and products that each account for about 0.5% or more of stored views."""
    return find_heavy_hitters(
        read_table(spark, data_dir, "dwd_page_log"), ("mid", "user_id", "sku_id")
    )
