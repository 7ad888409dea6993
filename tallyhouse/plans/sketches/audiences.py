"""Estimate distinct devices using sketches, which unlike counts can be merged and intersected."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    trunc,
    xxhash64,
)

from tallyhouse.functions.times import utc_date
from tallyhouse.operators.joins import lookup_dimension
from tallyhouse.operators.orders import sku_foreign_keys
from tallyhouse.operators.visits import filter_valid_views
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import create_scratch_dir
from tallyhouse.sources.tables import read_table, read_tables, overwrite_partitions

# 2**15 registers give a standard error of 0.6% and use 32 KB.
_HLL_BITS = 15

# 2**14 retained hashes: exact up to that many devices, then a standard error of 0.8%.
_THETA_BITS = 14


def store_daily_summaries(page_log: DataFrame, path: str) -> DataFrame:
    """Write a view count and device HLL sketch per UTC day and channel; return the full table."""
    summaries = (
        filter_valid_views(page_log)
        .groupBy(utc_date(col("ts")).alias("dt"), "channel")
        .agg(
            count("*").alias("n_views"),
            # Hash the device id first because the sketch ignores empty strings.
            hll_sketch_agg(xxhash64("mid"), _HLL_BITS).alias("devices"),
        )
    )
    return overwrite_partitions(summaries, path, "dt")


def roll_up_summaries(summaries: DataFrame) -> DataFrame:
    """Roll up views and estimated devices per channel by day, week (from Monday) and all time."""
    starts = {
        "day": col("dt"),
        "week": trunc("dt", "week"),
        "all": lit(None).cast("date"),
    }
    periods = map_from_arrays(lit(list(starts)), array(*starts.values()))
    return (
        summaries.select("*", explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start", "channel")
        .agg(
            F.sum("n_views").alias("n_views"),
            hll_sketch_estimate(hll_union_agg("devices")).alias("approx_devices"),
        )
    )


def estimate_category_overlaps(page_log: DataFrame, skus: DataFrame) -> DataFrame:
    """Estimate the intersection and union sizes of the device audiences of each category pair.

    Views are aggregated into one Theta sketch per category, so each output row takes a single
    sketch comparison. This avoids generating category pairs per device.
    """
    views = page_log.filter((col("page_id") == "product") & col("mid").isNotNull())
    sketches = (
        lookup_dimension(
            views, skus, "sku_id", {"category": sku_foreign_keys()["category3_id"]}
        )
        .filter(col("category").isNotNull())
        .groupBy("category")
        .agg(theta_sketch_agg(xxhash64("mid"), _THETA_BITS).alias("devices"))
    )
    # Split the self-join into a few block pairs per partition, however small the sketches are.
    n_partitions = get_shuffle_partitions(page_log.sparkSession)
    n_blocks = 2 * isqrt(n_partitions)

    def build_join_side(
        suffix: str, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        return sketches.select(
            col("category").alias(f"category_{suffix}"),
            col("devices").alias(f"devices_{suffix}"),
            pmod(F.hash("category"), lit(n_blocks)).alias(hashed_axis),
            explode(sequence(lit(0), lit(n_blocks - 1))).alias(replicated_axis),
        ).repartition(n_partitions, "row", "column")

    pairs = build_join_side("a", "row", "column").join(
        build_join_side("b", "column", "row"), ["row", "column"]
    )
    union_size = theta_sketch_estimate(
        theta_union("devices_a", "devices_b", _THETA_BITS)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("devices_a", "devices_b")
    )
    return pairs.filter(col("category_a") < col("category_b")).select(
        "category_a",
        "category_b",
        least(intersection_size, union_size).alias("approx_both"),
        union_size.alias("approx_either"),
    )


def approx_visitor_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily summaries of the stored page views and roll them up to every time grain."""
    page_log = read_table(spark, data_dir, "dwd_page_log")
    path = create_scratch_dir(spark, "daily-summaries")
    return roll_up_summaries(store_daily_summaries(page_log, path))


def approx_category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the device overlap of each category pair from the stored page views."""
    return estimate_category_overlaps(
        *read_tables(spark, data_dir, "dwd_page_log", "dim_sku_info")
    )
