"""Detection of hot keys, which have too many rows for a single task.

Detection uses a small random sample, like Spark's range partitioner. The result only affects how
work is distributed across tasks; every row is still processed.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    monotonically_increasing_id,
    size,
    sort_array,
    xxhash64,
)

from tallyhouse.session import get_shuffle_partitions

# Session config: minimum row count for a key to be worth splitting.
MIN_SLICE_ROWS_CONF = "spark.tallyhouse.minSliceRows"

# Session config: average number of rows that one task sorts or keeps in state.
TASK_ROWS_CONF = "spark.tallyhouse.taskRows"

_DEFAULT_MIN_SLICE_ROWS = 50_000
_DEFAULT_TASK_ROWS = 250_000
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 8
_MAX_SLICES = 1 << 16


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per task."""
    return int(spark.conf.get(TASK_ROWS_CONF, str(_DEFAULT_TASK_ROWS)))


def get_task_count(spark: SparkSession, total: int) -> int:
    """Return the task count for ``total`` rows, at least the session's shuffle partition count."""
    return max(
        get_shuffle_partitions(spark), math.ceil(total / get_rows_per_task(spark))
    )


def compute_split_points(
    df: DataFrame,
    key: Column,
    position: Column,
    force: bool = False,
    total: int | None = None,
) -> pa.Table:
    """Return the sorted split points (``cuts``) that divide each hot ``key`` into even slices.

    A slice is about a quarter of an evenly sized partition. Each key also gets a unique ID in
    ``number``. There are at most 131,072 split points overall, regardless of input size.
    ``force`` splits even a small input. ``total`` is the row count, if already known.
    """
    spark = df.sparkSession
    total = df.count() if total is None else total
    min_rows = (
        1
        if force
        else int(spark.conf.get(MIN_SLICE_ROWS_CONF, str(_DEFAULT_MIN_SLICE_ROWS)))
    )
    num_slices = min(
        _SLICES_PER_PARTITION * get_task_count(spark, total),
        total // min_rows,
        _MAX_SLICES,
    )
    if num_slices < 2:
        return pa.table({"key": [], "cuts": [], "number": []})
    sample_size = min(total, num_slices * _SAMPLES_PER_SLICE)
    stride = sample_size // num_slices
    sampled = (
        df.sample(fraction=sample_size / total, seed=0)
        .select(key.alias("key"), position.alias("position"))
        .orderBy(xxhash64("key", "position"))
        .limit(2 * sample_size)
    )
    split_points = F.filter(
        sort_array(collect_list("position")), lambda _, i: (i + 1) % stride == 0
    )
    return (
        sampled.groupBy("key")
        .agg(split_points.alias("cuts"))
        .filter(size("cuts") > 0)
        .withColumn("number", monotonically_increasing_id())
        .toArrow()
    )


def find_hot_keys(df: DataFrame, key: Column, total: int | None = None) -> list:
    """Return the ``key`` values that each account for a large share of a partition or more."""
    return compute_split_points(df, key, monotonically_increasing_id(), total=total)[
        "key"
    ].to_pylist()
