"""Keyed stateful operators implemented as streaming aggregations.

Unlike per-key state functions, aggregations stay in the JVM and partially aggregate hot keys
within each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    current_timestamp,
    inline,
    lit,
    min_by,
    pmod,
    spark_partition_id,
    struct,
    unix_millis,
    when,
)

from tallyhouse.functions.times import to_millis
from tallyhouse.operators.rows import union_all
from tallyhouse.streaming.event_time import (
    MAX_VALID_TIME_MS,
    is_valid_time,
    with_watermark,
)

_BUCKETS_PER_TASK = 8
_IS_DUPLICATE_COLUMN = "_is_repeat"


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit the first row for each key immediately and only once. Requires ``update`` output mode.

    Within a batch the row with the lowest ``seq`` is kept, whereas ``dropDuplicates`` would keep
    an arbitrary row. If ``keys`` includes an event-time column, a key is evicted from state once
    the watermark passes it; otherwise it is retained indefinitely.
    """
    first_values = [
        min_by(name, "seq").alias(name) for name in df.columns if name not in keys
    ]
    return (
        _aggregate_with_duplicate_flag(df, keys, *first_values)
        .filter(~col(_IS_DUPLICATE_COLUMN))
        .select(*df.columns)
    )


def with_duplicate_markers(
    df: DataFrame,
    keys: Sequence[str],
    event_time_ms: Column,
    retention: timedelta | None,
) -> DataFrame:
    """Add a marker row for each key also seen in an earlier batch. Requires ``update`` output mode.

    Only keys are stored; the rows bypass the state store. A key is retained until
    ``event_time_ms`` has advanced by one to two times ``retention``, or indefinitely if either is
    null. Older rows get no marker, so they may be duplicated but are never lost.
    """
    keys_df = df.select(*keys, event_time_ms.alias("_ms"))
    group_columns = list(keys)
    if retention is not None:
        retention_ms = to_millis(retention)
        valid_ms = when(is_valid_time(col("_ms")), col("_ms"))
        # Advance the watermark once per retention period, as each advance costs an extra batch.
        watermark_ms = when(
            valid_ms <= unix_millis(current_timestamp()),
            valid_ms - pmod(valid_ms, lit(retention_ms)),
        )
        keys_df = with_watermark(
            keys_df,
            coalesce(valid_ms, lit(MAX_VALID_TIME_MS)),
            watermark_ms,
            timedelta(0),
        )
        # Any two rows within one retention period of each other share a sliding window.
        group_columns.append(
            F.window(
                "event_time",
                f"{2 * retention_ms} milliseconds",
                f"{retention_ms} milliseconds",
            )
        )
    markers = (
        _aggregate_with_duplicate_flag(keys_df, group_columns)
        .filter(_IS_DUPLICATE_COLUMN)
        .select(*keys, _IS_DUPLICATE_COLUMN)
    )
    return union_all([df, markers])


def drop_marked_duplicates(marked_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the row with the lowest ``seq`` per new key in a :func:`with_duplicate_markers` batch."""
    columns = marked_df.drop(_IS_DUPLICATE_COLUMN).columns
    first_values = [
        min_by(name, "seq").alias(name) for name in columns if name not in keys
    ]
    by_key = marked_df.groupBy(*keys).agg(
        count(_IS_DUPLICATE_COLUMN).alias("_marks"), *first_values
    )
    return by_key.filter(col("_marks") == 0).select(*columns)


def _aggregate_with_duplicate_flag(
    df: DataFrame, group_columns: Sequence[Column | str], *aggregates: Column
) -> DataFrame:
    # In a streaming query current_timestamp() is the batch time, which is stable across retries.
    with_batch_time = df.withColumn("_batch_time", unix_millis(current_timestamp()))
    is_duplicate = F.min("_batch_time") != F.max("_batch_time")
    return with_batch_time.groupBy(*group_columns).agg(
        is_duplicate.alias(_IS_DUPLICATE_COLUMN), *aggregates
    )


def closed_periods(
    df: DataFrame, duration: timedelta, lookahead: timedelta
) -> DataFrame:
    """Buffer rows and emit each complete event-time window (``period``) in a single batch.

    A window is emitted once the watermark has passed it and its ``lookahead``, and includes the
    lookahead rows. A stateless batch operator can then process it.

    Rows are buffered in hash buckets, each an eighth of what one task read for the window in one
    batch. A bucket is therefore bounded by the input split size regardless of skew, is written
    once, and uses a single state entry.
    """
    window = F.window(
        "event_time",
        f"{to_millis(duration + lookahead)} milliseconds",
        f"{to_millis(duration)} milliseconds",
    )
    with_bucket_keys = df.select(
        "event_time",
        struct(*[name for name in df.columns if name != "event_time"]).alias("row"),
        unix_millis(current_timestamp()).alias("batch"),
        spark_partition_id().alias("task"),
        pmod(F.hash("seq"), lit(_BUCKETS_PER_TASK)).alias("bundle"),
    )
    buckets = with_bucket_keys.groupBy(
        window.alias("period"), "batch", "task", "bundle"
    ).agg(collect_list("row").alias("rows"))
    return buckets.select("period", inline("rows"))
