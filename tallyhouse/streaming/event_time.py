"""Event time and watermarks.

The *allowed delay* is how far behind the stream's progress a row may arrive. ``None`` means
unbounded: no row is ever late and no state is evicted, which suits replays of stored tables.

Data rows never advance the watermark, because a single fast clock would make all correctly
timestamped rows late. Progress comes from *heartbeats*, rows that contain only a timestamp in
:data:`HEARTBEAT_COLUMN`.

Spark's watermark starts at the Unix epoch, so it drops earlier timestamps as late, and clocks that
have been reset report such values. ``event_time`` is therefore shifted forward by exactly 144,000
years, to the middle of the usable range. The shift preserves dates, weekdays and window alignment.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from itertools import accumulate
from operator import sub

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    spark_partition_id,
    timestamp_millis,
    unix_millis,
)

from tallyhouse.functions.times import DAY_MS, to_epoch_millis, to_millis, to_local_time

HEARTBEAT_COLUMN = "_tick"

_400_YEARS_MS = 146_097 * DAY_MS
_SHIFT_MS = 360 * _400_YEARS_MS

# The maximum valid row timestamp, and a heartbeat that advances the watermark past it.
MAX_VALID_TIME_MS = _SHIFT_MS - _400_YEARS_MS
END_OF_STREAM_MS = _SHIFT_MS

# Stateful operators apply the watermark to the column that has this metadata key.
_WATERMARK_METADATA_KEY = "spark.watermarkDelayMs"


def is_valid_time(epoch_ms: Column) -> Column:
    """Check that a timestamp fits the ``event_time`` range. Epoch microsecond values also pass."""
    return epoch_ms.between(-MAX_VALID_TIME_MS, MAX_VALID_TIME_MS)


def to_event_time(epoch_ms: Column) -> Column:
    """Convert valid epoch milliseconds to a shifted ``event_time``."""
    return timestamp_millis(epoch_ms + _SHIFT_MS)


def from_event_time(event_time: Column) -> Column:
    """Convert a shifted ``event_time``, such as a window start, back to the actual timestamp."""
    return timestamp_millis(unix_millis(event_time) - _SHIFT_MS)


def with_watermark(
    df: DataFrame, epoch_ms: Column, progress_ms: Column, delay: timedelta
) -> DataFrame:
    """Add ``event_time`` from ``epoch_ms``, watermark on ``progress_ms``, and drop heartbeats."""
    # Add 1 ms because Spark would drop a row that is late by exactly the delay.
    delay_ms = to_millis(delay) + 1
    no_progress = timestamp_millis(lit(0))
    watermarked_df = df.withColumn(
        "_clock", coalesce(to_event_time(progress_ms), no_progress)
    )
    days, remainder_ms = divmod(delay_ms, DAY_MS)
    watermarked_df = watermarked_df.withWatermark(
        "_clock", f"{days} days {remainder_ms} milliseconds"
    )
    if HEARTBEAT_COLUMN in df.columns:
        # Downstream filters would be pushed below the watermark and drop heartbeats too early. The
        # nondeterministic spark_partition_id() condition blocks that predicate pushdown.
        watermarked_df = watermarked_df.filter(
            (col("_clock") == no_progress) | (spark_partition_id() < 0)
        )
    event_time = to_event_time(epoch_ms).alias(
        "event_time", metadata={_WATERMARK_METADATA_KEY: delay_ms}
    )
    return watermarked_df.drop("_clock", HEARTBEAT_COLUMN).select("*", event_time)


def with_event_time(
    df: DataFrame,
    time_col: str,
    allowed_delay: timedelta | None,
    time_zone: str = "UTC",
) -> DataFrame:
    """Add a watermarked ``event_time``, local to ``time_zone``, to a stream with heartbeats."""
    local_ms, progress_ms = (
        to_local_time(col(name), time_zone) for name in (time_col, HEARTBEAT_COLUMN)
    )
    return with_watermark(df, local_ms, progress_ms, allowed_delay or timedelta(0))


def infer_watermark_delay(df: DataFrame, epoch_ms: Column) -> timedelta | None:
    """Infer an allowed delay at which no row is late when a table's files are read oldest first.

    Return ``None`` if the delay would cover at least half of the table's time span, or if the table
    has future timestamps, which a job with a bounded delay quarantines.
    """
    by_file_mtime = df.filter(is_valid_time(epoch_ms)).groupBy(
        "_metadata.file_modification_time"
    )
    time_ranges = [
        row[1:]
        for row in sorted(by_file_mtime.agg(F.min(epoch_ms), F.max(epoch_ms)).collect())
    ]
    if not time_ranges:
        return None
    min_times, max_times = zip(*time_ranges, strict=True)
    delay_ms = max(map(sub, accumulate(max_times, max), min_times))
    is_past = max(max_times) <= to_epoch_millis(datetime.now(timezone.utc))
    is_useful = is_past and 2 * delay_ms < min(
        max(max_times) - min(min_times), _400_YEARS_MS
    )
    return timedelta(milliseconds=delay_ms) if is_useful else None
