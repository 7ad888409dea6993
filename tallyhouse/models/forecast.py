"""Week-ahead forecast of page views per channel and hour."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    get,
    lit,
    pmod,
    sequence,
    timestamp_millis,
    zeroifnull,
)

from tallyhouse.functions.numbers import floor_div
from tallyhouse.functions.times import HOUR_MS, to_epoch_millis
from tallyhouse.periods import TRAINING_END, TRAINING_START
from tallyhouse.sources.scratch import materialize, create_scratch_dir
from tallyhouse.sources.tables import read_table, write_table

_HOURS_PER_WEEK = 7 * 24


def forecast_views(
    page_log: DataFrame,
    path: str,
    start: datetime = TRAINING_START,
    cutoff: datetime = TRAINING_END,
) -> DataFrame:
    """Write forecast and actual views for the week starting at ``cutoff``.

    The forecast is the channel's mean hourly views from ``start`` to ``cutoff``, multiplied by
    hour-of-day and day-of-week seasonal factors. The factors are pooled across channels, so
    low-traffic channels also get a seasonal pattern.
    """
    weeks, remainder = divmod(
        to_epoch_millis(cutoff) - to_epoch_millis(start), _HOURS_PER_WEEK * HOUR_MS
    )
    if weeks < 1 or remainder:
        raise ValueError("the training period must be a whole number of weeks")
    ts, hour = col("ts"), col("hour")
    in_range = (ts >= to_epoch_millis(start)) & (
        ts < to_epoch_millis(cutoff) + _HOURS_PER_WEEK * HOUR_MS
    )
    hourly = (
        page_log.filter(col("channel").isNotNull() & in_range)
        .groupBy(
            "channel", floor_div(ts - to_epoch_millis(cutoff), HOUR_MS).alias("hour")
        )
        .agg(count("*").alias("views"))
    )
    hourly = materialize(hourly, "hourly-views")
    training = hourly.filter(hour < 0)

    # Safe to collect: at most one row per hour of the week.
    weekly = dict(
        training.groupBy(pmod(hour, lit(_HOURS_PER_WEEK))).sum("views").collect()
    )
    by_hour = [sum(weekly.get(day * 24 + h, 0) for day in range(7)) for h in range(24)]
    by_day = [sum(weekly.get(day * 24 + h, 0) for h in range(24)) for day in range(7)]

    mean_hourly_views = F.sum("views") / (weeks * _HOURS_PER_WEEK)
    levels = training.groupBy("channel").agg(mean_hourly_views.alias("level"))
    grid = levels.withColumn(
        "hour", explode(sequence(lit(0), lit(_HOURS_PER_WEEK - 1)))
    )
    expected = (
        col("level")
        * _seasonal_factor(by_hour, hour % 24)
        * _seasonal_factor(by_day, floor_div(hour, 24))
    )
    forecast = grid.join(hourly, ["channel", "hour"], "left").select(
        "channel",
        timestamp_millis(to_epoch_millis(cutoff) + hour * HOUR_MS).alias("hour_start"),
        zeroifnull("views").alias("actual_views"),
        expected.alias("forecast_views"),
    )
    return write_table(forecast, path)


def _seasonal_factor(totals: list[int], index: Column) -> Column:
    """Return the total at ``index`` divided by the mean of ``totals``."""
    mean = max(sum(totals), 1) / len(totals)
    return get(lit([total / mean for total in totals]), index.cast("int"))


def hourly_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast week four from three weeks of stored page views and return the written table."""
    path = f"{create_scratch_dir(spark, 'traffic-forecast')}/table"
    return forecast_views(read_table(spark, data_dir, "dwd_page_log"), path)
