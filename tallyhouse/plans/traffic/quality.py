"""Data quality checks for streaming traffic metrics: late data, crawlers and shared device ids."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lit,
    min_by,
    struct,
    try_add,
    when,
)

from tallyhouse.functions.numbers import difference, floor_div
from tallyhouse.functions.times import to_millis
from tallyhouse.operators.ordered import (
    first_after,
    max_before,
    next_value,
    ordered_scan,
    sum_before,
)
from tallyhouse.operators.visits import (
    BOUNCE_DELAY,
    UNIQUE_VISIT_DELAY,
    VIEW_ORDER,
    classify_entry,
    next_view_struct,
    is_entry,
    filter_valid_views,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_table


def _with_lateness(views: DataFrame) -> DataFrame:
    """Add ``behind_ms``: how far a view lags the maximum event time seen before it arrived."""
    with_max_ts = ordered_scan(views, [], ["seq"], newest_ts=max_before(col("ts")))
    lateness_ms = difference(coalesce("newest_ts", "ts"), col("ts"))
    return with_max_ts.withColumn("behind_ms", lateness_ms).drop("newest_ts")


def find_late_views(
    page_log: DataFrame,
    bounce_delay: timedelta = BOUNCE_DELAY,
    visit_delay: timedelta = UNIQUE_VISIT_DELAY,
) -> DataFrame:
    """Return views too late for the bounce job, flagging those also too late for the visit job."""
    views = page_log.filter(col("ts").isNotNull()).select("seq", "mid", "ts")
    late_views = _with_lateness(views).filter(
        col("behind_ms") > to_millis(bounce_delay)
    )
    return late_views.withColumn(
        "beyond_visit_delay", col("behind_ms") > to_millis(visit_delay)
    )


def find_bounce_corrections(
    page_log: DataFrame, allowed_delay: timedelta = BOUNCE_DELAY
) -> DataFrame:
    """Return entry views whose outcome changes if views later than ``allowed_delay`` are dropped."""
    views = filter_valid_views(page_log).select("seq", "mid", "ts", "last_page_id")
    is_on_time = (col("behind_ms") <= to_millis(allowed_delay)).alias("on_time")
    views = materialize(
        _with_lateness(views).select(*views.columns, is_on_time), "punctuality"
    )
    with_next_views = ordered_scan(
        views,
        ["mid"],
        VIEW_ORDER,
        next_view=next_value(next_view_struct()),
        next_on_time=first_after(when(col("on_time"), next_view_struct())),
    )
    live_outcome = when(col("on_time"), classify_entry(col("next_on_time"))).otherwise(
        "dropped"
    )
    outcomes = with_next_views.filter(is_entry()).select(
        "seq",
        "mid",
        "ts",
        live_outcome.alias("live_outcome"),
        classify_entry(col("next_view")).alias("full_outcome"),
    )
    return outcomes.filter(col("live_outcome") != col("full_outcome"))


def detect_device_bursts(
    page_log: DataFrame,
    min_views: int = 30,
    window_size: timedelta = timedelta(minutes=1),
) -> DataFrame:
    """Return devices with at least ``min_views`` views within ``window_size``, and their peaks.

    A burst overlaps at most two tumbling windows, so one of them holds at least half its views.
    A count per window therefore filters out most devices. For the rest, a running total adds 1 at
    each view's event time and subtracts 1 after ``window_size``. A sliding window would instead
    recount the burst for every view.
    """
    views = filter_valid_views(page_log)
    window_ms = to_millis(window_size)
    window_counts = views.groupBy("mid", floor_div(col("ts"), window_ms)).count()
    candidates = (
        window_counts.filter(2 * col("count") >= min_views).select("mid").distinct()
    )
    views = views.join(materialize(candidates, "busy-devices"), "mid", "semi")

    increment = struct(col("ts").alias("at"), lit(1).alias("change"))
    decrement = struct(
        try_add("ts", lit(window_ms)).alias("at"), lit(-1).alias("change")
    )
    deltas = (
        views.select("mid", inline(array(increment, decrement)))
        .dropna()
        .groupBy("mid", "at")
        .agg(F.sum("change").alias("change"))
    )
    running_totals = ordered_scan(
        materialize(deltas, "rates"), ["mid"], ["at"], level=sum_before(col("change"))
    )
    views_in_window = col("level") + col("change")
    peaks = running_totals.groupBy("mid").agg(
        F.max(views_in_window).alias("peak_views"),
        min_by("at", struct(-views_in_window, "at")).alias("peak_ts"),
    )
    device_totals = views.groupBy("mid").agg(
        count("*").alias("n_views"), count_distinct("user_id").alias("n_users")
    )
    return peaks.filter(col("peak_views") >= min_views).join(device_totals, "mid")


def late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the views in ``dwd_page_log`` that arrived too late for the streaming jobs."""
    return find_late_views(read_table(spark, data_dir, "dwd_page_log"))


def bounce_late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entry views in ``dwd_page_log`` that are misclassified if late data is dropped."""
    return find_bounce_corrections(read_table(spark, data_dir, "dwd_page_log"))


def suspect_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the devices in ``dwd_page_log`` with at least 30 page views in one minute."""
    return detect_device_bursts(read_table(spark, data_dir, "dwd_page_log"))
