"""Cohort retention and rolling active device counts.

Both reports start from one row per device and active day, so each device's window partition is
bounded by the number of days rather than by its event volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    lead,
    least,
    lit,
    sequence,
    when,
)

from tallyhouse.functions.times import utc_date
from tallyhouse.operators.visits import is_entry, filter_valid_views
from tallyhouse.sources.tables import read_table

_ROLLING_WINDOW_DAYS = (1, 7, 28)


def get_active_device_days(page_log: DataFrame) -> DataFrame:
    """Return the distinct pairs of device and UTC date ``dt`` that have an entry page view."""
    entries = filter_valid_views(page_log).filter(is_entry())
    return entries.select("mid", utc_date(col("ts")).alias("dt")).distinct()


def compute_cohort_retention(page_log: DataFrame) -> DataFrame:
    """Compute device retention by cohort (first active date) and ``days_after`` that date."""
    first_active_date = F.min("dt").over(Window.partitionBy("mid"))
    retained = (
        get_active_device_days(page_log)
        .withColumn("cohort_date", first_active_date)
        .groupBy("cohort_date", datediff("dt", "cohort_date").alias("days_after"))
        .agg(count("*").alias("n_devices"))
    )
    cohort_size = F.max("n_devices").over(Window.partitionBy("cohort_date"))
    cohorts = retained.withColumn("cohort_size", cohort_size)
    return cohorts.withColumn("retention", col("n_devices") / col("cohort_size"))


def count_rolling_active_devices(page_log: DataFrame) -> DataFrame:
    """Compute exact active device counts over the trailing 1, 7 and 28 days for each active day.

    Each active day is carried forward only until the device's next one, so a device is counted
    once without a distinct count. The spans are aggregated before being exploded across dates.
    """
    next_active_date = lead("dt").over(Window.partitionBy("mid").orderBy("dt"))
    span_days = least(datediff(next_active_date, "dt"), lit(max(_ROLLING_WINDOW_DAYS)))
    spans = (
        get_active_device_days(page_log)
        .withColumn("days", span_days)
        .groupBy("dt", "days")
        .count()
    )
    exploded_spans = spans.withColumn("age", explode(sequence(lit(0), col("days") - 1)))
    active_counts = [
        F.sum(when(col("age") < days, col("count"))).alias(f"active_{days}d")
        for days in _ROLLING_WINDOW_DAYS
    ]
    return (
        exploded_spans.groupBy(date_add("dt", "age").alias("dt"))
        .agg(*active_counts)
        .filter(col("active_1d").isNotNull())
        .withColumn("stickiness", col("active_1d") / col("active_28d"))
    )


def device_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute device cohort retention from the stored page views."""
    return compute_cohort_retention(read_table(spark, data_dir, "dwd_page_log"))


def rolling_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, 7-day and 28-day active devices in the stored page views."""
    return count_rolling_active_devices(read_table(spark, data_dir, "dwd_page_log"))
