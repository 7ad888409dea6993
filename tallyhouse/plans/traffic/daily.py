"""Daily page view metrics and backfills."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    explode,
    lag,
    lit,
    lower,
    sequence,
    split,
    struct,
    try_divide,
    when,
)

from tallyhouse.functions.times import utc_date, to_local_time
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.rows import union_all
from tallyhouse.operators.visits import (
    BOUNCE_WINDOW,
    VIEW_ORDER,
    bounces,
    is_entry,
    filter_valid_views,
    with_outcomes,
)
from tallyhouse.sources.scratch import create_scratch_dir
from tallyhouse.sources.tables import read_table, overwrite_partitions

PURCHASE_STAGES = ("product", "cart", "checkout", "payment")


def aggregate_daily_traffic(page_log: DataFrame) -> DataFrame:
    """Aggregate views, devices, entries, unique visits and bounces by UTC day and channel."""
    per_device = (
        with_outcomes(filter_valid_views(page_log))
        .groupBy("mid", utc_date(col("ts")).alias("dt"), "channel")
        .agg(
            count("*").alias("n_views"),
            count("outcome").alias("n_entries"),
            count_if(col("outcome") != "stayed").alias("n_bounces"),
            F.min(when(is_entry(), col("seq"))).alias("first_entry"),
        )
    )
    # Each device now has one row per day and channel, so the window partitions stay small.
    first_daily_entry = F.min("first_entry").over(Window.partitionBy("mid", "dt"))
    return (
        per_device.withColumn(
            "has_unique_visit", col("first_entry") == first_daily_entry
        )
        .groupBy("dt", "channel")
        .agg(
            F.sum("n_views").alias("n_views"),
            count("*").alias("n_devices"),
            F.sum("n_entries").alias("n_entries"),
            count_if("has_unique_visit").alias("n_unique_visits"),
            F.sum("n_bounces").alias("n_bounces"),
        )
        .withColumn("bounce_rate", try_divide("n_bounces", "n_entries"))
    )


def backfill_unique_visits(
    page_log: DataFrame, path: str, time_zone: str = "UTC"
) -> DataFrame:
    """Write each device's first entry per local day, overwriting the input's date partitions."""
    visit_date = utc_date(to_local_time(col("ts"), time_zone)).alias("visit_date")
    first_entry = F.min(struct(*VIEW_ORDER, "page_id", "channel", "user_id"))
    visits = (
        filter_valid_views(page_log)
        .filter(is_entry())
        .groupBy("mid", visit_date)
        .agg(first_entry.alias("entry"), count("*").alias("n_entries"))
    )
    entry_cols = [
        f"entry.{name}" for name in ("seq", "ts", "page_id", "channel", "user_id")
    ]
    rows = visits.select("mid", "visit_date", *entry_cols, "n_entries")
    return overwrite_partitions(
        rows, path, "visit_date", filter_valid_views(page_log).select(visit_date)
    )


def backfill_bounces(
    page_log: DataFrame, path: str, window: timedelta = BOUNCE_WINDOW
) -> DataFrame:
    """Write bounces from all views, including late ones, overwriting their date partitions."""
    views = filter_valid_views(page_log)
    date_col = utc_date(col("ts")).alias("dt")
    bounced_views = bounces(views, window).select("*", date_col)
    return overwrite_partitions(bounced_views, path, "dt", views.select(date_col))


def compute_daily_funnel(
    page_log: DataFrame, stages: Sequence[str] = PURCHASE_STAGES
) -> DataFrame:
    """Count the devices that reach each of the funnel ``stages`` in order, per UTC day.

    Greedily matching each stage to its earliest eligible view never misses a conversion. Each step
    therefore joins one page's views to a single position per device and day, which avoids sorting
    or collecting a device's views.
    """
    views = filter_valid_views(page_log).select(
        "mid",
        utc_date(col("ts")).alias("dt"),
        "page_id",
        struct(*VIEW_ORDER).alias("position"),
    )
    stage_numbers = explode(sequence(lit(1), lit(len(stages)))).alias("stage_no")
    stage_dfs = [views.select("dt").distinct().select("dt", stage_numbers)]
    reached = None
    for stage_no, page_id in enumerate(stages, start=1):
        candidates = views.filter(col("page_id") == page_id)
        if reached is not None:
            candidates = skew_join(candidates, reached, ["mid", "dt"])
            candidates = candidates.filter(col("position") > col("since"))
        reached = candidates.groupBy("mid", "dt").agg(F.min("position").alias("since"))
        stage_dfs.append(reached.select("dt", lit(stage_no).alias("stage_no"), "since"))
    counts = (
        union_all(stage_dfs)
        .groupBy("dt", "stage_no")
        .agg(count("since").alias("n_devices"))
    )
    prev_stage_count = lag("n_devices").over(
        Window.partitionBy("dt").orderBy("stage_no")
    )
    return counts.select(
        "dt",
        "stage_no",
        element_at(lit(list(stages)), col("stage_no")).alias("page_id"),
        "n_devices",
        try_divide(col("n_devices"), prev_stage_count).alias("conversion"),
    )


def count_daily_search_terms(page_log: DataFrame) -> DataFrame:
    """Count searches and distinct devices per UTC day and lowercased search term."""
    searches = page_log.filter((col("page_id") == "search") & col("ts").isNotNull())
    terms = array_remove(array_distinct(split(lower("keyword"), r"[ \t\r\n]+")), "")
    return (
        searches.select(
            utc_date(col("ts")).alias("dt"), explode(terms).alias("term"), "mid"
        )
        .groupBy("dt", "term")
        .agg(count("*").alias("n_searches"), count_distinct("mid").alias("n_devices"))
    )


def daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic metrics and bounce rate per day and channel from the stored page views."""
    return aggregate_daily_traffic(read_table(spark, data_dir, "dwd_page_log"))


def unique_visit_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill unique visits by New York date from the stored page views and return the table."""
    page_log = read_table(spark, data_dir, "dwd_page_log")
    path = create_scratch_dir(spark, "unique-visit-backfill")
    return backfill_unique_visits(page_log, path, "America/New_York")


def bounce_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a date-partitioned bounce table from the stored page views and return its rows."""
    page_log = read_table(spark, data_dir, "dwd_page_log")
    return backfill_bounces(page_log, create_scratch_dir(spark, "bounce-backfill"))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily product-to-payment funnel from the stored page views."""
    return compute_daily_funnel(read_table(spark, data_dir, "dwd_page_log"))


def search_terms_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches per term and day in the stored page views."""
    return count_daily_search_terms(read_table(spark, data_dir, "dwd_page_log"))
