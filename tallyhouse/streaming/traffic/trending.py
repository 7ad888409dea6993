"""Rank the most viewed products over a sliding one-hour window."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, window

from tallyhouse.functions.times import to_millis
from tallyhouse.operators.rows import top_per_group
from tallyhouse.operators.visits import UNIQUE_VISIT_DELAY
from tallyhouse.schemas import INT, LONG, TIMESTAMP, build_schema
from tallyhouse.sources.channels import Channel, open_record_channel
from tallyhouse.sources.tables import table_path
from tallyhouse.streaming.event_time import from_event_time
from tallyhouse.streaming.inputs import read_page_views
from tallyhouse.streaming.job import Job, RunConfig, prepare_replay

RANKINGS_TABLE = "dws_trending_sku"
RANKING_SCHEMA = build_schema(
    window_start=TIMESTAMP, place=INT, sku_id=LONG, n_views=LONG
)


def start_trending_skus(
    spark: SparkSession,
    source: Channel | str,
    output: str,
    run: RunConfig,
    top_n: int = 5,
    window_duration: timedelta = timedelta(hours=1),
    slide_duration: timedelta = timedelta(minutes=15),
    allowed_delay: timedelta | None = UNIQUE_VISIT_DELAY,
) -> Job:
    """Append each sliding window's ``top_n`` products to ``dws_trending_sku`` when it closes.

    All counts for a window are emitted in the same batch, so its ranking is final when written.
    """
    job = Job(spark, "trending_skus", run)
    append_batch = job.sink(output, RANKINGS_TABLE)
    views = read_page_views(
        job, source, allowed_delay, quarantine=output, needs_device=False
    )
    views = job.clocked(views, "ts", allowed_delay)
    product_views = views.filter(
        (col("page_id") == "product") & col("sku_id").isNotNull()
    )
    window_args = [
        f"{to_millis(duration)} milliseconds"
        for duration in (window_duration, slide_duration)
    ]
    view_counts = product_views.groupBy(
        window("event_time", *window_args), "sku_id"
    ).agg(count("*").alias("n_views"))

    def write_rankings(batch_df: DataFrame, batch_id: str) -> None:
        batch_df = batch_df.withColumn(
            "window_start", from_event_time(col("window.start"))
        )
        ranked = top_per_group(
            batch_df, ["window_start"], [desc("n_views"), "sku_id"], top_n
        )
        append_batch(ranked.select(*RANKING_SCHEMA.names), batch_id)

    return job.write("rankings", view_counts, write_rankings)


def trending_skus_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored page views and return the hourly top five products, every 15 minutes."""
    output, run = prepare_replay(spark, "trending-skus")
    source = table_path(data_dir, "dwd_page_log")
    start_trending_skus(
        spark, source, output, run, allowed_delay=None
    ).await_termination()
    return open_record_channel(output, RANKINGS_TABLE).read(spark, RANKING_SCHEMA)
