"""Buyer demographics, RFM scores and order attribution, based on each order's latest header."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    datediff,
    explode,
    lit,
    map_from_arrays,
    try_subtract,
    when,
)

from tallyhouse.functions.numbers import sum_amounts, truncating_div
from tallyhouse.functions.times import (
    age_at,
    to_epoch_millis,
    to_millis,
    parse_time,
    utc_date,
)
from tallyhouse.operators.joins import as_of_join, lookup_dimension
from tallyhouse.operators.ordered import ordered_scan, sum_before
from tallyhouse.operators.orders import timed_facts
from tallyhouse.operators.rows import latest_per_key
from tallyhouse.operators.visits import is_entry
from tallyhouse.periods import REPORT_TIME
from tallyhouse.schemas import MONEY_SUM
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_table, read_tables

_SCORE_LEVELS = 5


def aggregate_orders_by_demographic(
    headers: DataFrame, users: DataFrame, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Aggregate orders, buyers and spend by gender and ten-year age band."""
    per_buyer = (
        latest_per_key(headers, "id")
        .groupBy("user_id")
        .agg(count("*").alias("n_orders"), F.sum("total_amount").alias("total_amount"))
    )
    user_attributes = {"user_gender": "gender", "age": age_at(F.col("birthday"), as_of)}
    age = F.col("age")
    return (
        lookup_dimension(per_buyer, users, "user_id", user_attributes)
        .groupBy("user_gender", when(age >= 0, age - age % 10).alias("age_band"))
        .agg(
            F.sum("n_orders").alias("n_orders"),
            count("user_id").alias("n_buyers"),
            sum_amounts("total_amount").alias("total_amount"),
        )
    )


def buyer_profiles(headers: DataFrame, as_of: datetime = REPORT_TIME) -> DataFrame:
    """Compute each buyer's recency, order count and spend from orders before ``as_of``."""
    end_ms = to_epoch_millis(as_of)
    orders = timed_facts(latest_per_key(headers, "id"))
    return (
        orders.filter(F.col("user_id").isNotNull() & (F.col("create_ts") < end_ms))
        .groupBy("user_id")
        .agg(
            datediff(utc_date(lit(end_ms)), utc_date(F.max("create_ts"))).alias(
                "recency_days"
            ),
            count("*").alias("n_orders"),
            sum_amounts("total_amount").alias("spend"),
        )
    )


def score_buyers(headers: DataFrame, as_of: datetime = REPORT_TIME) -> DataFrame:
    """Return buyer profiles with RFM scores from 1 to 5.

    Each score is based on the fraction of buyers who rank strictly lower. Exact ranks are computed
    over each metric's distinct values and reduced to a few score thresholds, so the buyer rows
    need no sort or join.
    """
    profiles = materialize(buyer_profiles(headers, as_of), "buyer-profiles")
    metrics = {
        "recency_score": (-F.col("recency_days")).cast(MONEY_SUM),
        "frequency_score": F.col("n_orders").cast(MONEY_SUM),
        "spend_score": F.col("spend"),
    }
    metric_map = map_from_arrays(lit(list(metrics)), array(*metrics.values()))
    values = profiles.select(explode(metric_map).alias("measure", "merit"))
    histogram = materialize(
        values.groupBy("measure", "merit").count(), "buyer-histogram"
    )
    ranked = ordered_scan(
        histogram, ["measure"], ["merit"], n_worse=sum_before(F.col("count"))
    )
    score = 1 + truncating_div(_SCORE_LEVELS * F.col("n_worse"), profiles.count())
    # Safe to collect: one row per metric and score, so at most 15 rows.
    thresholds = (
        ranked.groupBy("measure", score.alias("score")).agg(F.min("merit")).collect()
    )

    scores = {name: lit(1) for name in metrics}
    for name, level, threshold in sorted(thresholds):
        scores[name] = when(metrics[name] >= threshold, level).otherwise(scores[name])
    return profiles.withColumns(scores)


def attribute_orders(
    headers: DataFrame, page_log: DataFrame, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """Attribute each order to a channel and landing page using last-touch attribution.

    The last touch is the user's most recent entry page view within ``lookback`` before the order.
    """
    orders = latest_per_key(headers, "id").select(
        "id",
        "seq",
        "user_id",
        "total_amount",
        parse_time(F.col("create_time")).alias("ts"),
    )
    entries = page_log.filter(is_entry()).select(
        "user_id", "ts", "seq", "channel", "page_id"
    )
    lag = try_subtract("ts", "entry.ts")
    attribution = {
        "entry_seq": F.col("entry.seq"),
        "channel": F.col("entry.channel"),
        "landing_page": F.col("entry.page_id"),
        "lag_ms": lag,
    }
    return as_of_join(orders, entries, ["user_id"], "ts", "entry").select(
        F.col("id").alias("order_id"),
        "user_id",
        "total_amount",
        *[
            when(lag <= to_millis(lookback), col).alias(name)
            for name, col in attribution.items()
        ],
    )


def buyer_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored orders by buyer gender and age band."""
    return aggregate_orders_by_demographic(
        *read_tables(spark, data_dir, "dwd_order_info", "dim_user_info")
    )


def user_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores per buyer from the stored orders."""
    return score_buyers(read_table(spark, data_dir, "dwd_order_info"))


def order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply last-touch attribution to the stored orders with a seven-day lookback."""
    return attribute_orders(
        *read_tables(spark, data_dir, "dwd_order_info", "dwd_page_log")
    )
