"""Bounce, click and payment propensity models, using only features available at prediction time."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, trim, zeroifnull

from tallyhouse.functions.naming import lowercase_ascii
from tallyhouse.models.classifier import fit_then_predict, rounded_log1p
from tallyhouse.operators.joins import interval_join
from tallyhouse.operators.orders import PAYMENT_WINDOW, timed_facts
from tallyhouse.operators.rows import earliest_per_key
from tallyhouse.operators.visits import (
    extract_impressions,
    is_entry,
    filter_valid_views,
    with_outcomes,
)
from tallyhouse.periods import TRAINING_END
from tallyhouse.sources.scratch import create_scratch_dir
from tallyhouse.sources.tables import read_table, read_tables


def bounce_features() -> dict[str, Column]:
    """Return the features available when an entry page opens."""
    return {
        "source": lowercase_ascii(trim("channel")),
        "landing_page": col("page_id"),
        "release": col("app_version"),
    }


def click_features() -> dict[str, Column]:
    """Return the features available at impression time."""
    return {
        "placement": col("kind"),
        "shown_on": col("page_id"),
        "is_first": col("pos") == 0,
        "depth": rounded_log1p(col("pos")),
        "rivals": rounded_log1p(col("n_shown") - 1),
    }


def payment_features() -> dict[str, Column]:
    """Return the features available when an order is placed."""
    return {
        "freight_tariff": col("feight_fee").cast("string"),
        "freight": rounded_log1p(col("feight_fee")),
        "amount": rounded_log1p(coalesce("total_amount", "original_total_amount")),
        "has_coupon": zeroifnull("coupon_reduce_amount") > 0,
        "has_discount": zeroifnull("activity_reduce_amount") > 0,
    }


def predict_bounces(
    page_log: DataFrame, path: str, cutoff: datetime = TRAINING_END
) -> DataFrame:
    """Return the ``bounced`` label and predicted ``probability`` for entries from ``cutoff`` on."""
    bounced = (col("outcome") != "stayed").alias("bounced")
    entries = with_outcomes(filter_valid_views(page_log)).filter(is_entry())
    entries = entries.select("seq", "ts", "channel", "page_id", "app_version", bounced)
    scored = fit_then_predict(entries, "bounced", bounce_features(), cutoff, path)
    return scored.select("seq", "bounced", "probability")


def predict_clicks(
    log_lines: DataFrame, path: str, cutoff: datetime = TRAINING_END
) -> DataFrame:
    """Return the ``clicked`` label and predicted ``probability`` for impressions from ``cutoff`` on."""
    impressions = extract_impressions(log_lines).select(
        "seq", "pos", "ts", "kind", "page_id", "n_shown", "clicked"
    )
    scored = fit_then_predict(impressions, "clicked", click_features(), cutoff, path)
    return scored.select("seq", "pos", "clicked", "probability")


def predict_payments(
    order_headers: DataFrame,
    payments: DataFrame,
    path: str,
    cutoff: datetime = TRAINING_END,
) -> DataFrame:
    """Return the ``paid`` label and predicted ``probability`` for orders from ``cutoff`` on.

    An order counts as paid only if it has a payment within ``PAYMENT_WINDOW``.
    """
    orders = earliest_per_key(timed_facts(order_headers), "id").select(
        col("id").alias("order_id"),
        col("create_ts").alias("ts"),
        "event_time",
        "feight_fee",
        "total_amount",
        "original_total_amount",
        "coupon_reduce_amount",
        "activity_reduce_amount",
    )
    payment_events = timed_facts(payments).select("order_id", "event_time").distinct()
    matches = interval_join(
        orders, payment_events, "order_id", timedelta(0), PAYMENT_WINDOW, how="left"
    )
    labelled = matches.groupBy(*orders.drop("event_time").columns).agg(
        (count("event_time") > 0).alias("paid")
    )
    scored = fit_then_predict(labelled, "paid", payment_features(), cutoff, path)
    return scored.select("order_id", "paid", "probability")


def bounce_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the bounce model on earlier stored page views and score the later entries."""
    path = f"{create_scratch_dir(spark, 'bounce-model')}/model"
    return predict_bounces(read_table(spark, data_dir, "dwd_page_log"), path)


def impression_click_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the click model on earlier stored log lines and score the later impressions."""
    path = f"{create_scratch_dir(spark, 'click-model')}/model"
    return predict_clicks(read_table(spark, data_dir, "ods_base_log"), path)


def order_payment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the on-time payment model on earlier stored orders and score the later ones."""
    order_headers, payments = read_tables(
        spark, data_dir, "dwd_order_info", "dwd_payment_info"
    )
    return predict_payments(
        order_headers, payments, f"{create_scratch_dir(spark, 'payment-model')}/model"
    )
