"""Consistency checks across order headers, order lines and payments."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.functions.numbers import sum_amounts
from tallyhouse.functions.times import to_millis, parse_time
from tallyhouse.operators.ordered import first_after, last_before, ordered_scan
from tallyhouse.operators.orders import LINE_JOIN_TOLERANCE
from tallyhouse.operators.rows import latest_per_key
from tallyhouse.schemas import MONEY, MONEY_SUM
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_tables


def find_unmatched_rows(
    headers: DataFrame, lines: DataFrame, tolerance: timedelta = LINE_JOIN_TOLERANCE
) -> DataFrame:
    """Return the header and line rows that the wide order join drops, with the ``reason``.

    Each order's rows are sorted by time, so a row's nearest match is the preceding or following row
    from the other side of the join. This avoids generating every header-line pair.
    """

    def tag_side(df: DataFrame, side: str, join_key: str) -> DataFrame:
        event_time = parse_time(col("create_time")).alias("at")
        return df.select(
            lit(side).alias("side"), "seq", col(join_key).alias("order_id"), event_time
        )

    def get_side_time(side: str) -> Column:
        return when((col("side") == side) & col("order_id").isNotNull(), struct("at"))

    combined = tag_side(headers, "header", "id").union(
        tag_side(lines, "line", "order_id")
    )
    with_neighbors = ordered_scan(
        materialize(combined, "order-rows"),
        ["order_id"],
        ["at", "side", "seq"],
        header_before=last_before(get_side_time("header")),
        header_after=first_after(get_side_time("header")),
        line_before=last_before(get_side_time("line")),
        line_after=first_after(get_side_time("line")),
    )
    is_line = col("side") == "line"
    preceding = when(is_line, col("header_before")).otherwise(col("line_before"))
    following = when(is_line, col("header_after")).otherwise(col("line_after"))
    gap_ms = least(col("at") - preceding["at"], following["at"] - col("at"))
    reason = (
        when(col("at").isNull(), "bad_time")
        .when(preceding.isNull() & following.isNull(), "no_partner")
        .when(gap_ms.isNull(), "partner_bad_time")
        .when(gap_ms > to_millis(tolerance), "out_of_range")
    )
    audited = with_neighbors.select(
        "side", "seq", "order_id", reason.alias("reason"), gap_ms.alias("gap_ms")
    )
    return audited.filter(col("reason").isNotNull())


def find_amount_mismatches(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per order and header amount that differs from the sum of the order's lines."""
    line_totals = (
        latest_per_key(lines, "id")
        .groupBy("order_id")
        .agg(
            sum_amounts(col("order_price") * col("sku_num")).alias("listed"),
            sum_amounts("split_activity_amount").alias("activity"),
            sum_amounts("split_coupon_amount").alias("coupon"),
            sum_amounts("split_total_amount").alias("net"),
        )
    )
    expected = {
        "original_total_amount": col("listed"),
        "activity_reduce_amount": col("activity"),
        "coupon_reduce_amount": col("coupon"),
        "total_amount": col("net") + zeroifnull("feight_fee"),
    }
    checks = [
        struct(
            lit(name).alias("amount_name"),
            zeroifnull(name).cast(MONEY).alias("header_amount"),
            amount.cast(MONEY_SUM).alias("lines_amount"),
        )
        for name, amount in expected.items()
    ]
    difference = (col("header_amount") - col("lines_amount")).cast(MONEY_SUM)
    return (
        latest_per_key(headers, "id")
        .join(line_totals, col("id") == col("order_id"))
        .select("order_id", inline(array(*checks)))
        .withColumn("difference", difference)
        .filter(col("difference") != 0)
    )


def reconcile_payments(headers: DataFrame, payments: DataFrame) -> DataFrame:
    """Compare each order's amount with the sum of its payments and classify the ``outcome``."""
    order_amounts = latest_per_key(headers, "id").select(
        "id", col("total_amount").alias("order_amount")
    )
    payment_totals = (
        latest_per_key(payments, "id")
        .groupBy("order_id")
        .agg(
            count("*").alias("n_payments"),
            sum_amounts("total_amount").alias("paid_amount"),
        )
    )
    outcome = (
        when(col("id").isNull(), "no_order")
        .when(col("n_payments").isNull(), "unpaid")
        .when(col("order_amount").isNull(), "unknown_amount")
        .when(col("paid_amount") < col("order_amount"), "underpaid")
        .when(col("paid_amount") > col("order_amount"), "overpaid")
        .otherwise("settled")
    )
    return order_amounts.join(
        payment_totals, col("id") == col("order_id"), "full"
    ).select(
        coalesce("id", "order_id").alias("order_id"),
        "order_amount",
        zeroifnull("n_payments").alias("n_payments"),
        zeroifnull("paid_amount").cast(MONEY_SUM).alias("paid_amount"),
        outcome.alias("outcome"),
    )


def order_join_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored headers and lines that have no join match within two seconds."""
    return find_unmatched_rows(
        *read_tables(spark, data_dir, "dwd_order_info", "dwd_order_detail")
    )


def order_amount_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored orders whose header amounts differ from their line totals."""
    return find_amount_mismatches(
        *read_tables(spark, data_dir, "dwd_order_info", "dwd_order_detail")
    )


def payment_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each stored order is settled, underpaid, overpaid or unpaid."""
    return reconcile_payments(
        *read_tables(spark, data_dir, "dwd_order_info", "dwd_payment_info")
    )
