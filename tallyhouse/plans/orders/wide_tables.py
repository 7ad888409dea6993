"""Batch jobs that backfill and repair the wide order and payment tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    map_contains_key,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.functions.numbers import truncating_div
from tallyhouse.functions.times import parse_time, utc_date, to_local_time
from tallyhouse.operators.changes import keyed_changes, filter_by_sources
from tallyhouse.operators.joins import interval_join, lookup_dimension, skew_join
from tallyhouse.operators.orders import (
    LINE_JOIN_TOLERANCE,
    validate_fact_times,
    date_and_hour,
    enrich_order_lines,
    join_order_lines,
    join_payments,
    timed_facts,
)
from tallyhouse.operators.rows import latest_per_key
from tallyhouse.periods import REPORT_TIME
from tallyhouse.schemas import MONEY, WIDE_ORDER_SCHEMA
from tallyhouse.sources.dimensions import read_dimensions
from tallyhouse.sources.scratch import materialize, create_scratch_dir
from tallyhouse.sources.tables import (
    read_partitions,
    read_table,
    read_tables,
    overwrite_partitions,
)

# Columns whose nulls are filled from earlier versions of the same order line's wide row.
_HEADER_FILL_COLUMNS = (
    "order_status",
    "create_time",
    "create_date",
    "coupon_reduce_amount",
    "activity_reduce_amount",
    "original_total_amount",
    "feight_fee",
    "total_amount",
    "user_id",
)
_LINE_FILL_COLUMNS = (
    "sku_id",
    "sku_name",
    "order_price",
    "sku_num",
    "split_activity_amount",
    "split_coupon_amount",
    "split_total_amount",
)


def backfill_wide_orders(
    headers: DataFrame,
    lines: DataFrame,
    dimensions: Mapping[str, DataFrame],
    path: str,
    as_of: datetime | None = None,
    time_zone: str = "UTC",
    quarantine: str | None = None,
) -> DataFrame:
    """Backfill the wide order table, overwriting the date partitions covered by ``headers``.

    The output matches the streaming job's. For long date ranges this is much cheaper than a
    replay because it uses no streaming state. Salting is unnecessary, since adaptive query
    execution splits skewed orders in a batch join.

    Ages are computed at ``as_of``, which defaults to now. Rows without a parseable timestamp are
    appended to the ``order_headers`` and ``order_lines`` tables under ``quarantine``, if set.
    """
    _quarantine_invalid_facts(
        quarantine, time_zone, order_headers=headers, order_lines=lines
    )
    headers = timed_facts(headers, time_zone)
    lines = timed_facts(lines, time_zone)
    joined = join_order_lines(headers, lines, time_zone=time_zone)
    wide = enrich_order_lines(joined, dimensions, as_of or datetime.now(timezone.utc))
    date_col, _ = date_and_hour(time_zone)
    return overwrite_partitions(wide, path, "create_date", headers.select(date_col))


def backfill_wide_payments(
    payments: DataFrame,
    wide_orders: DataFrame,
    path: str,
    time_zone: str = "UTC",
    quarantine: str | None = None,
) -> DataFrame:
    """Backfill the wide payment table, overwriting the date partitions covered by ``wide_orders``.

    The output matches the streaming job's. Payments without a parseable timestamp are appended to
    the ``payments`` table under ``quarantine``, if set.
    """

    def to_local_date(name: str) -> Column:
        return utc_date(to_local_time(parse_time(col(name), time_zone), time_zone))

    _quarantine_invalid_facts(quarantine, time_zone, payments=payments)
    wide = join_payments(
        timed_facts(payments, time_zone), timed_facts(wide_orders, time_zone)
    )
    with_order_date = wide.withColumn("order_date", to_local_date("order_create_time"))
    partition_dates = wide_orders.select(to_local_date("create_time"))
    return overwrite_partitions(with_order_date, path, "order_date", partition_dates)


def _quarantine_invalid_facts(
    quarantine: str | None, time_zone: str, **tables: DataFrame
) -> None:
    if quarantine is not None:
        for name, facts in tables.items():
            invalid_rows = validate_fact_times(facts, time_zone).filter(
                col("problem").isNotNull()
            )
            invalid_rows.drop("create_ts").write.mode("append").parquet(
                f"{quarantine}/{name}"
            )


def merge_duplicate_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the latest wide row per order line, filling nulls from earlier versions.

    Header versions are merged before the join to avoid fan-out against duplicate lines.
    """

    def latest_non_null(name: str, *sort_cols: str) -> Column:
        return F.max(when(col(name).isNotNull(), struct(*sort_cols, name)))

    orders = (
        timed_facts(headers)
        .select("*", *date_and_hour())
        .groupBy(col("id").alias("order_id"), "event_time")
        .agg(
            F.max("seq").alias("header_seq"),
            count("*").alias("n_headers"),
            max_by("province_id", "seq").alias("province_id"),
            *[
                latest_non_null(name, "seq").alias(name)
                for name in _HEADER_FILL_COLUMNS
            ],
        )
    )
    items = timed_facts(lines).select(
        "seq", "id", "order_id", "event_time", *_LINE_FILL_COLUMNS
    )
    seq_cols = ("header_seq", "seq")
    return (
        interval_join(
            items, orders, "order_id", -LINE_JOIN_TOLERANCE, LINE_JOIN_TOLERANCE
        )
        .groupBy(col("id").alias("detail_id"))
        .agg(
            *[
                max_by(name, struct(*seq_cols)).alias(name)
                for name in ("order_id", "province_id")
            ],
            *[F.max(name)[name].alias(name) for name in _HEADER_FILL_COLUMNS],
            *[
                latest_non_null(name, *seq_cols)[name].alias(name)
                for name in _LINE_FILL_COLUMNS
            ],
            F.sum("n_headers").alias("n_versions"),
        )
    )


def refresh_brand_names(feed: DataFrame, path: str) -> DataFrame:
    """Apply brand renames to the wide order table at ``path``, rewriting only affected partitions.

    Returns the table's rows with a ``refreshed`` flag set where this call changed the brand name.
    """
    spark = feed.sparkSession
    upserts = filter_by_sources(feed, "shop.base_trademark").filter(
        col("op").isin("c", "u")
    )
    renames = keyed_changes(upserts).filter(map_contains_key("image", "tm_name"))
    renames = renames.select(
        col("row_id").alias("id"), "seq", col("image")["tm_name"].alias("name")
    )
    brands = materialize(latest_per_key(renames, "id"), "brand-names")

    def read_target() -> DataFrame:
        return read_partitions(spark, path, WIDE_ORDER_SCHEMA, "create_date")

    flagged = lookup_dimension(
        read_target(), brands, "tm_id", {"new": struct("name")}
    ).withColumn(
        "refreshed",
        col("new").isNotNull() & ~col("new.name").eqNullSafe(col("tm_name")),
    )
    # Collects at most one value per partition. Filtering on literals enables partition pruning.
    affected_dates = (
        flagged.filter("refreshed").select("create_date").distinct().collect()
    )
    is_affected = col("create_date").isin([row.create_date for row in affected_dates])
    brand_name = when(col("refreshed"), col("new.name")).otherwise(col("tm_name"))
    rewritten = (
        flagged.filter(is_affected).withColumn("tm_name", brand_name).drop("new")
    )
    # Stage the output first so that retries never read files that are being overwritten.
    rewritten = materialize(rewritten, "refreshed-days")
    overwrite_partitions(
        rewritten.select(*WIDE_ORDER_SCHEMA.names), path, "create_date"
    )

    join_key = struct("create_date", "order_id", "detail_id", "tm_id").alias("line")
    refreshed_keys = (
        rewritten.filter("refreshed").select(join_key, "refreshed").distinct()
    )
    result = skew_join(
        read_target().select("*", join_key), refreshed_keys, ["line"], "left"
    )
    return result.drop("line").fillna({"refreshed": False})


def freight_shares(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Allocate each order's freight across its lines pro rata by net amount, exact to the cent.

    Shares are truncated to whole cents, and the remainder goes to the line with the largest net
    amount. Order totals use an aggregate and join instead of a window, so that a very large order
    is not processed by a single task.
    """
    cents_type = "decimal(18,0)"
    fees = latest_per_key(headers, "id").select(
        col("id").alias("order_id"),
        (col("feight_fee") * 100).cast(cents_type).alias("fee"),
    )
    weighted = latest_per_key(lines, "id").select(
        col("id").alias("detail_id"),
        "order_id",
        (greatest("split_total_amount", lit(0)) * 100).cast(cents_type).alias("weight"),
    )
    totals = weighted.groupBy("order_id").agg(
        F.sum("weight").alias("total_weight"), count("detail_id").alias("n_lines")
    )
    pro_rata_share = truncating_div(col("fee") * col("weight"), col("total_weight"))
    equal_share = truncating_div(col("fee"), col("n_lines"))
    shares = skew_join(weighted, totals.join(fees, "order_id"), ["order_id"]).select(
        *weighted.columns,
        "fee",
        when(col("total_weight") > 0, pro_rata_share)
        .otherwise(equal_share)
        .alias("share"),
    )
    shares = materialize(shares, "freight-shares")
    remainders = shares.groupBy("order_id").agg(
        min_by("detail_id", struct(-col("weight"), "detail_id")).alias("detail_id"),
        (F.max("fee") - F.sum("share")).alias("remainder"),
    )
    allocations = shares.join(remainders.drop("order_id"), "detail_id", "left")
    amount = (col("share") + zeroifnull("remainder")) / 100
    return allocations.select(
        "detail_id", "order_id", amount.cast(MONEY).alias("split_feight_fee")
    )


def _read_order_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "dwd_order_info", "dwd_order_detail")


def order_wide_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a date-partitioned wide table from the stored orders and return its rows."""
    dimensions = read_dimensions(spark, data_dir)
    path = create_scratch_dir(spark, "wide-orders")
    return backfill_wide_orders(
        *_read_order_tables(spark, data_dir), dimensions, path, REPORT_TIME
    )


def payment_wide_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a date-partitioned wide table from the stored payments and return its rows."""
    payments = read_table(spark, data_dir, "dwd_payment_info")
    path = create_scratch_dir(spark, "wide-payments")
    return backfill_wide_payments(payments, order_wide_backfill(spark, data_dir), path)


def order_wide_coalesce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all versions of each stored order line into one wide row."""
    return merge_duplicate_lines(*_read_order_tables(spark, data_dir))


def order_wide_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the wide order table, then apply the brand renames from ``cdc_feed``."""
    dimensions = read_dimensions(spark, data_dir)
    path = create_scratch_dir(spark, "wide-orders")
    backfill_wide_orders(
        *_read_order_tables(spark, data_dir), dimensions, path, REPORT_TIME
    )
    rows = refresh_brand_names(read_table(spark, data_dir, "cdc_feed"), path)
    return rows.select(
        "detail_id", "order_id", "create_date", "tm_id", "tm_name", "refreshed"
    )


def freight_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each stored order's freight across its lines."""
    return freight_shares(*_read_order_tables(spark, data_dir))
