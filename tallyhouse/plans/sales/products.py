"""Sales metrics by product, category, brand and province, based on the latest row per id."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    lit,
    when,
    zeroifnull,
)

from tallyhouse.functions.numbers import sum_counts, sum_amounts
from tallyhouse.functions.times import utc_date
from tallyhouse.operators.joins import lookup_dimension, skew_join
from tallyhouse.operators.orders import (
    join_latest_order_lines,
    sku_foreign_keys,
    timed_facts,
)
from tallyhouse.operators.rows import latest_per_key, top_per_group
from tallyhouse.schemas import MONEY_SUM
from tallyhouse.sources.tables import read_tables

_CUBE_DIMENSIONS = ("province_id", "category3_id", "tm_id")


def aggregate_daily_product_metrics(
    page_log: DataFrame, lines: DataFrame, payments: DataFrame
) -> DataFrame:
    """Aggregate views, devices, orders, units, and order and paid amounts by SKU and UTC day."""
    view_metrics = (
        page_log.filter(col("page_id") == "product")
        .dropna(subset=["sku_id", "ts"])
        .groupBy(utc_date(col("ts")).alias("dt"), "sku_id")
        .agg(count("*").alias("n_views"), count_distinct("mid").alias("n_devices"))
    )
    paid = (
        latest_per_key(payments, "id")
        .select("order_id", lit(True).alias("paid"))
        .distinct()
    )
    sales = timed_facts(latest_per_key(lines, "id")).filter(col("sku_id").isNotNull())
    order_metrics = (
        skew_join(sales, paid, ["order_id"], "left")
        .groupBy(utc_date(col("create_ts")).alias("dt"), "sku_id")
        .agg(
            count_distinct("order_id").alias("n_orders"),
            F.sum("sku_num").alias("n_pieces"),
            F.sum("split_total_amount").alias("order_amount"),
            F.sum(when(col("paid"), col("split_total_amount"))).alias("paid_amount"),
        )
    )
    return view_metrics.join(order_metrics, ["dt", "sku_id"], "full").select(
        "dt",
        "sku_id",
        *[
            zeroifnull(c).alias(c)
            for c in ("n_views", "n_devices", "n_orders", "n_pieces")
        ],
        *[
            zeroifnull(c).cast(MONEY_SUM).alias(c)
            for c in ("order_amount", "paid_amount")
        ],
    )


def build_sales_cube(
    headers: DataFrame, lines: DataFrame, skus: DataFrame
) -> DataFrame:
    """Build a cube of orders, buyers, units and revenue over province, category and brand.

    Each order has one buyer, so orders can be counted per buyer and then summed. This gives both
    exact distinct counts while expanding each line 8 times, compared with 24 for a plain cube.
    """
    sales = lookup_dimension(
        join_latest_order_lines(headers, lines), skus, "sku_id", sku_foreign_keys()
    )
    grouping_sets = [
        [*dimensions, "user_id"]
        for size in range(len(_CUBE_DIMENSIONS) + 1)
        for dimensions in combinations(_CUBE_DIMENSIONS, size)
    ]
    per_buyer = sales.groupingSets(grouping_sets, "user_id", *_CUBE_DIMENSIONS).agg(
        grouping_id().cast("int").alias("rolled_up"),
        count_distinct("order_id").alias("n_orders"),
        F.sum("sku_num").alias("n_pieces"),
        F.sum("split_total_amount").alias("revenue"),
    )
    return per_buyer.groupBy("rolled_up", *_CUBE_DIMENSIONS).agg(
        F.sum("n_orders").alias("n_orders"),
        count("user_id").alias("n_buyers"),
        sum_counts("n_pieces").alias("n_pieces"),
        sum_amounts("revenue").alias("revenue"),
    )


def rank_top_products(
    lines: DataFrame, skus: DataFrame, categories: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` products by revenue in each category."""
    sales = (
        latest_per_key(lines, "id")
        .groupBy("sku_id")
        .agg(
            sum_counts("sku_num").alias("n_pieces"),
            sum_amounts("split_total_amount").alias("revenue"),
        )
    )
    enriched = lookup_dimension(
        sales, skus, "sku_id", {"sku_name": "sku_name", **sku_foreign_keys()}
    )
    enriched = enriched.filter(col("category3_id").isNotNull())
    ranked = top_per_group(
        enriched, ["category3_id"], [desc("revenue"), "sku_id"], top_n
    )
    return lookup_dimension(
        ranked, categories, "category3_id", {"category3_name": "name"}
    ).select(
        "category3_id",
        "place",
        "category3_name",
        "sku_id",
        "sku_name",
        "n_pieces",
        "revenue",
    )


def compute_repurchase_rates(
    headers: DataFrame, lines: DataFrame, skus: DataFrame, brands: DataFrame
) -> DataFrame:
    """Compute the fraction of each brand's buyers who bought it in more than one order."""
    sales = lookup_dimension(
        join_latest_order_lines(headers, lines), skus, "sku_id", sku_foreign_keys()
    )
    per_buyer = (
        sales.dropna(subset=["user_id", "tm_id"])
        .groupBy("tm_id", "user_id")
        .agg((F.min("order_id") < F.max("order_id")).alias("repeats"))
    )
    per_brand = per_buyer.groupBy("tm_id").agg(
        count("*").alias("n_buyers"), count_if("repeats").alias("n_repeat_buyers")
    )
    rate = col("n_repeat_buyers") / col("n_buyers")
    return lookup_dimension(per_brand, brands, "tm_id", {"tm_name": "tm_name"}).select(
        "tm_id", "tm_name", "n_buyers", "n_repeat_buyers", rate.alias("repurchase_rate")
    )


def product_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored page views, order lines and payments by product and day."""
    table_names = ("dwd_page_log", "dwd_order_detail", "dwd_payment_info")
    return aggregate_daily_product_metrics(*read_tables(spark, data_dir, *table_names))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored sales by province, category and brand, with all subtotals."""
    table_names = ("dwd_order_info", "dwd_order_detail", "dim_sku_info")
    return build_sales_cube(*read_tables(spark, data_dir, *table_names))


def top_skus_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's top ten products by revenue from the stored order lines."""
    table_names = ("dwd_order_detail", "dim_sku_info", "dim_base_category3")
    return rank_top_products(*read_tables(spark, data_dir, *table_names))


def brand_repurchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's repurchase rate from the stored orders."""
    table_names = (
        "dwd_order_info",
        "dwd_order_detail",
        "dim_sku_info",
        "dim_base_trademark",
    )
    return compute_repurchase_rates(*read_tables(spark, data_dir, *table_names))
