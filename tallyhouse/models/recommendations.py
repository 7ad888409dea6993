"""Item-to-item product recommendations based on consecutive purchases.

A product's score combines its overall popularity with its association to the buyer's purchases.
Association rules are mined from adjacent purchases only, so the number of pairs grows linearly
rather than quadratically with a heavy buyer's history.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    desc,
    explode,
    lit,
    sequence,
    zeroifnull,
)

from tallyhouse.functions.times import to_epoch_millis
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.ordered import next_value, ordered_scan, sum_before
from tallyhouse.operators.orders import join_latest_order_lines, timed_facts
from tallyhouse.operators.rows import top_per_group, union_all
from tallyhouse.periods import TRAINING_END
from tallyhouse.sources.scratch import materialize, create_scratch_dir
from tallyhouse.sources.tables import read_tables, write_table

# Pseudo-count added to the confidence denominator to down-weight rules with low support.
_SHRINKAGE = 5


def recommend_products(
    order_headers: DataFrame,
    order_lines: DataFrame,
    path: str,
    cutoff: datetime = TRAINING_END,
    top_k: int = 10,
    min_confidence: float = 0.01,
    association_weight: float = 0.15,
) -> DataFrame:
    """Write each buyer's ``top_k`` unpurchased products, based on orders before ``cutoff``.

    Candidate pruning does not change the ranking. A product with no matching rule is scored on
    popularity alone, so only a buyer's ``top_k`` most popular unpurchased products can compete with
    the rule-based candidates.
    """
    sales = timed_facts(join_latest_order_lines(order_headers, order_lines)).dropna(
        subset=["user_id", "sku_id"]
    )
    purchases = (
        sales.filter(col("create_ts") < to_epoch_millis(cutoff))
        .groupBy("user_id", "sku_id")
        .agg(F.min("create_ts").alias("ts"))
    )
    purchases = materialize(purchases, "purchases")
    popularity = materialize(_compute_popularity(purchases), "popularity")
    buyers = purchases.groupBy("user_id").agg(count("*").alias("n_bought"))

    associated = skew_join(
        purchases, _mine_association_rules(purchases, min_confidence), ["sku_id"]
    ).select("user_id", col("linked_sku").alias("sku_id"), "confidence")
    ranks = explode(sequence(lit(1), col("n_bought") + top_k)).alias("rank")
    popular = (
        buyers.select("user_id", ranks)
        .join(popularity, "rank")
        .select("user_id", "sku_id")
    )
    score = col("share") + association_weight * col("pull") / col("n_bought")
    candidates = (
        union_all([associated, popular])
        .groupBy("user_id", "sku_id")
        .agg(zeroifnull(F.sum("confidence")).cast("double").alias("pull"))
        .join(purchases, ["user_id", "sku_id"], "anti")
        .join(popularity, "sku_id")
    )
    scored = skew_join(candidates, buyers, ["user_id"]).withColumn("score", score)
    recommendations = top_per_group(
        scored, ["user_id"], [desc("score"), "sku_id"], top_k
    )
    return write_table(
        recommendations.select("user_id", "place", "sku_id", "score"), path
    )


def _compute_popularity(purchases: DataFrame) -> DataFrame:
    """Return each product's ``share`` of all purchases and its 1-based ``rank`` by that share."""
    counts = purchases.groupBy("sku_id").agg((-count("*")).alias("minus_buyers"))
    ranked = ordered_scan(
        materialize(counts, "buyers"),
        [],
        ["minus_buyers", "sku_id"],
        ahead=sum_before(lit(1)),
    )
    share = -col("minus_buyers") / purchases.count()
    return ranked.select(
        "sku_id", share.alias("share"), (col("ahead") + 1).alias("rank")
    )


def _mine_association_rules(purchases: DataFrame, min_confidence: float) -> DataFrame:
    """Return association rules from ``sku_id`` to ``linked_sku``, mined from adjacent purchases.

    Confidence is the smoothed share of a product's adjacent purchases that are of ``linked_sku``.
    Rules below ``min_confidence`` are dropped as noise. Confidence is a decimal so that its sums,
    and therefore ties, do not depend on summation order.
    """
    with_next = ordered_scan(
        purchases, ["user_id"], ["ts", "sku_id"], following=next_value(col("sku_id"))
    )
    symmetric_pairs = create_map("sku_id", "following", "following", "sku_id")
    pairs = with_next.dropna().select(
        explode(symmetric_pairs).alias("sku_id", "linked_sku")
    )
    counts = materialize(pairs.groupBy("sku_id", "linked_sku").count(), "neighbours")
    totals = counts.groupBy("sku_id").agg(F.sum("count").alias("total"))
    confidence = (col("count") / (col("total") + _SHRINKAGE)).cast("decimal(8,7)")
    rules = skew_join(counts, totals, ["sku_id"]).withColumn("confidence", confidence)
    return rules.filter(col("confidence") >= min_confidence).drop("count", "total")


def sku_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products per buyer from earlier stored orders and return the written table."""
    order_headers, order_lines = read_tables(
        spark, data_dir, "dwd_order_info", "dwd_order_detail"
    )
    return recommend_products(
        order_headers,
        order_lines,
        f"{create_scratch_dir(spark, 'recommendations')}/table",
    )
