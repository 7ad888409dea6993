"""Market basket analysis: find products that are frequently ordered together.

Counting follows FP-growth (Han, Pei and Yin, 2000), capped at three items per itemset. MLlib's
implementation has no such cap, so it would never finish on even a few identical 100-line orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bit_or,
    ceil,
    col,
    count,
    desc,
    explode,
    get,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.rows import latest_per_key, union_all
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_table

# Large baskets excluded from pair generation are tracked in a single 64-bit bitmask.
_MAX_LARGE_BASKETS = 63


def find_frequent_itemsets(
    lines: DataFrame, min_orders: int = 5, block: int = 256
) -> DataFrame:
    """Return product pairs and triples found in at least ``min_orders`` orders, with their lift.

    Three optimizations reduce the cost of large orders and popular products without changing the
    result:

    - Infrequent products are pruned first.
    - A frequent itemset must also occur outside the ``min_orders - 1`` largest baskets, so those
      are never expanded. Each product records its membership in them in a bitmask instead.
    - Each itemset is counted under its least frequent item, so best sellers generate very few
      candidates.
    """
    latest_lines = latest_per_key(lines, "id").select("order_id", "sku_id")
    items = materialize(latest_lines.dropna().distinct(), "basket-items")
    sizes = materialize(items.groupBy("order_id").count(), "basket-sizes")
    largest = sizes.orderBy(desc("count"), "order_id").take(
        min(min_orders - 1, _MAX_LARGE_BASKETS)
    )
    mask = lit(0).cast("long")
    for index, basket in enumerate(largest):
        mask = when(col("order_id") == basket.order_id, 1 << index).otherwise(mask)

    products = items.groupBy("sku_id").agg(
        count("*").alias("n"), bit_or(mask).alias("aside")
    )
    frequent_products = products.filter(col("n") >= min_orders)
    basket_items = skew_join(items.filter(mask == 0), frequent_products, ["sku_id"])
    basket_items = basket_items.select(
        "order_id", struct("n", "sku_id", "aside").alias("item")
    )

    candidate_pairs = _generate_item_pairs(basket_items, ["order_id"], "first", block)
    pairs = materialize(
        _filter_by_support(candidate_pairs, ["first", "item"], min_orders),
        "frequent-pairs",
    )
    pair_occurrences = candidate_pairs.join(pairs, ["first", "item"], "semi")
    candidate_triples = _generate_item_pairs(
        pair_occurrences, ["order_id", "first"], "second", block
    )
    triples = _filter_by_support(
        candidate_triples, ["first", "second", "item"], min_orders
    )

    n_baskets = sizes.count()
    skus = sort_array("members.sku_id")
    expected_support = aggregate(
        "members.n", lit(1.0), lambda acc, n: acc * (n / n_baskets)
    )
    return union_all([pairs, triples]).select(
        *[
            get(skus, index).alias(name)
            for index, name in enumerate(("sku_a", "sku_b", "sku_c"))
        ],
        "n_orders",
        (col("n_orders") / n_baskets / expected_support).alias("lift"),
    )


def _generate_item_pairs(
    items: DataFrame, keys: list[str], left_col: str, block: int
) -> DataFrame:
    """Pair each item, aliased as ``left_col``, with every more frequent ``item`` in its basket.

    Baskets are identified by ``keys`` and hashed into blocks of about ``block`` items. Each pair
    of blocks gets its own join key, so a typical basket fits in one block while a very large one
    is distributed across many tasks.
    """
    items = materialize(items, "basket-members")
    block_counts = items.groupBy(*keys).agg(ceil(count("*") / block).alias("blocks"))
    joined = skew_join(items, block_counts, keys)
    block_id = pmod(xxhash64("item.sku_id"), col("blocks"))
    all_blocks = explode(sequence(lit(0), col("blocks") - 1))
    left = joined.select(
        *keys,
        block_id.alias("row"),
        all_blocks.alias("column"),
        col("item").alias(left_col),
    )
    right = joined.select(
        *keys, all_blocks.alias("row"), block_id.alias("column"), "item"
    )
    # Repartition explicitly: Spark would size tasks by the small input, not by the join output.
    join_keys = [*keys, "row", "column"]
    n_partitions = get_shuffle_partitions(items.sparkSession)
    pairs = left.repartition(n_partitions, *join_keys).join(
        right.repartition(n_partitions, *join_keys), join_keys
    )
    return pairs.filter(col(left_col) < col("item")).drop("row", "column")


def _filter_by_support(
    occurrences: DataFrame, item_cols: list[str], min_orders: int
) -> DataFrame:
    """Keep itemsets with support of at least ``min_orders``, counting bitmasked baskets too."""
    counts = (
        occurrences.groupBy(*item_cols).count().withColumn("members", array(*item_cols))
    )
    mask = aggregate(
        "members.aside", lit(-1).cast("long"), lambda acc, x: acc.bitwiseAND(x)
    )
    totals = counts.withColumn("n_orders", col("count") + bit_count(mask))
    return totals.filter(col("n_orders") >= min_orders)


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs and triples found in at least five stored orders."""
    return find_frequent_itemsets(read_table(spark, data_dir, "dwd_order_detail"))
