"""Dimension lookups, missing-key reports and reconciliation against the source tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    explode,
    lit,
    map_filter,
    map_from_arrays,
    map_keys,
    sort_array,
    when,
)

from tallyhouse.operators.changes import (
    is_delete,
    keyed_changes,
    filter_by_sources,
    table_name,
)
from tallyhouse.operators.joins import lookup_dimension
from tallyhouse.operators.orders import sku_foreign_keys
from tallyhouse.operators.routing import SHOP_DATABASE
from tallyhouse.operators.rows import latest_per_key, union_all
from tallyhouse.sources.dimensions import read_dimensions
from tallyhouse.sources.tables import read_table, read_tables


def enrich_product_views(
    page_log: DataFrame, skus: DataFrame, brands: DataFrame, provinces: DataFrame
) -> DataFrame:
    """Return product page views enriched with the product name, brand and viewer's province."""
    views = page_log.filter(col("sku_id").isNotNull())
    sku_columns = {
        "found": lit(True),
        "sku_name": "sku_name",
        "tm_id": sku_foreign_keys()["tm_id"],
    }
    views = lookup_dimension(views, skus, "sku_id", sku_columns)
    views = lookup_dimension(views, brands, "tm_id", {"tm_name": "tm_name"})
    views = lookup_dimension(views, provinces, "province_id", {"province_name": "name"})
    sku_found = col("found").isNotNull().alias("sku_found")
    return views.select(
        "seq", "sku_id", sku_found, "sku_name", "tm_id", "tm_name", "province_name"
    )


def find_missing_dimension_keys(
    headers: DataFrame, lines: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the order lookup keys missing from each dimension, with the number of facts affected.

    Facts are pre-aggregated by key, so only one row per key is joined to the dimensions.
    """

    def unpivot_keys(df: DataFrame, **key_columns: str) -> DataFrame:
        keys_by_table = map_from_arrays(
            lit(list(key_columns)), array(*key_columns.values())
        )
        return df.select(
            explode(keys_by_table).alias("dim_table", "lookup_key"), "count"
        )

    orders = latest_per_key(headers, "id").withColumn("count", lit(1))
    sku_counts = latest_per_key(lines, "id").groupBy("sku_id").count()
    matched_skus = lookup_dimension(
        sku_counts,
        dimensions["dim_sku_info"],
        "sku_id",
        sku_foreign_keys(),
        drop_misses=True,
    )
    lookup_keys = union_all(
        [
            unpivot_keys(
                orders, dim_user_info="user_id", dim_base_province="province_id"
            ),
            unpivot_keys(sku_counts, dim_sku_info="sku_id"),
            unpivot_keys(
                matched_skus,
                dim_spu_info="spu_id",
                dim_base_category3="category3_id",
                dim_base_trademark="tm_id",
            ),
        ]
    )
    key_counts = lookup_keys.groupBy("dim_table", "lookup_key").agg(
        F.sum("count").alias("n_facts")
    )
    dimension_ids = union_all(
        df.select(lit(name).alias("table"), "id") for name, df in dimensions.items()
    )
    id_matches = col("lookup_key").cast("string") == col("id")
    return key_counts.join(
        dimension_ids, [col("dim_table") == col("table"), id_matches], "anti"
    )


def reconcile_dimensions(
    feed: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Compare each ``dim_X`` with source table X and return the missing, surplus and stale rows."""

    def columns_to_map(df: DataFrame) -> Column:
        return map_from_arrays(lit(df.columns), array(*df.columns))

    stored = union_all(
        df.select(
            lit(name).alias("dim_table"), "id", columns_to_map(df).alias("stored")
        )
        for name, df in dimensions.items()
    )
    source_tables = [
        f"{SHOP_DATABASE}.{name.removeprefix('dim_')}" for name in dimensions
    ]
    changes = keyed_changes(filter_by_sources(feed, *source_tables)).select(
        concat(lit("dim_"), table_name()).alias("dim_table"),
        col("row_id").alias("id"),
        "seq",
        when(~is_delete(), col("image")).alias("source"),
    )
    source = latest_per_key(changes, "dim_table", "id").filter(
        col("source").isNotNull()
    )

    mismatches = map_filter(
        "stored", lambda name, value: ~value.eqNullSafe(col("source")[name])
    )
    stale_columns = array_join(sort_array(map_keys(mismatches)), ",")
    compared = source.join(stored, ["dim_table", "id"], "full").select(
        "dim_table",
        "id",
        when(col("stored").isNull(), "missing")
        .when(col("source").isNull(), "surplus")
        .otherwise("stale")
        .alias("issue"),
        when(col("source").isNotNull(), stale_columns).alias("stale_columns"),
    )
    return compared.filter(~col("stale_columns").eqNullSafe(""))


def dim_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the stored product views with the SKU, brand and province dimensions."""
    table_names = (
        "dwd_page_log",
        "dim_sku_info",
        "dim_base_trademark",
        "dim_base_province",
    )
    return enrich_product_views(*read_tables(spark, data_dir, *table_names))


def dim_miss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the foreign keys in the stored orders that are missing from the stored dimensions."""
    headers, lines = read_tables(spark, data_dir, "dwd_order_info", "dwd_order_detail")
    return find_missing_dimension_keys(headers, lines, read_dimensions(spark, data_dir))


def dim_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored dimensions against the final source state in the stored CDC feed."""
    feed = read_table(spark, data_dir, "cdc_feed")
    return reconcile_dimensions(feed, read_dimensions(spark, data_dir))
