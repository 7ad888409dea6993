"""Purge users deleted at the source. Routing drops deletes, so no other job removes them."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tallyhouse.functions.numbers import sum_counts
from tallyhouse.operators.changes import is_delete, keyed_changes, filter_by_sources
from tallyhouse.operators.joins import lookup_dimension
from tallyhouse.operators.rows import latest_per_key, union_all
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize, create_scratch_dir
from tallyhouse.sources.tables import read_table, table_path, write_table

USER_DIMENSION = "dim_user_info"

# Maps each detail table that references users to its column in the report.
DETAIL_TABLES = {
    "dwd_order_info": "n_order_rows",
    "dwd_payment_info": "n_payment_rows",
    "dwd_page_log": "n_page_rows",
}


def purge_deleted_users(
    feed: DataFrame, tables: Mapping[str, DataFrame], output_dir: str
) -> DataFrame:
    """Write purged copies of ``tables`` to ``output_dir`` and return a report per deleted user.

    The user's row is removed from the dimension, while detail rows are kept with ``user_id`` set to
    null. The copies are read back and verified before the report is returned.
    """
    changes = keyed_changes(filter_by_sources(feed, "shop.user_info")).select(
        "row_id", "seq", "op"
    )
    deletes = latest_per_key(changes, "row_id").filter(is_delete())
    deleted_ids = materialize(deletes.select(col("row_id").alias("id")), "erased-users")

    def write_purged_table(name: str) -> DataFrame:
        df = tables[name]
        if name == USER_DIMENSION:
            purged = df.join(deleted_ids, "id", "anti")
        else:
            flagged = lookup_dimension(
                df, deleted_ids, "user_id", {"erased": lit(True)}
            )
            masked_id = when(col("erased").isNull(), col("user_id"))
            purged = flagged.withColumn("user_id", masked_id).drop("erased")
        return write_table(purged, table_path(output_dir, name))

    purged_tables = run_concurrently(
        feed.sparkSession, [partial(write_purged_table, name) for name in tables]
    )
    n_remaining = (
        _count_user_references(dict(zip(tables, purged_tables)))
        .join(deleted_ids, "id", "semi")
        .count()
    )
    if n_remaining:
        raise RuntimeError(
            f"{n_remaining} erased ids remain in the copies at {output_dir}"
        )

    def sum_references(name: str) -> Column:
        return sum_counts(when(col("table") == name, col("count")))

    return (
        deleted_ids.join(_count_user_references(tables), "id", "left")
        .groupBy(col("id").alias("user_id"))
        .agg(
            (sum_references(USER_DIMENSION) > 0).alias("in_dimension"),
            *[
                sum_references(name).alias(column)
                for name, column in DETAIL_TABLES.items()
            ],
        )
    )


def _count_user_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows that reference each user ``id``, per table."""
    references = union_all(
        df.select(
            lit(name).alias("table"),
            col("id" if name == USER_DIMENSION else "user_id")
            .cast("string")
            .alias("id"),
        )
        for name, df in tables.items()
    )
    return references.groupBy("table", "id").count()


def deleted_user_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write copies of the stored tables without the deleted users, and report what was purged."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in (USER_DIMENSION, *DETAIL_TABLES)
    }
    feed = read_table(spark, data_dir, "cdc_feed")
    return purge_deleted_users(feed, tables, create_scratch_dir(spark, "purged-tables"))
