"""Column-level change tracking and gap detection for the CDC feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    map_zip_with,
    struct,
    when,
)

from tallyhouse.functions.documents import canonical_object, plain_fields
from tallyhouse.operators.changes import keyed_changes
from tallyhouse.operators.ordered import previous_value, ordered_scan
from tallyhouse.operators.rows import evaluate_once
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_table


def extract_column_changes(feed: DataFrame) -> DataFrame:
    """Return one row per update and changed column, for source tables with any schema."""
    updates = evaluate_once(
        feed.filter(col("op") == "u"),
        old=plain_fields(col("before_image")),
        new=plain_fields(col("after_image")),
    )
    value_pairs = map_zip_with(
        "old",
        "new",
        lambda _, old, new: struct(old.alias("old_value"), new.alias("new_value")),
    )
    column_values = updates.select(
        "seq",
        "topic",
        col("new")["id"].alias("row_id"),
        explode(value_pairs).alias("column_name", "cell"),
    )
    changed = column_values.filter(
        ~col("cell.old_value").eqNullSafe(col("cell.new_value"))
    )
    # Deduplicate last so that only the changed values are shuffled.
    return changed.select("seq", "topic", "row_id", "column_name", "cell.*").distinct()


def find_change_gaps(feed: DataFrame) -> DataFrame:
    """Return records inconsistent with their row's previous record, a sign of lost changes."""
    records = keyed_changes(feed.drop("captured_at").distinct()).drop("image")
    with_previous = ordered_scan(
        materialize(records, "keyed-changes"),
        ["topic", "row_id"],
        ["seq"],
        previous=previous_value(struct("seq", "op", "after_image")),
    )
    row_exists = coalesce(col("previous.op") != "d", lit(False))
    is_update_or_delete = col("op").isin("u", "d")
    before_image = col("before_image")
    previous_image = col("previous.after_image")
    # Compare the images as strings first: they nearly always match, which avoids parsing them.
    images_match = (before_image == previous_image) | (
        canonical_object(before_image) == canonical_object(previous_image)
    )
    problem = (
        when(is_update_or_delete & ~row_exists, "unknown_row")
        .when((col("op") == "c") & row_exists, "double_insert")
        .when(is_update_or_delete & ~coalesce(images_match, lit(False)), "gap")
    )
    audited = with_previous.select(
        "seq",
        "topic",
        "row_id",
        col("previous.seq").alias("previous_seq"),
        problem.alias("problem"),
    )
    return audited.filter(col("problem").isNotNull())


def cdc_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of old and new column values for the stored CDC feed's updates."""
    return extract_column_changes(read_table(spark, data_dir, "cdc_feed"))


def cdc_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records in the stored CDC feed that indicate a lost change."""
    return find_change_gaps(read_table(spark, data_dir, "cdc_feed"))
