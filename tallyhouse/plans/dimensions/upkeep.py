"""Create dimension tables from routing rules, and merge changes into them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import BooleanType

from tallyhouse.functions.documents import text_fields
from tallyhouse.operators.changes import filter_by_sources
from tallyhouse.operators.dimension_rules import (
    create_or_evolve_tables,
    is_complete_definition,
)
from tallyhouse.operators.routing import parse_rule_versions
from tallyhouse.operators.rows import evaluate_once
from tallyhouse.schemas import DIMENSION_SCHEMAS, INT, TEXT, build_schema
from tallyhouse.sources.dimensions import LAST_SEQ, Dimension, DimensionStore
from tallyhouse.sources.scratch import create_scratch_dir
from tallyhouse.sources.tables import read_table, create_local_df

_COLUMN_METADATA_SCHEMA = build_schema(
    sink_table=TEXT, column_name=TEXT, ordinal=INT, data_type=TEXT, is_key=BooleanType()
)


def merge_changes(
    store: DimensionStore, dimension: Dimension, records: DataFrame
) -> None:
    """Upsert one source table's inserts and updates into a loaded dimension, bypassing routing."""
    upserts = records.filter(col("op").isin("c", "u"))
    parsed = evaluate_once(upserts, cells=text_fields(col("after_image")))
    changes = parsed.withColumn("row_key", col("cells")[dimension.key])
    store.upsert(dimension, changes.filter(col("row_key").isNotNull()))


def describe_tables(spark: SparkSession, store: DimensionStore) -> DataFrame:
    """Return one row of metadata per column of each table in the store."""
    rows = []
    for table in store.definitions():
        fields = store.read(table).select(*table.columns).schema
        for ordinal, field in enumerate(fields, start=1):
            data_type = field.dataType.simpleString()
            is_key = field.name == table.key.lower()
            rows.append((table.name, field.name, ordinal, data_type, is_key))
    return create_local_df(spark, rows, _COLUMN_METADATA_SCHEMA)


def dim_create_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the tables defined by the stored CDC feed's rules, and describe their columns."""
    output_dir = create_scratch_dir(spark, "dimension-tables")
    store = DimensionStore(spark, f"{output_dir}/dimensions")
    rule_versions = parse_rule_versions(read_table(spark, data_dir, "cdc_feed"))
    rejected = create_or_evolve_tables(store, rule_versions, is_complete_definition())
    rejected.distinct().write.json(f"{output_dir}/rejected_rules")
    return describe_tables(spark, store)


def dim_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the user dimension, add ``user_level``, upsert the stored CDC feed and read it back."""
    name = "dim_user_info"
    store = DimensionStore(spark, create_scratch_dir(spark, "user-dimension"))
    users = store.ensure(Dimension(name, tuple(DIMENSION_SCHEMAS[name].names)))
    store.load(users, read_table(spark, data_dir, name))
    users = store.ensure(users.widened(("user_level",)))
    feed = read_table(spark, data_dir, "cdc_feed")
    merge_changes(store, users, filter_by_sources(feed, "shop.user_info"))
    return store.read(users).select(*users.columns, col(LAST_SEQ).alias("last_seq"))
