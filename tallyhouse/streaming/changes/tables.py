"""Materialize one source table's CDC records as a current-state table or a retract stream."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import BooleanType, StructType

from tallyhouse.operators.changes import (
    filter_by_sources,
    retractions,
    to_typed_changes,
    with_row_ids,
)
from tallyhouse.operators.rows import latest_per_key
from tallyhouse.schemas import (
    CHANGE_FEED_SCHEMA,
    LONG,
    TEXT,
    build_schema,
    build_string_schema,
)
from tallyhouse.sources.channels import Channel, open_record_channel
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.tables import table_path
from tallyhouse.streaming.inputs import DEDUP_RETENTION, read_changes, write_changes
from tallyhouse.streaming.job import Job, RunConfig, prepare_replay

BRAND_TABLE = "shop.base_trademark"
BRAND_SCHEMA = build_string_schema("id", "tm_name", "logo_url")


def start_current_table(
    spark: SparkSession,
    source: Channel | str,
    table: str,
    columns: StructType,
    output: str,
    run: RunConfig,
    key: str = "id",
) -> Job:
    """Maintain the current state of ``database.table``, exposed as a temp view named after it.

    The latest record for each key replaces or deletes its row, regardless of arrival order. The
    view is refreshed after every batch. Records without a key are quarantined.
    """
    view_name = table.partition(".")[2]
    job = Job(spark, f"current_{view_name}", run)
    target_table = KeyedTable(
        spark,
        f"{output}/{job.name}",
        build_schema(columns, row_id=TEXT, seq=LONG, is_deleted=BooleanType()),
        lambda df: latest_per_key(df, "row_id"),
    )

    def refresh_view() -> None:
        active_df = target_table.read().filter(~col("is_deleted"))
        active_df.select(*columns.names).createOrReplaceTempView(view_name)

    def upsert_batch(batch_df: DataFrame, batch_id: str) -> None:
        target_table.upsert(batch_df, batch_id)
        refresh_view()

    refresh_view()
    records = filter_by_sources(read_changes(job, source), table)
    missing_key_df = with_row_ids(records, key).filter(col("row_id").isNull())
    job.quarantine(job.name, missing_key_df.select(*CHANGE_FEED_SCHEMA.names), output)
    return job.write(
        "rows",
        to_typed_changes(records, columns, key),
        job.tapped(view_name, upsert_batch),
    )


def query_current_table(
    spark: SparkSession,
    source: Channel | str,
    table: str,
    columns: StructType,
    query: str,
) -> DataFrame:
    """Run a SQL query against ``database.table`` after applying the changes received so far."""
    output, run = prepare_replay(spark, "current-table")
    start_current_table(spark, source, table, columns, output, run).await_termination()
    return spark.sql(query)


def start_retractions(
    spark: SparkSession,
    source: Channel | str,
    table: str,
    columns: StructType,
    output: str,
    run: RunConfig,
    key: str = "id",
    remember: timedelta | None = DEDUP_RETENTION,
) -> Job:
    """Append changes from ``database.table`` to ``retractions_TABLE`` as adds and retractions.

    Consumers apply them in ``seq`` order, with a retraction before the add that shares its ``seq``.
    """
    job = Job(spark, f"retractions_{table.partition('.')[2]}", run)
    append = job.sink(output, job.name)

    def publish_batch(batch_df: DataFrame, batch_id: str) -> None:
        append(retractions(batch_df, columns, key), batch_id)

    records = filter_by_sources(read_changes(job, source), table)
    return write_changes(job, "rows", records, remember, publish_batch)


def cdc_sql_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select all brands from a current-state table built from the stored CDC feed."""
    source = table_path(data_dir, "cdc_feed")
    return query_current_table(
        spark, source, BRAND_TABLE, BRAND_SCHEMA, "SELECT * FROM base_trademark"
    )


def cdc_retract_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored CDC feed and return the brand table's adds and retractions."""
    output, run = prepare_replay(spark, "retractions")
    source = table_path(data_dir, "cdc_feed")
    job = start_retractions(
        spark, source, BRAND_TABLE, BRAND_SCHEMA, output, run, remember=None
    )
    job.await_termination()
    metadata_schema = build_schema(seq=LONG, is_add=BooleanType())
    return open_record_channel(output, job.name).read(
        spark, build_schema(metadata_schema, BRAND_SCHEMA)
    )
