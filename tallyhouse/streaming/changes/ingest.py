"""Normalize CDC records into envelopes and publish them to the raw change topic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    json_object_keys,
    lit,
    struct,
    to_json,
    when,
)

from tallyhouse.functions.documents import is_object, text_fields
from tallyhouse.operators.changes import (
    change_type,
    database_name,
    build_envelope,
    is_from_sources,
    is_unreadable_message,
    keyed_changes,
    parse_envelopes,
    record_rejection_reason,
    filter_by_sources,
    table_name,
)
from tallyhouse.operators.routing import SHOP_DATABASE
from tallyhouse.operators.rows import union_all
from tallyhouse.schemas import LONG, TEXT, TIMESTAMP, build_schema
from tallyhouse.sources.channels import MESSAGE_SCHEMA, Channel, open_topic
from tallyhouse.sources.files import SharedPath
from tallyhouse.sources.scratch import cached
from tallyhouse.sources.tables import table_path
from tallyhouse.streaming.inputs import DEDUP_RETENTION, read_changes, write_changes
from tallyhouse.streaming.job import Job, RunConfig, prepare_replay, open_quarantine

CHANGE_TOPIC = "ods_base_db"


def start_change_ingest(
    spark: SparkSession,
    source: Channel | str,
    output: str,
    run: RunConfig,
    databases: Sequence[str] = (SHOP_DATABASE,),
    remember: timedelta | None = DEDUP_RETENTION,
) -> Job:
    """Deduplicate changes from ``databases`` and publish them as envelopes to ``ods_base_db``.

    An entry in ``databases`` may also name a single ``database.table``. Unparseable messages and
    records with an unknown operation or a malformed row image are quarantined unchanged.
    """
    job = Job(spark, "change_ingest", run)
    topic = open_topic(output, CHANGE_TOPIC)
    quarantine = open_quarantine(output, job.name)
    topic.create(spark)
    quarantine.create(spark)
    append = job.tapped(CHANGE_TOPIC, topic.append)

    def publish_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(
            batch_df.withColumn("problem", record_rejection_reason())
        ) as checked_df:
            valid_df = checked_df.filter(col("problem").isNull())
            append(
                _build_change_envelopes(
                    valid_df, col("before_image"), col("after_image")
                ),
                batch_id,
            )
            quarantine.append(checked_df.filter(col("problem").isNotNull()), batch_id)

    records = read_changes(job, source).filter(
        is_from_sources(databases) | is_unreadable_message()
    )
    return write_changes(job, "envelopes", records, remember, publish_batch)


def start_change_bootstrap(
    spark: SparkSession,
    source: Channel | str,
    snapshots: Mapping[str, str],
    output: str,
    run: RunConfig,
    remember: timedelta | None = DEDUP_RETENTION,
) -> Job:
    """Bootstrap ``ods_base_db`` from table snapshots, then stream incremental changes to it.

    ``snapshots`` maps each ``database.table`` to a Parquet export. Its rows are published once, as
    inserts with ``seq`` 0, before any change. The CDC feed's own snapshot records are skipped.
    """
    job = Job(spark, "change_bootstrap", run)
    append = job.tapped(CHANGE_TOPIC, open_topic(output, CHANGE_TOPIC).append)
    job_dir = SharedPath(spark, job.folder)
    if not (job_dir / "snapshot-sent").exists():
        snapshot_dfs = [
            _build_snapshot_envelopes(name, spark.read.parquet(path))
            for name, path in snapshots.items()
        ]
        tables_hash = sha256(repr(sorted(snapshots)).encode()).hexdigest()
        append(union_all(snapshot_dfs), f"snapshot-{tables_hash}")
        job_dir.add_file("snapshot-sent", "")

    def image_or_null(image_col: str) -> Column:
        return when(is_object(col(image_col)), col(image_col))

    def publish_batch(batch_df: DataFrame, batch_id: str) -> None:
        changes = keyed_changes(batch_df)
        messages = _build_change_envelopes(
            changes, image_or_null("before_image"), image_or_null("after_image")
        )
        append(messages.withColumn("phase", lit("change")), batch_id)

    records = filter_by_sources(read_changes(job, source), *snapshots).filter(
        col("op") != "r"
    )
    return write_changes(job, "changes", records, remember, publish_batch)


def _build_change_envelopes(
    records: DataFrame, before: Column, after: Column
) -> DataFrame:
    envelope = build_envelope(
        database_name(), table_name(), change_type(), before, after
    )
    is_after_missing = after.isNull().alias("lacks_after")
    return records.select(
        "seq", "captured_at", is_after_missing, envelope.alias("value")
    )


def _build_snapshot_envelopes(source_table: str, snapshot_df: DataFrame) -> DataFrame:
    database, table = map(lit, source_table.split("."))
    after_image = to_json(struct("*"), {"ignoreNullFields": "false"})
    return snapshot_df.select(
        lit(0).cast(LONG).alias("seq"),
        lit(None).cast(TIMESTAMP).alias("captured_at"),
        build_envelope(database, table, lit("insert"), lit("{}"), after_image).alias(
            "value"
        ),
        lit("snapshot").alias("phase"),
    )


def cdc_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest shop database changes from the stored CDC feed and return the parsed envelopes."""
    output, run = prepare_replay(spark, "change-ingest")
    source = table_path(data_dir, "cdc_feed")
    start_change_ingest(spark, source, output, run, remember=None).await_termination()
    return parse_envelopes(open_topic(output, CHANGE_TOPIC).read(spark)).select(
        "seq",
        "database_name",
        "table_name",
        "change_type",
        "row_id",
        array_size(json_object_keys("before_json")).alias("before_fields"),
        array_size(json_object_keys("after_json")).alias("after_fields"),
        "before_json",
        "after_json",
    )


def cdc_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap product families and brands, and return the name before and after each change."""
    output, run = prepare_replay(spark, "change-bootstrap")
    tables = ("spu_info", "base_trademark")
    snapshots = {
        f"shop.{table}": table_path(data_dir, f"dim_{table}") for table in tables
    }
    source = table_path(data_dir, "cdc_feed")
    start_change_bootstrap(
        spark, source, snapshots, output, run, None
    ).await_termination()
    messages = open_topic(output, CHANGE_TOPIC).read(
        spark, build_schema(MESSAGE_SCHEMA, phase=TEXT)
    )
    name_field = when(col("table_name") == "spu_info", "spu_name").otherwise("tm_name")
    return parse_envelopes(messages).select(
        "phase",
        "table_name",
        "row_id",
        "seq",
        "change_type",
        text_fields(col("before_json"))[name_field].alias("name_before"),
        text_fields(col("after_json"))[name_field].alias("name_after"),
    )
