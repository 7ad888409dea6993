"""CDC feed maintenance: log compaction, active routing rules and replay of unrouted changes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, max_by, when

from tallyhouse.operators.changes import with_row_ids
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.routing import (
    DIMENSION_SINK,
    FACT_SINK,
    RULE_TARGET,
    route_changes,
    parse_rule_versions,
    get_active_rules,
    with_payloads,
    filter_upserts,
)
from tallyhouse.operators.rows import latest_per_key
from tallyhouse.schemas import LONG, build_schema, build_string_schema
from tallyhouse.session import run_concurrently
from tallyhouse.sources.channels import (
    TOPIC_NAME_PATTERN,
    ParquetFolder,
    publish_by_topic,
)
from tallyhouse.sources.scratch import materialize, create_scratch_dir
from tallyhouse.sources.tables import read_table

RECOVERED_CHANGE = build_schema(
    build_schema(seq=LONG),
    build_string_schema(
        "table_name", "change_type", "sink_type", "sink_table", "value"
    ),
)


def compact_log(feed: DataFrame, path: str, skipped_path: str) -> DataFrame:
    """Write the latest record per source row, partitioned by topic, and return the compacted log.

    A final delete is kept as a tombstone. Records without a row id go to ``skipped_path``.
    """
    spark = feed.sparkSession
    records = materialize(with_row_ids(feed.distinct()).drop("image"), "keyed-changes")
    latest = (
        records.filter(col("row_id").isNotNull())
        .groupBy("topic", "row_id")
        .agg(
            *[
                max_by(name, "seq").alias(name)
                for name in feed.columns
                if name != "topic"
            ],
            count("*").alias("n_records"),
        )
    )
    skipped = records.filter(col("row_id").isNull()).drop("row_id")
    run_concurrently(
        spark,
        [
            lambda: latest.write.partitionBy("topic").parquet(path),
            lambda: skipped.write.parquet(skipped_path),
        ],
    )
    return spark.read.schema(latest.schema).parquet(path)


def recover_unrouted(feed: DataFrame, output_dir: str) -> DataFrame:
    """Replay the changes that were unrouted on arrival but match a currently active rule.

    They are written to one directory per sink table under ``output_dir``, skipping any that were
    already delivered. Returns all changes recovered so far.
    """
    spark = feed.sparkSession
    rule_versions = materialize(parse_rule_versions(feed).distinct(), "rules")
    active_rules = get_active_rules(rule_versions).filter(
        col("sink_type").isin(FACT_SINK, DIMENSION_SINK)
    )
    active_rules = active_rules.select(
        col("source_table").alias("table_name"),
        col("operate_type").alias("change_type"),
        *RULE_TARGET,
    )
    unrouted = route_changes(filter_upserts(feed), rule_versions).filter(
        col("route") == "unrouted"
    )
    recoverable = skew_join(
        unrouted.drop(*RULE_TARGET), active_rules, ["table_name", "change_type"]
    )
    messages = (
        with_payloads(recoverable)
        .dropna(subset=["value"])
        .select(*RECOVERED_CHANGE.names)
    )

    sink = ParquetFolder(output_dir)
    sink.create(spark)
    undelivered = messages.join(sink.read(spark, RECOVERED_CHANGE), "seq", "anti")
    topic = when(col("sink_table").rlike(TOPIC_NAME_PATTERN), col("sink_table"))
    routed = latest_per_key(undelivered, "seq").withColumn(
        "_topic", topic.otherwise("misnamed")
    )
    publish_by_topic(routed, output_dir, uuid.uuid4().hex)
    return sink.read(spark, RECOVERED_CHANGE)


def route_rules_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routing rules that are active at the end of the stored CDC feed."""
    return get_active_rules(
        parse_rule_versions(read_table(spark, data_dir, "cdc_feed"))
    )


def cdc_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the stored CDC feed to one record per source row and read it back."""
    output_dir = create_scratch_dir(spark, "compacted-log")
    feed = read_table(spark, data_dir, "cdc_feed")
    compacted = compact_log(feed, f"{output_dir}/log", f"{output_dir}/skipped")
    return compacted.select("topic", "row_id", "seq", "op", "after_image", "n_records")


def cdc_replay_unrouted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored CDC feed's unrouted changes that now match a rule, and read them back."""
    output_dir = create_scratch_dir(spark, "recovered-changes")
    return recover_unrouted(read_table(spark, data_dir, "cdc_feed"), output_dir).drop(
        "value"
    )
