"""Route CDC records to fact topics and dimension tables using rules that can change at runtime.

The full rule history is stored in a small table next to the checkpoint. Each batch adds its rule
changes to that table first, so every change is routed by the rule in effect at its log position,
regardless of batch boundaries.

Positions in a separate ``rule_source`` are not comparable with those of the changes, so its rules
take effect from the batch in which they arrive. Set ``shared_positions`` if both streams take
their positions from the same log.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    isnotnull,
    json_object_keys,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)

from tallyhouse.functions.documents import is_object
from tallyhouse.operators.changes import (
    WRITE_OPS,
    change_type,
    is_from_sources,
    is_unreadable_message,
    filter_by_sources,
)
from tallyhouse.operators.dimension_rules import (
    apply_routed_changes,
    is_writable_definition,
    create_or_evolve_tables,
)
from tallyhouse.operators.routing import (
    RULE_TABLE,
    SHOP_DATABASE,
    backdate_latest_rules,
    route_changes,
    parse_rule_versions,
    with_payloads,
    filter_upserts,
)
from tallyhouse.operators.rows import union_all
from tallyhouse.schemas import (
    CHANGE_FEED_SCHEMA,
    LONG,
    build_schema,
    build_string_schema,
)
from tallyhouse.sources.channels import TOPIC_NAME_PATTERN, Channel, ParquetFolder
from tallyhouse.sources.dimensions import DimensionStore, query_dimensions
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.scratch import cached
from tallyhouse.sources.tables import table_path
from tallyhouse.streaming.inputs import DEDUP_RETENTION, read_changes, write_changes
from tallyhouse.streaming.job import Job, RunConfig, prepare_replay, open_quarantine

DIMENSION_CHANGES_TOPIC = "dimension_changes"
UNROUTED_CHANGES_TOPIC = "unrouted_changes"
QUARANTINE_CHANGES_TOPIC = "quarantine_changes"

ROUTED_MESSAGE_SCHEMA = build_schema(
    build_schema(seq=LONG),
    build_string_schema("table_name", "change_type", "route", "sink_table", "value"),
)

_MICROSECOND_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_PRODUCT_CATALOG_SQL = """
    SELECT sku.`@key` AS sku_id, sku.sku_name, sku.spu_id, family.spu_name, sku.tm_id,
           brand.tm_name, brand.logo_url, sku.category3_id, category.name AS category3_name
    FROM dim_sku_info sku
    LEFT JOIN dim_spu_info family ON family.`@key` = sku.spu_id
    LEFT JOIN dim_base_trademark brand ON brand.`@key` = sku.tm_id
    LEFT JOIN dim_base_category3 category ON category.`@key` = sku.category3_id
"""
_PRODUCT_COLUMNS = {
    "dim_sku_info": ("sku_name", "spu_id", "tm_id", "category3_id"),
    "dim_spu_info": ("spu_name",),
    "dim_base_trademark": ("tm_name", "logo_url"),
    "dim_base_category3": ("name",),
}


def start_router(
    spark: SparkSession,
    source: Channel | str,
    output: str,
    run: RunConfig,
    dimensions_path: str | None = None,
    rule_source: Channel | str | None = None,
    remember: timedelta | None = DEDUP_RETENTION,
    shared_positions: bool = False,
    salvage_from: Channel | str | None = None,
) -> Job:
    """Deduplicate the shop database's inserts and updates and route each one by its rule.

    Facts go to the rule's topic with all their columns. Dimension changes are projected to the
    rule's columns and go to ``dimension_changes``. Changes with no rule, an unknown sink type or an
    invalid topic name go to ``unrouted_changes``, and malformed records to ``quarantine_changes``.
    Rules are read from ``rule_source`` if given, otherwise from the change stream. ``salvage_from``
    is the ingest job's quarantine: routing does not need the before image, so records quarantined
    only because of that image are routed too.

    If ``dimensions_path`` is given, the job also updates the dimension tables there before it
    publishes the batch's facts, so consumers of a fact can see the dimension rows that preceded it.
    """
    job = Job(spark, "router", run)
    store = (
        None
        if dimensions_path is None
        else DimensionStore.create(spark, dimensions_path)
    )
    by_position = rule_source is None or shared_positions
    send = job.topics(output)

    def publish_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df):
            rules = _apply_rule_changes(job, batch_df, batch_id, store, output)
            routed_df = _route(batch_df, rules, by_position)
            if store is not None:
                quarantine_sink = open_quarantine(output, DIMENSION_CHANGES_TOPIC)
                apply_routed_changes(store, quarantine_sink, routed_df, batch_id)
            send(
                union_all(
                    [
                        _to_routed_messages(routed_df),
                        _build_quarantine_messages(batch_df, rules),
                    ]
                ),
                batch_id,
            )

    records = _read_records(job, source, rule_source)
    if salvage_from is not None:
        is_routable = col("op").isin(*WRITE_OPS) & is_object(col("after_image"))
        records = records.union(
            job.read(salvage_from, CHANGE_FEED_SCHEMA).filter(is_routable)
        )
    return write_changes(job, "changes", records, remember, publish_batch)


def start_dimension_sync(
    spark: SparkSession,
    source: Channel | str,
    dimensions_path: str,
    quarantine: str,
    run: RunConfig,
    rule_source: Channel | str | None = None,
    shared_positions: bool = False,
) -> Job:
    """Create the dimension tables defined by the rules and sync them with column-level upserts.

    Each table is registered as a session view of the same name and refreshed after every batch.
    Invalid rules and their changes are written to the ``quarantine`` location. Upserts are
    idempotent, so this job needs no deduplication state.
    """
    job = Job(spark, "dimension_sync", run)
    store = DimensionStore.create(spark, dimensions_path)
    quarantine_sink = open_quarantine(quarantine, DIMENSION_CHANGES_TOPIC)
    upsert = job.tapped(
        DIMENSION_CHANGES_TOPIC, partial(apply_routed_changes, store, quarantine_sink)
    )

    def upsert_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(filter_by_sources(batch_df, RULE_TABLE).distinct()) as rule_records:
            rules = _apply_rule_changes(job, rule_records, batch_id, store, quarantine)
        routed_df = _route(batch_df, rules, rule_source is None or shared_positions)
        # Duplicates are harmless, but dropping them avoids redundant parsing.
        upsert(routed_df.filter(col("route") == "dimension").distinct(), batch_id)
        store.offer_views()

    store.offer_views()
    return job.write("changes", _read_records(job, source, rule_source), upsert_batch)


def destination_topic() -> Column:
    """Return the destination topic of a routed change."""
    route = col("route")
    sink_table = col("sink_table")
    return (
        when((route == "fact") & sink_table.rlike(TOPIC_NAME_PATTERN), sink_table)
        .when(route == "dimension", DIMENSION_CHANGES_TOPIC)
        .otherwise(UNROUTED_CHANGES_TOPIC)
    )


def _read_records(
    job: Job, source: Channel | str, rule_source: Channel | str | None
) -> DataFrame:
    """Read data changes and rule changes as one stream. ``rule_source`` is never rate limited."""
    records = read_changes(job, source)
    is_change = is_from_sources([SHOP_DATABASE]) | is_unreadable_message()
    if rule_source is None:
        return records.filter(is_change | is_from_sources([RULE_TABLE]))
    rules = filter_by_sources(read_changes(job, rule_source, paced=False), RULE_TABLE)
    return records.filter(is_change).union(rules)


def _apply_rule_changes(
    job: Job,
    records: DataFrame,
    batch_id: str,
    store: DimensionStore | None,
    quarantine: str,
) -> DataFrame:
    """Save a batch's rule changes, create or evolve their tables, and return all rule versions."""
    rule_versions = parse_rule_versions(records)
    spark = records.sparkSession
    path = f"{job.folder}/rules"
    rule_history = KeyedTable(
        spark, path, rule_versions.schema, DataFrame.distinct, max_deltas=0
    )
    if rule_versions.count():
        rule_history.upsert(rule_versions, batch_id)
        if store is not None:
            invalid_rules = create_or_evolve_tables(
                store, rule_versions, is_writable_definition()
            )
            open_quarantine(quarantine, "rules").append(invalid_rules, batch_id)
    return rule_history.read()


def _route(records: DataFrame, rules: DataFrame, by_position: bool) -> DataFrame:
    rule_versions = rules if by_position else backdate_latest_rules(rules)
    return route_changes(filter_upserts(records), rule_versions)


def _record_as_json() -> Column:
    return to_json(
        struct(*CHANGE_FEED_SCHEMA.names),
        {"timestampFormat": _MICROSECOND_TIMESTAMP_FORMAT},
    )


def _to_routed_messages(routed_df: DataFrame) -> DataFrame:
    route = col("route")
    has_payload = isnotnull("value")
    messages = with_payloads(routed_df).withColumns(
        {
            "_topic": when(has_payload, destination_topic()).otherwise(
                QUARANTINE_CHANGES_TOPIC
            ),
            "route": when(has_payload, route),
            "sink_table": when(route != "unrouted", col("sink_table")),
            "value": coalesce("value", _record_as_json()),
        }
    )
    return messages.select("_topic", *ROUTED_MESSAGE_SCHEMA.names)


def _build_quarantine_messages(records: DataFrame, rules: DataFrame) -> DataFrame:
    """Build quarantine messages for unknown operations and unparseable rule records."""
    is_rule = is_from_sources([RULE_TABLE])
    candidates = records.filter(change_type().isNull() | is_rule).withColumn(
        "is_rule", is_rule
    )
    parsed_rules = rules.select("seq", lit(True).alias("is_rule"))
    return candidates.join(parsed_rules, ["seq", "is_rule"], "anti").select(
        lit(QUARANTINE_CHANGES_TOPIC).alias("_topic"),
        "seq",
        _record_as_json().alias("value"),
    )


def cdc_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the stored CDC feed and read every change back from its destination topic."""
    output, run = prepare_replay(spark, "router")
    topics = ParquetFolder(output)
    topics.create(spark)
    source = table_path(data_dir, "cdc_feed")
    start_router(spark, source, output, run, remember=None).await_termination()
    payload_keys = array_join(sort_array(json_object_keys("value")), ",")
    changes = topics.read(spark, ROUTED_MESSAGE_SCHEMA).filter(col("route").isNotNull())
    result_df = changes.withColumns(
        {"payload_keys": payload_keys, "payload": col("value")}
    )
    return result_df.drop("value")


def _replay_dimensions(spark: SparkSession, data_dir: str) -> str:
    output, run = prepare_replay(spark, "dimension-sync")
    source = table_path(data_dir, "cdc_feed")
    dimensions_path = f"{output}/dimensions"
    start_dimension_sync(
        spark, source, dimensions_path, output, run
    ).await_termination()
    return dimensions_path


def cdc_dimension_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension tables from the stored CDC feed and return every non-null cell."""
    return DimensionStore(spark, _replay_dimensions(spark, data_dir)).cells()


def dim_sql_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension tables from the stored CDC feed and query the product catalog in SQL."""
    dimensions_path = _replay_dimensions(spark, data_dir)
    return query_dimensions(
        spark, dimensions_path, _PRODUCT_CATALOG_SQL, expected=_PRODUCT_COLUMNS
    )
