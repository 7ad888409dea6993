"""Rule-based routing of change data capture (CDC) events.

A rule maps a source table and operation to a sink. Rules are stored in a configuration table, so
they also arrive as CDC events. Each version is effective from its ``seq`` until it is superseded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    find_in_set,
    lead,
    lit,
    map_filter,
    struct,
    when,
)

from tallyhouse.functions.documents import (
    is_object,
    to_json_string,
    get_map,
    parse_document,
    text_fields,
)
from tallyhouse.operators.changes import (
    WRITE_OPS,
    change_type,
    image_columns,
    is_delete,
    filter_by_sources,
    row_image,
    table_name,
)
from tallyhouse.operators.joins import as_of_join
from tallyhouse.operators.rows import evaluate_once, latest_per_key
from tallyhouse.schemas import build_string_schema

SHOP_DATABASE = "shop"
RULE_TABLE = "shop_config.table_process"

RULE_KEY = ("source_table", "operate_type")
RULE_TARGET = ("sink_type", "sink_table", "sink_columns", "primary_key", "sink_extend")

# The two ``sink_type`` values used in the configuration table.
FACT_SINK = "kafka"
DIMENSION_SINK = "hbase"

# Maximum number of rule versions to broadcast.
MAX_BROADCAST_RULES = 10_000


def parse_rule_versions(feed: DataFrame, rule_table: str = RULE_TABLE) -> DataFrame:
    """Return all parseable rule changes with ``seq`` and ``is_deleted``, without deduplicating."""
    records = evaluate_once(
        filter_by_sources(feed, rule_table), image=text_fields(row_image())
    )
    columns = image_columns(build_string_schema(*RULE_KEY, *RULE_TARGET))
    versions = records.select(*columns, "seq", is_delete().alias("is_deleted"))
    return versions.dropna(subset=list(RULE_KEY))


def get_active_rules(versions: DataFrame) -> DataFrame:
    """Return the latest version of each rule, excluding deleted rules."""
    return (
        latest_per_key(versions, *RULE_KEY)
        .filter(~col("is_deleted"))
        .drop("is_deleted")
    )


def backdate_latest_rules(versions: DataFrame) -> DataFrame:
    """Return the latest version of each rule, backdated to apply to changes at any ``seq``."""
    return latest_per_key(versions, *RULE_KEY).withColumn("seq", lit(-(2**63)))


def filter_upserts(feed: DataFrame, database: str = SHOP_DATABASE) -> DataFrame:
    """Return a database's inserts and updates, adding ``table_name`` and ``change_type``.

    Deletes are excluded because the warehouse retains rows deleted from the source.
    """
    upserts = filter_by_sources(feed, database).filter(col("op").isin(*WRITE_OPS))
    return upserts.withColumns(
        {"table_name": table_name(), "change_type": change_type()}
    )


def route_changes(
    changes: DataFrame, versions: DataFrame, max_broadcast: int = MAX_BROADCAST_RULES
) -> DataFrame:
    """Join each change to the rule effective at its ``seq`` and add its ``route``.

    The route is ``fact``, ``dimension`` or ``unrouted``. Up to ``max_broadcast`` rule versions are
    broadcast to avoid shuffling the changes; a larger history falls back to an as-of join.
    """
    keys = ["table_name", "change_type"]
    rules = versions.withColumnsRenamed(dict(zip(RULE_KEY, keys))).select(
        *keys, "seq", when(~col("is_deleted"), struct(*RULE_TARGET)).alias("rule")
    )
    if rules.count() <= max_broadcast:
        valid_until = lead("seq").over(Window.partitionBy(*keys).orderBy("seq"))
        rule_intervals = rules.select("*", valid_until).toDF(
            "_table", "_type", "_since", "rule", "_until"
        )
        condition = [
            col("table_name") == col("_table"),
            col("change_type") == col("_type"),
            col("seq") >= col("_since"),
            col("_until").isNull() | (col("seq") < col("_until")),
        ]
        matched = changes.join(broadcast(rule_intervals), condition, "left")
    else:
        sides = (side.withColumn("_at", col("seq")) for side in (changes, rules))
        matched = as_of_join(*sides, keys, "_at", "version").select("*", "version.rule")
    route = (
        when(col("rule.sink_type") == FACT_SINK, "fact")
        .when(col("rule.sink_type") == DIMENSION_SINK, "dimension")
        .otherwise("unrouted")
    )
    return matched.select(*changes.columns, "rule.*", route.alias("route"))


def filter_rule_fields(fields: Column) -> Column:
    """Keep the map entries whose key is in ``sink_columns`` (comma-separated, not trimmed)."""
    return map_filter(fields, lambda key, _: find_in_set(key, "sink_columns") > 0)


def with_payloads(routed: DataFrame) -> DataFrame:
    """Add the JSON after image as ``value``: all fields for facts, ``sink_columns`` for dimensions.

    The value is null if the image is not a JSON object.
    """
    image = col("after_image")
    pruned = to_json_string(filter_rule_fields(get_map(parse_document(image))))
    payload = when(col("sink_type") == DIMENSION_SINK, pruned).when(
        is_object(image), image
    )
    return evaluate_once(routed, value=payload)
