"""Parsing, validation, new-visitor flag correction and topic routing for raw app logs.

Each line is a JSON object: ``common`` describes the device (``mid``) and ``ts`` is the device time.
A line is either a launch (``start``) or a page view (``page``, with impressions in ``displays``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    map_filter,
    posexplode,
    to_variant_object,
    unix_millis,
    when,
)

from tallyhouse.functions.documents import (
    to_json_string,
    get_map,
    parse_document,
    get_string,
    get_variant,
    set_map_entry,
)
from tallyhouse.functions.numbers import try_cast_strict
from tallyhouse.functions.times import utc_date
from tallyhouse.operators.rows import evaluate_once
from tallyhouse.schemas import INT, LONG, PAGE_VIEW_SCHEMA, TEXT, build_schema

DIRTY_TOPIC = "dirty_log"
LAUNCH_TOPIC = "dwd_start_log"
PAGE_TOPIC = "dwd_page_log"
IMPRESSION_TOPIC = "dwd_display_log"
LOG_TOPICS = (DIRTY_TOPIC, LAUNCH_TOPIC, PAGE_TOPIC, IMPRESSION_TOPIC)

LOG_MESSAGE = build_schema(
    seq=LONG, pos=INT, mid=TEXT, is_new=TEXT, page_id=TEXT, ts=LONG, value=TEXT
)

# JSON path of each page view column within a log line.
_FIELD_PATHS = {
    "mid": "common.mid",
    "is_new": "common.is_new",
    "user_id": "common.user_id",
    "channel": "common.channel",
    "app_version": "common.app_version",
    "province_id": "common.province_id",
    "page_id": "page.page_id",
    "last_page_id": "page.last_page_id",
    "sku_id": "page.sku_id",
    "keyword": "page.keyword",
    "dwell_ms": "page.dwell_ms",
    "ts": "ts",
}


def parse_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Parse each line into the ``record`` column used by the other functions in this module."""
    return evaluate_once(lines, record=parse_document(col(column)))


def log_field(name: str) -> Column:
    """Extract a typed page view column from ``record``; null if missing or the cast fails."""
    raw_value = get_string(col("record"), _FIELD_PATHS[name])
    return try_cast_strict(raw_value, PAGE_VIEW_SCHEMA[name].dataType).alias(name)


def received_date() -> Column:
    """Return the UTC date on which a line was received, as ``dt``."""
    return utc_date(unix_millis("received_at")).alias("dt")


def is_valid_line() -> Column:
    """Return whether the line is a single JSON object with a device ID."""
    return log_field("mid").isNotNull()


def good_lines(lines: DataFrame) -> DataFrame:
    """Parse the lines and keep those that are a single JSON object with a device ID."""
    return parse_lines(lines).filter(is_valid_line())


def is_launch() -> Column:
    """Return whether ``start`` is neither null nor an empty string; an empty object counts."""
    return coalesce(get_string(col("record"), "start"), lit("")) != ""


def rejection_reason() -> Column:
    """Return why a parsed line is invalid (``blank``, ``not_object`` or ``no_mid``), else null."""
    return (
        when(col("line").isNull() | col("line").rlike(r"\A[ \t\r\n]*\z"), "blank")
        .when(get_map(col("record")).isNull(), "not_object")
        .when(~is_valid_line(), "no_mid")
    )


def corrected_new_visitor_flag(reported_flag: Column, is_first_claim: Column) -> Column:
    """Correct the new-visitor flag: keep a device's first ``1`` and reset later ones to ``0``."""
    return when((reported_flag == "1") & ~is_first_claim, "0").otherwise(reported_flag)


def may_claim_new_visitor() -> Column:
    """Return a cheap new-visitor prefilter on the raw ``line``, with no false negatives."""
    return col("line").rlike(r'"is_new"\s*:\s*"?1') | col("line").contains("\\u00")


def route_log_lines(parsed: DataFrame, is_first_claim: Column) -> DataFrame:
    """Convert parsed lines to messages for the four log topics, with the destination in ``_topic``.

    Invalid lines are emitted verbatim and launches keep all their fields. Any other line is a page
    view: ``displays`` is removed and exploded into impressions tagged with the page ID. Serializing
    JSON costs more than parsing it, so lines that need no change are passed through as is.
    """
    record = col("record")
    topic = col("_topic")
    reported_flag = col("claimed")
    is_valid = col("mid").isNotNull()
    lines = evaluate_once(
        evaluate_once(parsed, mid=log_field("mid")),
        _topic=when(~is_valid, DIRTY_TOPIC)
        .when(is_launch(), LAUNCH_TOPIC)
        .otherwise(PAGE_TOPIC),
        claimed=when(is_valid, log_field("is_new")),
        page_id=when(is_valid, log_field("page_id")),
        ts=when(is_valid, log_field("ts")),
        displays=get_variant(record, "displays"),
    ).withColumn("is_new", corrected_new_visitor_flag(reported_flag, is_first_claim))

    strip_displays = (topic == PAGE_TOPIC) & col("displays").isNotNull()
    fields = map_filter(
        get_map(record), lambda key, _: ~strip_displays | (key != "displays")
    )
    common = set_map_entry(
        get_map(record, "common"), "is_new", lit("0").cast("variant")
    )
    corrected = set_map_entry(fields, "common", to_variant_object(common))
    line_payload = (
        when(col("is_new") != reported_flag, to_json_string(corrected))
        .when(strip_displays, to_json_string(fields))
        .otherwise(col("line"))
    )
    item = col("item")
    item_with_page_id = set_map_entry(
        item.try_cast("map<string,variant>"), "page_id", col("page_id").cast("variant")
    )
    impression_payload = coalesce(
        to_json_string(item_with_page_id), to_json_string(item)
    )

    # Prepend a null placeholder so that position 0 represents the line itself.
    items = when(strip_displays, col("displays").try_cast("array<variant>"))
    padded_items = concat(array(lit(None).cast("variant")), coalesce(items, array()))
    is_impression = col("place") > 0
    messages = lines.select(
        "*", posexplode(padded_items).alias("place", "item")
    ).withColumns(
        {
            "pos": col("place") - 1,
            "value": when(is_impression, impression_payload).otherwise(line_payload),
            "_topic": when(is_impression, IMPRESSION_TOPIC).otherwise(topic),
        }
    )
    return messages.select("_topic", *LOG_MESSAGE.names)
