"""Parse stored raw log lines and load them into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    lit,
    min_by,
    posexplode_outer,
    struct,
)

from tallyhouse.functions.documents import (
    get_integer,
    get_array,
    get_nested_string,
    get_string,
)
from tallyhouse.functions.numbers import as_integer
from tallyhouse.operators.logs import (
    corrected_new_visitor_flag,
    received_date,
    good_lines,
    is_valid_line,
    is_launch,
    log_field,
    parse_lines,
    rejection_reason,
)
from tallyhouse.schemas import PAGE_VIEW_SCHEMA
from tallyhouse.sources.scratch import materialize, create_scratch_dir
from tallyhouse.sources.tables import read_table, overwrite_partitions


def quarantine_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write raw rejected lines and their ``reason`` to daily partitions for repair and replay."""
    rejected = parse_lines(lines).filter(~is_valid_line())
    df = rejected.select(
        "seq",
        "received_at",
        rejection_reason().alias("reason"),
        "line",
        received_date(),
    )
    return _overwrite_daily_partitions(df, lines, path).drop("dt")


def load_page_views(lines: DataFrame, path: str) -> DataFrame:
    """Write typed page views, overwriting the received-date partitions that ``lines`` covers."""
    n_displays = array_size(get_array(col("record"), "displays"))
    pages = good_lines(lines).filter(~is_launch())
    df = pages.select(
        "seq",
        *[log_field(name) for name in PAGE_VIEW_SCHEMA.names if name != "seq"],
        coalesce(n_displays, lit(0)).alias("n_displays"),
        received_date(),
    )
    return _overwrite_daily_partitions(df, lines, path)


def load_launches(lines: DataFrame, path: str) -> DataFrame:
    """Write typed app launches, overwriting the received-date partitions that ``lines`` covers."""
    record = col("record")
    launches = good_lines(lines).filter(is_launch())
    df = launches.select(
        "seq",
        *map(log_field, ("mid", "is_new", "user_id", "channel", "app_version")),
        get_string(record, "start.entry").alias("entry"),
        get_integer(record, "start.load_ms").alias("load_ms"),
        log_field("ts"),
        received_date(),
    )
    return _overwrite_daily_partitions(df, lines, path)


def load_impressions(lines: DataFrame, path: str) -> DataFrame:
    """Write one typed row per displayed item, overwriting the received-date partitions covered."""
    pages = good_lines(lines).filter(~is_launch())
    pages = pages.select(
        "seq",
        *map(log_field, ("mid", "page_id", "ts")),
        received_date(),
        get_array(col("record"), "displays").alias("items"),
    )
    kind, sku, theme = (
        get_nested_string(col("item"), key) for key in ("kind", "sku_id", "theme")
    )
    df = pages.select("*", posexplode_outer("items").alias("pos", "item")).withColumns(
        {"kind": kind, "sku_id": as_integer(sku), "theme": theme}
    )
    columns = ("seq", "pos", "mid", "page_id", "kind", "sku_id", "theme", "ts", "dt")
    return _overwrite_daily_partitions(
        df.filter(col("pos").isNotNull()).select(*columns), lines, path
    )


def _overwrite_daily_partitions(
    df: DataFrame, lines: DataFrame, path: str
) -> DataFrame:
    return overwrite_partitions(df, path, "dt", covering=lines.select(received_date()))


def repair_new_visitor_flags(lines: DataFrame, keep_first: bool = True) -> DataFrame:
    """Return each valid line's reported and corrected flag; a device is new only when first flagged.

    If ``keep_first`` is false, no reported new-visitor flag is trusted. The earliest flagged lines
    are found by aggregation and joined back on ``seq``, so no task holds all of a device's lines.
    """
    flags = good_lines(lines).select(
        "seq", log_field("mid"), log_field("ts"), log_field("is_new").alias("claimed")
    )
    flags = materialize(flags, "visitor-flags")
    sort_key = struct(col("ts").isNull(), "ts", "seq")
    first_flagged = (
        flags.filter((col("claimed") == "1") & lit(keep_first))
        .groupBy("mid")
        .agg(min_by("seq", sort_key).alias("seq"))
        .select("seq", lit(True).alias("is_first"))
    )
    is_new = corrected_new_visitor_flag(col("claimed"), col("is_first").isNotNull())
    return flags.join(first_flagged, "seq", "left").select(
        *flags.columns, is_new.alias("is_new")
    )


def json_dead_letter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the stored raw log's rejected lines and read them back."""
    path = create_scratch_dir(spark, "dead-letters")
    return quarantine_lines(read_table(spark, data_dir, "ods_base_log"), path)


def page_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored raw log's page views into a typed, date-partitioned table and return it."""
    path = create_scratch_dir(spark, "page-log")
    return load_page_views(read_table(spark, data_dir, "ods_base_log"), path)


def launch_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored raw log's launches into a typed, date-partitioned table and return it."""
    path = create_scratch_dir(spark, "launch-log")
    return load_launches(read_table(spark, data_dir, "ods_base_log"), path)


def display_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored raw log's impressions into a typed, date-partitioned table and return it."""
    path = create_scratch_dir(spark, "display-log")
    return load_impressions(read_table(spark, data_dir, "ods_base_log"), path)


def new_visitor_fix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the stored raw log's new-visitor flags using event time."""
    return repair_new_visitor_flags(read_table(spark, data_dir, "ods_base_log"))
