"""Per-device clickstream analysis: entries, bounces, sessionization and impressions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from tallyhouse.functions.documents import get_array, get_nested_string, get_string
from tallyhouse.functions.numbers import difference
from tallyhouse.functions.times import to_millis
from tallyhouse.operators.logs import good_lines, is_launch, log_field
from tallyhouse.operators.ordered import ScanStep, last_before, next_value, ordered_scan
from tallyhouse.sources.scratch import materialize

VIEW_ORDER = ("ts", "seq")

# An entry is a bounce unless another page view in the same visit follows within this window.
BOUNCE_WINDOW = timedelta(seconds=10)

# Watermark delay for page views in each streaming job.
BOUNCE_DELAY = timedelta(seconds=2)
UNIQUE_VISIT_DELAY = timedelta(seconds=100)

# Inactivity timeout after which a device's session ends.
SESSION_GAP = timedelta(minutes=30)


def filter_valid_views(page_log: DataFrame) -> DataFrame:
    """Keep the page views that have a device ID and a timestamp."""
    return page_log.filter(col("mid").isNotNull() & col("ts").isNotNull())


def is_entry() -> Column:
    """Return whether a page view starts a visit, meaning it has no previous page."""
    return col("last_page_id").isNull() | (col("last_page_id") == "")


def next_view_struct() -> Column:
    """Return a struct of the page view fields needed to classify the preceding entry."""
    return struct("ts", is_entry().alias("is_entry"))


def classify_entry(next_view: Column, window: timedelta = BOUNCE_WINDOW) -> Column:
    """Classify an entry by its next view (see :func:`next_view_struct`). Null for non-entries.

    ``timeout``: no view followed within the window. ``match``: a new visit started within it. Both
    are bounces. ``stayed``: the visit continued.
    """
    timed_out = next_view.isNull() | (
        difference(next_view["ts"], col("ts")) >= to_millis(window)
    )
    outcome = (
        when(timed_out, "timeout")
        .when(next_view["is_entry"], "match")
        .otherwise("stayed")
    )
    return when(is_entry(), outcome)


def with_outcomes(
    views: DataFrame, window: timedelta = BOUNCE_WINDOW, keys: Sequence[str] = ("mid",)
) -> DataFrame:
    """Add each entry's ``outcome``, based on the device's next page view."""
    with_next = ordered_scan(
        views, keys, VIEW_ORDER, _next=next_value(next_view_struct())
    )
    return with_next.withColumn("outcome", classify_entry(col("_next"), window)).drop(
        "_next"
    )


def bounces(
    views: DataFrame, window: timedelta = BOUNCE_WINDOW, keys: Sequence[str] = ("mid",)
) -> DataFrame:
    """Return the bounced entries, with ``reason`` set to ``match`` or ``timeout``."""
    classified = with_outcomes(views, window, keys)
    return classified.filter(col("outcome") != "stayed").withColumnRenamed(
        "outcome", "reason"
    )


def with_visit_ids(views: DataFrame, **steps: ScanStep) -> DataFrame:
    """Add ``visit``, the ``seq`` of the visit's entry view, and a column for each of ``steps``.

    Views before a device's first entry have a null ``visit`` and count as a visit of their own.
    """
    entry_seq = when(is_entry(), col("seq"))
    scanned = ordered_scan(
        views, ["mid"], VIEW_ORDER, visit=last_before(entry_seq), **steps
    )
    return scanned.withColumn("visit", coalesce(entry_seq, "visit"))


def extract_impressions(
    lines: DataFrame, click_window: timedelta = SESSION_GAP
) -> DataFrame:
    """Return one row per product impression in the raw logs.

    ``clicked`` is true if the device's next view opens that product within ``click_window``.
    """
    record = col("record")

    def parse_display(item: Column) -> Column:
        return struct(
            *[get_nested_string(item, name).alias(name) for name in ("kind", "sku_id")]
        )

    views = (
        good_lines(lines)
        .filter(~is_launch())
        .select(
            "seq",
            *map(log_field, ("mid", "ts", "page_id", "channel")),
            get_string(record, "page.sku_id").alias("opened"),
            transform(get_array(record, "displays"), parse_display).alias("shown"),
        )
    )
    views = materialize(filter_valid_views(views), "shown-products")
    with_next = ordered_scan(
        views, ["mid"], VIEW_ORDER, following=next_value(struct("ts", "opened"))
    )
    impressions = with_next.select("*", posexplode("shown").alias("pos", "item"))
    clicked = (col("following.opened") == col("item.sku_id")) & (
        difference(col("following.ts"), col("ts")) <= to_millis(click_window)
    )
    return impressions.filter(col("item.sku_id").isNotNull()).select(
        "seq",
        "pos",
        "mid",
        "ts",
        "page_id",
        "channel",
        "item.kind",
        "item.sku_id",
        size("shown").alias("n_shown"),
        coalesce(clicked, lit(False)).alias("clicked"),
    )
