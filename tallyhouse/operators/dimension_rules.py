"""Apply dimension routing rules: create or evolve the tables, and upsert changes into them.

A rule's column list is matched case-sensitively against a change's field names. Table and column
names are stored in lowercase.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    lit,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform_keys,
    when,
)

from tallyhouse.functions.documents import text_fields
from tallyhouse.functions.naming import SAFE_NAME_PATTERN, lowercase_ascii
from tallyhouse.operators.routing import DIMENSION_SINK, filter_rule_fields
from tallyhouse.operators.rows import evaluate_once
from tallyhouse.schemas import CHANGE_FEED_SCHEMA
from tallyhouse.session import run_concurrently
from tallyhouse.sources.channels import Channel
from tallyhouse.sources.dimensions import Dimension, DimensionStore
from tallyhouse.sources.scratch import cached


def _parse_column_names(column_list: Column) -> Column:
    return regexp_extract_all(coalesce(column_list, lit("")), lit(SAFE_NAME_PATTERN), 0)


def _has_safe_names(entry_pattern: str) -> Column:
    is_table_safe = col("sink_table").rlike(rf"\A{SAFE_NAME_PATTERN}\z")
    are_columns_safe = coalesce("sink_columns", lit("")).rlike(
        rf"\A *+{entry_pattern} *(?:, *+{entry_pattern} *)*+\z"
    )
    return (is_table_safe & are_columns_safe).eqNullSafe(True)


def is_complete_definition() -> Column:
    """Return whether a rule's table and column names all consist of letters, digits and underscores."""
    return _has_safe_names(SAFE_NAME_PATTERN)


def is_writable_definition() -> Column:
    """Return whether a rule's names are safe and do not collide when lowercased.

    Blank entries in the column list are ignored.
    """
    column_list = col("sink_columns")
    original, lowercased = (
        array_distinct(_parse_column_names(c))
        for c in (column_list, lowercase_ascii(column_list))
    )
    return _has_safe_names(f"(?:{SAFE_NAME_PATTERN})?") & (
        size(original) == size(lowercased)
    )


def _key_column() -> Column:
    return coalesce("primary_key", lit("id"))


def create_or_evolve_tables(
    store: DimensionStore, rule_versions: DataFrame, is_valid: Column
) -> DataFrame:
    """Create or add columns to the table of each valid dimension rule, and return the invalid rules.

    Rules are first merged into one definition per table, with columns in order of first occurrence.
    """
    rules = rule_versions.filter(
        ~col("is_deleted") & (col("sink_type") == DIMENSION_SINK)
    )
    column_names = _parse_column_names(lowercase_ascii(col("sink_columns")))
    column_spec = struct(
        "seq", "place", "name", _key_column().alias("key"), "sink_extend"
    )
    tables = (
        rules.filter(is_valid)
        .select("*", posexplode_outer(column_names).alias("place", "name"))
        .groupBy(lowercase_ascii(col("sink_table")).alias("table"), "name")
        .agg(F.min(column_spec).alias("mention"))
        .groupBy("table")
        .agg(sort_array(collect_list("mention")))
    )
    for table, column_specs in tables.toLocalIterator():
        columns = tuple(
            column_spec.name for column_spec in column_specs if column_spec.name
        )
        store.ensure(
            Dimension(table, columns, column_specs[0].key, column_specs[0].sink_extend)
        )
    return rules.filter(~is_valid).drop("is_deleted")


def apply_routed_changes(
    store: DimensionStore, quarantine: Channel, routed: DataFrame, batch: str
) -> None:
    """Upsert the changes routed to dimensions, and quarantine those whose rule is invalid."""
    changes = _to_cell_changes(routed.filter(col("route") == "dimension"))

    def write_changes(table: str | None) -> None:
        table_changes = changes.filter(col("table").eqNullSafe(table))
        if table is None:
            quarantine.append(table_changes.select("rejected.*"), batch)
        else:
            store.upsert(store.definition(table), table_changes, batch)

    with cached(changes):
        # Safe to collect: at most one name per defined table.
        target_tables = changes.select("table").distinct().collect()
        run_concurrently(
            routed.sparkSession,
            [partial(write_changes, row.table) for row in target_tables],
        )


def _to_cell_changes(routed: DataFrame) -> DataFrame:
    """Map each change to ``table``, ``row_key`` and ``cells``, or ``rejected`` if its rule is invalid."""
    is_valid = col("is_valid")
    parsed = evaluate_once(
        routed,
        fields=text_fields(col("after_image")),
        is_valid=is_writable_definition(),
    )
    cells = transform_keys(
        filter_rule_fields(col("fields")), lambda name, _: lowercase_ascii(name)
    )
    changes = parsed.select(
        when(is_valid, lowercase_ascii(col("sink_table"))).alias("table"),
        col("fields")[_key_column()].alias("row_key"),
        "seq",
        when(is_valid, cells).alias("cells"),
        when(~is_valid, struct(*CHANGE_FEED_SCHEMA.names)).alias("rejected"),
    )
    return changes.filter(col("row_key").isNotNull() | col("table").isNull())
