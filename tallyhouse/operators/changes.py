"""Change data capture (CDC) operators.

A CDC *record* has its source in ``topic`` (``server.database.table``), its operation in ``op``, and
the row's before and after *images* as JSON. Records with the same ``seq`` are duplicates.
All operators work on both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    get,
    inline,
    left,
    length,
    lit,
    map_from_arrays,
    regexp_extract_all,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import BooleanType, StructType

from tallyhouse.functions.documents import (
    is_object,
    get_nested_string,
    parse_document,
    get_string,
    text_fields,
    get_variant,
)
from tallyhouse.functions.numbers import try_cast_strict
from tallyhouse.operators.rows import evaluate_once
from tallyhouse.schemas import LONG, TEXT, TIMESTAMP, build_schema

# Debezium operation codes. Initial snapshot reads are treated as inserts.
CHANGE_TYPES = {"c": "insert", "r": "insert", "u": "update", "d": "delete"}
WRITE_OPS = ("c", "r", "u")

# Envelopes serialize missing and empty images identically, so a header distinguishes them.
CHANGE_MESSAGE = build_schema(
    seq=LONG, captured_at=TIMESTAMP, lacks_after=BooleanType(), value=TEXT
)

_TOPIC_PATTERN = r"\A([^.]*)\.([^.]*)\.([^.]*)\z"


def _extract_topic_part(index: int) -> Column:
    return get(regexp_extract_all("topic", lit(_TOPIC_PATTERN), index), 0)


def database_name() -> Column:
    """Return the source database, or null for heartbeats and other non-table topics."""
    return _extract_topic_part(2)


def table_name() -> Column:
    """Return the source table, or null for heartbeats and other non-table topics."""
    return _extract_topic_part(3)


def change_type() -> Column:
    """Map ``op`` to ``insert``, ``update`` or ``delete``, or to null if it is unknown."""
    type_by_op = map_from_arrays(
        lit(list(CHANGE_TYPES)), lit(list(CHANGE_TYPES.values()))
    )
    return type_by_op[col("op")]


def is_delete() -> Column:
    """Return whether the record is a delete."""
    return col("op") == "d"


def is_from_sources(sources: Iterable[str]) -> Column:
    """Return whether the record matches any source, given as ``database`` or ``database.table``."""

    def matches_source(source: str) -> Column:
        database, _, table = source.partition(".")
        matches_database = database_name().eqNullSafe(database)
        # The topic filters overlap with the exact database check, but allow Parquet predicate pushdown.
        topic = col("topic")
        return (
            topic.endswith(f".{source}") if table else topic.contains(f".{source}.")
        ) & matches_database

    return reduce(or_, map(matches_source, sources), lit(False))


def is_unreadable_message() -> Column:
    """Return whether the source message identifies no table. Its raw text is in ``after_image``."""
    return col("topic").isNull()


def filter_by_sources(feed: DataFrame, *sources: str) -> DataFrame:
    """Filter the feed to records from the given databases or tables."""
    return feed.filter(is_from_sources(sources))


def row_image() -> Column:
    """Return the before image for deletes and the after image for inserts and updates."""
    return when(is_delete(), col("before_image")).when(
        col("op").isin(*WRITE_OPS), col("after_image")
    )


def with_row_ids(records: DataFrame, key: str = "id") -> DataFrame:
    """Add ``image`` (the row as a string map) and ``row_id``, each null if it cannot be parsed."""
    parsed = evaluate_once(records, image=text_fields(row_image()))
    return parsed.withColumn("row_id", col("image")[key])


def keyed_changes(records: DataFrame, key: str = "id") -> DataFrame:
    """Add ``image`` and ``row_id``, dropping records without a primary key."""
    return with_row_ids(records, key).filter(col("row_id").isNotNull())


def image_columns(schema: StructType) -> list[Column]:
    """Extract typed columns from ``image``, with null for missing keys and failed casts."""
    return [
        try_cast_strict(col("image")[f.name], f.dataType).alias(f.name) for f in schema
    ]


def to_typed_changes(
    records: DataFrame, columns: StructType, key: str = "id"
) -> DataFrame:
    """Convert one table's changes to typed rows with ``row_id``, ``seq`` and ``is_deleted``."""
    return keyed_changes(records, key).select(
        "row_id", "seq", is_delete().alias("is_deleted"), *image_columns(columns)
    )


def retractions(records: DataFrame, columns: StructType, key: str = "id") -> DataFrame:
    """Convert one table's changes to add and retract rows. An update emits one of each."""

    def build_delta(is_add: bool, ops: tuple[str, ...], image_col: str) -> Column:
        fields = text_fields(when(col("op").isin(*ops), col(image_col)))
        return struct(lit(is_add).alias("is_add"), fields.alias("image"))

    deltas = array(
        build_delta(False, ("u", "d"), "before_image"),
        build_delta(True, WRITE_OPS, "after_image"),
    )
    exploded = records.select("seq", inline(deltas))
    return exploded.filter(col("image")[key].isNotNull()).select(
        "seq", "is_add", *image_columns(columns)
    )


def record_rejection_reason() -> Column:
    """Return the reason a record cannot be converted to an envelope, or null if it is valid."""

    def is_malformed(image_col: str) -> Column:
        return col(image_col).isNotNull() & ~is_object(col(image_col))

    return (
        when(is_unreadable_message(), "unreadable_message")
        .when(change_type().isNull(), "unknown_op")
        .when(is_malformed("before_image") | is_malformed("after_image"), "bad_image")
    )


def build_envelope(
    database: Column, table: Column, operation: Column, before: Column, after: Column
) -> Column:
    """Serialize a change as a JSON envelope. Images are embedded verbatim, or as ``{}`` if null."""
    metadata_json = to_json(
        struct(
            database.alias("database"),
            table.alias("tableName"),
            operation.alias("type"),
        )
    )
    return concat(
        left(metadata_json, length(metadata_json) - 1),
        lit(',"before":'),
        coalesce(before, lit("{}")),
        lit(',"after":'),
        coalesce(after, lit("{}")),
        lit("}"),
    )


def parse_envelopes(messages: DataFrame) -> DataFrame:
    """Replace each message's ``value`` with its five envelope fields and the changed row's id."""
    document = col("_document")
    operation = get_string(document, "type")
    row_id = when(operation == "delete", get_string(document, "before.id"))
    return evaluate_once(messages, _document=parse_document(col("value"))).select(
        *[name for name in messages.columns if name != "value"],
        get_string(document, "database").alias("database_name"),
        get_string(document, "tableName").alias("table_name"),
        operation.alias("change_type"),
        row_id.otherwise(get_string(document, "after.id")).alias("row_id"),
        get_string(document, "before").alias("before_json"),
        get_string(document, "after").alias("after_json"),
    )


def records_from_messages(messages: DataFrame) -> DataFrame:
    """Convert change messages to the CDC feed schema, so that any job can also read from a topic.

    A message is an envelope, or a Debezium change event with or without its schema. Any other text
    is kept as an unreadable message. Tombstones (null messages after a delete) are skipped.
    """

    def get_field(*paths: str) -> Column:
        return coalesce(*[get_nested_string(col("event"), path) for path in paths])

    op_by_type = map_from_arrays(
        lit(["insert", "update", "delete"]), lit(["c", "u", "d"])
    )
    database = get_field("database", "source.db")
    table = get_field("tableName", "source.table")
    document = col("document")
    parsed = evaluate_once(
        messages.dropna(subset="value"), document=parse_document(col("value"))
    )
    events = evaluate_once(
        evaluate_once(
            parsed,
            event=coalesce(get_variant(document, "payload"), get_variant(document)),
        ),
        topic=concat(lit("topic."), database, lit("."), table),
        op=coalesce(op_by_type[get_field("type")], get_field("op")),
    )
    after = when(col("lacks_after"), None).otherwise(get_field("after"))
    return events.select(
        "seq",
        "captured_at",
        "topic",
        when(~is_unreadable_message(), col("op")).alias("op"),
        get_field("before").alias("before_image"),
        when(is_unreadable_message(), col("value"))
        .otherwise(after)
        .alias("after_image"),
    )
