"""Reconcile the CDC feed against a written warehouse to detect silent data loss.

Each record's expected destination is recomputed from the feed, in batch and without any streaming
state. The written topics, quarantines and wide tables are read but never modified.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    explode,
    lit,
    min_by,
    struct,
    unix_millis,
    when,
)
from pyspark.sql.types import StructType

from tallyhouse.functions.documents import is_object
from tallyhouse.functions.times import utc_date
from tallyhouse.operators.changes import is_from_sources, record_rejection_reason
from tallyhouse.operators.dimension_rules import is_writable_definition
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.orders import (
    HEADER_COLUMNS,
    LINE_COLUMNS,
    decode_facts,
    join_order_lines,
    join_payments,
    sound_facts,
    timed_facts,
)
from tallyhouse.operators.routing import (
    SHOP_DATABASE,
    route_changes,
    parse_rule_versions,
    filter_upserts,
)
from tallyhouse.operators.rows import evaluate_once, union_all
from tallyhouse.schemas import (
    CHANGE_FEED_SCHEMA,
    LONG,
    ORDER_HEADER_SCHEMA,
    ORDER_LINE_SCHEMA,
    PAYMENT_SCHEMA,
    WIDE_ORDER_SCHEMA,
    WIDE_PAYMENT_SCHEMA,
    build_schema,
)
from tallyhouse.sources.channels import ParquetFolder, open_record_channel
from tallyhouse.sources.files import SharedPath
from tallyhouse.sources.scratch import materialize, create_scratch_dir
from tallyhouse.sources.tables import create_empty_df, read_table, table_path
from tallyhouse.streaming.changes.ingest import CHANGE_TOPIC
from tallyhouse.streaming.changes.router import (
    DIMENSION_CHANGES_TOPIC,
    destination_topic,
)
from tallyhouse.streaming.orders.wide import WIDE_ORDERS_TABLE, WIDE_PAYMENTS_TABLE
from tallyhouse.streaming.warehouse import FACT_TOPICS, rebuild_in_scratch

# In order of precedence: a record's outcome is the first of these that any layer assigns to it.
RECORD_OUTCOMES = (
    "lost",
    "dirty",
    "joined",
    "unmatched",
    "fact",
    "dimension",
    "unrouted",
    "quarantined",
    "dropped",
    "ignored",
)

# The quarantine name and schema of each fact topic.
_FACT_SCHEMAS = {
    "order_headers": ORDER_HEADER_SCHEMA,
    "order_lines": ORDER_LINE_SCHEMA,
    "payments": PAYMENT_SCHEMA,
}

# Wide rows are matched on their fact columns only, ignoring the dimension columns.
_ORDER_FACT_COLUMNS = [
    "detail_id",
    "order_id",
    *HEADER_COLUMNS,
    *sorted({*LINE_COLUMNS} - {"sku_name"}),
]
_PAYMENT_FACT_COLUMNS = [
    *("payment_id", "subject", "payment_type", "payment_create_time", "callback_time"),
    *(
        "order_create_time" if name == "create_time" else name
        for name in _ORDER_FACT_COLUMNS
    ),
]


def audit_records(
    feed: DataFrame, warehouse: str, lost_path: str, time_zone: str = "UTC"
) -> DataFrame:
    """Count the feed's records and duplicates by UTC day, topic and outcome in ``warehouse``.

    Lost records are also written unchanged to a new table at ``lost_path`` for replay. If one of
    several wide rows with identical facts is missing, all their source records count as lost.
    """
    records = materialize(
        feed.groupBy(*CHANGE_FEED_SCHEMA.names).count(), "audited-records"
    )
    routed = route_changes(
        filter_upserts(records), materialize(parse_rule_versions(records), "rules")
    )
    routed = materialize(routed.filter(is_object(col("after_image"))), "routed-records")

    def decode_topic(topic: str, name: str) -> DataFrame:
        topic_records = routed.filter(
            (col("route") == "fact") & (col("sink_table") == topic)
        )
        messages = topic_records.select("seq", col("after_image").alias("value"))
        decoded = decode_facts(messages, _FACT_SCHEMAS[name], time_zone=time_zone)
        return materialize(decoded.drop("value"), name)

    facts = {
        name: decode_topic(topic, name)
        for topic, name in zip(FACT_TOPICS, _FACT_SCHEMAS, strict=True)
    }
    expected = materialize(
        _get_expected_messages(records, routed, facts), "due-messages"
    )
    layer_outcomes = union_all(
        [
            expected.drop("output"),
            _find_missing_messages(expected.dropna(), warehouse),
            _audit_wide_tables(*map(sound_facts, facts.values()), warehouse, time_zone),
        ]
    )
    precedence = array_position(lit(list(RECORD_OUTCOMES)), col("fate"))
    outcomes = layer_outcomes.groupBy("seq").agg(
        min_by("fate", precedence).alias("fate")
    )
    audited = records.join(materialize(outcomes, "fates"), "seq")
    audited.filter(col("fate") == "lost").select(
        *CHANGE_FEED_SCHEMA.names
    ).write.parquet(lost_path)
    return audited.groupBy(
        utc_date(unix_millis("captured_at")).alias("dt"), "topic", "fate"
    ).agg(count("*").alias("n_records"), F.sum(col("count") - 1).alias("n_repeats"))


def _get_expected_messages(
    records: DataFrame, routed: DataFrame, facts: dict[str, DataFrame]
) -> DataFrame:
    """Return each record's outcome (``fate``) and expected ``output`` at every layer it reaches."""

    def select_expected(
        df: DataFrame, outcome: Column | str, output: Column | str
    ) -> DataFrame:
        return df.select("seq", lit(outcome).alias("fate"), lit(output).alias("output"))

    is_shop = is_from_sources([SHOP_DATABASE])
    is_invalid = col("problem").isNotNull()
    is_rejected = (col("route") == "dimension") & ~is_writable_definition()
    return union_all(
        [
            select_expected(
                evaluate_once(
                    records, problem=when(is_shop, record_rejection_reason())
                ),
                when(is_invalid, "quarantined")
                .when(is_shop, "dropped")
                .otherwise("ignored"),
                when(is_invalid, "quarantine_change_ingest").when(
                    is_shop, CHANGE_TOPIC
                ),
            ),
            select_expected(routed, col("route"), destination_topic()),
            select_expected(
                routed.filter(is_rejected),
                "dimension",
                f"quarantine_{DIMENSION_CHANGES_TOPIC}",
            ),
            *(
                select_expected(
                    decoded,
                    when(is_invalid, "dirty").otherwise("unmatched"),
                    when(is_invalid, f"quarantine_{name}"),
                )
                for name, decoded in facts.items()
            ),
        ]
    )


def _find_missing_messages(expected: DataFrame, warehouse: str) -> DataFrame:
    # Safe to collect: at most one output name per rule, plus a few fixed ones.
    outputs = {
        CHANGE_TOPIC,
        *(row.output for row in expected.select("output").distinct().collect()),
    }
    seq_schema = build_schema(seq=LONG)
    actual = union_all(
        _read_output(expected.sparkSession, warehouse, name, seq_schema).withColumn(
            "output", lit(name)
        )
        for name in outputs
    )
    return expected.join(actual, ["seq", "output"], "anti").select(
        "seq", lit("lost").alias("fate")
    )


def _audit_wide_tables(
    headers: DataFrame,
    lines: DataFrame,
    payments: DataFrame,
    warehouse: str,
    time_zone: str,
) -> DataFrame:
    """Return the outcome (``fate``) of each fact that is expected in a wide table."""
    spark = headers.sparkSession
    headers, lines, payments = (
        timed_facts(df, time_zone) for df in (headers, lines, payments)
    )
    expected_orders = materialize(
        join_order_lines(headers, lines, time_zone=time_zone), "due-orders"
    )
    expected_payments = materialize(
        join_payments(payments, expected_orders, also=["seq"]), "due-payments"
    )
    wide_orders = _read_output(spark, warehouse, WIDE_ORDERS_TABLE, WIDE_ORDER_SCHEMA)
    wide_payments = _read_output(
        spark, warehouse, WIDE_PAYMENTS_TABLE, WIDE_PAYMENT_SCHEMA
    )
    return _reconcile_rows(
        expected_orders, wide_orders, _ORDER_FACT_COLUMNS, ["header_seq", "line_seq"]
    ).union(
        _reconcile_rows(
            expected_payments, wide_payments, _PAYMENT_FACT_COLUMNS, ["seq"]
        )
    )


def _reconcile_rows(
    expected: DataFrame,
    actual: DataFrame,
    columns: Sequence[str],
    seq_columns: Sequence[str],
) -> DataFrame:
    row = struct(*columns).alias("row")
    signed_counts = expected.select(row, lit(1).alias("n")).union(
        actual.select(row, lit(-1))
    )
    outcome = when(F.sum("n") > 0, "lost").otherwise("joined").alias("fate")
    source_seqs = expected.select(row, explode(array(*seq_columns)).alias("seq"))
    return skew_join(
        source_seqs, signed_counts.groupBy("row").agg(outcome), ["row"]
    ).drop("row")


def _read_output(
    spark: SparkSession, warehouse: str, name: str, schema: StructType
) -> DataFrame:
    """Read an output, returning an empty DataFrame if its directory does not exist."""
    channel = open_record_channel(warehouse, name)
    if (
        isinstance(channel, ParquetFolder)
        and not SharedPath(spark, channel.path).exists()
    ):
        return create_empty_df(spark, schema)
    return channel.read(spark, schema)


def warehouse_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse from the stored CDC feed and audit the outcome of every record."""
    warehouse = rebuild_in_scratch(spark, table_path(data_dir, "cdc_feed"))
    lost_path = f"{create_scratch_dir(spark, 'record-audit')}/lost"
    return audit_records(read_table(spark, data_dir, "cdc_feed"), warehouse, lost_path)
