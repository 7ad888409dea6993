"""Order headers, order lines and payments: decoding, joining and enriching."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, lpad, struct, timestamp_millis, when
from pyspark.sql.types import NumericType, StructType

from tallyhouse.functions.documents import text_fields
from tallyhouse.functions.numbers import as_integer
from tallyhouse.functions.times import (
    age_at,
    parse_time,
    utc_date,
    utc_hour,
    to_local_time,
)
from tallyhouse.operators.changes import image_columns
from tallyhouse.operators.joins import interval_join, lookup_dimension, skew_join
from tallyhouse.operators.rows import evaluate_once, latest_per_key
from tallyhouse.schemas import WIDE_ORDER_SCHEMA, WIDE_PAYMENT_SCHEMA

# Maximum creation time difference, in either direction, between an order line and its header.
LINE_JOIN_TOLERANCE = timedelta(seconds=2)

# Maximum time from an order to a matching payment.
PAYMENT_WINDOW = timedelta(minutes=30)

# Watermark delay for headers, lines and payments in the streaming jobs.
ORDER_DELAY = timedelta(seconds=2)

# Salt counts for (order lines, headers or payments). Hot keys are not known in advance, so
# streaming joins salt every order. Salting one side replicates the other.
STREAM_SALTS = (8, 1)

HEADER_COLUMNS = (
    "province_id",
    "order_status",
    "user_id",
    "total_amount",
    "activity_reduce_amount",
    "coupon_reduce_amount",
    "original_total_amount",
    "feight_fee",
    "create_time",
)

LINE_COLUMNS = (
    "sku_id",
    "order_price",
    "sku_num",
    "sku_name",
    "split_activity_amount",
    "split_coupon_amount",
    "split_total_amount",
)

# Wide table columns that downstream consumers expect but the order job does not populate.
_RESERVED_COLUMNS = ("split_feight_fee", "expire_time", "operate_time")


def validate_fact_times(facts: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Add ``create_ts`` in epoch milliseconds, and set ``problem`` to ``bad_time`` if it is null.

    ``time_zone`` is the time zone of the source database's timestamps.
    """
    timestamped = evaluate_once(
        facts, create_ts=parse_time(col("create_time"), time_zone)
    )
    return timestamped.withColumn(
        "problem", when(col("create_ts").isNull(), "bad_time")
    )


def decode_facts(
    messages: DataFrame,
    schema: StructType,
    column: str = "value",
    time_zone: str = "UTC",
) -> DataFrame:
    """Decode JSON facts into typed columns, adding ``create_ts`` and a ``problem`` error code.

    Numbers may be quoted. ``problem`` is ``not_object``, ``bad_number``, ``bad_time``, or null for
    valid rows.
    """
    fields = StructType([field for field in schema if field.name != "seq"])
    parsed = evaluate_once(messages, image=text_fields(col(column)))
    typed = evaluate_once(parsed, **dict(zip(fields.names, image_columns(fields))))
    cast_failures = [
        col("image")[field.name].isNotNull() & col(field.name).isNull()
        for field in fields
        if isinstance(field.dataType, NumericType)
    ]
    error_code = (
        when(col("image").isNull(), "not_object")
        .when(reduce(or_, cast_failures), "bad_number")
        .otherwise(col("problem"))
    )
    return (
        validate_fact_times(typed, time_zone)
        .withColumn("problem", error_code)
        .drop("image")
    )


def sound_facts(checked: DataFrame) -> DataFrame:
    """Keep the facts that passed validation or decoding, and drop the ``problem`` column."""
    return checked.filter(col("problem").isNull()).drop("problem")


def timed_facts(facts: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Keep stored facts with a valid timestamp, adding it as ``create_ts`` and ``event_time``."""
    valid_facts = sound_facts(validate_fact_times(facts.drop("create_ts"), time_zone))
    return valid_facts.withColumn("event_time", timestamp_millis("create_ts"))


def date_and_hour(time_zone: str = "UTC") -> list[Column]:
    """Derive the ``create_date`` and ``create_hour`` string columns from ``create_ts``."""
    local_ts = to_local_time(col("create_ts"), time_zone)
    return [
        utc_date(local_ts).cast("string").alias("create_date"),
        lpad(utc_hour(local_ts).cast("string"), 2, "0").alias("create_hour"),
    ]


def join_order_lines(
    headers: DataFrame,
    lines: DataFrame,
    tolerance: timedelta = LINE_JOIN_TOLERANCE,
    salts: Sequence[int] = (1, 1),
    time_zone: str = "UTC",
    crowded: Collection[int] | None = None,
) -> DataFrame:
    """Join each order's header and line rows whose event times differ by at most ``tolerance``."""
    line_side = lines.select(
        col("seq").alias("line_seq"),
        col("id").alias("detail_id"),
        "order_id",
        *LINE_COLUMNS,
        "event_time",
    )
    header_side = headers.select(
        col("seq").alias("header_seq"),
        col("id").alias("order_id"),
        *HEADER_COLUMNS,
        "create_ts",
        "event_time",
    )
    joined = interval_join(
        line_side,
        header_side,
        "order_id",
        -tolerance,
        tolerance,
        salts=salts,
        crowded=crowded,
    )
    return joined.select("*", *date_and_hour(time_zone)).drop("create_ts")


def join_latest_order_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Join the latest version of each line to the latest version of its header, ignoring time."""
    latest_headers = latest_per_key(headers, "id").select(
        col("id").alias("order_id"), *HEADER_COLUMNS
    )
    latest_lines = latest_per_key(lines, "id").select("order_id", *LINE_COLUMNS)
    return skew_join(latest_lines, latest_headers, ["order_id"])


def sku_foreign_keys() -> dict[str, Column]:
    """Return a SKU's product family (SPU), category and brand keys; non-integers become null."""
    return {name: as_integer(col(name)) for name in ("spu_id", "category3_id", "tm_id")}


def enrich_order_lines(
    order_lines: DataFrame,
    dimensions: Mapping[str, DataFrame],
    as_of: datetime,
    drop_misses: bool = False,
) -> DataFrame:
    """Enrich joined order lines with the user, province, SKU, SPU, category and brand dimensions.

    The last three are denormalized into the SKU dimension first, so the much larger order line
    table goes through three joins instead of six. User ages are computed at ``as_of``.
    """

    def join_dimension(
        df: DataFrame, name: str, key: str, **columns: Column | str
    ) -> DataFrame:
        return lookup_dimension(df, dimensions[name], key, columns, drop_misses)

    skus = dimensions["dim_sku_info"].withColumns(sku_foreign_keys())
    skus = join_dimension(skus, "dim_spu_info", "spu_id", spu_name="spu_name")
    skus = join_dimension(
        skus, "dim_base_category3", "category3_id", category3_name="name"
    )
    skus = join_dimension(skus, "dim_base_trademark", "tm_id", tm_name="tm_name")
    sku_cols = {name: name for name in skus.columns if name not in ("id", "sku_name")}

    wide = lookup_dimension(
        order_lines,
        skus,
        "sku_id",
        {**sku_cols, "listed": struct("sku_name")},
        drop_misses,
    )
    wide = join_dimension(
        wide,
        "dim_user_info",
        "user_id",
        user_gender="gender",
        user_age=age_at(col("birthday"), as_of),
    )
    wide = join_dimension(
        wide,
        "dim_base_province",
        "province_id",
        province_name="name",
        province_area_code="area_code",
        province_iso_code="iso_code",
        province_3166_2_code="iso_3166_2",
    )
    # A matched SKU's name overrides the name on the order line, even when it is null.
    dim_sku_name = when(col("listed").isNotNull(), col("listed.sku_name"))
    reserved = {
        name: lit(None).cast(WIDE_ORDER_SCHEMA[name].dataType)
        for name in _RESERVED_COLUMNS
    }
    wide = wide.withColumns(
        {"sku_name": dim_sku_name.otherwise(col("sku_name")), **reserved}
    )
    return wide.select(*WIDE_ORDER_SCHEMA.names)


def join_payments(
    payments: DataFrame,
    wide_orders: DataFrame,
    window: timedelta = PAYMENT_WINDOW,
    salts: Sequence[int] = (1, 1),
    also: Sequence[str] = (),
    crowded: Collection[int] | None = None,
) -> DataFrame:
    """Join each wide order line to the payments made within ``window`` after its order.

    ``user_id`` and ``total_amount`` come from the payment. The amount repeats on each line of an
    order, so revenue aggregations must use ``split_total_amount``. ``also`` lists extra payment
    columns to include.
    """
    order_side = wide_orders.withColumnRenamed("create_time", "order_create_time")
    payment_side = payments.select(
        col("id").alias("payment_id"),
        col("create_time").alias("payment_create_time"),
        "subject",
        "payment_type",
        "callback_time",
        "order_id",
        "user_id",
        "total_amount",
        "event_time",
        *also,
    )
    order_cols = [
        c
        for c in order_side.drop(*payment_side.columns).columns
        if c in WIDE_PAYMENT_SCHEMA.names
    ]
    order_side = order_side.select("order_id", *order_cols, "event_time")
    joined = interval_join(
        order_side,
        payment_side,
        "order_id",
        timedelta(0),
        window,
        salts=salts,
        crowded=crowded,
    )
    return joined.select(
        *[name for name in WIDE_PAYMENT_SCHEMA.names if name in joined.columns], *also
    )
