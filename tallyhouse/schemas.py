"""Schemas of the warehouse's feeds, facts, dimensions and wide tables.

Table names are prefixed by layer: ``ods`` is raw, ``dwd`` cleaned detail, ``dim`` a dimension and
``dwm`` derived detail. ``seq`` is a row's position in its stream and increases in arrival order.
The misspelling ``feight`` (freight) comes from the source database.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(16, 2)
MONEY_SUM = DecimalType(26, 2)


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by nullable ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def build_string_schema(*names: str) -> StructType:
    """Build a schema in which every column is a string."""
    return build_schema(**dict.fromkeys(names, TEXT))


RAW_LOG_SCHEMA = build_schema(seq=LONG, received_at=TIMESTAMP, line=TEXT)

CHANGE_FEED_SCHEMA = build_schema(
    seq=LONG,
    captured_at=TIMESTAMP,
    topic=TEXT,
    op=TEXT,
    before_image=TEXT,
    after_image=TEXT,
)

PAGE_VIEW_SCHEMA = build_schema(
    seq=LONG,
    mid=TEXT,
    is_new=TEXT,
    user_id=LONG,
    channel=TEXT,
    app_version=TEXT,
    province_id=LONG,
    page_id=TEXT,
    last_page_id=TEXT,
    sku_id=LONG,
    keyword=TEXT,
    dwell_ms=LONG,
    ts=LONG,
)

ORDER_HEADER_SCHEMA = build_schema(
    seq=LONG,
    id=LONG,
    province_id=LONG,
    order_status=TEXT,
    user_id=LONG,
    total_amount=MONEY,
    activity_reduce_amount=MONEY,
    coupon_reduce_amount=MONEY,
    original_total_amount=MONEY,
    feight_fee=MONEY,
    expire_time=TEXT,
    create_time=TEXT,
    operate_time=TEXT,
)

ORDER_LINE_SCHEMA = build_schema(
    seq=LONG,
    id=LONG,
    order_id=LONG,
    sku_id=LONG,
    order_price=MONEY,
    sku_num=LONG,
    sku_name=TEXT,
    create_time=TEXT,
    split_total_amount=MONEY,
    split_activity_amount=MONEY,
    split_coupon_amount=MONEY,
)

PAYMENT_SCHEMA = build_schema(
    seq=LONG,
    id=LONG,
    order_id=LONG,
    user_id=LONG,
    total_amount=MONEY,
    subject=TEXT,
    payment_type=TEXT,
    create_time=TEXT,
    callback_time=TEXT,
)

_WIDE_LINE_SCHEMA = build_schema(
    detail_id=LONG,
    order_id=LONG,
    sku_id=LONG,
    order_price=MONEY,
    sku_num=LONG,
    sku_name=TEXT,
    province_id=LONG,
    order_status=TEXT,
    user_id=LONG,
    total_amount=MONEY,
    activity_reduce_amount=MONEY,
    coupon_reduce_amount=MONEY,
    original_total_amount=MONEY,
    feight_fee=MONEY,
    split_feight_fee=MONEY,
    split_activity_amount=MONEY,
    split_coupon_amount=MONEY,
    split_total_amount=MONEY,
)

_WIDE_DIMENSIONS_SCHEMA = build_schema(
    province_name=TEXT,
    province_area_code=TEXT,
    province_iso_code=TEXT,
    province_3166_2_code=TEXT,
    user_age=INT,
    user_gender=TEXT,
    spu_id=LONG,
    tm_id=LONG,
    category3_id=LONG,
    spu_name=TEXT,
    tm_name=TEXT,
    category3_name=TEXT,
)

WIDE_ORDER_SCHEMA = build_schema(
    _WIDE_LINE_SCHEMA,
    build_string_schema(
        "expire_time", "create_time", "operate_time", "create_date", "create_hour"
    ),
    _WIDE_DIMENSIONS_SCHEMA,
)

WIDE_PAYMENT_SCHEMA = build_schema(
    build_schema(payment_id=LONG),
    build_string_schema(
        "subject", "payment_type", "payment_create_time", "callback_time"
    ),
    _WIDE_LINE_SCHEMA,
    build_string_schema("order_create_time"),
    _WIDE_DIMENSIONS_SCHEMA,
)

DIMENSION_SCHEMAS = {
    "dim_user_info": build_string_schema("id", "gender", "birthday"),
    "dim_base_province": build_string_schema(
        "id", "name", "area_code", "iso_code", "iso_3166_2"
    ),
    "dim_sku_info": build_string_schema(
        "id", "sku_name", "category3_id", "spu_id", "tm_id"
    ),
    "dim_spu_info": build_string_schema("id", "spu_name"),
    "dim_base_category3": build_string_schema("id", "name"),
    "dim_base_trademark": build_string_schema("id", "tm_name"),
}

TABLE_SCHEMAS = {
    "ods_base_log": RAW_LOG_SCHEMA,
    "cdc_feed": CHANGE_FEED_SCHEMA,
    "dwd_page_log": PAGE_VIEW_SCHEMA,
    "dwd_order_info": ORDER_HEADER_SCHEMA,
    "dwd_order_detail": ORDER_LINE_SCHEMA,
    "dwd_payment_info": PAYMENT_SCHEMA,
    **DIMENSION_SCHEMAS,
}
