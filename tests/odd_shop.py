"""Test data with ties, boundary timestamps, skewed keys, duplicates, nulls and malformed JSON.

All rows are synthetic, including the corrupted text.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.schemas import TABLE_SCHEMAS

# Midnight UTC on 2024-03-10, the day daylight saving time starts in New York.
BASE_TIME_MS = 1_710_028_800_000
SECOND = 1_000
MINUTE = 60_000
HOUR = 3_600_000
DAY = 86_400_000

PAGES = [
    "home",
    "product",
    "product",
    "cart",
    "checkout",
    "payment",
    "search",
    "?",
    None,
]


def ms_to_datetime(ms: int) -> datetime:
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(milliseconds=ms)


def format_timestamp(ms: int) -> str:
    return ms_to_datetime(ms).strftime("%Y-%m-%d %H:%M:%S")


def view(
    seq: int, ts: int | None, mid: str | None = "a", entry: bool = True, **fields
) -> dict:
    return {
        "seq": seq,
        "mid": mid,
        "ts": ts,
        "last_page_id": None if entry else "home",
        **fields,
    }


def make_log_row(seq: int, line: dict | str | None, at: int = BASE_TIME_MS) -> dict:
    text = json.dumps(line) if isinstance(line, dict) else line
    return {"seq": seq, "received_at": ms_to_datetime(at), "line": text}


def change(
    seq: int,
    table: str,
    op: str | None,
    after=None,
    before=None,
    at: int = BASE_TIME_MS,
) -> dict:
    images = [
        json.dumps(image) if isinstance(image, dict) else image
        for image in (before, after)
    ]
    return {
        "seq": seq,
        "captured_at": ms_to_datetime(at),
        "topic": table if "." in table else f"db1.shop.{table}",
        "op": op,
        "before_image": images[0],
        "after_image": images[1],
    }


def rule(
    seq: int,
    table: str,
    change_type: str,
    sink: str,
    target: str,
    columns=None,
    op="c",
    **fields,
):
    image = {
        "source_table": table,
        "operate_type": change_type,
        "sink_type": sink,
        "sink_table": target,
        "sink_columns": columns,
        **fields,
    }
    images = {"before": image} if op == "d" else {"after": image}
    return change(seq, "db1.shop_config.table_process", op, **images)


def fact(seq: int, row_id: int, at: int, **fields) -> dict:
    return {"seq": seq, "id": row_id, "create_time": format_timestamp(at), **fields}


def to_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def to_dataframe(spark: SparkSession, rows: list[dict], table: str) -> DataFrame:
    return spark.createDataFrame(
        to_arrow_table(rows, TABLE_SCHEMAS[table]), TABLE_SCHEMAS[table]
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write each table to Parquet with its rows shuffled. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        rows = list(tables.get(name, []))
        Random(0).shuffle(rows)
        pq.write_table(to_arrow_table(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def _add_sequence_numbers(rows: list[dict]) -> list[dict]:
    return [{**row, "seq": 7 * index - 20} for index, row in enumerate(rows)]


def page_views() -> list[dict]:
    choice = Random(1).choice
    rows, event_ms = [], BASE_TIME_MS - 9 * DAY
    for _ in range(120):
        event_ms += choice([SECOND, MINUTE, 30 * MINUTE, 5 * HOUR, DAY])
        mid = choice(["hot", "hot", "hot", "a", "A", "a ", "", "设备", None])
        channel = choice(["web", "Web", "ads", "", None])
        for step in range(choice([1, 2, 4, 9])):
            event_ms += choice(
                [0, 1, 2000, 9999, 10_000, 10_001, 30 * MINUTE, 30 * MINUTE + 1]
            )
            rows.append(
                {
                    "mid": mid,
                    "is_new": choice(["0", "1", None]),
                    "user_id": choice([1, 1, 2, 3, 2**40, None]),
                    "channel": channel,
                    "app_version": choice(["1.0", "2.0", None]),
                    "province_id": choice([1, 2, 99, None]),
                    "page_id": choice(PAGES),
                    "last_page_id": choice(
                        [None, "", "home"] if step == 0 else ["home", " ", ""]
                    ),
                    "sku_id": choice([1, 1, 2, 3, 4, 5, 6, 7, 99, None]),
                    "keyword": choice(["Tea  tea\tPOT", "Élan\r\n茶", " ", "", None]),
                    "dwell_ms": choice([0, 5, 800, -3, None]),
                    "ts": choice(
                        [event_ms] * 12 + [event_ms - 2001, event_ms - 2 * DAY, None]
                    ),
                }
            )
    funnel = ["cart", "product", "checkout", "cart", "checkout", "payment"]
    rows += [view(0, BASE_TIME_MS, "buyer", False, page_id=page) for page in funnel]
    rows += [
        view(0, ts, "reset", page_id="product", sku_id=1) for ts in (-DAY - 1, -1, 0, 1)
    ]
    rows += [
        view(0, BASE_TIME_MS + h * HOUR - offset_ms, "nyc")
        for h in (5, 28, 29)
        for offset_ms in (0, 1)
    ]
    rows += [
        view(0, BASE_TIME_MS + 2069 * i, "just-too-slow", False) for i in range(30)
    ]
    rows += [
        view(0, BASE_TIME_MS + 30 * SECOND + 2068 * i, "crawler", False)
        for i in range(30)
    ]
    rows += [view(0, BASE_TIME_MS, "hot", user_id=1, page_id="home")] * 250
    return _add_sequence_numbers(rows)


def make_log_rows() -> list[dict]:
    choice = Random(2).choice
    rows = []
    for index, row in enumerate(page_views()[:-200]):
        common = {
            name: row.get(name) for name in ("mid", "user_id", "channel", "app_version")
        }
        common["is_new"] = choice(["1", 1, "0", 0, "yes", None])
        common["province_id"] = choice([3, "3", " 3", "n/a", 2.5, True, None])
        page = {
            name: row.get(name)
            for name in ("page_id", "last_page_id", "sku_id", "keyword")
        }
        displays = [
            {"kind": "ad", "sku_id": 1},
            {"sku_id": "2", "page_id": "own"},
            {"theme": "x"},
            7,
        ]
        line = {
            "common": common,
            "page": choice([page] * 9 + [None, "home"]),
            "ts": choice([row["ts"]] * 9 + [str(row["ts"]), "soon"]),
            "start": choice(
                [None] * 6 + ["", {}, {"load_ms": 12}, {"load_ms": "30"}, False]
            ),
            "displays": choice([None, [], "none", displays, displays[:1] * 2]),
            "err": choice([None] * 4 + [{"code": 1, "msg": 'say "hi"\n😀'}, "oops"]),
            "Unknown Key": {"deep": {"deeper": [1, None]}},
        }
        line = {
            key: value
            for key, value in line.items()
            if value is not None or choice([0, 1])
        }
        text = json.dumps(
            line, ensure_ascii=choice([True, False]), sort_keys=choice([True, False])
        )
        rows.append(
            make_log_row(
                0,
                choice(["", " "]) + text,
                BASE_TIME_MS - 12 * DAY + index * 10 * MINUTE,
            )
        )
    malformed = [
        None,
        "",
        " \t",
        "{bad",
        "[1]",
        "null",
        "7",
        '"text"',
        "{}",
        '{"common":{"mid":"a"',
    ]
    malformed += [
        '{"common":"a"}',
        '{"Common":{"mid":"a"}}',
        '[{"common":{"mid":"a"}}]',
    ]
    escaped = ['{"common":{"mid":"escaped","is\\u005fnew":"\\u0031"}}'] * 2
    return _add_sequence_numbers(
        rows + [make_log_row(0, text) for text in malformed + escaped]
    )


def make_order_tables() -> dict[str, list[dict]]:
    choice = Random(3).choice
    amounts = [
        Decimal(text) for text in ("0.00", "0.01", "10.00", "33.33", "-5.00")
    ] + [None]

    def sample_create_time(at: int) -> str | None:
        invalid_times = [
            None,
            "",
            "2024-13-01 00:00:00",
            "2024-02-30 00:00:00",
            "2024-3-1 1:00:00",
        ]
        return choice(
            [format_timestamp(at)] * 12 + [f"{at + 1:013d}", choice(invalid_times)]
        )

    headers, lines, payments = [], [], []
    for order in range(1, 61):
        at = choice(
            [0, BASE_TIME_MS - SECOND, BASE_TIME_MS + 5 * DAY]
            + [BASE_TIME_MS - 9 * DAY + order * 5 * HOUR] * 12
        )
        order_id = choice([1, order + 2**33, order + 2**33])
        user_id = choice([1, 1, 2, 3, 4, 5, 9, None])
        for _ in range(choice([0, 1, 1, 1, 2, 3])):
            amount_columns = [
                name
                for name in TABLE_SCHEMAS["dwd_order_info"].names
                if "amount" in name
            ]
            headers.append(
                {
                    "id": order_id,
                    "user_id": user_id,
                    "province_id": choice([1, 2, 99, None]),
                    "order_status": choice(["created", "", None]),
                    "feight_fee": choice(amounts + [Decimal("99999999999999.99")]),
                    "create_time": sample_create_time(at),
                    **{name: choice(amounts) for name in amount_columns},
                }
            )
        for _ in range(choice([0, 1, 4, 8])):
            amount_columns = [
                name
                for name in TABLE_SCHEMAS["dwd_order_detail"].names
                if "amount" in name
            ]
            lines.append(
                {
                    "id": order * 100 + choice(range(9)),
                    "order_id": choice([order_id] * 15 + [None]),
                    "sku_id": choice([1, 1, 2, 2, 3, 3, 4, 5, 6, 99, None]),
                    "sku_num": choice([1, 3, None]),
                    "sku_name": choice(["as ordered", "", None]),
                    "create_time": sample_create_time(
                        at + choice([0, 0, 0, -2000, 2000, 3000, -3000])
                    ),
                    **{
                        name: choice(amounts)
                        for name in ("order_price", *amount_columns)
                    },
                }
            )
        for _ in range(choice([0, 1, 1, 2])):
            payments.append(
                {
                    "id": order * 10 + choice([0, 1]),
                    "order_id": choice([order_id] * 9 + [None]),
                    "user_id": choice([user_id, 2, None]),
                    "total_amount": choice(amounts + [Decimal("12345678901234.56")]),
                    "subject": choice(['a "b"\n茶', "", None]),
                    "create_time": sample_create_time(
                        at + SECOND * choice([-1, 0, 600, 1800, 1801])
                    ),
                }
            )
    tables = {
        "dwd_order_info": headers,
        "dwd_order_detail": lines,
        "dwd_payment_info": payments,
    }
    return {name: _add_sequence_numbers(rows) for name, rows in tables.items()}


def make_cdc_feed() -> list[dict]:
    choice = Random(4).choice
    names = ["O'Neil", "茶 ", "", None]
    times = [format_timestamp(BASE_TIME_MS)] * 6 + [
        format_timestamp(BASE_TIME_MS + 3000),
        BASE_TIME_MS + 1,
        "2024-02-30 00:00:00",
        None,
    ]
    values_by_table = {
        "user_info": {
            "gender": ["F", "M", None],
            "birthday": ["2000-01-01"],
            "user_level": [1, 2],
        },
        "sku_info": {
            "sku_name": names[:2],
            "category3_id": [1, 1, "n/a"],
            "tm_id": [1],
            "price": [12.5, "3.005", "n/a"],
        },
        "spu_info": {"spu_name": names},
        "base_trademark": {
            "tm_name": names,
            "logo_url": ["x.png", None],
            "active": [True, False],
        },
        "order_info": {
            "order_status": ["created", "paid", "Paid", "refunded", None],
            "province_id": [1, "2", None],
            "user_id": [1, 2, 3, "n/a"],
            "total_amount": [10, "7.125", -1.5, None],
            "create_time": times,
        },
        "order_detail": {
            "order_id": [1, 2],
            "sku_id": [1, 2, 2**70],
            "create_time": times,
        },
        "payment_info": {
            "order_id": [1, 2],
            "total_amount": [5, "free"],
            "create_time": times,
        },
        "db1.shop_test.user_info": {"gender": ["X"]},
        "db2.shop.user_info": {"gender": ["f"]},
        "db1.Shop.user_info": {"gender": ["X"]},
    }
    rules = [
        rule(
            0,
            "user_info",
            "insert",
            "hbase",
            "dim_user_info",
            "id,gender, birthday",
            op="r",
        ),
        rule(0, "order_info", "insert", "kafka", "dwd_order_info", "id"),
        rule(0, "order_detail", "insert", "kafka", "dwd_order_detail"),
        rule(0, "payment_info", "insert", "kafka", "dwd_payment_info"),
        rule(0, "user_info", "update", "hbase", "dim_user_info", "id,gender"),
        rule(
            0,
            "spu_info",
            "update",
            "hbase",
            "dim_by_name",
            "id",
            primary_key="spu_name",
        ),
        rule(
            0, "sku_info", "insert", "hbase", "dim_sku_info", "id,sku_name,tm_id,price"
        ),
        rule(0, "spu_info", "insert", "clickhouse", "elsewhere"),
        rule(0, "base_trademark", "insert", "hbase", "dim brand's", "id,tm_name"),
        rule(0, "base_trademark", "update", "kafka", "../outside"),
        rule(0, "user_info", "update", "hbase", "dim_user_info", op="d"),
        change(0, "db1.shop_config.table_process", "c", '{"source_table":"sku_'),
        rule(
            0,
            "user_info",
            "update",
            "hbase",
            "dim_user_info",
            "id,user_level,gender,birthday",
        ),
    ]
    rows, latest_images = [], {}
    for index in range(650):
        if index % 40 == 0 and rules:
            rows.append(rules.pop(0))
        table, row_id = choice(list(values_by_table)), choice(
            [1, 1, 1, 2, 3, "4", 5, 6, None]
        )
        fields = {
            name: choice(options)
            for name, options in values_by_table[table].items()
            if choice(range(8))
        }
        op = choice(["c", "c", "r", "u", "u", "u", "d", "t", None])
        after = {"id": row_id, **fields}
        previous_image = latest_images.get((table, row_id), {"id": row_id})
        equivalent_image = {"ghost": None, **dict(reversed(previous_image.items()))}
        before = choice(
            [previous_image] * 5 + [equivalent_image, {"id": row_id}, None, '{"id":']
        )
        latest_images[table, row_id] = after
        after = (
            None
            if op == "d"
            else choice([after] * 15 + [None, "[1]", json.dumps(after)[:-1]])
        )
        at = BASE_TIME_MS - 9 * DAY + choice([index // 10, index // 10, 0]) * 5 * HOUR
        rows.append(
            change(0, table, op, after, before if op in ("u", "d") else None, at)
        )
    rows += [
        change(
            0,
            "order_info",
            "c",
            {"id": 1, "user_id": "1", "create_time": format_timestamp(BASE_TIME_MS)},
        ),
        change(
            0,
            "order_detail",
            "c",
            {"id": 9, "order_id": 1, "sku_id": 1, "create_time": BASE_TIME_MS},
        ),
        change(
            0,
            "payment_info",
            "c",
            {"id": 9, "order_id": 1, "create_time": BASE_TIME_MS + MINUTE},
        ),
        change(0, "heartbeat.db1", None),
        change(0, "db1.shop", "c", {"id": 1}),
        change(0, "user_info", "d", before={"id": 2}),
        change(0, "user_info", "d", before={"id": "never seen"}),
        change(
            0, "ledger", "c", '{"id":1,"a":12.50,"b":3.00,"c":12345678901234567.89}'
        ),
        change(
            0,
            "ledger",
            "u",
            '{"id":1,"a":12.5,"b":"3.00","c":12345678901234567.880}',
            '{"id":1,"a":12.5,"b":3,"c":12345678901234567.89}',
        ),
    ]
    rows = _add_sequence_numbers(rows)
    return rows + rows[::9] + [rows[5]] * 200


def dimensions() -> dict[str, list[dict]]:
    rows = {
        "dim_user_info": [
            ("1", "F", "2000-01-01"),
            ("2", "M", "1984-03-25 00:00:01"),
            ("3", "", "2026-01-01"),
            ("4", None, "0000-00-00"),
            ("5", "f", "0946684800000"),
            ("09", "M", "unknown"),
        ],
        "dim_base_province": [
            ("1", "North ", "010", None, "N-1"),
            ("2", None, "", "S", "S-2"),
        ],
        "dim_sku_info": [
            ("1", "kettle", "1", "1", "1"),
            ("2", None, "1", "n/a", "2"),
            ("3", "茶", "2", "", "9"),
            ("4", "padded ids", "2 ", " 1", "1.0"),
            ("5", "leading zero", "07", "01", None),
            ("06", "never found", "1", "1", "1"),
        ],
        "dim_spu_info": [("1", "kettles"), ("2", None)],
        "dim_base_category3": [("1", "same"), ("2", "same")],
        "dim_base_trademark": [("1", "O'Neil"), ("2", "old name"), ("x", None)],
    }
    return {
        name: [dict(zip(TABLE_SCHEMAS[name].names, row)) for row in rows[name]]
        for name in rows
    }


def make_all_tables() -> dict[str, list[dict]]:
    feeds = {
        "ods_base_log": make_log_rows(),
        "cdc_feed": make_cdc_feed(),
        "dwd_page_log": page_views(),
    }
    return {**feeds, **make_order_tables(), **dimensions()}
