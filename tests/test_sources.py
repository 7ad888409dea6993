from __future__ import annotations

import subprocess
import sys
import uuid
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    encode,
    lit,
    map_from_arrays,
    timestamp_micros,
    timestamp_millis,
    unix_millis,
)

from tallyhouse.operators.rows import latest_per_key
from tallyhouse.schemas import (
    LONG,
    MONEY,
    TEXT,
    TIMESTAMP,
    WIDE_PAYMENT_SCHEMA,
    build_schema,
    build_string_schema,
)
from tallyhouse.sources import channels
from tallyhouse.sources.channels import (
    MESSAGE_SCHEMA,
    FolderTopic,
    KafkaTopic,
    ParquetFolder,
)
from tallyhouse.sources.console import print_batch
from tallyhouse.sources.dimensions import Dimension, DimensionStore, read_dimension
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.scratch import materialize, create_scratch_dir
from tallyhouse.sources.tables import create_empty_df, create_local_df
from tests.compare import collect_sorted_rows
from tests.odd_shop import BASE_TIME_MS

ID_SCHEMA = build_schema(id=LONG)


def test_parquet_folder_append_is_idempotent_per_batch(spark, tmp_path):
    folder = ParquetFolder(str(tmp_path))
    folder.append(spark.range(2), "first")
    files_before = sorted(tmp_path.rglob("*"))
    folder.append(spark.range(2), "first")
    assert sorted(tmp_path.rglob("*")) == files_before
    folder.append(spark.range(1), "second")
    assert collect_sorted_rows(folder.read(spark, ID_SCHEMA)) == [(0,), (0,), (1,)]


def test_empty_batch_leaves_no_files(spark, tmp_path):
    ParquetFolder(str(tmp_path)).append(
        create_empty_df(spark, WIDE_PAYMENT_SCHEMA), "first"
    )
    assert not list(tmp_path.iterdir())


def test_failed_batch_commits_no_output(spark, tmp_path):
    failing_df = spark.range(4).filter(assert_true(col("id") < 3, "disk full").isNull())
    with pytest.raises(Exception, match="disk full"):
        ParquetFolder(str(tmp_path)).append(failing_df, "first")
    assert not [path for path in tmp_path.iterdir() if not path.name.startswith("_")]


def test_folder_topic_round_trips_typed_rows_as_json(spark, tmp_path):
    schema = build_schema(seq=LONG, amount=MONEY, note=TEXT)
    rows = [(1, Decimal("99999999999999.99"), ""), (2, None, '"茶"\n')]
    topic = FolderTopic(str(tmp_path))
    topic.append(create_local_df(spark, rows, schema), "first")
    assert collect_sorted_rows(topic.read(spark, schema)) == rows
    assert collect_sorted_rows(topic.read(spark))[1] == (
        2,
        '{"seq":2,"note":"\\"茶\\"\\n"}',
    )


def test_publish_by_topic_routes_messages_without_duplicates_on_retry(spark, tmp_path):
    rows = [(1, "x", "a"), (2, None, "b.1-2")]
    messages = create_local_df(spark, rows, build_schema(MESSAGE_SCHEMA, _topic=TEXT))
    # Simulate a partial failure: the first attempt publishes to only one topic.
    channels.publish_by_topic(messages.filter("seq = 1"), str(tmp_path), "first")
    channels.publish_by_topic(messages, str(tmp_path), "first")
    for seq, value, topic_name in rows:
        assert collect_sorted_rows(
            channels.open_topic(str(tmp_path), topic_name).read(spark)
        ) == [(seq, value)]


def test_addresses_resolve_to_channels():
    assert channels.open_source("kafka://a:1,b:2/logs") == KafkaTopic("a:1,b:2", "logs")
    assert channels.open_record_channel("kafka://a:1", "wide") == KafkaTopic(
        "a:1", "wide"
    )
    assert channels.open_source("topic:/data/logs") == FolderTopic("/data/logs")
    assert channels.open_source("/data/logs") == ParquetFolder("/data/logs")


def test_kafka_records_round_trip_headers_or_fall_back_to_broker_metadata(spark):
    schema = build_schema(MESSAGE_SCHEMA, mid=TEXT, received_at=TIMESTAMP)
    messages = create_local_df(spark, [(7, "茶", None, None)], schema)
    messages = messages.withColumn(
        "received_at", timestamp_micros(lit(BASE_TIME_MS * 1000 + 1))
    )
    broker_metadata = {
        "offset": lit(2),
        "partition": lit(3),
        "timestamp": timestamp_millis(lit(0)),
    }
    records = channels.to_kafka_records(messages.withColumn("_topic", lit("logs")))
    records = records.withColumns(
        {"value": encode("value", "UTF-8"), **broker_metadata}
    )
    assert collect_sorted_rows(
        channels.from_kafka_records(records, schema)
    ) == collect_sorted_rows(messages)
    headerless_records = records.withColumn("headers", F.slice("headers", 1, 0))
    decoded_df = channels.from_kafka_records(headerless_records, schema)
    assert collect_sorted_rows(
        decoded_df.select("seq", unix_millis("received_at"))
    ) == [(2 * 65536 + 3, 0)]


@pytest.mark.parametrize("limit, shown", [(None, 500), (2, 2)])
def test_print_batch_prints_all_records_unless_limit_is_set(
    spark, capsys, limit, shown
):
    print_batch(spark.range(500), "ids", "first", limit)
    expected_lines = [f'ids> {{"id":{n}}}' for n in range(shown)]
    assert capsys.readouterr().out.splitlines() == [
        "ids> batch first: 500 records",
        *expected_lines,
    ]


def test_large_batch_is_printed_in_full_by_executors(tmp_path):
    # Run in a subprocess because tasks write to the stderr that Spark inherited at startup.
    script = """if True:
        import sys
        sys.path.insert(0, sys.argv[1])
        from tallyhouse.session import build_session
        from tallyhouse.sources.console import print_batch
        rows = build_session("tap", "local[4]").range(50_000).selectExpr("id", "chr(233) AS e")
        print_batch(rows, "ids", "first")
    """
    result = subprocess.run(
        [sys.executable, "-c", script, str(Path(__file__).parents[1])],
        cwd=tmp_path,
        capture_output=True,
        encoding="utf-8",
        check=True,
        timeout=300,
    )
    assert result.stdout.splitlines() == [
        "ids> batch first: 50000 records, printed by the executors"
    ]
    printed_lines = [
        line for line in result.stderr.splitlines() if line.startswith("ids> ")
    ]
    assert sorted(printed_lines) == sorted(
        f'ids> {{"id":{n},"e":"é"}}' for n in range(50_000)
    )


def test_keyed_table_compaction_preserves_contents(spark, tmp_path):
    schema = build_schema(key=TEXT, seq=LONG)
    table = KeyedTable(
        spark, str(tmp_path), schema, lambda df: latest_per_key(df, "key"), 2
    )
    assert table.read().isEmpty()
    latest_seq_by_key = {}
    for key, seq in [("a", 5), ("b", 1), ("a", 2), ("b", 7), ("c", 3)]:
        table.upsert(create_local_df(spark, [(key, seq)] * 2, schema))
        latest_seq_by_key[key] = max(seq, latest_seq_by_key.get(key, 0))
        assert dict(collect_sorted_rows(table.read())) == latest_seq_by_key
    assert len(table.superseded_folders()) == 3
    assert collect_sorted_rows(
        table.read(only=create_local_df(spark, [("b",)], build_string_schema("key")))
    ) == [("b", 7)]


def test_small_upserts_do_not_rewrite_large_base(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ID_SCHEMA, DataFrame.distinct, max_deltas=2
    )
    table.upsert(spark.range(10_000), "base")
    for i in range(1, 6):
        table.upsert(spark.range(-i, 1))
    superseded = table.superseded_folders()
    assert len(superseded) >= 3 and not any(
        name.endswith("base") for name in superseded
    )
    assert table.read().count() == 10_005


def test_dimension_upserts_merge_per_column_regardless_of_order(spark, tmp_path):
    store = DimensionStore(spark, str(tmp_path))
    brand_dim = store.ensure(
        Dimension("Brands", ("id", "a", "A", "b"), extend="BUCKETS=8")
    )
    store.load(
        brand_dim,
        create_local_df(spark, [("1", "x", "y")], build_string_schema("id", "a", "b")),
    )
    brand_dim = store.ensure(Dimension("brands", ("c", "id"), key="c"))
    assert store.definitions() == [
        Dimension("Brands", ("id", "a", "b", "c"), "id", "BUCKETS=8")
    ]

    def upsert(seq: int, **cells: str | None) -> list[tuple]:
        cell_values = lit(list(cells.values())).cast("array<string>")
        change = {"row_key": lit("1"), "seq": lit(seq)}
        change["cells"] = map_from_arrays(lit(list(cells)), cell_values)
        store.upsert(brand_dim, spark.range(1).withColumns(change))
        return collect_sorted_rows(store.read(brand_dim), "a", "b", "c")

    assert upsert(5, a="O'Neil") == [("O'Neil", "y", None)]
    assert upsert(9, b=None) == [("O'Neil", None, None)]
    assert upsert(2, a="older", b="older", c="older") == [("O'Neil", None, "older")]


def test_dimensions_reject_unsafe_names_and_missing_paths(spark, tmp_path):
    with pytest.raises(ValueError, match="unsafe"):
        Dimension("../brands", ("id",))
    with pytest.raises(FileNotFoundError):
        read_dimension(spark, str(tmp_path / "misspelled"), "dim_spu_info")
    assert read_dimension(spark, str(tmp_path), "dim_spu_info").isEmpty()


def test_read_dimension_filters_by_ids(spark, odd_dir, tmp_path):
    store = DimensionStore(spark, str(tmp_path))
    spu_dim = store.ensure(Dimension("dim_spu_info", ("id", "spu_name")))
    store.load(spu_dim, read_dimension(spark, odd_dir, spu_dim.name))
    ids = create_local_df(
        spark, [("1",), ("7",), (None,)], build_string_schema("spu_id")
    )
    for location in (odd_dir, str(tmp_path)):
        assert collect_sorted_rows(
            read_dimension(spark, location, spu_dim.name, ids)
        ) == [("1", "kettles")]


def test_scratch_tables_are_stored_in_checkpoint_dir(spark):
    create_scratch_dir(spark, "probe")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    materialized_df = materialize(spark.range(3), "numbers")
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 3
