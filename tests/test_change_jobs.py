from __future__ import annotations

import json
from decimal import Decimal

from tallyhouse.operators.dimension_rules import (
    create_or_evolve_tables,
    is_complete_definition,
)
from tallyhouse.operators.routing import parse_rule_versions
from tallyhouse.schemas import LONG, MONEY, build_schema
from tallyhouse.sources.channels import MESSAGE_SCHEMA, open_record_channel, open_topic
from tallyhouse.sources.dimensions import Dimension, DimensionStore, query_dimensions
from tallyhouse.sources.tables import create_local_df
from tallyhouse.statements import load_statement
from tallyhouse.streaming.changes.ingest import (
    start_change_bootstrap,
    start_change_ingest,
)
from tallyhouse.streaming.changes.router import start_dimension_sync, start_router
from tallyhouse.streaming.changes.status_totals import (
    start_status_totals,
    open_status_totals_table,
)
from tallyhouse.streaming.changes.tables import start_current_table, start_retractions
from tallyhouse.streaming.job import RunConfig
from tests import odd_shop
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.odd_shop import change, rule

CDC_TABLE = "cdc_feed"
PRICE_SCHEMA = build_schema(id=LONG, price=MONEY)


def test_ingest_deduplicates_and_quarantines_invalid_records(spark, stage):
    def run_job() -> None:
        job = start_change_ingest(
            spark, stage.source(CDC_TABLE), stage.output, stage.run()
        )
        job.await_termination()

    first_record = change(
        1, "t", "r", '{"id":1,"price":12345678901234567.80,"note":null}'
    )
    # The truncated row image is synthetic.
    stage.deliver(
        CDC_TABLE,
        [
            first_record,
            first_record,
            change(2, "t", "c", '{"id":'),
            change(3, "t", None),
        ],
    )
    run_job()
    stage.fail_before_commit()
    stage.deliver(
        CDC_TABLE,
        [
            first_record,
            change(4, "t", "d", before={"id": 1}),
            change(5, "a.b.t", "c", {}),
        ],
    )
    run_job()
    prefix = '{"database":"shop","tableName":"t","type":'
    assert stage.written("ods_base_db", "seq long, value string") == [
        (
            1,
            prefix
            + '"insert","before":{},"after":'
            + first_record["after_image"]
            + "}",
        ),
        (4, prefix + '"delete","before":{"id": 1},"after":{}}'),
    ]
    quarantined = stage.written(
        "quarantine_change_ingest", "problem string, after_image string"
    )
    assert quarantined == [("bad_image", '{"id":'), ("unknown_op", None)]


def test_ingest_reads_debezium_events_and_quarantines_other_messages(spark, stage):
    event = {
        "before": None,
        "after": {"id": 1},
        "source": {"db": "shop", "table": "t"},
        "op": "r",
    }
    plain = json.dumps(event)
    wrapped = json.dumps({"schema": {}, "payload": event})
    events = open_topic(stage.output, "events")
    # The truncated message is synthetic.
    messages = enumerate([plain, wrapped, plain[:30], None])
    events.append(create_local_df(spark, messages, MESSAGE_SCHEMA), "first")
    job = start_change_ingest(
        spark, events, stage.output, stage.run()
    ).await_termination()
    envelopes = [
        json.loads(value) for (value,) in stage.written("ods_base_db", "value string")
    ]
    metadata = {"database": "shop", "tableName": "t", "type": "insert"}
    assert envelopes == [{**metadata, "before": {}, "after": {"id": 1}}] * 2
    quarantined = stage.written(
        "quarantine_change_ingest", "problem string, after_image string"
    )
    assert quarantined == [("unreadable_message", plain[:30])]
    state_df = spark.read.load(f"{job.folder}/envelopes", "statestore")
    assert "image" not in state_df.schema.simpleString()


def test_snapshots_of_long_table_lists_do_not_collide(spark, stage, tmp_path):
    stage.deliver("dim_spu_info", [{"id": "1"}])
    for suffix in "ab":
        tables = {f"shop.{'t' * 300}{suffix}": stage.source("dim_spu_info")}
        run_config = RunConfig(str(tmp_path / suffix))
        job = start_change_bootstrap(
            spark, stage.source(CDC_TABLE), tables, stage.output, run_config
        )
        job.await_termination()
    assert stage.written("ods_base_db", "phase string") == [("snapshot",)] * 2


def test_bootstrap_publishes_snapshot_only_once(spark, stage):
    def run_job() -> None:
        tables = {"shop.spu_info": stage.source("dim_spu_info")}
        job = start_change_bootstrap(
            spark, stage.source(CDC_TABLE), tables, stage.output, stage.run()
        )
        job.await_termination()

    stage.deliver("dim_spu_info", [{"id": "1"}])
    run_job()
    stage.deliver("dim_spu_info", [{"id": "2"}])
    stage.deliver(
        CDC_TABLE,
        [change(seq, "spu_info", op, {"id": 2}) for seq, op in enumerate("rc", 1)],
    )
    run_job()
    phases = stage.written("ods_base_db", "seq long, phase string")
    assert phases == [(0, "snapshot"), (2, "change")]


def test_router_applies_rule_version_as_of_each_change(spark, stage):
    def run_job(*records: dict) -> None:
        stage.deliver(CDC_TABLE, list(records))
        start_router(
            spark, stage.source(CDC_TABLE), stage.output, stage.run()
        ).await_termination()

    def make_cart_change(seq: int, op: str = "c") -> dict:
        return change(seq, "cart", op, {"id": seq, "extra": None})

    def read_seqs(topic: str) -> list[int]:
        return [seq for (seq,) in stage.written(topic, "seq long")]

    first_rule = rule(2, "cart", "insert", "kafka", "old", "id")
    run_job(
        make_cart_change(1),
        first_rule,
        make_cart_change(3),
        make_cart_change(4, "u"),
        make_cart_change(5, "d"),
    )
    run_job(
        make_cart_change(3),
        make_cart_change(6),
        rule(7, "cart", "insert", "kafka", "new", op="u"),
        make_cart_change(8),
    )
    stage.fail_before_commit()
    # The malformed records are synthetic.
    malformed = [
        change(11, "cart", "c", "{"),
        make_cart_change(12, "t"),
        change(13, first_rule["topic"], "c"),
    ]
    run_job(
        rule(9, "cart", "insert", "kafka", "new", op="d"),
        make_cart_change(10),
        *malformed,
    )
    assert (read_seqs("old"), read_seqs("new")) == ([3, 6], [8])
    assert read_seqs("unrouted_changes") == [1, 4, 10]
    assert read_seqs("quarantine_changes") == [11, 12, 13]
    assert json.loads(stage.written("new", "value string")[0][0]) == {
        "id": 8,
        "extra": None,
    }


def test_router_reads_envelopes_and_separate_rule_feed(spark, stage):
    rules = [rule(1, "t", "update", "hbase", "dim_t", "id,a")]
    rules.append(rule(2, "u", "insert", "hbase", "x y", "id"))
    stage.deliver(
        CDC_TABLE, [*rules, change(3, "t", "u", {"id": 12, "a": "111", "b": 2})]
    )
    feed = stage.source(CDC_TABLE)
    start_change_ingest(spark, feed, stage.output, stage.run()).await_termination()
    envelopes = open_topic(stage.output, "ods_base_db")
    job = start_router(
        spark, envelopes, stage.output, stage.run(), stage.dimensions, feed
    )
    job.await_termination()
    assert stage.written("dimension_changes", "value string") == [
        ('{"a":"111","id":12}',)
    ]
    cells_df = DimensionStore(spark, stage.dimensions).cells()
    assert collect_sorted_rows(cells_df) == [
        ("dim_t", "12", "a", "111"),
        ("dim_t", "12", "id", "12"),
    ]
    assert stage.written("quarantine_rules", "sink_table string") == [("x y",)]


def test_independently_sequenced_rules_apply_on_arrival(spark, stage):
    rules = open_record_channel(stage.output, "rules")
    rules.append(
        odd_shop.to_dataframe(
            spark, [rule(20, "t", "insert", "kafka", "facts")], CDC_TABLE
        ),
        "one",
    )
    stage.deliver(CDC_TABLE, [change(seq, "t", "c", {"id": seq}) for seq in range(30)])
    job = start_router(
        spark, stage.source(CDC_TABLE), stage.output, stage.run(), rule_source=rules
    )
    job.await_termination()
    assert stage.written("facts", "seq long") == [(seq,) for seq in range(30)]


def test_dimension_sync_lowercases_sql_names_and_quarantines_changes_for_invalid_rules(
    spark, stage
):
    def run_job(*records: dict) -> None:
        stage.deliver(CDC_TABLE, list(records))
        paths = (stage.source(CDC_TABLE), stage.dimensions, stage.output)
        start_dimension_sync(spark, *paths, stage.run()).await_termination()

    row = {"id": 1, "name": "small", "Name": "capital", "price": 2}
    run_job(
        rule(1, "a", "insert", "hbase", "DIM_X", "id,Name,"),
        rule(2, "b", "insert", "hbase", "dim_x", "id,name,Name"),
        rule(3, "c", "insert", "hbase", "dim_empty", "id"),
        change(4, "a", "c", row),
        change(5, "b", "c", row),
    )
    assert collect_sorted_rows(spark.sql("SELECT id, name FROM Dim_X")) == [
        ("1", "capital")
    ]
    quarantined = stage.written(
        "quarantine_dimension_changes", "seq long, after_image string"
    )
    assert quarantined == [(5, json.dumps(row))]

    run_job(
        rule(6, "b", "insert", "hbase", "dim_x", "name,price", op="u"),
        change(7, "b", "c", row),
    )
    query = "SELECT name, price FROM dim_x LEFT JOIN dim_empty USING (`@key`)"
    result_df = query_dimensions(spark.newSession(), stage.dimensions, query)
    assert collect_sorted_rows(result_df) == [("small", "2")]


def test_many_rule_versions_merge_into_table_definitions(spark, stage):
    rules = [
        rule(
            n,
            "t",
            "insert",
            "hbase",
            f"dim_{n % 2}",
            f"c{n % 6},id",
            sink_extend=str(n),
        )
        for n in range(10_001)
    ]
    store = DimensionStore(spark, stage.dimensions)
    versions_df = parse_rule_versions(odd_shop.to_dataframe(spark, rules, CDC_TABLE))
    assert create_or_evolve_tables(
        store, versions_df, is_complete_definition()
    ).isEmpty()
    assert store.definitions() == [
        Dimension("dim_0", ("c0", "id", "c2", "c4"), extend="0"),
        Dimension("dim_1", ("c1", "id", "c3", "c5"), extend="1"),
    ]


def test_dimensions_do_not_depend_on_batch_size_or_replays(spark, stage, odd_dir):
    stage.deliver_in_parts(CDC_TABLE, odd_shop.make_cdc_feed(), 2)
    stage.deliver(CDC_TABLE, odd_shop.make_cdc_feed()[:300])
    run_config = stage.run(batch_size=1)
    job = start_dimension_sync(
        spark, stage.source(CDC_TABLE), stage.dimensions, stage.output, run_config
    )
    job.await_termination()
    cells_df = DimensionStore(spark, stage.dimensions).cells()
    assert_matches_sql(cells_df, odd_dir, load_statement("cdc_dimension_sync"))


def test_current_table_and_retractions_reflect_insert_update_and_delete(spark, stage):
    def run_jobs(*records: dict) -> list[tuple]:
        stage.deliver(CDC_TABLE, list(records))
        for start_job in (start_current_table, start_retractions):
            job = start_job(
                spark,
                stage.source(CDC_TABLE),
                "shop.prices",
                PRICE_SCHEMA,
                stage.output,
                stage.run(),
            )
            job.await_termination()
        return collect_sorted_rows(spark.sql("SELECT id, price * 2 FROM prices"))

    old = {"id": 1, "price": 1}
    new = {"id": 1, "price": "2.5"}
    insert = change(1, "prices", "c", old)
    assert run_jobs(
        insert, change(2, "prices", "u", new, old), change(3, "prices", "c", {})
    ) == [(1, 5)]
    assert run_jobs(change(4, "prices", "d", before=new), insert) == []
    assert stage.written("quarantine_current_prices", "seq long") == [(3,)]
    changelog = stage.written(
        "retractions_prices", "seq long, is_add boolean, price decimal(16,2)"
    )
    assert changelog == [(1, True, 1), (2, False, 1), (2, True, 2.5), (4, False, 2.5)]


def test_status_totals_retract_on_update_and_delete_and_ignore_replays(spark, stage):
    def run_job(*records: dict) -> list[tuple]:
        stage.deliver(CDC_TABLE, list(records))
        job = start_status_totals(
            spark, stage.source(CDC_TABLE), stage.output, stage.run()
        )
        job.await_termination()
        totals_df = open_status_totals_table(spark, stage.output).read()
        return collect_sorted_rows(
            totals_df, "order_status", "n_orders", "total_amount"
        )

    def make_update(seq: int, order_id: int, status: str | None, amount) -> dict:
        image = {"id": order_id, "order_status": status, "total_amount": amount}
        return change(seq, "order_info", "u", image)

    initial_changes = [
        make_update(1, 1, "created", 10),
        make_update(2, 2, "created", "0.10"),
        make_update(3, 3, None, "n/a"),
    ]
    assert run_job(*initial_changes) == [(None, 1, 0), ("created", 2, Decimal("10.10"))]
    expected = [(None, 1, 4), ("paid", 1, 12)]
    delete = change(5, "order_info", "d", before={"id": 2})
    assert (
        run_job(make_update(4, 1, "paid", 12), delete, make_update(6, 3, None, 4))
        == expected
    )
    stage.fail_before_commit()
    assert run_job(*initial_changes) == expected
