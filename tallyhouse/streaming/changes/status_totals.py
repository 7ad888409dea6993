"""Live order counts and amounts by status and province, with retractions on update and delete."""

from __future__ import annotations

from collections.abc import Iterator
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, struct, to_json, when
from pyspark.sql.streaming.state import GroupState

from tallyhouse.functions.numbers import sum_amounts
from tallyhouse.operators.changes import filter_by_sources, to_typed_changes
from tallyhouse.operators.rows import latest_per_key
from tallyhouse.schemas import LONG, MONEY, MONEY_SUM, TEXT, build_schema
from tallyhouse.sources.channels import Channel, ParquetFolder
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.tables import table_path
from tallyhouse.streaming.inputs import read_changes
from tallyhouse.streaming.job import Job, RunConfig, prepare_replay

_GROUP_KEY_SCHEMA = build_schema(order_status=TEXT, province_id=LONG)
_CONTRIBUTION_SCHEMA = build_schema(_GROUP_KEY_SCHEMA, total_amount=MONEY)


def open_status_totals_table(spark: SparkSession, output: str) -> KeyedTable:
    """Open the totals table. Upserts are signed deltas, and groups that net to zero are dropped."""

    def sum_deltas(df: DataFrame) -> DataFrame:
        totals = df.groupBy(*_GROUP_KEY_SCHEMA.names).agg(
            F.sum("n_orders").alias("n_orders"),
            sum_amounts("total_amount").alias("total_amount"),
        )
        return totals.where((col("n_orders") != 0) | (col("total_amount") != 0))

    schema = build_schema(_GROUP_KEY_SCHEMA, n_orders=LONG, total_amount=MONEY_SUM)
    return KeyedTable(spark, f"{output}/dws_order_status_totals", schema, sum_deltas)


def start_status_totals(
    spark: SparkSession, source: Channel | str, output: str, run: RunConfig
) -> Job:
    """Incrementally maintain ``dws_order_status_totals`` from the order table's CDC records.

    Each batch retracts its orders' previous contributions and adds their current ones. Previous
    values come from the job's state rather than from before images, so missing, duplicate and
    out-of-order records cannot make the totals drift, and a batch touches only its own orders. Each
    batch is first reduced to the latest change per order, so a hot key never forms a large group.
    """
    job = Job(spark, "status_totals", run)
    records = filter_by_sources(read_changes(job, source), "shop.order_info")
    contribution = when(
        ~col("is_deleted"), to_json(struct(*_CONTRIBUTION_SCHEMA.names))
    ).alias("counted")
    changes = to_typed_changes(records, _CONTRIBUTION_SCHEMA).select(
        "row_id", "seq", contribution
    )
    staging = ParquetFolder(f"{job.folder}/newest_rows")
    staging.create(spark)

    def stage_latest_changes(batch_df: DataFrame, batch_id: str) -> None:
        staging.append(latest_per_key(batch_df, "row_id"), batch_id)

    job.write("newest", changes, stage_latest_changes).catch_up()
    deltas = _compute_deltas(job.read(staging, changes.schema, paced=False))
    upsert = job.tapped(job.name, open_status_totals_table(spark, output).upsert)
    return job.write("totals", deltas, upsert)


def _compute_deltas(changes: DataFrame) -> DataFrame:
    """Compute signed deltas to the totals from each order's latest change, ignoring stale ones."""

    def update_order_state(
        _: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ):
        updates = (pair for pdf in pdf_iter for pair in zip(pdf["seq"], pdf["counted"]))
        seq, contribution = max(updates, key=itemgetter(0))
        prev_seq, prev_contribution = state.getOption or (None, None)
        if prev_seq is None or seq > prev_seq:
            state.update((seq, contribution))
            yield pd.DataFrame(
                {"counted": [prev_contribution, contribution], "sign": [-1, 1]}
            )

    signed_df = changes.groupBy("row_id").applyInPandasWithState(
        update_order_state,
        "counted string, sign long",
        "seq long, counted string",
        "append",
        "NoTimeout",
    )
    orders = signed_df.dropna().withColumn(
        "order", from_json("counted", _CONTRIBUTION_SCHEMA)
    )
    return orders.select(
        *[f"order.{name}" for name in _GROUP_KEY_SCHEMA.names],
        col("sign").alias("n_orders"),
        (col("order.total_amount") * col("sign")).cast(MONEY_SUM).alias("total_amount"),
    )


def order_status_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored CDC feed and return the final order totals."""
    output, run = prepare_replay(spark, "status-totals")
    start_status_totals(
        spark, table_path(data_dir, "cdc_feed"), output, run
    ).await_termination()
    return open_status_totals_table(spark, output).read()
