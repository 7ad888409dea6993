"""Console sink for inspecting the output of a running job."""

from __future__ import annotations

import sys
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import concat, lit

from tallyhouse.sources.channels import encode_messages

# Batches with at most this many records are collected and printed on the driver.
_FETCH_SIZE = 1000

# An executor's tasks share one pipe, where writes up to this size are atomic.
_ATOMIC_WRITE_BYTES = 4096


def print_batch(
    df: DataFrame, label: str, batch_id: str, limit: int | None = None
) -> None:
    """Print a batch's row count and its records as JSON, or only the first ``limit`` records.

    Spark's console sink collects entire batches to the driver. Here large batches are printed by
    the executors instead: to their logs on a cluster, or to stderr in local mode.
    """

    # Nested so that it is pickled by value and the executors do not need this package installed.
    def print_partition(partition: Iterable[Row]) -> None:
        with open(
            sys.stdout.fileno(), "wb", _ATOMIC_WRITE_BYTES, closefd=False
        ) as console:
            console.writelines(f"{line}\n".encode() for (line,) in partition)

    count = df.count()
    lines = encode_messages(df).select(concat(lit(f"{label}> "), "value"))
    if limit is None and count > _FETCH_SIZE:
        print(
            f"{label}> batch {batch_id}: {count} records, printed by the executors",
            flush=True,
        )
        lines.foreachPartition(print_partition)
        return
    print(f"{label}> batch {batch_id}: {count} records")
    for (line,) in lines.take(count if limit is None else limit):
        print(line)
