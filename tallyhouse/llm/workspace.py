"""Intermediate tables on the cluster's shared storage, deleted when no longer needed."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tallyhouse.session import temporary_setting
from tallyhouse.sources.files import SharedPath
from tallyhouse.sources.scratch import create_scratch_dir
from tallyhouse.sources.tables import write_table

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

MAX_BROADCAST_ROWS = 1_000_000


def materialize_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new table and eagerly clean up its shuffle files, which may hold the whole corpus."""
    with temporary_setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return write_table(df, path)


class Workspace:
    """A directory of tables. Each write truncates lineage, so executor loss reruns only one step."""

    def __init__(self, directory: str):
        self._folder = directory

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to a new table and return a DataFrame that reads it."""
        return materialize_table(df, f"{self._folder}/{uuid.uuid4().hex}")


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Workspace]:
    """Yield a temporary workspace and delete its tables on exit."""
    with SharedPath(spark, create_scratch_dir(spark, label)).staging() as staging_dir:
        yield Workspace(str(staging_dir))


def materialize_result(df: DataFrame, label: str) -> DataFrame:
    """Write a table that backs a returned DataFrame. It is kept until the application exits."""
    return Workspace(create_scratch_dir(df.sparkSession, label)).store(df)


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to avoid a shuffle if ``row_count`` is small. Assumes narrow rows."""
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df
