"""Read and write tables, each a Parquet file or directory ``NAME.parquet`` in a data directory."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.schemas import TABLE_SCHEMAS
from tallyhouse.session import apply_defaults
from tallyhouse.sources.files import SharedPath
from tallyhouse.sources.scratch import materialize

_JSON_TABLES = ("ods_base_log", "cdc_feed")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a warehouse table with its declared schema."""
    df = (
        apply_defaults(spark)
        .read.schema(TABLE_SCHEMAS[name])
        .parquet(table_path(data_dir, name))
    )
    return ensure_parallelism(df) if name in _JSON_TABLES else df


def ensure_parallelism(rows: DataFrame, num_splits: int | None = None) -> DataFrame:
    """Repartition across all cores before expensive parsing if the input has too few splits.

    A production-sized table has far more splits than the cluster has cores and is left unchanged.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_splits = rows.rdd.getNumPartitions() if num_splits is None else num_splits
    return rows.repartition(num_cores) if 2 * num_splits <= num_cores else rows


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.range(0).select(
        *[lit(None).cast(f.dataType).alias(f.name) for f in schema]
    )


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new table and read it back. Fail if the table already exists."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def overwrite_partitions(
    rows: DataFrame, path: str, partition_col: str, covering: DataFrame | None = None
) -> DataFrame:
    """Overwrite the partitions present in ``rows`` and read the whole table back.

    ``covering`` lists the partition values that were computed. Dynamic overwrite replaces only the
    partitions it writes to, so a covered partition that exists but is now empty is overwritten with
    a placeholder row of nulls, which :func:`read_partitions` filters out. Other partitions are
    unchanged. Rebalancing avoids small files and spreads a skewed partition across many writers.
    """
    spark, schema = rows.sparkSession, rows.schema
    if covering is not None and SharedPath(spark, path).names():
        rows = materialize(rows, "replacement")
        existing_partitions = read_partitions(
            spark, path, schema, partition_col
        ).select(partition_col)
        empty_partitions = existing_partitions.intersect(covering).subtract(
            rows.select(partition_col)
        )
        rows = rows.unionByName(
            materialize(empty_partitions, "emptied"), allowMissingColumns=True
        )
    (
        rows.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )
    return read_partitions(spark, path, schema, partition_col)


def read_partitions(
    spark: SparkSession, path: str, schema: StructType, partition_col: str
) -> DataFrame:
    """Read a table written by :func:`overwrite_partitions`, dropping its placeholder rows."""
    df = spark.read.schema(schema).parquet(path).select(*schema.names)
    return df.dropna(how="all", subset=df.drop(partition_col).columns)
