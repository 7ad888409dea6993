"""Corpus table readers, and helpers for joining results back to their input rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from tallyhouse.operators.rows import evaluate_once
from tallyhouse.session import apply_defaults
from tallyhouse.sources.files import SharedPath
from tallyhouse.sources.tables import table_path

# Python workers hold several copies of each batch, so limit text batches by bytes as well as rows.
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_MIN_SPLIT_BYTES = 4 << 20


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the config defaults the operators rely on, without overriding session settings."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")
    return apply_defaults(spark)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``conversations`` from ``data_dir``."""
    return prepare(spark).read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning if the table is too small for one input split per core."""
    documents = read_corpus_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    size_bytes = SharedPath(spark, table_path(data_dir, "documents")).size()
    is_small = size_bytes < parallelism * _MIN_SPLIT_BYTES
    return documents.repartition(parallelism) if is_small else documents


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(col(name).cast("string"), lit(""))


def text_bytes(name: str = "text") -> Column:
    """Return :func:`text_or_empty` as UTF-8 bytes."""
    return text_or_empty(name).cast("binary")


def row_key(*extra_columns: Column) -> Column:
    """Build an (id, content hash) key that distinguishes documents with null or duplicate ids."""
    # Match the stored key's exact type so that a join on the key preserves partitioning by it.
    key = struct("doc_id", xxhash64(text_or_empty(), *extra_columns))
    return key.cast("struct<id: bigint, content: bigint>")


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select each document's ``key`` and its ``text`` as bytes."""
    prepare(documents.sparkSession)
    return documents.select(row_key().alias("key"), text_bytes().alias("text"))


def join_on_key(
    df: DataFrame, lookup_df: DataFrame, key: Column, how: str = "left"
) -> DataFrame:
    """Join the columns of ``lookup_df``, which must have one row per ``key``, onto ``df``."""
    lookup_columns = [name for name in lookup_df.columns if name != "key"]
    join_key = _unused_column_name(df)
    keyed_df = df.select("*", key.alias(join_key)).drop(*lookup_columns)
    return keyed_df.join(
        lookup_df.withColumnRenamed("key", join_key), join_key, how
    ).drop(join_key)


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns.

    The struct expression may reference the columns that its fields replace.
    """
    name = _unused_column_name(df)
    evaluated_df = evaluate_once(df, **{name: struct_expr})
    fields = evaluated_df.schema[name].dataType.names
    return evaluated_df.drop(*fields).select("*", f"{name}.*").drop(name)


def _unused_column_name(df: DataFrame) -> str:
    existing = {name.lower() for name in df.columns}
    return next(
        name for n in range(len(existing) + 1) if (name := f"_work_{n}") not in existing
    )
