"""Append-only channels between jobs: Parquet directories of typed rows and topics of JSON messages.

A *location* is a directory or ``kafka://host:port`` that contains named channels. A topic message
has a string ``value`` and no key; any other columns, such as ``seq``, are sent as headers.

Directory writes are exactly-once per batch id: each batch is staged and then atomically renamed,
so readers never see a partial batch, and a duplicate replayed after a failure is discarded. Kafka
writes are at-least-once.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    from_json,
    get,
    lit,
    nullif,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from tallyhouse.schemas import LONG, TEXT, build_schema
from tallyhouse.sources.files import SharedPath
from tallyhouse.sources.tables import write_table

KAFKA_SCHEME = "kafka://"
FOLDER_TOPIC_SCHEME = "topic:"

MESSAGE_SCHEMA = build_schema(seq=LONG, value=TEXT)

# Names that are valid both as a Kafka topic and as a non-hidden directory.
TOPIC_NAME_PATTERN = r"\A[A-Za-z0-9][A-Za-z0-9._-]{0,239}\z"

_MAX_KAFKA_PARTITIONS = 1 << 16

# Upper bound on the size of an empty batch, which is a single schema-only file.
_EMPTY_BATCH_BYTES = 8192


class Channel(ABC):
    """An append-only source and sink for typed rows."""

    @abstractmethod
    def create(self, spark: SparkSession) -> None:
        """Initialize the channel so that readers can start before the first write."""

    @abstractmethod
    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read all rows written so far."""

    @abstractmethod
    def stream(
        self, spark: SparkSession, schema: StructType, batch_size: int | None = None
    ) -> DataFrame:
        """Stream rows, reading at most ``batch_size`` files (or Kafka messages) per trigger."""

    @abstractmethod
    def append(self, df: DataFrame, batch_id: str) -> None:
        """Append ``df`` as the batch identified by ``batch_id``."""


@dataclass(frozen=True)
class ParquetFolder(Channel):
    """A Parquet-backed channel: one subdirectory per batch, or an existing table or file."""

    path: str

    def create(self, spark: SparkSession) -> None:
        SharedPath(spark, self.path).make_folder()

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        return spark.read.schema(schema).parquet(self.path, recursiveFileLookup=True)

    def stream(
        self, spark: SparkSession, schema: StructType, batch_size: int | None = None
    ) -> DataFrame:
        # By default the file source skips files over a week older than the newest it has seen.
        reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
        if batch_size:
            reader = reader.option("maxFilesPerTrigger", batch_size)
        path = self.path
        if SharedPath(spark, path).is_file():
            # The file source accepts a directory or a glob, but not a plain file path.
            path = re.sub(r"[^/]+\Z", r"{\g<0>}", path)
        return reader.parquet(path, recursiveFileLookup=True)

    def append(self, df: DataFrame, batch_id: str) -> None:
        channel_dir = SharedPath(df.sparkSession, self.path)
        with channel_dir.staging() as staging_dir:
            batch_dir = staging_dir / "rows"
            written_df = write_table(df, str(batch_dir))
            # Skip empty batches, which would trigger readers and clutter the directory.
            if batch_dir.size() > _EMPTY_BATCH_BYTES or not written_df.isEmpty():
                batch_dir.publish_as(channel_dir / f"batch={batch_id}")


class Topic(Channel):
    """A channel of JSON messages. Reads return raw messages if the schema includes ``value``."""

    @abstractmethod
    def _read_messages(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read all messages written so far, with the headers listed in ``schema``."""

    @abstractmethod
    def _stream_messages(
        self, spark: SparkSession, schema: StructType, batch_size: int | None
    ) -> DataFrame:
        """Stream messages, with the headers listed in ``schema``."""

    @abstractmethod
    def _publish(self, messages: DataFrame, batch_id: str) -> None:
        """Publish ``messages`` as the batch identified by ``batch_id``."""

    def read(
        self, spark: SparkSession, schema: StructType = MESSAGE_SCHEMA
    ) -> DataFrame:
        if "value" in schema.names:
            return self._read_messages(spark, schema)
        return decode_messages(self._read_messages(spark, MESSAGE_SCHEMA), schema).drop(
            "value"
        )

    def stream(
        self,
        spark: SparkSession,
        schema: StructType = MESSAGE_SCHEMA,
        batch_size: int | None = None,
    ) -> DataFrame:
        if "value" in schema.names:
            return self._stream_messages(spark, schema, batch_size)
        messages = self._stream_messages(spark, MESSAGE_SCHEMA, batch_size)
        return decode_messages(messages, schema).drop("value")

    def append(self, df: DataFrame, batch_id: str) -> None:
        self._publish(df if "value" in df.columns else encode_messages(df), batch_id)


@dataclass(frozen=True)
class FolderTopic(Topic):
    """A directory-backed topic. Parquet preserves values exactly, including nulls and newlines."""

    path: str

    def create(self, spark: SparkSession) -> None:
        ParquetFolder(self.path).create(spark)

    def _read_messages(self, spark: SparkSession, schema: StructType) -> DataFrame:
        return ParquetFolder(self.path).read(spark, schema)

    def _stream_messages(
        self, spark: SparkSession, schema: StructType, batch_size: int | None
    ) -> DataFrame:
        return ParquetFolder(self.path).stream(spark, schema, batch_size)

    def _publish(self, messages: DataFrame, batch_id: str) -> None:
        ParquetFolder(self.path).append(messages, batch_id)


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka-backed topic. Requires Spark's Kafka connector on the classpath."""

    servers: str
    name: str

    def create(self, spark: SparkSession) -> None:
        """Do nothing: topics are auto-created by the brokers or provisioned by an administrator."""

    def _options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }

    def _read_messages(self, spark: SparkSession, schema: StructType) -> DataFrame:
        return from_kafka_records(
            spark.read.load(format="kafka", **self._options()), schema
        )

    def _stream_messages(
        self, spark: SparkSession, schema: StructType, batch_size: int | None
    ) -> DataFrame:
        reader = spark.readStream.format("kafka").options(**self._options())
        if batch_size:
            reader = reader.option("maxOffsetsPerTrigger", batch_size)
        return from_kafka_records(reader.load(), schema)

    def _publish(self, messages: DataFrame, batch_id: str) -> None:
        _send_to_kafka(messages.withColumn("_topic", lit(self.name)), self.servers)


def encode_messages(df: DataFrame) -> DataFrame:
    """Serialize each row as a JSON object, omitting null fields and keeping decimals exact."""
    seq_columns = ["seq"] if "seq" in df.columns else []
    payload = to_json(struct(*df.columns), {"ignoreNullFields": "true"})
    return df.select(*seq_columns, payload.alias("value"))


def decode_messages(messages: DataFrame, schema: StructType) -> DataFrame:
    """Parse each JSON ``value`` using ``schema``, keeping the raw ``value`` column.

    Missing fields and type mismatches become null. A record without its own ``seq`` falls back to
    the message's ``seq``.
    """
    parsed = messages.withColumn("record", from_json("value", schema))
    columns = {name: col("record")[name] for name in schema.names}
    if "seq" in columns:
        columns["seq"] = coalesce(columns["seq"], col("seq"))
    return parsed.select(
        *[column.alias(name) for name, column in columns.items()], "value"
    )


def from_kafka_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Convert Kafka source records to messages with the headers listed in ``schema``.

    Messages from other producers have no headers. Their ``seq`` is derived from the offset and
    partition, so it is unique and increases within a partition. Their timestamp columns fall back
    to the Kafka record timestamp.
    """
    fallback_seq = col("offset") * _MAX_KAFKA_PARTITIONS + col("partition")
    columns = []
    for field in schema:
        header_position = nullif(
            array_position("headers.key", field.name), lit(0)
        ).cast("int")
        raw = (
            col("value")
            if field.name == "value"
            else get("headers.value", header_position - 1)
        )
        column = raw.cast("string").try_cast(field.dataType)
        if field.name == "seq":
            column = coalesce(column, fallback_seq)
        elif field.dataType == records.schema["timestamp"].dataType:
            column = coalesce(column, col("timestamp"))
        columns.append(column.alias(field.name))
    return records.select(*columns)


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages with a ``_topic`` column to Kafka sink records."""
    headers = [
        struct(
            lit(name).alias("key"),
            col(name).cast("string").cast("binary").alias("value"),
        )
        for name in messages.columns
        if name not in ("_topic", "value")
    ]
    header_columns = [array(*headers).alias("headers")] if headers else []
    return messages.select(col("_topic").alias("topic"), "value", *header_columns)


def _send_to_kafka(messages: DataFrame, servers: str) -> None:
    writer = to_kafka_records(messages).write.format("kafka")
    writer.option("kafka.bootstrap.servers", servers).save()


def publish_by_topic(messages: DataFrame, location: str, batch_id: str) -> None:
    """Route each message to the topic in its ``_topic`` column, in a single pass.

    Topic names must match :data:`TOPIC_NAME_PATTERN`.
    """
    if location.startswith(KAFKA_SCHEME):
        _send_to_kafka(messages, location.removeprefix(KAFKA_SCHEME))
        return
    root = SharedPath(messages.sparkSession, location)
    with root.staging() as staging_dir:
        messages.write.partitionBy("_topic").parquet(str(staging_dir))
        for dir_name in staging_dir.names():
            if dir_name.startswith("_topic="):
                topic_dir = root / dir_name.removeprefix("_topic=")
                (staging_dir / dir_name).publish_as(topic_dir / f"batch={batch_id}")


def open_topic(location: str, name: str) -> Topic:
    """Return the named Kafka or directory-backed topic at ``location``."""
    if location.startswith(KAFKA_SCHEME):
        return KafkaTopic(location.removeprefix(KAFKA_SCHEME), name)
    return FolderTopic(f"{location}/{name}")


def open_record_channel(location: str, name: str) -> Channel:
    """Return the named channel of typed rows: JSON on Kafka, or Parquet in a directory."""
    if location.startswith(KAFKA_SCHEME):
        return open_topic(location, name)
    return ParquetFolder(f"{location}/{name}")


def open_source(source: Channel | str) -> Channel:
    """Resolve ``kafka://host:port/name``, ``topic:directory`` or a Parquet path to a channel."""
    if isinstance(source, Channel):
        return source
    if source.startswith(KAFKA_SCHEME):
        location, _, name = source.rpartition("/")
        return open_topic(location, name)
    if source.startswith(FOLDER_TOPIC_SCHEME):
        return FolderTopic(source.removeprefix(FOLDER_TOPIC_SCHEME))
    return ParquetFolder(source)
