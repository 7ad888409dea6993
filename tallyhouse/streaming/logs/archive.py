"""Landing layer: archive every log line unmodified and forward it to the raw log topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, regexp_extract_all

from tallyhouse.operators.logs import received_date
from tallyhouse.sources.channels import Channel, open_topic
from tallyhouse.sources.tables import table_path
from tallyhouse.streaming.inputs import read_log_lines
from tallyhouse.streaming.job import Job, RunConfig, prepare_replay

RAW_LOG_TOPIC = "ods_base_log"

# Cap the lines per file so that each file is small enough to read with wholetext.
_LINES_PER_FILE = 50_000


def start_log_archive(
    spark: SparkSession,
    source: Channel | str,
    archive_path: str,
    output: str,
    run: RunConfig,
) -> Job:
    """Archive lines as text, partitioned by received date, and forward them to ``ods_base_log``.

    Lines are not parsed or trimmed, so downstream errors can be fixed by reprocessing the archive.
    """
    job = Job(spark, "log_archive", run)
    lines = read_log_lines(job, source).filter(col("line").isNotNull())
    topic = open_topic(output, RAW_LOG_TOPIC)
    topic.create(spark)
    dated_lines = lines.select("line", received_date().cast("string").alias("dt"))
    writer = dated_lines.writeStream.format("text").partitionBy("dt")
    job.start(
        "files", writer.options(path=archive_path, maxRecordsPerFile=_LINES_PER_FILE)
    )
    forward_batch = job.tapped(RAW_LOG_TOPIC, topic.append)
    return job.write("forward", lines.withColumnRenamed("line", "value"), forward_batch)


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read the archived lines with their received date."""
    # Spark's line reader would strip a byte-order mark from the first line of each file.
    files = spark.read.text(archive_path, wholetext=True)
    # The date comes from partition discovery, so an empty archive has no dt column.
    partition_date = col("dt") if "dt" in files.columns else lit(None)
    lines = regexp_extract_all("value", lit(r"([^\n]*+)\n"), 1)
    return files.select(
        partition_date.cast("date").alias("dt"), explode(lines).alias("line")
    )


def raw_log_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the stored raw log and return the archived lines."""
    output, run = prepare_replay(spark, "log-archive")
    source = table_path(data_dir, "ods_base_log")
    archive_path = f"{output}/archive"
    start_log_archive(spark, source, archive_path, output, run).await_termination()
    return read_archive(spark, archive_path)
