"""Test harness that feeds a streaming job one input file at a time."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tallyhouse.schemas import TABLE_SCHEMAS
from tallyhouse.sources.channels import open_record_channel
from tallyhouse.streaming.job import RunConfig
from tests.compare import collect_sorted_rows
from tests.odd_shop import to_arrow_table


class JobHarness:
    def __init__(self, spark: SparkSession, base_dir: Path):
        self.spark = spark
        self.output = str(base_dir / "output")
        self.dimensions = str(base_dir / "dimensions")
        self._folder = base_dir
        self._checkpoint = base_dir / "checkpoint"
        self._deliveries = 0

    def source(self, table: str) -> str:
        path = self._folder / table
        path.mkdir(exist_ok=True)
        return str(path)

    def deliver(self, table: str, rows: list[dict]) -> None:
        """Add a Parquet file to a source directory. Files are read in modification time order."""
        self._deliveries += 1
        temp_file = Path(self.source(table), f"_{self._deliveries}")
        pq.write_table(to_arrow_table(rows, TABLE_SCHEMAS[table]), temp_file)
        os.utime(temp_file, (self._deliveries, self._deliveries))
        temp_file.rename(temp_file.with_name(f"{self._deliveries}.parquet"))

    def deliver_in_parts(self, table: str, rows: list[dict], num_files: int) -> None:
        sorted_rows = sorted(rows, key=lambda row: row["seq"])
        rows_per_file = -(-len(sorted_rows) // num_files)
        for start in range(0, len(sorted_rows), rows_per_file):
            self.deliver(table, sorted_rows[start : start + rows_per_file])

    def run(self, **options) -> RunConfig:
        return RunConfig(str(self._checkpoint), **options)

    def fail_before_commit(self) -> None:
        """Simulate a failure by deleting each query's latest commit from the checkpoint."""
        for commits_dir in self._checkpoint.rglob("commits"):
            last_batch_id = max(
                (int(path.name) for path in commits_dir.glob("[0-9]*")), default=0
            )
            for name in (str(last_batch_id), f".{last_batch_id}.crc"):
                (commits_dir / name).unlink(missing_ok=True)

    def written(self, name: str, columns: str) -> list[tuple]:
        """Return the sorted rows of an output, using `columns` as the DDL read schema."""
        schema = StructType.fromDDL(columns)
        return collect_sorted_rows(
            open_record_channel(self.output, name).read(self.spark, schema)
        )
