"""A plain Parquet table with one row per key and support for upserts."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.sources.files import SharedPath
from tallyhouse.sources.tables import create_empty_df

# A part contains the upserts from version ``first`` through its own version, ``number``.
_PART_NAME_PATTERN = re.compile(
    r"(?P<number>[0-9]{10})-(?P<first>[0-9]{10})-(?P<batch>.+)"
)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: reads apply ``merge`` to a base and the deltas written after it.

    An upsert writes only its own rows, so its cost scales with the batch rather than the table.
    Beyond ``max_deltas``, the newest parts are compacted into one. An older part is included only
    if the parts after it are at least as large in total, so small batches never rewrite a large
    base. ``merge`` must return one row per key and be associative. Supports a single writer and any
    number of concurrent readers.
    """

    spark: SparkSession
    path: str
    schema: StructType
    merge: Callable[[DataFrame], DataFrame]
    max_deltas: int = 16

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current rows, filtered to the keys in ``only`` if given."""
        active_parts = _get_active_parts(self._parts())
        df = self._scan(active_parts)
        if only is not None:
            df = df.join(only, only.columns, "left_semi").select(*self.schema.names)
        return self._merged(df) if len(active_parts) > 1 else df

    def upsert(self, df: DataFrame, batch_id: str | None = None) -> None:
        """Upsert ``df`` into the table. A given ``batch_id`` is applied only once."""
        parts = self._parts()
        if any(part["batch"] == batch_id for part in parts):
            # Force evaluation: a streaming query commits its state only if the batch is computed.
            df.write.format("noop").mode("append").save()
            return
        active_parts = _get_active_parts(parts)
        table_dir = SharedPath(self.spark, self.path)
        first_version = version = f"{int(parts[-1]['number']) + 1 if parts else 0:010d}"
        if len(active_parts) > self.max_deltas:
            sizes = [(table_dir / part.string).size() for part in active_parts]
            compaction_starts = (
                i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
            )
            parts_to_compact = active_parts[next(compaction_starts, -1) :]
            df = df.unionByName(self._scan(parts_to_compact))
            first_version = parts_to_compact[0]["first"]
        part_name = f"{version}-{first_version}-{batch_id or uuid.uuid4().hex}"
        with table_dir.staging() as staging_dir:
            self._merged(df).write.parquet(str(staging_dir))
            staging_dir.publish_as(table_dir / part_name)

    def superseded_folders(self) -> list[str]:
        """List the directories superseded by compaction. Cleanup is left to the table's owner."""
        parts = self._parts()
        active_parts = _get_active_parts(parts)
        return [
            f"{self.path}/{part.string}" for part in parts if part not in active_parts
        ]

    def _parts(self) -> list[re.Match]:
        names = SharedPath(self.spark, self.path).names()
        return [part for part in map(_PART_NAME_PATTERN.fullmatch, names) if part]

    def _scan(self, parts: Sequence[re.Match]) -> DataFrame:
        if not parts:
            return create_empty_df(self.spark, self.schema)
        paths = [f"{self.path}/{part.string}" for part in parts]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _merged(self, df: DataFrame) -> DataFrame:
        merged = self.merge(df)
        return merged.select(
            *[merged[field.name].cast(field.dataType) for field in self.schema]
        )


def _get_active_parts(parts: Sequence[re.Match]) -> Sequence[re.Match]:
    """Return the parts that have not been compacted into a later part, oldest first."""
    active_parts = []
    for part in reversed(parts):
        if not active_parts or part["number"] < active_parts[0]["first"]:
            active_parts.insert(0, part)
    return active_parts
