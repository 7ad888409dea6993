"""Dimension tables with config-driven schemas and cell-level upserts."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    map_contains_key,
    map_from_arrays,
    max_by,
    when,
)

from tallyhouse.functions.naming import is_safe_name
from tallyhouse.schemas import (
    DIMENSION_SCHEMAS,
    LONG,
    TEXT,
    build_schema,
    build_string_schema,
)
from tallyhouse.sources.files import SharedPath
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.tables import create_empty_df, read_table, table_path

# Metadata column names contain "@", which is not allowed in configured column names.
ROW_KEY = "@key"
LAST_SEQ = "@seq"

_MIN_SEQ = -(2**63)
_DEFINITIONS_DIR = "_definitions"
_LARGE_TABLE_BYTES = 10 << 20


@dataclass(frozen=True)
class Dimension:
    """A dimension table definition. All columns are strings.

    Table and column names are lowercased, and columns are deduplicated.
    ``extend`` holds the configured storage options, which are recorded but never executed.
    """

    name: str
    columns: tuple[str, ...]
    key: str = "id"
    extend: str | None = None

    def __post_init__(self) -> None:
        unsafe_names = [
            name for name in (self.name, *self.columns) if not is_safe_name(name)
        ]
        if unsafe_names:
            raise ValueError(f"unsafe table or column names: {unsafe_names}")
        columns = tuple(dict.fromkeys(map(str.lower, self.columns)))
        object.__setattr__(self, "name", self.name.lower())
        object.__setattr__(self, "columns", columns)

    def widened(self, columns: Sequence[str]) -> Dimension:
        """Return a copy of this definition with any missing ``columns`` appended."""
        return replace(self, columns=(*self.columns, *columns))


class DimensionStore:
    """A directory of dimension tables.

    Each cell is stored with the ``seq`` of the change that set it, so upserts are idempotent and
    changes can be applied in any order.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._root = SharedPath(spark, location)

    @classmethod
    def create(cls, spark: SparkSession, location: str) -> DimensionStore:
        """Open a store, creating its directory if needed so readers can start before any write."""
        SharedPath(spark, location).make_folder()
        return cls(spark, location)

    def definition(self, name: str) -> Dimension | None:
        """Return the table's latest definition, or ``None`` if it does not exist."""
        definitions_dir = self._root / f"{name.lower()}/{_DEFINITIONS_DIR}"
        versions = [
            version for version in definitions_dir.names() if version.endswith(".json")
        ]
        if not versions:
            return None
        fields = json.loads((definitions_dir / versions[-1]).read_text())
        return Dimension(**{**fields, "columns": tuple(fields["columns"])})

    def definitions(self) -> list[Dimension]:
        """Return the definitions of all tables."""
        definitions = [
            self.definition(name) for name in self._root.names() if is_safe_name(name)
        ]
        return [definition for definition in definitions if definition]

    def ensure(self, dimension: Dimension) -> Dimension:
        """Create an empty table if it does not exist, or add any missing columns to its schema.

        Existing data is not rewritten: the new columns read as null from older files.
        """
        current = self.definition(dimension.name)
        updated = (current or dimension).widened(dimension.columns)
        if updated != current:
            definitions_dir = self._root / f"{updated.name}/{_DEFINITIONS_DIR}"
            definitions_dir.add_file(
                f"{len(updated.columns):06d}.json", json.dumps(asdict(updated))
            )
        return updated

    def load(self, dimension: Dimension, rows: DataFrame) -> None:
        """Load a table's initial snapshot, only once. Any change takes precedence over it."""
        select_exprs = [
            col(dimension.key).alias(ROW_KEY),
            lit(None).cast(LONG).alias(LAST_SEQ),
        ]
        for column in dimension.columns:
            select_exprs += [col(column), lit(_MIN_SEQ).alias(_seq_column_name(column))]
        self._table(dimension).upsert(rows.select(*select_exprs), "starting-rows")

    def upsert(
        self, dimension: Dimension, changes: DataFrame, batch_id: str | None = None
    ) -> None:
        """Upsert changes given as ``row_key``, ``seq`` and ``cells``, a map by lowercase column name.

        A column absent from ``cells`` keeps its value; one mapped to null is set to null.
        """
        select_exprs = [col("row_key").alias(ROW_KEY), col("seq").alias(LAST_SEQ)]
        for column in dimension.columns:
            cell_seq = when(map_contains_key("cells", column), col("seq"))
            select_exprs += [
                col("cells")[column].alias(column),
                cell_seq.alias(_seq_column_name(column)),
            ]
        self._table(dimension).upsert(changes.select(*select_exprs), batch_id)

    def read(self, dimension: Dimension, keys: DataFrame | None = None) -> DataFrame:
        """Read current rows with :data:`ROW_KEY` and :data:`LAST_SEQ`, filtered to ``keys`` if given."""
        df = self._table(dimension).read(None if keys is None else keys.toDF(ROW_KEY))
        return df.select(*dimension.columns, ROW_KEY, LAST_SEQ)

    def cells(self) -> DataFrame:
        """Unpivot all tables into one row per non-null cell."""
        output_columns = ("sink_table", "row_key", "column_name", "cell_value")
        cells = create_empty_df(self._spark, build_string_schema(*output_columns))
        for dimension in filter(lambda table: table.columns, self.definitions()):
            cell_map = map_from_arrays(
                lit(list(dimension.columns)), array(*dimension.columns)
            )
            unpivoted = self.read(dimension).select(
                lit(dimension.name), ROW_KEY, explode(cell_map)
            )
            cells = cells.union(unpivoted)
        return cells.filter(col("cell_value").isNotNull())

    def offer_views(self, expected: Mapping[str, Sequence[str]] | None = None) -> None:
        """Register each table's current snapshot, with ``@key``, as a temp view of the same name.

        The ``expected`` tables and columns read as empty until a rule creates them.
        """
        tables = {dimension.name: dimension for dimension in self.definitions()}
        for name, columns in (expected or {}).items():
            tables[name.lower()] = tables.get(
                name.lower(), Dimension(name, ())
            ).widened(columns)
        for name, dimension in tables.items():
            self.read(dimension).drop(LAST_SEQ).createOrReplaceTempView(f"`{name}`")

    def _table(self, dimension: Dimension) -> KeyedTable:
        columns = dimension.columns
        metadata_columns = {
            ROW_KEY: TEXT,
            LAST_SEQ: LONG,
            **{_seq_column_name(c): LONG for c in columns},
        }
        return KeyedTable(
            self._spark,
            f"{self._root}/{dimension.name}",
            build_schema(build_string_schema(*columns), **metadata_columns),
            partial(_merge_latest_values, columns=columns),
        )


def _seq_column_name(column: str) -> str:
    return column + LAST_SEQ


def _merge_latest_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    agg_exprs = [F.max(LAST_SEQ).alias(LAST_SEQ)]
    for column in columns:
        seq_column = _seq_column_name(column)
        agg_exprs += [
            max_by(column, seq_column).alias(column),
            F.max(seq_column).alias(seq_column),
        ]
    return rows.groupBy(ROW_KEY).agg(*agg_exprs)


def query_dimensions(
    spark: SparkSession,
    location: str,
    query: str,
    expected: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Run SQL against the current snapshot of a store's dimensions, each registered by name."""
    if not SharedPath(spark, location).exists():
        raise FileNotFoundError(f"no dimensions at {location}")
    DimensionStore(spark, location).offer_views(expected)
    return spark.sql(query)


def read_dimension(
    spark: SparkSession, location: str, name: str, keys: DataFrame | None = None
) -> DataFrame:
    """Read the current snapshot of one of the six built-in dimensions from a data directory or store.

    ``keys``, a DataFrame with one string column, filters the result to those ids. In a store, a
    table or column that no rule has created yet reads as empty.
    """
    schema = DIMENSION_SCHEMAS[name]
    if SharedPath(spark, table_path(location, name)).exists():
        df = read_table(spark, location, name)
        return df if keys is None else df.join(keys.toDF("id"), "id", "left_semi")
    if not SharedPath(spark, location).exists():
        raise FileNotFoundError(f"no dimensions at {location}")
    store = DimensionStore(spark, location)
    dimension = store.definition(name)
    if dimension is None:
        return create_empty_df(spark, schema)
    df = store.read(dimension.widened(tuple(schema.names)), keys)
    return df.withColumn("id", col(ROW_KEY)).select(*schema.names)


def read_dimensions(
    spark: SparkSession, location: str, **lookup_keys: DataFrame
) -> dict[str, DataFrame]:
    """Read all six built-in dimensions, keyed by table name.

    Large dimensions listed in ``lookup_keys`` are filtered to the given ids. For a small batch of
    facts this needs only a scan, whereas a lookup join would shuffle the entire dimension.
    """

    def is_large(name: str) -> bool:
        paths = [
            SharedPath(spark, p)
            for p in (table_path(location, name), f"{location}/{name}")
        ]
        return any(path.exists() and path.size() > _LARGE_TABLE_BYTES for path in paths)

    keys = {name: ids for name, ids in lookup_keys.items() if is_large(name)}
    return {
        name: read_dimension(spark, location, name, keys.get(name))
        for name in DIMENSION_SCHEMAS
    }
