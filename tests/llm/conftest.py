from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import workspace


@pytest.fixture(scope="session")
def sample_dir(data_root: str) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sample(sample_dir: str):
    """Return a function that reads selected columns of a sample table as tuples."""

    def read_columns(table: str, *columns: str) -> list[tuple]:
        rows = pq.read_table(
            f"{sample_dir}/{table}.parquet", columns=list(columns)
        ).to_pylist()
        return [tuple(row.values()) for row in rows]

    return read_columns


@pytest.fixture
def stored_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every intermediate table that an operator writes."""
    plans, write_table = [], workspace.write_table

    def capture_plan_and_write(df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write_table(df, path)

    monkeypatch.setattr(workspace, "write_table", capture_plan_and_write)
    return plans
