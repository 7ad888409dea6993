"""Reference queries in plain DuckDB SQL, used to independently validate the Spark jobs.

Each ``NAME.sql`` is stored next to the code that produces the result ``NAME``. It reads views named
after the stored tables, and the shared CTEs in ``shared_definitions.sql``.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def list_statement_files() -> dict[str, Path]:
    """Return the path of each reference query, keyed by result name."""
    return {path.stem: path for path in sorted(_PACKAGE_DIR.glob("*/**/*.sql"))}


def with_shared_definitions(query: str) -> str:
    """Prepend the shared CTEs to make a query self-contained."""
    shared_ctes = (_PACKAGE_DIR / "shared_definitions.sql").read_text(encoding="utf-8")
    return f"WITH {shared_ctes}\nSELECT * FROM (\n{query}\n)"


def load_statement(name: str) -> str:
    """Load the self-contained reference query for the named result."""
    return with_shared_definitions(
        list_statement_files()[name].read_text(encoding="utf-8")
    )
