"""DuckDB reference queries that compute expected job results for tests, independently of Spark."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_TABLES_PATH = Path(__file__).with_name("converted_feed.sql")


def with_shared_tables(query: str) -> str:
    """Wrap ``query`` in a statement that defines the shared tables from ``converted_feed.sql``."""
    return f"{_SHARED_TABLES_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{query})"


def load_expected_sql(job: Callable) -> str | None:
    """Load the reference query from ``<job name>.sql`` in the job's directory, if it exists."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return (
        with_shared_tables(sql_path.read_text(encoding="utf-8"))
        if sql_path.exists()
        else None
    )
