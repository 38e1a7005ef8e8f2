"""DuckDB statements that state, independently of Spark, what some jobs return.

Each file is named for what it computes; `reference_sql(name)` reads one.
They run over the catalogue tables registered as views under their names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
