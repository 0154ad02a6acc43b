"""DuckDB statements of what some queries return, over the tables registered
as views under their own names. Tests compare the Spark queries with them."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
