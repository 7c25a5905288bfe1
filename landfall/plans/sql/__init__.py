"""DuckDB SQL stating what each query returns, used to test the Spark plans."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def expected_sql(name: str) -> str:
    """The SQL text stating query ``name``'s result over tables registered under their names."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
