"""DuckDB statements of what several jobs return, one ``<job>.sql`` file per
job, used by the tests to check the Spark results on the same tables."""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def load(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def load_all() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
