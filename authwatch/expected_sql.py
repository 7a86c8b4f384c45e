"""DuckDB SQL that states what some jobs return, used to test them.

Each ``<name>.sql`` file lies beside the operator it describes and reads the
tables as views named after them.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def expected_sql(name: str) -> str:
    """Text of ``<name>.sql`` from the package folders."""
    found = sorted(_ROOT.rglob(f"{name}.sql"))
    if not found:
        raise KeyError(name)
    return found[0].read_text()


def available() -> list[str]:
    """Names of all SQL files in the package."""
    return sorted(p.stem for p in _ROOT.rglob("*.sql"))
