"""Brute-force DuckDB SQL reference implementations of the exact corpus queries, used as test oracles."""

from pathlib import Path


def get_statement(name: str) -> str:
    """Return the reference SQL for the named query."""
    return (Path(__file__).parent / f"{name}.sql").read_text()
