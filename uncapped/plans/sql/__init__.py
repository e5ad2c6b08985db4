"""Reference implementations of the deterministic jobs in DuckDB SQL, used by the tests to verify job output.

Each ``<name>.sql`` reads the source tables or references other files' results by name. The queries use cross joins and
full sorts, without the jobs' scalability optimizations, so that they are easy to review.
"""

import re
from collections.abc import Mapping
from pathlib import Path

SQL_DIR = Path(__file__).parent

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def load_definitions(*folders: Path) -> dict[str, str]:
    """Load the SQL files in ``folders`` (``SQL_DIR`` by default), keyed by file stem."""
    return {
        path.stem: path.read_text().strip()
        for folder in folders or [SQL_DIR]
        for path in folder.glob("*.sql")
    }


def build_statement(name: str, definitions: Mapping[str, str]) -> str:
    """Build a self-contained statement for a definition, with its dependencies as common table expressions."""
    ctes = {}

    def add_cte(cte_name: str) -> None:
        for dependency in _TABLE_REFERENCE_PATTERN.findall(definitions[cte_name]):
            if dependency in definitions and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS MATERIALIZED (\n{definitions[cte_name]}\n)"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
