"""DuckDB reference queries for validating the results of the Spark jobs.

Each package has one ``sql/<name>.sql`` file per relation. A file may select from the raw tables and from any other
file by name; :func:`statement` prepends its dependencies as CTEs.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def definitions() -> dict[str, str]:
    """Return the contents of every SQL file, keyed by relation name."""
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def statement(name: str) -> str:
    """Build a self-contained SQL statement for a relation, reading from views named after the raw tables."""
    ctes = ",\n".join(
        f"{cte} AS (\n{definitions()[cte]})"
        for cte in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    inputs = [
        table
        for table in _TABLE_NAME.findall(definitions()[name])
        if table in definitions()
    ]
    return [
        dependency for table in inputs for dependency in _resolve_dependencies(table)
    ] + [name]
