"""Reference SQL queries for validating job results in DuckDB.

Each package stores its queries in ``sql/<name>.sql``. They are written for clarity, not for scale.
A query may reference the input tables and any other query by name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def statements() -> dict[str, str]:
    """Load the SQL text of every reference query, keyed by name."""
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8").strip() for file in files}


def build_standalone_sql(name: str) -> str:
    """Build a self-contained query that includes its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{n} AS (\n{statements()[n]}\n)" for n in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    relations = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statements()[name])
    deps = [
        dep
        for rel in relations
        if rel in statements()
        for dep in _resolve_dependencies(rel)
    ]
    return list(dict.fromkeys([*deps, name]))
