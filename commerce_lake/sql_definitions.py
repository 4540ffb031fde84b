"""Reference implementations of each query in plain SQL for DuckDB.

The statements are in each package's ``sql`` folder and are written for clarity, not for scale.
Tests compare the Spark results against them. A statement may select from another by its file name.
"""

import re
from functools import cache
from itertools import product
from pathlib import Path

from commerce_lake.schemas import MARTS

# Each gold query also has <name>_<state> variants that run against silver in that state.
_GOLD_NAMES = (*(mart.name for mart in MARTS), "global_kpis")
_SILVER_NAMES = ("clean_clients", "silver_sales")
_STATES = ("after_feeds", "after_corrections", "after_erasure")


@cache
def _statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    statements = {file.stem: file.read_text(encoding="utf-8").strip() for file in files}
    table_pattern = re.compile(rf"\b({'|'.join(_SILVER_NAMES + _GOLD_NAMES)})\b")
    for name, state in product(_GOLD_NAMES, _STATES):
        statements[f"{name}_{state}"] = table_pattern.sub(
            rf"\1_{state}", statements[name]
        )
    return statements


def defined_names() -> list[str]:
    return sorted(_statements())


def _get_dependencies(statement: str) -> list[str]:
    """Return the statement's direct and transitive dependencies in topological order."""
    dependencies = []
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statement):
        if name in _statements() and name not in dependencies:
            dependencies += [*_get_dependencies(_statements()[name]), name]
    return list(dict.fromkeys(dependencies))


def build_standalone_sql(statement: str) -> str:
    """Prepend the statement's dependencies as CTEs, so that it reads only the input tables."""
    ctes = [
        f"{name} AS (\n{_statements()[name]}\n)"
        for name in _get_dependencies(statement)
    ]
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement}\n)"


def get_query_sql(name: str) -> str:
    """Return the standalone SQL for the named query."""
    return build_standalone_sql(_statements()[name])
