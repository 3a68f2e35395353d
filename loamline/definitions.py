"""Reference SQL statements, in the DuckDB dialect, that define each job's expected output.

Each statement lives in the ``sql`` directory next to its job and reads the input tables by name.
They are written for clarity rather than speed, and the tests compare job output against them. A
``-- uses: a, b`` line declares dependencies on other statements, which are read as tables.
"""

import re
from functools import cache
from importlib.resources import files

_PACKAGES = ("plans", "analytics", "streaming")
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_statement_names() -> set[str]:
    """Return the names of all reference SQL statements."""
    return set(_load_statements())


def build_query(name: str) -> str:
    """Build a self-contained query for the named statement, with its dependencies as CTEs."""
    cte_names = dict.fromkeys(_resolve_dependencies(name))
    ctes = (
        f"{cte_name} AS MATERIALIZED (\n{_load_statements()[cte_name]})"
        for cte_name in cte_names
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    """Return the statement's transitive dependencies in dependency order, followed by ``name``."""
    direct_deps = (
        dep
        for line in _USES_PATTERN.findall(_load_statements()[name])
        for dep in line.split(", ")
    )
    return [
        *(resolved for dep in direct_deps for resolved in _resolve_dependencies(dep)),
        name,
    ]


@cache
def _load_statements() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _PACKAGES
        for file in (files("loamline") / package / "sql").iterdir()
    }
