"""DuckDB reference queries that compute each exact job's result from the input tables.

The queries favour clarity over performance, and the tests compare job output against them.
`NAME.sql` is the query for job NAME; `parts/` holds CTEs shared by several queries. The directive
`-- uses: a, b as c` includes other files as CTEs, in this case named a and c.
"""

from __future__ import annotations

import re
from importlib import resources


def names() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    filenames = (file.name for file in resources.files(__name__).iterdir())
    return sorted(
        filename.removesuffix(".sql")
        for filename in filenames
        if filename.endswith(".sql")
    )


def build_query(name: str) -> str:
    """Build a self-contained query for the job or shared CTE called `name`."""
    ctes: dict[str, str] = {}
    _collect_ctes(name, name, ctes)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _collect_ctes(name: str, cte_name: str, ctes: dict[str, str]) -> None:
    folder = (
        resources.files(__name__)
        if name in names()
        else resources.files(__name__) / "parts"
    )
    sql = (folder / f"{name}.sql").read_text(encoding="utf-8")
    for directive in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in directive.split(", "):
            dependency_name, _, alias = dependency.partition(" as ")
            _collect_ctes(dependency_name, alias or dependency_name, ctes)
    ctes.setdefault(cte_name, sql)
