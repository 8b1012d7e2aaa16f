"""Reference SQL (DuckDB dialect) for the jobs' outputs under the default settings.

The queries favour readability over performance: they score every game for every league and compare
every text with every name. The tests validate the Spark jobs against them. A file in `sql/` can
select from the input tables and reference any other file by name.
"""

import re
from functools import cache
from importlib.resources import files


@cache
def load_statements() -> dict[str, str]:
    """Return the contents of each SQL file, keyed by statement name."""
    folder = files(__package__) / "sql"
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in sorted(folder.iterdir(), key=lambda path: path.name)
    }


def resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of statement `name` in topological order."""
    dependencies: list[str] = []
    for table in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", load_statements()[name]):
        if table in load_statements():
            dependencies += [*resolve_dependencies(table), table]
    return list(dict.fromkeys(dependencies))


def build_standalone_sql(name: str) -> str:
    """Build a query for `name` over the input tables, with its dependencies inlined as CTEs."""
    ctes = [
        f"{cte} AS (\n{load_statements()[cte]})"
        for cte in [*resolve_dependencies(name), name]
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def is_standalone(name: str) -> bool:
    """Return whether statement `name` exists and can run without a fitted model.

    Model fitting is not implemented in SQL. Statements that apply models read their
    coefficients from the `boom_models` table, which the caller must provide.
    """
    return name in load_statements() and "JOIN boom_models" not in build_standalone_sql(
        name
    )
