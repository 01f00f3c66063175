"""DuckDB reference queries that the tests use to verify job output.

The queries favour obvious correctness over speed and use different methods from the jobs. Each reads the input tables
as views. A ``-- uses: a, b`` directive also exposes ``a.sql`` and ``b.sql`` as CTEs with those names.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _read_sql(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(sql: str) -> dict[str, str]:
    """Return the query's transitive dependencies as a name-to-SQL mapping in topological order."""
    dependencies = {}
    for directive in _USES_PATTERN.findall(sql):
        for name in directive.split(", "):
            dependency_sql = _read_sql(name)
            dependencies |= _resolve_dependencies(dependency_sql) | {
                name: dependency_sql
            }
    return dependencies


def inline_dependencies(sql: str) -> str:
    """Return the query with its dependencies prepended as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{cte_sql})"
        for name, cte_sql in _resolve_dependencies(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def load_statement(name: str) -> str:
    """Load ``<name>.sql`` with its dependencies inlined."""
    return inline_dependencies(_read_sql(name))
