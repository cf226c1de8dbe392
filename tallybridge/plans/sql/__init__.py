"""Reference implementations of each plan, in plain DuckDB SQL over the input tables.

These statements deliberately favor clarity over speed; the tests compare the Spark plans against them.
A ``-- uses: a, b`` line lets a statement select from the statements in ``a.sql`` and ``b.sql``.
"""

from __future__ import annotations

import re
from importlib.resources import files


def load_statement(name: str) -> str:
    """Load the statement in ``NAME.sql`` with its dependencies expanded, ready to run."""
    return expand_ctes(_read_sql_file(name))


def expand_ctes(query: str) -> str:
    """Prepend the query's direct and transitive dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for name in line.split(", "):
                if name not in ctes:
                    collect_dependencies(_read_sql_file(name))
                    ctes[name] = _read_sql_file(name)

    collect_dependencies(query)
    definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{query})" if ctes else query


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
