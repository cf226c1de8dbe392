"""Reference implementations of the exact corpus reports, written in plain DuckDB SQL over the input tables.

The queries enumerate every window and every pair, so they are only suitable for small tables. The
tests compare each report's output against them.
"""

from importlib.resources import files


def load_statement(name: str) -> str:
    """Load the SQL statement from ``<name>.sql`` in this package."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
