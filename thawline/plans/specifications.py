"""Reference implementations of the queries in DuckDB SQL, for documentation and testing.

``sql/<query>.sql`` defines a query's expected result and is written for clarity rather than scale. A ``$name``
placeholder includes the common table expressions (CTEs) from the matching file in ``sql/shared``.
"""

from importlib.resources import files
from importlib.resources.abc import Traversable
from string import Template


def _read_sql_files(folder: Traversable) -> dict[str, str]:
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8").strip()
        for entry in sorted(folder.iterdir(), key=lambda entry: entry.name)
        if entry.name.endswith(".sql")
    }


def expand_shared_sql(sql: str) -> str:
    """Replace ``$name`` placeholders with the shared CTEs."""
    return Template(sql).safe_substitute(
        _read_sql_files(files(__package__) / "sql" / "shared")
    )


def load_specifications() -> dict[str, str]:
    """Load all available reference SQL, keyed by query name. The SQL expects the input tables to exist as views."""
    return {
        name: expand_shared_sql(sql)
        for name, sql in _read_sql_files(files(__package__) / "sql").items()
    }
