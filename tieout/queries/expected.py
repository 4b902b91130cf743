"""Reference implementations of the queries, written as plain DuckDB SQL in the ``sql`` folder.

The statements favour clarity over speed and share no logic with the Spark code, so they serve as a test oracle.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def load_expected_sql(name: str) -> str:
    """Load ``sql/<name>.sql``, recursively replacing each ``{{other}}`` with that statement as a subquery."""
    template = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{([\w/]+)\}\}",
        lambda match: f"(\n{load_expected_sql(match[1])})",
        template,
    )


def list_queries_with_sql() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(
        path.name.removesuffix(".sql")
        for path in _SQL_DIR.iterdir()
        if path.name.endswith(".sql")
    )
