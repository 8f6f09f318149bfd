"""Reference DuckDB queries that define each job's expected output with default arguments. Used to test the jobs.

The queries live in the ``sql`` directory next to the jobs. A ``{{name}}`` placeholder inlines another as a subquery.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from importlib.resources import files

_PACKAGES = ("tablewarden.plans", "tablewarden.streaming")


def definition(name: str, packages: Sequence[str] = _PACKAGES) -> str:
    """Load a reference query from ``packages`` and expand its placeholders. Tables keep their original names."""
    for package in packages:
        sql_file = files(package) / "sql" / f"{name}.sql"
        if sql_file.is_file():
            sql = sql_file.read_text("utf-8")
            return re.sub(
                r"\{\{(\w+)\}\}",
                lambda match: f"(\n{definition(match[1], packages)})",
                sql,
            )
    raise KeyError(name)
