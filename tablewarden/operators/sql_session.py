"""Run user-supplied SQL under a login's column grants and row-level security policies."""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.errors import PermissionDenied
from tablewarden.operators.confinement import (
    get_columns_read,
    create_sandboxed_session,
    create_placeholder_table,
)
from tablewarden.operators.reports import SQL_FUNCTIONS
from tablewarden.operators.viewer import Viewer
from tablewarden.personnel import VIEWS
from tablewarden.sources.store import Store


class SqlSession:
    """Runs queries as ``login``, one at a time, against the tables, views and three report functions of ``store``.

    Each query is first planned against empty placeholder tables to find the columns it reads. If all are granted,
    the placeholders are replaced with checkpoints of the visible rows, restricted to those columns. The session
    holds no other data, so an expression is never evaluated on a hidden row. Grants and policies apply
    independently: a granted column is readable in every row visible to any of the login's roles.
    """

    def __init__(self, store: Store, login: str):
        self._session = create_sandboxed_session(store.spark)
        self._store = Store(
            self._session, store.path, tuple(store.declared.values()), store.release
        )
        self._viewer = Viewer(self._store, login)

    def query(self, sql: str) -> DataFrame:
        """Return the result of ``sql``, or raise ``PermissionDenied`` if it reads anything the login cannot access."""
        sql = sql.rstrip("; \t\r\n")
        self._offer(set(re.findall(r"\w+", sql.lower())))
        try:
            columns_read = get_columns_read(self._session, sql)
        except AnalysisException as exc:
            if exc.getCondition() in (
                "TABLE_OR_VIEW_NOT_FOUND",
                "UNSUPPORTED_DATASOURCE_FOR_DIRECT_QUERY",
            ):
                raise PermissionDenied(
                    "the query names something else than a table or view of the store"
                ) from exc
            raise
        allowed_columns = {
            name: self._viewer.require("select", name, sorted(referenced) or None)
            for name, referenced in columns_read.items()
        }
        for name, columns in allowed_columns.items():
            self._expose(name, columns if columns_read[name] else columns[:1])
        return self._session.sql(f"({sql}\n)")

    def _offer(self, tokens: set[str]) -> None:
        """Register the placeholders and functions named in ``tokens``. Objects referenced any other way do not resolve."""
        function_names = tokens.intersection(SQL_FUNCTIONS)
        for name in tokens.union(
            ("departments", "employment") if function_names else ()
        ):
            if name in VIEWS or name in self._store:
                create_placeholder_table(
                    self._session, name, self._viewer.shape(name).schema
                ).createOrReplaceTempView(name)
        for name in function_names:
            self._session.sql(
                f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{SQL_FUNCTIONS[name]}"
            )

    def _expose(self, name: str, columns: list[str]) -> None:
        """Register the visible rows as temp view ``name``, with nulls in the columns the result does not depend on."""
        viewer = self._viewer
        visible_rows = (
            viewer.view(name, columns)
            if name in VIEWS
            else viewer.read(name, columns, all_roles=True)
        )
        schema = viewer.shape(name).schema
        projection = (
            f.name if f.name in columns else F.lit(None).cast(f.dataType).alias(f.name)
            for f in schema
        )
        visible_rows.select(*projection).createOrReplaceTempView(name)
