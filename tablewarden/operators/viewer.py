"""Row-level security and column privileges for a single login."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Sequence
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.errors import PermissionDenied
from tablewarden.functions.predicates import as_column
from tablewarden.operators.confinement import (
    create_sandboxed_session,
    has_subquery,
    create_placeholder_table,
)
from tablewarden.operators.joins import (
    flag_members,
    build_membership_flagger,
    union_all,
)
from tablewarden.operators.privileges import get_active_grants
from tablewarden.personnel import (
    DEFAULT_GRANTS,
    DEPARTMENT_KEY,
    EMPLOYEE_ROLE,
    PUBLIC_GRANTEE,
    HEAD_ROLE,
    OWNER,
    POLICY_COLUMNS,
    POLICY_ROLES,
    VIEWS,
)
from tablewarden.session import checkpoint
from tablewarden.sources.store import Tables


class Viewer:
    """Reads ``tables`` under the row policies and column grants of ``login``.

    Privileges come from ``grant_statements``, falling back to ``DEFAULT_GRANTS`` if that table is missing.
    ``acting_as`` overrides the login's roles in ``role_members``. The owner bypasses policies
    and grants on tables, but not on views.
    """

    def __init__(
        self, tables: Tables, login: str, acting_as: Collection[str] | None = None
    ):
        self.tables = tables
        self.login = login
        self._acting_as = acting_as

    @property
    def person(self) -> str | None:
        return self._identity[0]

    @property
    def roles(self) -> frozenset[str]:
        """The login's roles that have row policies."""
        return self._identity[1].intersection(POLICY_ROLES)

    @cached_property
    def _identity(self) -> tuple[str | None, frozenset[str]]:
        sources = [
            self.tables["auth_user"].selectExpr(
                "*", "CAST(NULL AS STRING) AS role_name"
            )
        ]
        if self._acting_as is None:
            sources.append(self.tables["role_members"])
        identity_df = union_all(sources).filter(F.col("login_name") == self.login)
        [(person, roles)] = identity_df.selectExpr(
            "max(fio)", "collect_set(role_name)"
        ).collect()
        return person, frozenset(roles if self._acting_as is None else self._acting_as)

    def rows(self, table: str, roles: Collection[str] | None = None) -> DataFrame:
        """Filter ``table`` by the login's row policies (default deny), optionally using only those of ``roles``.

        Grants are not checked and downstream filters may run on hidden rows. Use ``read`` for caller-facing results.
        """
        df = self.tables[table]
        if self.login == OWNER or table not in POLICY_COLUMNS:
            return df
        return self._shown_by(
            table, self.roles if roles is None else self.roles.intersection(roles)
        )

    def for_report(self, table: str, columns: Sequence[str]) -> DataFrame:
        """Return ``rows`` for a built-in report, requiring the select privilege on ``columns``.

        A login with no linked person or no policy role gets an empty report regardless of its privileges.
        """
        if self.login != OWNER and self.person is not None and self.roles:
            self.require("select", table, columns)
        return self.rows(table).selectExpr(*columns)

    def read(
        self, table: str, columns: Sequence[str] | None = None, all_roles: bool = False
    ) -> DataFrame:
        """Return ``columns`` (default: all granted) of the visible rows. Raise if a column is not granted.

        Unless ``all_roles`` is set, a role's policy applies only if it covers all the columns, so a head who is staff
        elsewhere cannot read that department's funds. Downstream expressions cannot access any other row or column.
        """
        columns = self.require("select", table, columns)
        policies = POLICY_COLUMNS.get(table, {})
        applicable_roles = [
            role
            for role, allowed in policies.items()
            if all_roles or set(columns) <= set(allowed)
        ]
        df = self.rows(table, applicable_roles).selectExpr(*columns)
        # Spark can resolve columns dropped by ``select`` in a later filter or sort; the alias prevents this.
        return (
            apply_security_barrier(df) if policies and self.login != OWNER else df
        ).alias(table)

    def view(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Like ``read``, for a per-user view. Access depends only on grants; rows depend on the login's person."""
        view = VIEWS[name]
        columns = self.require("select", name, columns)
        df = self._shown_by(view.table, [view.role]).selectExpr(*view.columns)
        return apply_security_barrier(
            (df.distinct() if view.distinct else df).selectExpr(*columns)
        ).alias(name)

    def require(
        self, privilege: str, name: str, columns: Iterable[str] | None = None
    ) -> list[str]:
        """Return ``columns`` (default: all granted), or raise ``PermissionDenied`` if the login lacks ``privilege``."""
        granted = self.granted_columns(name, privilege)
        columns = list(granted if columns is None else columns)
        denied = ", ".join(sorted(set(columns) - set(granted)))
        if denied or not columns:
            raise PermissionDenied(
                f"{self.login} may not {privilege} {denied or 'any column'} of {name}"
            )
        return columns

    def require_readable(self, name: str, expressions: Iterable[Column | str]) -> None:
        """Raise unless ``expressions`` reference only columns of ``name`` that the login may select."""
        empty_df = self.shape(name)
        expressions = list(map(as_column, expressions))
        placeholder_df = create_placeholder_table(
            create_sandboxed_session(empty_df.sparkSession), name, empty_df.schema
        )
        try:
            analyzed_df = (
                placeholder_df.select(self.granted_columns(name))
                .alias(name)
                .select(expressions)
            )
        except AnalysisException as exc:
            raise PermissionDenied(
                f"{self.login} may use only granted columns of {name}"
            ) from exc
        if has_subquery(analyzed_df):
            raise PermissionDenied(f"{self.login} may not use a subquery on {name}")

    def shape(self, name: str) -> DataFrame:
        """Return an empty DataFrame with the schema of a table or view."""
        view = VIEWS.get(name)
        return (
            self.tables[view.table].selectExpr(*view.columns)
            if view
            else self.tables[name]
        ).limit(0)

    def granted_columns(self, name: str, privilege: str = "select") -> list[str]:
        """Return the columns of a table or view on which the login holds ``privilege``."""
        columns = list(
            VIEWS[name].columns if name in VIEWS else self.tables[name].columns
        )
        if (self.login == OWNER and name not in VIEWS) or (
            name,
            privilege,
            None,
        ) in self._privileges:
            return columns
        return [
            column
            for column in columns
            if (name, privilege, column) in self._privileges
        ]

    @cached_property
    def _privileges(self) -> set[tuple[str, str, str | None]]:
        """The login's grants as ``(object, privilege, column)``; a ``None`` column means the whole object."""
        if "grant_statements" not in self.tables:
            return {grant for role in self.roles for grant in DEFAULT_GRANTS[role]}
        statements = self.tables["grant_statements"].filter(
            F.col("grantee").isin(self.login, PUBLIC_GRANTEE, *self._identity[1])
        )
        # Grant statements are written by hand, so the data is small. Coalesce to one partition to avoid a shuffle.
        return set(
            map(
                tuple,
                get_active_grants(statements.coalesce(1)).drop("grantee").collect(),
            )
        )

    def flag_headed(self, df: DataFrame, flag: str) -> DataFrame:
        """Add a boolean column ``flag``: whether the login has the head role and heads the row's department."""
        return (
            self._headed(df, flag)
            if HEAD_ROLE in self.roles
            else df.withColumn(flag, F.lit(False))
        )

    @cached_property
    def _headed(self) -> Callable[[DataFrame, str], DataFrame]:
        is_head = F.col("head_fio") == F.lit(self.person)
        return build_membership_flagger(
            self.tables["departments"].filter(is_head).selectExpr(*DEPARTMENT_KEY)
        )

    def _shown_by(self, table: str, roles: Collection[str]) -> DataFrame:
        df = self.tables[table]
        if self.person is None or not roles:
            return df.filter("false")
        for role in roles:
            policy = self._head_policy if role == HEAD_ROLE else self._employee_policy
            df = policy(table, df, role)
        return df.filter(" OR ".join(roles)).drop(*roles)

    def _head_policy(self, table: str, df: DataFrame, flag: str) -> DataFrame:
        if table == "departments":
            return df.withColumn(flag, F.col("head_fio") == self.person)
        if table == "employment":
            return self._headed(df, flag)
        return flag_members(
            df,
            self._shown_by("employment", [HEAD_ROLE]).selectExpr("fio").distinct(),
            flag,
        )

    def _employee_policy(self, table: str, df: DataFrame, flag: str) -> DataFrame:
        if table != "departments":
            return df.withColumn(flag, F.col("fio") == self.person)
        own_assignments = self._shown_by("employment", [EMPLOYEE_ROLE])
        return build_membership_flagger(
            own_assignments.selectExpr(*DEPARTMENT_KEY).distinct()
        )(df, flag)


def apply_security_barrier(df: DataFrame) -> DataFrame:
    """Checkpoint a policy-filtered DataFrame so that caller-supplied expressions cannot run on hidden rows.

    Spark may push a downstream filter below the policy, where an error message could leak a hidden row.
    The checkpoint blocks predicate pushdown.
    """
    return checkpoint(df)
