"""Resolve privileges from the history of grant and revoke statements.

A column-level grant is removed by a later revoke on that column or the whole object. An object-level grant is
removed only by a later object-level revoke. A login has the privileges granted to it directly, to its roles and to
the public grantee. The history is written by administrators and is resolved before being joined to logins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.operators.joins import add_lookup_columns, join_dimension, union_all
from tablewarden.personnel import PUBLIC_GRANTEE, WRITE_PRIVILEGES

PRIVILEGES = ("select", *WRITE_PRIVILEGES)


def build_grant_intervals(statements: DataFrame) -> DataFrame:
    """Return one row per granted privilege and column, valid from ``granted_on`` until ``revoked_on``.

    ``column_name`` is null for object-level grants, and ``revoked_on`` is null for active grants.
    """
    exploded = statements.selectExpr(
        "* EXCEPT (privilege)",
        f"explode(IF(privilege = 'all', array{PRIVILEGES}, array(privilege))) AS privilege",
    ).selectExpr(
        "*", "explode(nvl(array_compact(column_names), array(NULL))) AS column_name"
    )
    partition_clause = "PARTITION BY grantee, object_name, privilege"
    intervals = exploded.selectExpr(
        "grantee",
        "object_name",
        "privilege",
        "column_name",
        "effect",
        "issued_on AS granted_on",
        f"""least(
            min(IF(effect = 'revoke' AND column_name IS NULL, issued_on, NULL)) OVER ({partition_clause} ORDER BY seq DESC),
            min(IF(effect = 'revoke', issued_on, NULL)) OVER ({partition_clause}, column_name ORDER BY seq DESC)
        ) AS revoked_on""",
    )
    return intervals.filter("effect = 'grant'").drop("effect")


def get_active_grants(statements: DataFrame) -> DataFrame:
    """Return ``(grantee, object_name, privilege, column_name)`` for grants that have not been revoked."""
    return (
        build_grant_intervals(statements)
        .filter("revoked_on IS NULL")
        .drop("granted_on", "revoked_on")
        .distinct()
    )


def get_readable_columns(statements: DataFrame, object_name: str) -> DataFrame:
    """Return ``(grantee, column_name)`` for the active select grants on one object."""
    active_grants = get_active_grants(
        statements.filter(F.col("object_name") == object_name)
    )
    return active_grants.filter("privilege = 'select'").selectExpr(
        "grantee", "column_name"
    )


def expand_grants_to_logins(memberships: DataFrame, grants: DataFrame) -> DataFrame:
    """Replace ``grantee`` with each ``login_name`` it covers. A grant held in several ways produces duplicate rows."""
    login_grantees = memberships.selectExpr(
        "login_name",
        f"explode(array(login_name, role_name, '{PUBLIC_GRANTEE}')) AS grantee",
    )
    return join_dimension(login_grantees, grants, ["grantee"], "inner").drop("grantee")


def with_permission(
    requests: DataFrame, statements: DataFrame, memberships: DataFrame, object_name: str
) -> DataFrame:
    """Add an ``allowed`` column indicating whether ``current_login`` was authorized for the write at ``requested_on``.

    Inserts and deletes require an object-level privilege. Updates are also allowed with a column-level privilege
    on every column in ``set_columns``.
    """
    callers = requests.selectExpr("current_login AS login_name").distinct()
    caller_memberships = union_all(
        [callers, join_dimension(memberships, callers, ["login_name"], "semi")]
    )
    intervals = build_grant_intervals(
        statements.filter(F.col("object_name") == object_name)
    ).filter(f"privilege IN {WRITE_PRIVILEGES}")
    # Each collected set is bounded by this object's grant history, regardless of how many requests the login sends.
    grants_by_login = (
        expand_grants_to_logins(caller_memberships, intervals)
        .groupBy("login_name")
        .agg(
            F.expr(
                "collect_set(struct(privilege, column_name, granted_on, revoked_on)) AS _spans"
            )
        )
    )
    granted_columns_expr = """transform(
        filter(_spans, span -> span.privilege = action AND span.granted_on <= requested_on
                               AND nvl(requested_on < span.revoked_on, true)),
        span -> span.column_name) AS _held"""
    allowed_expr = """nvl(
        exists(_held, name -> name IS NULL)
        OR action = 'update' AND size(set_columns) > 0 AND forall(set_columns, name -> array_contains(_held, name)),
        false) AS allowed"""
    requests_with_grants = add_lookup_columns(
        requests, grants_by_login, {"login_name": "current_login"}, "_spans"
    ).selectExpr("*", granted_columns_expr)
    return requests_with_grants.selectExpr("* EXCEPT (_spans, _held)", allowed_expr)
