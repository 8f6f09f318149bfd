"""Resolve each login's privileges from the grant and revoke history, both now and at request time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.operators.changes import deduplicate_by_seq
from tablewarden.operators.joins import flag_members, join_dimension, union_all
from tablewarden.operators.policies import count_view_rows
from tablewarden.operators.privileges import (
    expand_grants_to_logins,
    get_readable_columns,
    get_active_grants,
    with_permission,
)
from tablewarden.personnel import (
    DEPARTMENTS,
    DIRECTORY_COLUMNS,
    EMPLOYEE_ROLE,
    HEAD_ROLE,
    VIEWS,
    WRITABLE_VIEW,
)
from tablewarden.session import checkpoint
from tablewarden.sources.store import Store

# The object, privilege and columns required by each standard request.
_ACCESS_REQUESTS = {
    **{name: (name, "select", view.columns) for name, view in VIEWS.items()},
    "report": ("employment", "select", ("position", "share")),
    "update": ("employment", "update", ("descriptor",)),
}

# Standard queries on departments and the columns that each selects or filters on.
DEPARTMENT_READS = {
    "directory": DIRECTORY_COLUMNS,
    "fund_filter": ("dept_name", "wage_fund"),
    "everything": DEPARTMENTS.columns,
}


def effective_privileges(spark: SparkSession, source: str) -> DataFrame:
    """Return the current privileges of every login. ``column_name`` is ``*`` for object-level grants."""
    store = Store(spark, source)
    grants = get_active_grants(store["grant_statements"]).withColumn(
        "column_name", F.expr("nvl(column_name, '*')")
    )
    # Partition by login so the much larger join result is deduplicated without another shuffle. Set the partition
    # count explicitly, or AQE would coalesce partitions based on the size of the memberships alone.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    memberships = (
        store["role_members"].distinct().repartition(num_partitions, "login_name")
    )
    return expand_grants_to_logins(memberships, grants).distinct()


def column_grant_projection(
    spark: SparkSession,
    source: str,
    table: str = "departments",
    reads: Mapping[str, Sequence[str]] = DEPARTMENT_READS,
) -> DataFrame:
    """Report whether each login's grants allow each of ``reads``, and which columns lack a grant.

    This only reports; ``access.read_table`` enforces the same grants and raises when a read is denied.
    """
    store = Store(spark, source)
    required_columns = sorted(
        {column for columns in reads.values() for column in columns}
    )
    login_grants = expand_grants_to_logins(
        store["role_members"], get_readable_columns(store["grant_statements"], table)
    )
    grant_flags = login_grants.selectExpr(
        "login_name",
        *(f"nvl(column_name = '{c}', true) AS has_{c}" for c in required_columns),
    )
    default_flags = store["role_members"].selectExpr(
        "login_name", *(f"false AS has_{c}" for c in required_columns)
    )
    logins = (
        grant_flags.union(default_flags)
        .groupBy("login_name")
        .agg(*(F.expr(f"bool_or(has_{c}) AS has_{c}") for c in required_columns))
    )

    def missing_columns_sql(columns: Sequence[str]) -> str:
        return (
            "concat_ws(','"
            + "".join(f", IF(has_{c}, NULL, '{c}')" for c in sorted(set(columns)))
            + ")"
        )

    stack_args = ", ".join(
        f"'{request}', {missing_columns_sql(columns)}"
        for request, columns in reads.items()
    )
    unpivoted = logins.selectExpr(
        "login_name", f"stack({len(reads)}, {stack_args}) AS (request, missing_columns)"
    )
    return unpivoted.selectExpr(
        "login_name", "request", "missing_columns = '' AS allowed", "missing_columns"
    )


def write_permission_check(
    spark: SparkSession, source: str, object_name: str = WRITABLE_VIEW
) -> DataFrame:
    """Check each write request against the privileges its caller held at request time."""
    store = Store(spark, source)
    checked = with_permission(
        store["write_requests"],
        store["grant_statements"],
        store["role_members"],
        object_name,
    )
    return deduplicate_by_seq(
        checked.selectExpr("seq", "current_login", "action", "allowed")
    )


def unused_write_privileges(spark: SparkSession, source: str) -> DataFrame:
    """Return write privileges on the heads' view that a login holds through ``grantee`` but never used in a request.

    A grant is ``revocable`` if no other login holding it has used it either. Otherwise, removing the privilege
    requires removing the login from the role.
    """
    store = Store(spark, source)
    grants = get_active_grants(
        store["grant_statements"].filter(F.col("object_name") == WRITABLE_VIEW)
    )
    write_grants = grants.filter("privilege <> 'select'").selectExpr(
        "grantee", "grantee AS via", "privilege", "column_name"
    )
    columns_sql = "array_union(array('*'), IF(action = 'update', nvl(set_columns, array()), array()))"
    requested_privileges = store["write_requests"].selectExpr(
        "current_login AS login_name",
        "action AS privilege",
        f"explode({columns_sql}) AS column_name",
    )
    login_grants = expand_grants_to_logins(
        store["role_members"], write_grants.fillna("*", "column_name")
    ).distinct()
    login_grants = checkpoint(
        flag_members(login_grants, requested_privileges.distinct(), "is_used")
    )
    used_grants = (
        login_grants.filter("is_used")
        .selectExpr("via", "privilege", "column_name")
        .distinct()
    )
    return flag_members(
        login_grants.filter("NOT is_used"), used_grants, "is_needed"
    ).selectExpr(
        "login_name",
        "privilege",
        "column_name",
        "via AS grantee",
        "NOT is_needed AS revocable",
    )


def grant_enforced_access(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows each login can access through each view, a report and an update; null if access is denied.

    Views require only grants. The report and the update access the assignments table, so they also need a policy role.
    This only reports; jobs that run as a single login enforce the same grants and raise.
    """
    store = Store(spark, source)
    requirements = [
        (request, name, privilege, c)
        for request, (name, privilege, columns) in _ACCESS_REQUESTS.items()
        for c in columns
    ]
    grant_mask_sql = " + ".join(
        f"IF(object_name = '{name}' AND privilege = '{privilege}' AND nvl(column_name = '{c}', true), {1 << bit}L, 0)"
        for bit, (_, name, privilege, c) in enumerate(requirements)
    )
    # Encode each requirement as one bit, reducing a grantee's privileges to a single bitmask before joining to logins.
    grantees = (
        get_active_grants(store["grant_statements"])
        .groupBy("grantee")
        .agg(F.expr(f"bit_or({grant_mask_sql}) AS held"))
    )
    logins = union_all(
        [
            store["role_members"],
            expand_grants_to_logins(store["role_members"], grantees),
        ]
    ).groupBy("login_name")
    logins = logins.agg(
        F.expr("bit_or(held) AS held"),
        F.expr(f"bool_or(role_name <=> '{HEAD_ROLE}') AS is_head"),
        F.expr(f"bool_or(role_name <=> '{EMPLOYEE_ROLE}') AS is_employee"),
    )
    row_counts = join_dimension(
        logins.join(store["auth_user"], "login_name", "left"),
        count_view_rows(store),
        ["fio"],
    ).selectExpr(
        "*",
        f"IF(is_head, {WRITABLE_VIEW}, 0) AS update",
        f"""IF(is_head, {WRITABLE_VIEW}, 0)
            + IF(is_employee, v_employment_self - IF(is_head, n_own_and_headed, 0), 0) AS report""",
    )
    required_masks = {
        request: sum(
            1 << bit
            for bit, requirement in enumerate(requirements)
            if requirement[0] == request
        )
        for request in _ACCESS_REQUESTS
    }
    stack_args = ", ".join(
        f"'{name}', IF(held & {mask} = {mask}, nvl({name}, 0), NULL)"
        for name, mask in required_masks.items()
    )
    return row_counts.selectExpr(
        "login_name", f"stack({len(required_masks)}, {stack_args}) AS (request, n_rows)"
    )
