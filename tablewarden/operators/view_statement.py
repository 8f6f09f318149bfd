"""Execute an UPDATE for a single login through the department heads' writable view."""

from __future__ import annotations

from pyspark.sql import Column

from tablewarden.errors import PermissionDenied
from tablewarden.operators.audited import AuditedTransaction
from tablewarden.operators.changes import Assignments, update
from tablewarden.operators.viewer import Viewer
from tablewarden.personnel import (
    ASSIGNMENT_KEY,
    DEPARTMENT_KEY,
    EMPLOYMENT,
    HEAD_EDITABLE_COLUMNS,
    HEAD_ROLE,
    WRITABLE_VIEW,
)
from tablewarden.session import checkpoint


def update_through_view(
    transaction: AuditedTransaction,
    current_login: str,
    condition: Column | str,
    assignments: Assignments,
) -> None:
    """Add an update executed as ``current_login`` to ``transaction``, which belongs to the session login.

    The current login must hold the required privileges and determines which rows are visible; its expressions are
    evaluated only on those rows. The session login must head the department of every new row. Raises
    ``PermissionDenied`` if either check fails. Only ``position`` and ``descriptor`` are written, regardless of
    ``assignments``.
    """
    viewer = Viewer(transaction.store, current_login)
    viewer.require("update", WRITABLE_VIEW, assignments)
    viewer.require_readable(WRITABLE_VIEW, [condition, *assignments.values()])

    tables = {
        name: transaction[name] for name in ("auth_user", "departments", "employment")
    }
    head_viewers = {
        login: Viewer(tables, login, acting_as=[HEAD_ROLE])
        for login in (current_login, transaction.login)
    }
    changes = checkpoint(
        update(
            head_viewers[current_login].view(WRITABLE_VIEW),
            EMPLOYMENT,
            condition,
            assignments,
        ).changes
    )
    departments = changes.selectExpr(
        *(f"new_row.{column}" for column in DEPARTMENT_KEY)
    )
    if (
        not head_viewers[transaction.login]
        .flag_headed(departments, "is_own")
        .filter("is_own IS NOT TRUE")
        .isEmpty()
    ):
        raise PermissionDenied(
            f"{transaction.login} does not head every department that the statement writes to"
        )

    update_exprs = {column: f"new_row.{column}" for column in HEAD_EDITABLE_COLUMNS}
    targets = changes.selectExpr(
        *(f"old_row.{column}" for column in ASSIGNMENT_KEY), "new_row"
    )
    transaction.update_keys("employment", targets, update_exprs)
