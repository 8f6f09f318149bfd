"""Governed tables on Spark: row-level security, validated bulk changes, audit trails and history."""

from tablewarden.errors import ConstraintViolation, PermissionDenied, StoreError
from tablewarden.model import ForeignKey, Table
from tablewarden.operators.audited import AuditedTransaction
from tablewarden.operators.sql_session import SqlSession
from tablewarden.operators.transactions import Transaction
from tablewarden.operators.viewer import Viewer
from tablewarden.session import build_session
from tablewarden.sources.store import Store

__all__ = [
    "AuditedTransaction",
    "ConstraintViolation",
    "ForeignKey",
    "PermissionDenied",
    "SqlSession",
    "Store",
    "StoreError",
    "Table",
    "Transaction",
    "Viewer",
    "build_session",
]
