"""Sandboxed sessions for user-supplied SQL, and query plan inspection to find the columns it reads."""

from __future__ import annotations

from collections import defaultdict
from typing import Any

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewarden.errors import PermissionDenied
from tablewarden.session import MAX_GROUP_ROWS

_JAVA_REFLECTION_FUNCTIONS = ("reflect", "try_reflect", "java_method")
_NO_INPUT_PLAN_NODES = (
    "LocalTableScan",
    "Range",
    "Scan OneRowRelation",
    "ReusedExchange",
    "ReusedSubquery",
)
_PLACEHOLDER_TABLE_OPTION = "tablewarden.standsFor"
_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


def create_sandboxed_session(spark: SparkSession) -> SparkSession:
    """Create a session with the config of ``spark``, but without its views, functions, SQL on files or Java reflection."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        if session.conf.isModifiable(key) or key == MAX_GROUP_ROWS:
            session.conf.set(key, value)
    session.conf.set("spark.sql.runSQLOnFiles", "false")
    state = session._jsparkSession.sessionState()
    for name in _JAVA_REFLECTION_FUNCTIONS:
        state.functionRegistry().dropFunction(
            state.sqlParser().parseFunctionIdentifier(name)
        )
    return session


def create_placeholder_table(
    session: SparkSession, table_name: str, schema: StructType
) -> DataFrame:
    """Create an empty file scan tagged with ``table_name`` so that ``get_columns_read`` can identify it in a plan."""
    return (
        session.read.schema(schema)
        .option(_PLACEHOLDER_TABLE_OPTION, table_name)
        .parquet()
    )


def get_columns_read(session: SparkSession, sql: str) -> dict[str, set[str]]:
    """Return the columns that ``sql`` and its subqueries would read from each placeholder table, without running it.

    Raises ``PermissionDenied`` if ``sql`` is not a single query or would read any other source.
    """
    try:
        session._jsparkSession.sessionState().sqlParser().parseQuery(f"({sql}\n)")
    except ParseException as exc:
        raise PermissionDenied("only a single, well-formed query is accepted") from exc
    original_aqe_setting = session.conf.get(_AQE_ENABLED_KEY)
    session.conf.set(_AQE_ENABLED_KEY, "false")
    try:
        plan = session.sql(f"({sql}\n)")._jdf.queryExecution().executedPlan()
    finally:
        session.conf.set(_AQE_ENABLED_KEY, original_aqe_setting)

    columns_by_table = defaultdict(set)
    for leaf in (
        leaf
        for subplan in (plan, *_scala_seq_to_list(plan.subqueriesAll()))
        for leaf in _scala_seq_to_list(subplan.collectLeaves())
    ):
        if (
            leaf.getClass().getSimpleName() == "FileSourceScanExec"
            and leaf.relation().options().contains(_PLACEHOLDER_TABLE_OPTION)
        ):
            columns_by_table[
                leaf.relation().options().apply(_PLACEHOLDER_TABLE_OPTION)
            ].update(leaf.requiredSchema().fieldNames())
        elif leaf.nodeName().strip() not in _NO_INPUT_PLAN_NODES:
            raise PermissionDenied(
                "the query reads something else than the store's tables and views"
            )
    return dict(columns_by_table)


def has_subquery(df: DataFrame) -> bool:
    return df._jdf.queryExecution().analyzed().subqueriesAll().nonEmpty()


def _scala_seq_to_list(scala_seq: Any) -> list:
    return [scala_seq.apply(i) for i in range(scala_seq.size())]
