"""Per-person statistics aggregated from the stored tables with a single shuffle."""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.operators.joins import add_lookup_columns, union_all
from tablewarden.operators.sieve import KeyPrefilter
from tablewarden.personnel import HEAD_SHARE_LIMIT, STAFF_SHARE_LIMIT
from tablewarden.sources.store import Tables

_SHARE_LIMIT_SQL = f"CAST(IF(n_headed > 0, {HEAD_SHARE_LIMIT}, {STAFF_SHARE_LIMIT}) AS DECIMAL(8,2)) AS share_limit"


def prune_tables_to_people(tables: Tables, df: DataFrame, *person_exprs: str) -> Tables:
    """Prefilter ``tables`` to the people identified by the SQL expressions ``person_exprs`` over ``df``.

    ``employees`` and ``employment`` are filtered during the scan, so a batch shuffles only the relevant part of these
    large tables. All rows for those people are kept. For a large batch, some rows for other people may also remain.
    """
    prefilter = KeyPrefilter(
        df.selectExpr(
            f"explode(array_distinct(array({', '.join(person_exprs)}))) AS fio"
        ),
        df.count(),
    )
    table_names = (name for name in ("employees", "employment") if name in tables)
    return ChainMap(
        {name: prefilter.passed(tables[name]) for name in table_names}, tables
    )


def compute_person_stats(tables: Tables, directory: bool = False) -> DataFrame:
    """Compute ``total_share``, ``n_assignments``, ``n_headed`` and ``share_limit`` for every ``fio`` in use.

    If ``directory`` is true, also include everyone in ``employees`` and flag them with ``is_listed``.
    """
    sources = [
        tables["employment"].selectExpr("fio", "share", "'assigned' AS kind"),
        tables["departments"].selectExpr("head_fio AS fio", "'head' AS kind"),
    ]
    if directory:
        sources.append(tables["employees"].selectExpr("fio", "'listed' AS kind"))
    person_stats = (
        union_all(sources)
        .groupBy("fio")
        .agg(
            F.expr("nvl(sum(share), 0.00) AS total_share"),
            F.expr("count_if(kind = 'assigned') AS n_assignments"),
            F.expr("count_if(kind = 'head') AS n_headed"),
            F.expr("bool_or(kind = 'listed') AS is_listed"),
        )
    )
    return person_stats.selectExpr(
        "*" if directory else "* EXCEPT (is_listed)", _SHARE_LIMIT_SQL
    )


def with_workload(
    df: DataFrame, person_stats: DataFrame, person_expr: str = "fio"
) -> DataFrame:
    """Add ``stored_share`` and ``share_limit`` for ``person_expr``, plus ``is_listed`` if ``person_stats`` has it."""
    flag_columns = ["is_listed"] if "is_listed" in person_stats.columns else []
    return add_lookup_columns(
        df,
        person_stats,
        {"fio": person_expr},
        "total_share AS _stored",
        "n_headed",
        *flag_columns,
    ).selectExpr(
        *df.columns,
        "nvl(_stored, 0.00) AS stored_share",
        _SHARE_LIMIT_SQL,
        *(f"nvl({flag}, false) AS {flag}" for flag in flag_columns),
    )
