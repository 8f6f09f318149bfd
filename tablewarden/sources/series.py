"""Synthetic employees and assignments, generated on the executors for bulk loads."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.personnel import EMPLOYMENT

ROWS_PER_TASK = 50_000


@dataclass(frozen=True)
class Series:
    """Generates employees named ``prefix`` followed by a number from 1 to ``count``, with one assignment each.

    ``dept_nos`` and ``positions`` are assigned round-robin: employee ``i`` gets ``values[i % len(values)]`` from each.
    """

    prefix: str
    count: int
    dept_name: str
    dept_nos: Sequence[int]
    share: Decimal
    positions: Sequence[str]
    descriptor: str

    def people(self, spark: SparkSession) -> DataFrame:
        return self._numbered(spark).selectExpr("fio")

    def assignments(self, spark: SparkSession) -> DataFrame:
        column_exprs = {
            "dept_name": F.lit(self.dept_name),
            "dept_no": _round_robin(self.dept_nos),
            "share": F.lit(self.share).cast(EMPLOYMENT.types["share"]),
            "position": _round_robin(self.positions),
            "descriptor": F.lit(self.descriptor),
        }
        return (
            self._numbered(spark)
            .withColumns(column_exprs)
            .selectExpr(*EMPLOYMENT.columns)
        )

    def has_departments(self, departments_df: DataFrame) -> bool:
        """Return whether every department referenced by the series exists in ``departments_df``."""
        is_referenced = (F.col("dept_name") == self.dept_name) & F.col("dept_no").isin(
            *self.dept_nos
        )
        return departments_df.filter(is_referenced).count() == len(set(self.dept_nos))

    def _numbered(self, spark: SparkSession) -> DataFrame:
        ids_df = spark.range(
            1, self.count + 1, numPartitions=self.count // ROWS_PER_TASK + 1
        )
        return ids_df.withColumn(
            "fio", F.concat(F.lit(self.prefix), F.expr("CAST(id AS STRING)"))
        )


def _round_robin(values: Sequence) -> Column:
    return F.get(F.lit(list(values)), F.expr(f"CAST(id % {len(values)} AS INT)"))
