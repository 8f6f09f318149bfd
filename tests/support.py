"""Helpers for writing small test stores, reading them without Spark, and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewarden.personnel import TABLES

TABLES_BY_NAME = {table.name: table for table in TABLES}


def write_file(path: Path, table_name: str, rows: Iterable[tuple | dict]) -> None:
    table_def = TABLES_BY_NAME[table_name]
    records = [
        row if isinstance(row, dict) else dict(zip(table_def.columns, row, strict=True))
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            records, to_arrow_schema(StructType.fromDDL(table_def.ddl))
        ),
        path,
    )


def write_store(store_dir: Path, tables: Mapping[str, Iterable[tuple | dict]]) -> str:
    for name, rows in tables.items():
        write_file(store_dir / f"{name}.parquet", name, rows)
    return str(store_dir)


def read_store(store_dir: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{store_dir}/{name}.parquet").to_pylist()
        for name in TABLES_BY_NAME
    }


def collect_rows(df: DataFrame) -> Counter:
    """Collect a DataFrame's rows as a multiset of tuples. Timestamps are timezone-aware."""
    return Counter(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    actual = collect_rows(df)
    expected = Counter(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        actual == expected
    ), f"{len(unexpected)} surplus {unexpected[:3]}, {len(missing)} missing {missing[:3]}"


def run_duckdb_query(
    store_dir: str, sql: str, tables: Iterable[str] = TABLES_BY_NAME
) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB against a plain Parquet store and return the column names and rows."""
    with duckdb.connect() as conn:
        for path in (Path(store_dir, f"{name}.parquet") for name in tables):
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                conn.execute(
                    f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
                )
        result = conn.sql(sql)
        return result.columns, result.fetchall()
