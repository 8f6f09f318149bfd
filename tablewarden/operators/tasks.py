"""Run a small Python function over the Arrow batches of each partition."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

Batches = Iterable[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Call ``mapInArrow`` with this package pickled by value, so executors do not need it installed."""
    _register_pickle_by_value()
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Call ``applyInArrow`` with this package pickled by value. Each ``key`` group must fit in memory."""
    _register_pickle_by_value()
    return df.groupBy(key).applyInArrow(func, schema)


def _register_pickle_by_value() -> None:
    cloudpickle.register_pickle_by_value(sys.modules[__name__.partition(".")[0]])


def iter_tuples(batch: pa.RecordBatch, *columns: str) -> Iterator[tuple]:
    """Iterate over ``columns`` of a batch as row tuples. Other columns are never converted to Python objects."""
    return zip(*(python_values(batch.column(name)) for name in columns))


def python_values(array: pa.Array) -> list:
    """Convert like ``array.to_pylist()``, but several times faster by converting whole columns instead of scalars."""
    if pa.types.is_string(array.type):
        return array.to_numpy(zero_copy_only=False).tolist()
    if pa.types.is_list(array.type):
        items = python_values(array.values)
        values = [
            items[start:end]
            for start, end in pairwise(array.offsets.to_numpy().tolist())
        ]
    elif pa.types.is_struct(array.type):
        field_names = array.type.names
        values = [
            dict(zip(field_names, row))
            for row in zip(*map(python_values, array.flatten()))
        ]
    else:
        encoded = array.dictionary_encode(null_encoding="encode")
        distinct_values = encoded.dictionary.to_pylist()
        return [distinct_values[index] for index in encoded.indices.to_numpy().tolist()]
    for index in np.flatnonzero(array.is_null()).tolist():
        values[index] = None
    return values
