"""Merge-on-read tables that a stream updates without a full rewrite on every micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tablewarden.session import create_summary_df
from tablewarden.sources.store import Store


@dataclass(frozen=True)
class MergedTable:
    """A table whose rows are merged per key by ``reduce``, which must be associative and commutative.

    Each batch writes a new part and compacts the most recent parts into it, like carries in a binary counter: one part
    every second batch, two every fourth, and so on. After n batches, both the part count and the number of writes per
    row are at most log2(n) + 1. A table without ``reduce`` is append-only, so each row is written once.
    """

    name: str
    ddl: str
    reduce: Callable[[DataFrame], DataFrame] | None = None

    def read(self, store: Store) -> DataFrame:
        if self.name not in store:
            return create_summary_df(store.spark, [], self.ddl)
        df = store[self.name]
        return (
            df
            if self.reduce is None or len(store.parts(self.name)) == 1
            else self.reduce(df)
        )


Outputs = Mapping[MergedTable | str, DataFrame]


def publish_outputs(store: Store, outputs: Outputs, notes: Mapping[str, int]) -> Store:
    """Publish one batch to ``store``: merge into each ``MergedTable`` and replace each table given by name."""
    to_replace = {}
    to_append = {}
    keep_parts = {}
    notes = dict(notes)
    for table, df in outputs.items():
        if isinstance(table, str):
            to_replace[table] = df
            continue
        if table.reduce is None:
            to_append[table.name] = df
            continue
        counter_key = f"merges into {table.name}"
        notes[counter_key] = n_merges = store.notes.get(counter_key, 0) + 1
        keep_parts[table.name] = n_retained_parts = n_merges.bit_count() - 1
        if n_merges % 2 == 0:
            df = df.unionByName(
                store.as_written(table.name, first_part=n_retained_parts)
            )
        to_append[table.name] = table.reduce(df)
    return store.publish(
        store.path,
        replace=to_replace,
        append=to_append,
        keep_parts=keep_parts,
        notes=notes,
    )
