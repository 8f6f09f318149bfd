"""Table schemas and constraints. Parquet does not enforce constraints, so Spark jobs validate those declared here."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class ForeignKey:
    """``columns`` must reference the primary key of ``parent``. With ``cascade``, parent changes propagate to the row."""

    columns: tuple[str, ...]
    parent: Table
    cascade: bool = False


@dataclass(frozen=True)
class Table:
    """A table's columns with their SQL types, and its named constraints.

    The first entry in ``unique`` is the primary key. ``checks`` are SQL conditions that must not be false for any row.
    Validation treats every column as required.
    """

    name: str
    types: Mapping[str, str]
    unique: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    foreign_keys: Mapping[str, ForeignKey] = field(default_factory=dict)
    checks: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(self.types)

    @property
    def key(self) -> tuple[str, ...]:
        return next(iter(self.unique.values()))

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {sql_type}" for column, sql_type in self.types.items()
        )

    @property
    def row_type(self) -> str:
        """The struct type of a full row image in a change set."""
        return f"struct<{self.ddl}>"

    def without(self, *columns: str) -> Table:
        """Return the table without the given non-key columns, for jobs that do not need them."""
        return Table(
            self.name,
            {c: t for c, t in self.types.items() if c not in columns},
            self.unique,
        )

    def rules_on(
        self, columns: Collection[str], skipped_constraints: Collection[str] = ()
    ) -> Table:
        """Restrict the table to ``columns`` and the constraints they can violate, excluding ``skipped_constraints``."""

        def is_applicable(name: str, referenced_columns: Iterable[str]) -> bool:
            return name not in skipped_constraints and not set(columns).isdisjoint(
                referenced_columns
            )

        return replace(
            self,
            unique={
                name: key
                for name, key in self.unique.items()
                if is_applicable(name, key)
            },
            foreign_keys={
                name: fk
                for name, fk in self.foreign_keys.items()
                if is_applicable(name, fk.columns)
            },
            checks={
                name: sql
                for name, sql in self.checks.items()
                if is_applicable(name, re.findall(r"\w+", sql))
            },
            types={column: self.types[column] for column in columns},
        )

    def only_key(self) -> Table:
        return self.without(
            *(column for column in self.columns if column not in self.key)
        )
