"""Versioned sets of Parquet tables, read with declared schemas and published atomically.

A store is either a plain directory of ``<table>.parquet`` entries or a directory that jobs have published to::

    data/<run>/<table>/     immutable Parquet files
    _releases/<n>.json      manifest listing each table's directories (parts) in release n

A job writes its tables to a new run directory and then adds one release manifest. Readers use only the latest
release, so they see all of a job's tables or none. A release references unchanged tables instead of copying
them, and an append adds a directory instead of rewriting the table.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tablewarden import personnel
from tablewarden.errors import StoreError
from tablewarden.model import Table
from tablewarden.session import run_concurrently, generate_output_path
from tablewarden.sources.folders import Folder

log = logging.getLogger(__name__)

Tables = Mapping[str, DataFrame]

# Files are retained for every release, and zstd compresses names and descriptors much better than the default, Snappy.
COMPRESSION = "zstd"


class Store(Tables):
    """A mapping of table names to DataFrames, pinned to ``release`` or to the latest release when opened."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        declared: Sequence[Table] = personnel.TABLES,
        release: int | None = None,
    ):
        self.spark = spark
        self.declared = {table.name: table for table in declared}
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self.release = (
            _find_latest_release(self._folder) if release is None else release
        )
        manifest = (
            json.loads(self._folder.read_text(_release_file_path(self.release)))
            if self.release
            else {}
        )
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self._published: dict[str, dict[str, Any]] = manifest.get("tables", {})
        self._opened: dict[str, DataFrame] = {}

    def __contains__(self, name: object) -> bool:
        return name in self._published or (
            name in self.declared and self._folder.exists(f"{name}.parquet")
        )

    def __iter__(self) -> Iterator[str]:
        return (name for name in {**self.declared, **self._published} if name in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table with its declared schema, falling back to the schema it was written with."""
        if name not in self._opened:
            df = self.partitioned(name)
            self._opened[name] = (
                df.drop(personnel.ARCHIVE_PARTITION_COLUMN)
                if name == "employment_changes"
                else df
            )
        return self._opened[name]

    def partitioned(self, name: str) -> DataFrame:
        """Read a table, including its partition columns if it is stored in a single directory."""
        schema = (
            self.declared[name].ddl
            if name in self.declared
            else self._entry(name)["schema"]
        )
        parts = self.parts(name)
        return self.spark.read.schema(schema).parquet(
            *parts, recursiveFileLookup=len(parts) > 1
        )

    def as_written(self, name: str, first_part: int = 0) -> DataFrame:
        """Read a table from ``first_part`` onward, including any extra columns written when it was last replaced."""
        return self.spark.read.schema(self._entry(name)["schema"]).parquet(
            *self.parts(name)[first_part:]
        )

    def parts(self, name: str) -> list[str]:
        """Return the paths of a table's parts, oldest first."""
        return [
            part if ":" in part else f"{self.path}/{part}"
            for part in self._entry(name)["parts"]
        ]

    def superseded_parts(self) -> list[str]:
        """Return the data directories not referenced by this release, for a retention job to expire.

        Earlier releases, stores published from them and in-progress writes may still need these directories.
        """
        run_ids = self._folder.names("data") if self._folder.exists("data") else []
        all_parts = {
            f"{self.path}/data/{run_id}/{name}"
            for run_id in run_ids
            for name in self._folder.names(f"data/{run_id}")
        }
        return sorted(all_parts.difference(*map(self.parts, self)))

    def at(self, path: str | None) -> Store:
        """Open the store at ``path`` with the same table declarations, or a new empty store if no path is given."""
        return Store(
            self.spark,
            path or generate_output_path(self.spark),
            tuple(self.declared.values()),
        )

    def publish(
        self,
        target: str | None = None,
        *,
        replace: Tables | None = None,
        append: Tables | None = None,
        derive: Callable[[Tables], Tables] | None = None,
        keep_parts: Mapping[str, int] | None = None,
        keep_as: Mapping[str, str] | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> Store:
        """Apply ``replace`` and ``append`` to this snapshot and publish it as the next release of ``target``.

        An appended table retains all its parts, or only the first ``keep_parts[name]``. A table's current version
        remains readable under the alias ``keep_as[name]``. ``target`` may be this store itself; publishing then fails if
        another job has published since it was opened. ``derive`` receives the ``replace`` tables, read back from their
        new files, and returns additional tables to replace in the same release.
        """
        replace, append, keep_parts = replace or {}, append or {}, keep_parts or {}
        destination = self.at(target)
        release = (self if destination.path == self.path else destination).release + 1
        run_dir = f"{destination.path}/data/{uuid.uuid4().hex}"

        entries = {
            name: {**self._entry(name), "parts": self.parts(name)} for name in self
        }
        entries |= {
            alias: dict(entries[name]) for name, alias in (keep_as or {}).items()
        }

        def write_tables(to_replace: Tables, to_append: Tables) -> None:
            write_actions = []
            for name, df in (*to_replace.items(), *to_append.items()):
                if name in to_replace or name not in entries:
                    entries[name] = {
                        "schema": df.schema.toNullable().toDDL(),
                        "parts": [],
                    }
                entries[name]["parts"] = [
                    *entries[name]["parts"][: keep_parts.get(name)],
                    f"{run_dir}/{name}",
                ]
                write_actions.append(
                    partial(
                        df.write.parquet, f"{run_dir}/{name}", compression=COMPRESSION
                    )
                )
            run_concurrently(self.spark, write_actions)

        write_tables(replace, append)
        if derive:
            written_tables = {
                name: self.spark.read.schema(replace[name].schema).parquet(
                    f"{run_dir}/{name}"
                )
                for name in replace
            }
            write_tables(derive(written_tables), {})

        # Record the store's own parts as relative paths so that its directory can be moved.
        for entry in entries.values():
            entry["parts"] = [
                part.removeprefix(f"{destination.path}/") for part in entry["parts"]
            ]
        manifest_json = json.dumps(
            {"tables": entries, "notes": {**self.notes, **(notes or {})}}, indent=1
        )
        if not destination._folder.create_text(
            _release_file_path(release), manifest_json
        ):
            raise StoreError(
                f"another job has published release {release} of {destination.path}"
            )
        log.info("published release %d of %s", release, destination.path)
        return Store(
            self.spark, destination.path, tuple(self.declared.values()), release
        )

    def _entry(self, name: str) -> dict[str, Any]:
        if name in self._published:
            return self._published[name]
        if name not in self:
            raise StoreError(f"{self.path} has no table {name}")
        return {"schema": self.declared[name].ddl, "parts": [f"{name}.parquet"]}


def _release_file_path(release: int) -> str:
    return f"_releases/{release:010d}.json"


def _find_latest_release(folder: Folder) -> int:
    """Find the latest release by exponential search. Relies on releases being numbered from 1 without gaps."""
    latest, step = 0, 1
    while step:
        if folder.exists(_release_file_path(latest + step)):
            latest, step = latest + step, step * 2
        else:
            step //= 2
    return latest
