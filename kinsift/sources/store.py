"""A versioned store of named Parquet tables and exports with atomic commits.

Spark writes every table to a new folder under ``data/``. A change becomes visible when a small
commit file, ``commits/<version>.json``, lists the folders that now make up each table. Readers
therefore never see a partial load, a failed job leaves the store unchanged, and nothing is
overwritten or deleted. A store supports one writer at a time.

Once committed, an export is moved to ``<store>/<its name>``, a stable path for users and tools.
The previous export is kept in the store's archive, by default under ``data/`` like earlier table
versions.
"""

from __future__ import annotations

import copy
import json
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kinsift.schema import INPUT_TABLES, StorageLayout
from kinsift.sources.filesystem import Folder, read_parquet
from kinsift.sources.filing import (
    read_with_layout,
    read_partitions,
    find_candidate_partitions,
    write_with_layout,
)
from kinsift.sources.scratch import create_scratch_folder
from kinsift.sources.sinks import write_parquet

# Each upsert adds an anti-join on read, so upserts are compacted once they exceed this limit.
MAX_UPSERTS = 12

_MANAGED_FOLDERS = ("commits", "data", "pending", "streams", "_drafts")


class TableExistsError(Exception):
    """Raised when creating a table that already exists in the store."""


class WriteResult(NamedTuple):
    """The written rows, read back from their output folder, and their count."""

    rows: DataFrame
    n_rows: int


class Store:
    """A snapshot of a store: the latest version when opened, or the last one this object committed.

    A plain folder of ``<table>.parquet`` can also be read as a store.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        """Open the store at ``root``, or a new one in the shared scratch folder."""
        self.spark = spark
        self.folder = Folder(spark, root or create_scratch_folder(spark).path)
        self.archive = self.folder.resolve("data")
        commits = [
            name for name in self.folder.names("commits") if name.endswith(".json")
        ]
        self.version = int(commits[-1].removesuffix(".json")) if commits else 0
        self.catalog: dict[str, Any] = {
            "tables": {},
            "exports": {},
            "notes": {},
            "label": None,
        }
        if self.version:
            self.catalog = json.loads(self.folder.read_text(commit_file(self.version)))

    @property
    def notes(self) -> dict[str, Any]:
        """Progress metadata recorded by jobs, as of this version."""
        return self.catalog["notes"]

    @property
    def label(self) -> str | None:
        """The label of the transaction that committed this version."""
        return self.catalog["label"]

    def table_names(self) -> list[str]:
        if self.version:
            return sorted(self.catalog["tables"])
        files = [name for name in self.folder.names() if name.endswith(".parquet")]
        return [name.removesuffix(".parquet") for name in files]

    def has(self, name: str) -> bool:
        if self.version:
            return name in self.catalog["tables"]
        return self.folder.exists(f"{name}.parquet")

    def table(self, name: str, inspect: bool = False) -> DataFrame:
        return _read_table(self.spark, self.folder, self.entry(name, inspect))

    def filing(self, name: str) -> StorageLayout | None:
        """Return the table's storage layout, or None unless it belongs to a searchable store."""
        return _get_storage_layout(self.catalog["tables"].get(name, {}))

    def near(self, name: str, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Read the partitions of a table that may match ``keys_df`` on ``key``.

        The result is a superset of the matches: the whole table if the key doesn't allow pruning.
        """
        partition_ids = find_candidate_partitions(keys_df, key, self.filing(name))
        return _read_table(self.spark, self.folder, self.entry(name), partition_ids)

    def entry(self, name: str, inspect: bool = False) -> dict[str, Any]:
        """Return a table's catalog entry, with its schema and the full paths of its data folders.

        In a plain folder, known input tables are assumed to have their declared schema, which saves
        a Spark job per table. With ``inspect``, the schema is inferred from the files.
        """
        if not self.has(name):
            raise KeyError(f"{self.folder.path} has no table {name}")
        if not self.version:
            path = self.folder.resolve(f"{name}.parquet")
            if name in INPUT_TABLES and not inspect:
                return _entry(INPUT_TABLES[name].schema, path)
            return _entry(read_parquet(self.spark, None, path).schema, path)
        entry = self.catalog["tables"][name]
        parts = [
            {k: self.folder.resolve(v) for k, v in part.items()}
            for part in entry["parts"]
        ]
        return entry | {"parts": parts}

    def export_names(self) -> list[str]:
        return sorted(self.catalog["exports"])

    def export_path(self, name: str) -> str:
        """Return the folder that holds an export's current files."""
        staging_path = self.catalog["exports"][name]
        return self.folder.resolve(
            staging_path if self.folder.exists(staging_path) else name
        )

    def unused_folders(self) -> list[str]:
        """Data folders that only earlier versions or unfinished jobs use, for a retention job."""
        parts = [
            part for entry in self.catalog["tables"].values() for part in entry["parts"]
        ]
        referenced_paths = {
            path
            for mapping in (*parts, self.catalog["exports"])
            for path in mapping.values()
        }
        existing_paths = [f"data/{name}" for name in self.folder.names("data")]
        return [
            self.folder.resolve(path)
            for path in existing_paths
            if path not in referenced_paths
        ]

    @contextmanager
    def update(self, label: str | None = None) -> Iterator[Update]:
        """Open a transaction and commit its changes as one version if the block succeeds.

        A transaction with a ``label`` is resumable: tables completed by an uncommitted transaction
        with the same label are reused instead of rewritten. It may write each table only once.
        """
        self._move_exports_into_place()
        txn = Update(self, label)
        yield txn
        if txn.catalog != self.catalog:
            catalog = txn.catalog | {"label": label}
            self.folder.publish_text(commit_file(self.version + 1), json.dumps(catalog))
            self.version, self.catalog = self.version + 1, catalog
            self._move_exports_into_place()

    def _move_exports_into_place(self) -> None:
        """Move staged exports to their final paths, including any left by a crash after commit."""
        for name, staging_path in self.catalog["exports"].items():
            if self.folder.exists(staging_path):
                if self.folder.exists(name):
                    self.folder.move(name, _new_path(name, self.archive))
                self.folder.move(staging_path, name)


class Update:
    """Uncommitted changes to a store. Different tables may be written from different threads."""

    def __init__(self, store: Store, label: str | None):
        self.spark = store.spark
        self.catalog = copy.deepcopy(store.catalog)
        self.notes: dict[str, Any] = self.catalog["notes"]
        self._tables: dict[str, Any] = self.catalog["tables"]
        self._folder = store.folder
        self._version = store.version + 1
        self._receipts = label and f"pending/{store.version}-{label}"
        if not store.version:
            self.adopt(store, store.table_names())

    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def has(self, name: str) -> bool:
        return name in self._tables

    def table(self, name: str) -> DataFrame:
        """Read a table, including this transaction's uncommitted changes."""
        return _read_table(self.spark, self._folder, self._tables[name])

    def lookup(self, name: str) -> list[str]:
        """Return the columns that a table's files were sorted by when it was created."""
        return self._tables[name].get("lookup", [])

    def filing(self, name: str) -> StorageLayout | None:
        return _get_storage_layout(self._tables.get(name, {}))

    def near(self, name: str, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
        partition_ids = find_candidate_partitions(keys_df, key, self.filing(name))
        return _read_table(self.spark, self._folder, self._tables[name], partition_ids)

    def folders(self, name: str) -> list[str]:
        """Return the base names of a table's data folders, one per write, in write order."""
        return [part["rows"].rpartition("/")[2] for part in self._tables[name]["parts"]]

    def adopt(self, source: Store, names: Iterable[str], inspect: bool = False) -> None:
        """Shallow-clone the named tables from ``source``, skipping those this store already has.

        A clone shares the source's files, which is safe because data files are immutable.
        """
        for name in names:
            if not self.has(name) and source.has(name):
                self._tables[name] = source.entry(name, inspect)

    def create(
        self,
        name: str,
        rows: DataFrame,
        lookup: Sequence[str] = (),
        filing: StorageLayout | None = None,
    ) -> WriteResult:
        if self.has(name):
            raise TableExistsError(f"{self._folder.path} already has a table {name}")
        return self.replace(name, rows, lookup, filing)

    def replace(
        self,
        name: str,
        rows: DataFrame,
        lookup: Sequence[str] = (),
        filing: StorageLayout | None = None,
    ) -> WriteResult:
        """Create or overwrite a table. The ``filing`` layout also applies to rows added later."""
        entry = {"lookup": list(lookup), "filing": filing and asdict(filing)}
        path, result = self._write(name, rows, lookup, entry)
        self._tables[name] = _entry(rows.schema, path) | entry
        return result

    def rewrite(
        self,
        name: str,
        rows: DataFrame,
        lookup: Sequence[str] = (),
        filing: StorageLayout | None = None,
    ) -> None:
        """``replace`` a table with the same rows, marking the write so streaming readers can skip it."""
        self.replace(name, rows, lookup, filing)
        self._tables[name]["rewritten_in"] = self._version

    def append(
        self,
        name: str,
        rows: DataFrame,
        lookup: Sequence[str] = (),
        filing: StorageLayout | None = None,
    ) -> WriteResult:
        """Append rows to a table, creating it with ``filing`` if needed; no files are rewritten."""
        if not self.has(name):
            return self.replace(name, rows, lookup, filing)
        entry = self._tables[name]
        path, result = self._write(name, self._conform(name, rows), lookup, entry)
        if result.n_rows or not entry["parts"]:
            entry["parts"].append({"rows": path})
        return result

    def take_out(self, name: str, folders: Sequence[str]) -> DataFrame:
        """Detach ``folders`` from an append-only table and return their rows for re-appending."""
        entry = self._tables[name]
        removed_parts = [
            part
            for part, folder_name in zip(entry["parts"], self.folders(name))
            if folder_name in folders
        ]
        entry["parts"] = [part for part in entry["parts"] if part not in removed_parts]
        return _read_table(self.spark, self._folder, entry | {"parts": removed_parts})

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        lookup: Sequence[str] = (),
        replacing: DataFrame | None = None,
    ) -> WriteResult:
        """Insert ``rows``, replacing all existing rows with the same ``key`` values.

        ``replacing`` overrides the keys to delete, for cases where some get no replacement row.
        This is merge-on-read: only new rows are written; old ones stay on disk and readers skip them.
        """
        if not self.has(name):
            return self.replace(name, rows, lookup)
        if self._tables[name].get("key", list(key)) != list(key):
            self.replace(name, self.table(name), lookup, self.filing(name))
        path, result = self._write(
            name, self._conform(name, rows), lookup, self._tables[name]
        )
        keys_path, keys_result = path, result
        if replacing is not None:
            keys_path, keys_result = self._write(
                f"{name}-keys", replacing.select(*key), (), {}
            )
        if result.n_rows or keys_result.n_rows:
            self._tables[name]["key"] = list(key)
            self._tables[name]["parts"].append({"rows": path, "replaces": keys_path})
            self._fold_upserts(name, lookup)
        return result

    def delete(self, name: str, keys: DataFrame) -> None:
        """Delete the rows of a table that match any row of ``keys``."""
        self.upsert(
            name, self.table(name).filter("false"), keys.columns, replacing=keys
        )

    def drop(self, name: str) -> None:
        del self._tables[name]

    def export(self, name: str, write_fn: Callable[[str], Any]) -> Any:
        """Call ``write_fn`` to populate a new folder, which replaces any earlier export ``name``."""
        if not re.fullmatch(r"\w[\w.-]*", name) or name in _MANAGED_FOLDERS:
            raise ValueError(f"an export can't be called {name}")
        if name not in self.catalog["exports"] and self._folder.exists(name):
            raise FileExistsError(
                f"{self._folder.resolve(name)} is not an export of this store"
            )
        path = _new_path(name)
        result = write_fn(self._folder.resolve(path))
        self.catalog["exports"][name] = path
        return result

    def has_finished(self, name: str) -> bool:
        """Return whether this transaction, or an interrupted one with its label, wrote the table."""
        return bool(self._receipts) and self._folder.exists(
            f"{self._receipts}/{name}.json"
        )

    def _fold_upserts(self, name: str, lookup: Sequence[str]) -> None:
        """Compact upserts into one once they exceed ``MAX_UPSERTS``; earlier data isn't rewritten."""
        entry = self._tables[name]
        upserts = [part for part in entry["parts"] if "replaces" in part]
        if len(upserts) <= MAX_UPSERTS:
            return
        first_index = entry["parts"].index(upserts[0])
        merged_df = _read_table(
            self.spark, self._folder, entry | {"parts": entry["parts"][first_index:]}
        )
        keys_df = _read_keys(
            self.spark, self._folder, entry, [part["replaces"] for part in upserts]
        )
        rows_path, _ = self._write(name, merged_df, lookup, entry)
        keys_path, _ = self._write(f"{name}-keys", keys_df.distinct(), (), {})
        entry["parts"][first_index:] = [{"rows": rows_path, "replaces": keys_path}]

    def _write(
        self, name: str, rows: DataFrame, lookup: Sequence[str], entry: dict[str, Any]
    ) -> tuple[str, WriteResult]:
        """Write a new folder using the layout in ``entry``, and record the resolved sizes there."""
        marker_path = f"{self._receipts}/{name}.json"
        if self.has_finished(name):
            path, n_rows, entry["filing"] = json.loads(
                self._folder.read_text(marker_path)
            )
        else:
            path = _new_path(name)
            if layout := _get_storage_layout(entry):
                n_rows, layout = write_with_layout(
                    rows, self._folder.resolve(path), layout, lookup
                )
                entry["filing"] = asdict(layout)
            else:
                n_rows = write_parquet(rows, self._folder.resolve(path), lookup)
            if self._receipts:
                self._folder.publish_text(
                    marker_path, json.dumps([path, n_rows, entry.get("filing")])
                )
        written_df = _read_table(
            self.spark, self._folder, entry | _entry(rows.schema, path)
        )
        return path, WriteResult(written_df, n_rows)

    def _conform(self, name: str, rows: DataFrame) -> DataFrame:
        schema = StructType.fromJson(self._tables[name]["schema"])
        expected_dtypes = {
            (field.name, field.dataType.simpleString()) for field in schema
        }
        if mismatches := expected_dtypes ^ set(rows.dtypes):
            raise ValueError(
                f"new and stored rows of {name} differ in {sorted(mismatches)}"
            )
        return rows


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read tables from a single snapshot of a store, or from a folder of ``<table>.parquet``."""
    store = Store(spark, data_dir)
    return [store.table(name) for name in names]


def group_folders_by_tombstones(
    entry: dict[str, Any],
) -> dict[tuple[str, ...], list[str]]:
    """Group a table's data folders by the tombstone (replaced key) folders of later upserts."""
    parts, folders_by_tombstones = entry["parts"], {}
    for index, part in enumerate(parts):
        tombstones = tuple(p["replaces"] for p in parts[index + 1 :] if "replaces" in p)
        folders_by_tombstones.setdefault(tombstones, []).append(part["rows"])
    return folders_by_tombstones


def _read_table(
    spark: SparkSession,
    folder: Folder,
    entry: dict[str, Any],
    shelves: list[int] | None = None,
) -> DataFrame:
    """Union a table's data folders, excluding from each the keys replaced by later upserts."""
    schema = StructType.fromJson(entry["schema"])
    groups = group_folders_by_tombstones(entry)

    def scan(names: Sequence[str], tombstones: Sequence[str]) -> DataFrame:
        paths = [folder.resolve(name) for name in names]
        if shelves:
            df = read_partitions(spark, schema, shelves, *paths)
        elif layout := _get_storage_layout(entry):
            # Bucketing only avoids a join shuffle when the table is read in a single scan.
            df = read_with_layout(
                spark, schema, layout if len(groups) == 1 else StorageLayout(), *paths
            )
        else:
            df = read_parquet(spark, schema, *paths)
        if not tombstones:
            return df
        return df.join(
            _read_keys(spark, folder, entry, tombstones), entry["key"], "left_anti"
        )

    live_dfs = [scan(names, tombstones) for tombstones, names in groups.items()]
    return reduce(DataFrame.unionByName, reversed(live_dfs))


def _read_keys(
    spark: SparkSession, folder: Folder, entry: dict[str, Any], names: Sequence[str]
) -> DataFrame:
    schema = StructType.fromJson(entry["schema"])
    paths = map(folder.resolve, names)
    return read_parquet(spark, schema, *paths, recursiveFileLookup=True).select(
        *entry["key"]
    )


def _get_storage_layout(entry: dict[str, Any]) -> StorageLayout | None:
    return StorageLayout(**entry["filing"]) if entry.get("filing") else None


def _entry(schema: StructType, path: str) -> dict[str, Any]:
    return {"schema": schema.jsonValue(), "parts": [{"rows": path}]}


def _new_path(name: str, parent: str = "data") -> str:
    return f"{parent}/{name}-{uuid.uuid4().hex}"


def commit_file(version: int) -> str:
    return f"commits/{version:010d}.json"
