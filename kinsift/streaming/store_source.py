"""A streaming source for a store table that uses the store version as its offset.

Each micro-batch consists of the folders added since the previous offset. Uncommitted loads belong
to no version and versions are immutable, so every row is emitted exactly once.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileInfo, FileSelector, FileType
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kinsift.schema import Table
from kinsift.sources.shipping import library_on_path, ship_library
from kinsift.sources.store import Store, commit_file
from kinsift.sources.text_files import get_file_system, resolve_uri

# Metadata column added by the source: the store's delivery count as of the commit that added the row.
LOAD_NO = "load_no"

_BYTES_PER_TASK = 128 << 20
_ROWS_PER_BATCH = 8192


class UnfollowableSourceError(ValueError):
    """Raised when streaming from a source would drop or duplicate rows."""


def read_table_stream(store: Store, table: Table) -> DataFrame:
    """Stream the existing and future rows of ``table``, reading only the columns in its schema.

    The stream survives compaction, but fails if rows it has already emitted are replaced.
    """
    ship_library(store.spark)
    with library_on_path(store.spark):
        store.spark.dataSource.register(StoreSource)
    reader = store.spark.readStream.format(StoreSource.name()).schema(table.schema)
    return reader.load(store=store.folder.path, table=table.name)


class StoreSource(DataSource):
    """Data source for a store table. Requires the options ``store`` (a URI) and ``table``."""

    @classmethod
    def name(cls) -> str:
        return "kinsift_store"

    def streamReader(self, schema: StructType) -> StoreStreamReader:
        return StoreStreamReader(self.options["store"], self.options["table"], schema)


@dataclass
class _FileSplit(InputPartition):
    """The ``nth`` of ``n_pieces`` contiguous row group ranges in a Parquet file."""

    location: str
    nth: int
    n_pieces: int
    load_no: int


@dataclass
class StoreStreamReader(DataSourceStreamReader):
    store: str
    table: str
    schema: StructType

    def initialOffset(self) -> dict:
        return {"version": 0}

    def latestOffset(self) -> dict:
        return {"version": max(self._versions(), default=0)}

    def partitions(self, start: dict, end: dict) -> list[_FileSplit]:
        splits = []
        for folder, load_no in self.added_folders(start["version"], end["version"]):
            for location, size in _list_data_files(resolve_uri(self.store, folder)):
                n_splits = size // _BYTES_PER_TASK + 1
                splits += [
                    _FileSplit(location, index, n_splits, load_no)
                    for index in range(n_splits)
                ]
        return splits

    def read(self, partition: _FileSplit) -> Iterator[pa.RecordBatch]:
        fs, path = get_file_system(partition.location)
        schema = to_arrow_schema(self.schema)
        data_columns = [name for name in schema.names if name != LOAD_NO]
        with pq.ParquetFile(
            path, filesystem=fs, coerce_int96_timestamp_unit="us"
        ) as file:
            start, end = (
                (partition.nth + n) * file.num_row_groups // partition.n_pieces
                for n in (0, 1)
            )
            for row_group in range(start, end):
                for batch in file.iter_batches(
                    _ROWS_PER_BATCH, [row_group], data_columns, use_threads=False
                ):
                    with_load_no = batch.append_column(
                        LOAD_NO, pa.repeat(partition.load_no, len(batch))
                    )
                    yield with_load_no.select(schema.names).cast(schema)

    def added_folders(
        self, start_version: int, end_version: int
    ) -> list[tuple[str, int]]:
        """Return each data folder added in ``(start_version, end_version]`` with its load number."""
        previous_parts, added_parts = (
            self._entry(start_version).get("parts", []) if start_version else []
        ), []
        for version in (
            v for v in self._versions() if start_version < v <= end_version
        ):
            entry = self._entry(version)
            parts = entry.get("parts", [])
            if parts[: len(previous_parts)] == previous_parts:
                added_parts += [
                    (part, entry[LOAD_NO]) for part in parts[len(previous_parts) :]
                ]
            elif not start_version:
                added_parts = [(part, entry[LOAD_NO]) for part in parts]
            elif entry.get("rewritten_in") != version:
                raise self._refusal()
            previous_parts = parts
        if any("replaces" in part for part, _ in added_parts):
            raise self._refusal()
        return [(part["rows"], load_no) for part, load_no in added_parts]

    def _versions(self) -> list[int]:
        fs, path = get_file_system(self.store)
        files = fs.get_file_info(FileSelector(f"{path}/commits", allow_not_found=True))
        return sorted(
            int(file.base_name[:-5]) for file in files if file.extension == "json"
        )

    def _entry(self, version: int) -> dict[str, Any]:
        fs, path = get_file_system(self.store)
        with fs.open_input_stream(f"{path}/{commit_file(version)}") as file:
            commit = json.loads(file.read())
        n_loads = len(commit["notes"].get("deliveries", []))
        return commit["tables"].get(self.table, {}) | {LOAD_NO: n_loads}

    def _refusal(self) -> UnfollowableSourceError:
        return UnfollowableSourceError(
            f"rows of {self.table} were replaced or rewritten; "
            "compact the store and follow it into a new folder"
        )


def _list_data_files(location: str) -> Iterator[tuple[str, int]]:
    """Yield the URI and size of each file at a file or folder URI, skipping those Spark treats as hidden."""
    fs, path = get_file_system(location)
    files: list[FileInfo] = [fs.get_file_info(path)]
    if files[0].type != FileType.File:
        files = fs.get_file_info(FileSelector(path, recursive=True))
    for file in sorted(files, key=lambda file: file.path):
        relative_path = file.path.removeprefix(path)
        if (
            file.type == FileType.File
            and "/_" not in relative_path
            and "/." not in relative_path
        ):
            yield location + relative_path, file.size
