"""Register a store's tables in the Spark catalog or DuckDB so they can be queried with plain SQL.

No data is copied. Tables are pinned to one store version, so later loads don't affect them.
"""

from __future__ import annotations

import glob
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from kinsift.functions.quoting import quoted_name
from kinsift.schema import StorageLayout
from kinsift.sources.filing import register_external_table
from kinsift.sources.filesystem import Folder
from kinsift.sources.store import Store, group_folders_by_tombstones


def attach(spark: SparkSession, store_dir: str) -> Store:
    """Register each table as a temp view in this session; call again to pick up a newer version."""
    store = _open_store(spark, store_dir)
    tables = {name: store.table(name, inspect=True) for name in store.table_names()}
    for name, df in tables.items():
        df.createOrReplaceTempView(quoted_name(name))
    return store


def register(spark: SparkSession, store_dir: str, database: str) -> Store:
    """Create a new ``database`` of external tables, visible to all sessions sharing the catalog.

    With a metastore it outlives this application, and readers don't need this library. A table
    with tombstoned rows is registered as a view over helper tables prefixed with its name.
    """
    store = _open_store(spark, store_dir)
    spark.sql(f"CREATE DATABASE {quoted_name(database)}")
    for name in store.table_names():
        _register_table(store, database, name)
    return store


def build_duckdb_views_script(spark: SparkSession, store_dir: str) -> str:
    """Return a SQL script that creates a DuckDB view per table, for analysts without a cluster."""
    store = _open_store(spark, store_dir)

    def quote_identifiers(identifiers: Sequence[str]) -> str:
        return ", ".join(
            '"' + identifier.replace('"', '""') + '"' for identifier in identifiers
        )

    def build_glob_literal(path: str) -> str:
        suffix = "" if Folder(spark, path).is_file() else "/**/*.parquet"
        return (
            "'"
            + glob.escape(path.removeprefix("file:")).replace("'", "''")
            + suffix
            + "'"
        )

    def build_scan(paths: Sequence[str]) -> str:
        return f"read_parquet([{', '.join(map(build_glob_literal, paths))}], union_by_name = true)"

    def build_view_ddl(name: str) -> str:
        entry = store.entry(name, inspect=True)
        queries = []
        columns = quote_identifiers(StructType.fromJson(entry["schema"]).names)
        for tombstone_paths, folders in group_folders_by_tombstones(entry).items():
            queries.append(f"SELECT {columns} FROM {build_scan(folders)}")
            if tombstone_paths:
                queries[
                    -1
                ] += f" ANTI JOIN {build_scan(tombstone_paths)} k USING ({quote_identifiers(entry['key'])})"
        return f"CREATE OR REPLACE VIEW {quote_identifiers([name])} AS {' UNION ALL '.join(queries)};"

    return "\n".join(map(build_view_ddl, store.table_names()))


def _register_table(store: Store, database: str, name: str) -> None:
    entry = store.entry(name, inspect=True)
    layout = store.filing(name)
    schema = StructType.fromJson(entry["schema"])

    def qualified_name(suffix: str = "") -> str:
        return f"{quoted_name(database)}.{quoted_name(name + suffix)}"

    groups = group_folders_by_tombstones(entry)
    if len(groups) == 1:
        register_external_table(
            store.spark, qualified_name(), schema, layout, *groups[()]
        )
        return
    queries = []
    for i, (tombstone_paths, folders) in enumerate(groups.items()):
        data_table = qualified_name(f"_rows_{i}")
        tombstone_table = qualified_name(f"_replaced_{i}")
        register_external_table(
            store.spark, data_table, schema, layout and StorageLayout(), *folders
        )
        queries.append(
            f"SELECT {', '.join(map(quoted_name, schema.names))} FROM {data_table}"
        )
        if tombstone_paths:
            register_external_table(
                store.spark, tombstone_table, schema, StorageLayout(), *tombstone_paths
            )
            join_keys = ", ".join(map(quoted_name, entry["key"]))
            queries[-1] += f" LEFT ANTI JOIN {tombstone_table} USING ({join_keys})"
    store.spark.sql(f"CREATE VIEW {qualified_name()} AS {' UNION ALL '.join(queries)}")


def _open_store(spark: SparkSession, store_dir: str) -> Store:
    store = Store(spark, store_dir)
    if not store.table_names():
        raise FileNotFoundError(f"{store.folder.path} has no tables")
    return store
