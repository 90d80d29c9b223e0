"""Write and read tables with a storage layout optimized for lookups, appends and joins.

Three techniques can be combined, and each produces plain Parquet as Spark writes it:

- *Hash partitioning* by the row's owner (its family or sample). A lookup of one owner, or a key
  check for a delivery, lists and opens only that owner's partition directory.
- *Hilbert clustering* on several columns within each partition. Parquet's file- and page-level
  min/max statistics then allow data skipping on any one of those columns.
- *Bucketing* by a join key, so that joins on that key never shuffle the table.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    explode,
    expr,
    from_json,
    lit,
    pmod,
    shiftleft,
    shiftrightunsigned,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from kinsift.functions.cells import candidate_pids
from kinsift.functions.hilbert import RANK_BITS, SAMPLE_ROWS, compute_hilbert_position
from kinsift.functions.quoting import quoted_name, quoted_text
from kinsift.functions.ranks import binary_search_rank
from kinsift.inspection import is_file_scan
from kinsift.schema import StorageLayout
from kinsift.session import get_shuffle_partitions
from kinsift.sources.filesystem import Folder, build_glob_pattern, read_parquet
from kinsift.sources.scratch import save
from kinsift.sources.sinks import bloom_filter_options

PARTITION_COLUMN = "shelf"

# Partition for rows whose id lacks the owner prefix that a load would have given it.
OVERFLOW_PARTITION = -1

ROWS_PER_FILE_SETTING = "spark.kinsift.rowsPerFile"
ROWS_PER_FILE = 1_000_000

MIN_SHELVES, MIN_BUCKETS = 8, 4

# Minimum rows in the Hilbert range that a task writes, and sampled rows per range.
MIN_STRETCH_ROWS = 100_000
_SAMPLED_PER_STRETCH = 200

# Width of the hash that salts rows with the same Hilbert position, so they can span tasks.
_TIEBREAK_BITS = 12


def write_with_layout(
    rows: DataFrame, folder: str, filing: StorageLayout, lookup: Sequence[str] = ()
) -> tuple[int, StorageLayout]:
    """Write ``rows`` to a new folder; return the row count and ``filing`` with its sizes resolved.

    Computed rows are staged first, since their count and quantiles determine the partitioning.
    """
    spark = rows.sparkSession
    rows_per_file = int(spark.conf.get(ROWS_PER_FILE_SETTING, str(ROWS_PER_FILE)))
    options = bloom_filter_options(lookup) | {
        "maxRecordsPerFile": rows_per_file,
        "path": folder,
    }
    with _stage_rows(rows) as (staged_df, n_rows):
        filing = _size_layout(filing, math.ceil(n_rows / rows_per_file))
        partition_cols = (
            {PARTITION_COLUMN: _row_partition_id(filing)} if filing.owner else {}
        )
        df = staged_df.withColumns(partition_cols)
        if filing.bucket_key:
            writer = df.repartition(filing.n_buckets, *filing.bucket_key).write
            writer.bucketBy(filing.n_buckets, *filing.bucket_key).sortBy(
                *filing.bucket_key
            )
            # Spark lists the folder after writing and would treat brackets in its path as a glob.
            writer.option("__globPaths__", False)
            with _temp_table_name(spark) as name:
                writer.saveAsTable(
                    name, "parquet", partitionBy=list(partition_cols), **options
                )
        else:
            if filing.curve:
                repartitioned_df = _cluster_by_curve(
                    df, n_rows, filing, lookup, rows_per_file
                )
                lookup = ["_position", *lookup]
            else:
                repartitioned_df = df.repartitionByRange(*partition_cols, *lookup)
            writer = (
                repartitioned_df.sortWithinPartitions(*partition_cols, *lookup)
                .drop("_position")
                .write
            )
            writer.format("parquet").options(**options).partitionBy(
                *partition_cols
            ).save()
        return n_rows, filing


def read_with_layout(
    spark: SparkSession, schema: StructType, filing: StorageLayout, *paths: str
) -> DataFrame:
    """Read the given folders, exposing their bucketing (if any) to Spark's planner."""
    if not filing.bucket_key or not build_glob_pattern(paths):
        return read_parquet(spark, schema, *paths, recursiveFileLookup=True)
    with _temp_table_name(spark) as name:
        register_external_table(spark, name, schema, filing, *paths)
        return spark.table(name)


def read_partitions(
    spark: SparkSession, schema: StructType, shelves: Sequence[int], *paths: str
) -> DataFrame:
    """Read the partition ids in ``shelves`` from the given folders, without listing the others."""
    dir_names = [f"{PARTITION_COLUMN}={partition_id}" for partition_id in shelves]
    folders = [Folder(spark, path) for path in paths]
    existing_paths = [
        folder.resolve(name)
        for folder in folders
        for name in dir_names
        if folder.exists(name)
    ]
    return read_parquet(spark, schema, *existing_paths, recursiveFileLookup=True)


def register_external_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    filing: StorageLayout | None,
    *paths: str,
) -> None:
    """Register folders in Spark's catalog as one external table; dropping it keeps the files."""
    if not (location := build_glob_pattern(paths)):
        raise ValueError(
            f"{name} would span several file systems; compact its store first"
        )
    columns = ", ".join(
        f"{quoted_name(f.name)} {f.dataType.simpleString()}" for f in schema
    )
    clauses = "OPTIONS (recursiveFileLookup true)" if filing else ""
    if filing and filing.bucket_key:
        key = ", ".join(map(quoted_name, filing.bucket_key))
        clauses += (
            f" CLUSTERED BY ({key}) SORTED BY ({key}) INTO {filing.n_buckets} BUCKETS"
        )
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet {clauses} LOCATION {quoted_text(location)}"
    )


def find_candidate_partitions(
    keys_df: DataFrame, key: Sequence[str], filing: StorageLayout | None
) -> list[int] | None:
    """Return the partition ids that may match ``keys_df`` on ``key``, or None if none can be pruned.

    The few ids are collected before the table is read. Dynamic partition pruning would list all
    files first, and is silently skipped when the plan of ``keys_df`` is as large as a load's.
    """
    if filing and filing.owner in key:
        owners = array(filing.owner)
    elif filing and filing.scoped_id in key:
        owners = expr(candidate_pids(filing.scoped_id))
    else:
        return None
    partition_id = explode(
        transform(owners, lambda owner: _hash_partition_id(owner, filing))
    )
    [partition_ids] = (
        keys_df.select(partition_id.alias(PARTITION_COLUMN))
        .agg(collect_set(PARTITION_COLUMN))
        .first()
    )
    return [OVERFLOW_PARTITION, *sorted(partition_ids)]


def _cluster_by_curve(
    rows: DataFrame,
    n_rows: int,
    filing: StorageLayout,
    lookup: Sequence[str],
    rows_per_file: int,
) -> DataFrame:
    """Add the Hilbert ``_position`` and range-partition by it, at most about one file per task.

    To find the range boundaries, ``repartitionByRange`` would read all columns and compute every
    position twice. Here a single sampling pass gives both the curve's quantiles and the boundaries.
    """
    partition_cols = [PARTITION_COLUMN] * bool(filing.owner)
    rows_per_task = min(
        n_rows // get_shuffle_partitions(rows.sparkSession) + 1, rows_per_file
    )
    n_tasks = math.ceil(n_rows / max(rows_per_task, MIN_STRETCH_ROWS))
    if n_tasks <= 1:
        positioned_df = rows.withColumn(
            "_position", compute_hilbert_position(rows, n_rows, filing.curve)
        )
        return positioned_df.repartitionByRange(*partition_cols, "_position", *lookup)
    partition_id = (
        col(PARTITION_COLUMN).cast("long") if partition_cols else lit(0).cast("long")
    )
    global_position = shiftleft(partition_id, RANK_BITS * len(filing.curve)) + col(
        "_position"
    )
    tiebreak_cols = lookup or rows.columns
    n_keys = _SAMPLED_PER_STRETCH * n_tasks
    tiebreaker = shiftrightunsigned(xxhash64(*tiebreak_cols), 64 - _TIEBREAK_BITS)
    range_key = shiftleft(global_position, _TIEBREAK_BITS) + tiebreaker
    projected_df = rows.select(
        *dict.fromkeys(chain(partition_cols, *filing.curve, tiebreak_cols))
    )
    with save(
        projected_df.sample(min(1.0, max(SAMPLE_ROWS, n_keys) / n_rows), seed=0)
    ) as sample:
        position = compute_hilbert_position(sample.rows, sample.n_rows, filing.curve)
        subsample_df = sample.rows.sample(min(1.0, n_keys / sample.n_rows), seed=0)
        keys = (
            subsample_df.withColumn("_position", position)
            .select(range_key)
            .toArrow()[0]
            .sort()
        )
    boundaries = [keys[n * len(keys) // n_tasks].as_py() for n in range(1, n_tasks)]
    task_id = binary_search_rank(
        from_json(lit(str(boundaries)), "array<long>"), n_tasks - 1, col("_key")
    )
    positioned_df = rows.withColumn("_position", position).withColumn("_key", range_key)
    return positioned_df.repartitionById(n_tasks, task_id).drop("_key")


def _hash_partition_id(owner: Column, filing: StorageLayout) -> Column:
    return pmod(xxhash64(owner), lit(filing.n_shelves)).cast("int")


def _row_partition_id(filing: StorageLayout) -> Column:
    partition_id = _hash_partition_id(col(filing.owner), filing)
    if not filing.scoped_id:
        return partition_id
    has_owner_prefix = col(filing.scoped_id).startswith(concat(filing.owner, lit("_")))
    return when(has_owner_prefix, partition_id).otherwise(OVERFLOW_PARTITION)


def _size_layout(filing: StorageLayout, n_files: int) -> StorageLayout:
    """Fill in unset partition and bucket counts.

    Partitions grow with the cube root of the file count, leaving many files in each for clustering.
    """
    default_partitions = (
        max(MIN_SHELVES, round(n_files ** (1 / 3))) if filing.owner else 1
    )
    n_partitions = filing.n_shelves or default_partitions
    n_buckets = filing.n_buckets or max(MIN_BUCKETS, math.ceil(n_files / n_partitions))
    return replace(filing, n_shelves=n_partitions, n_buckets=n_buckets)


@contextmanager
def _stage_rows(rows: DataFrame) -> Iterator[tuple[DataFrame, int]]:
    """Yield ``rows`` and their count, materializing them unless they are already a file scan."""
    if is_file_scan(rows):
        yield rows, rows.count()
    else:
        with save(rows) as staged:
            yield staged.rows, staged.n_rows


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name; Spark supports bucketing only through its catalog."""
    name = f"kinsift_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
