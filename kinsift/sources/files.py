"""Read a delivery from an index file and the gzip or plain text files that it lists.

Tasks open exactly the listed files, regardless of name or extension, and detect gzip by its magic
bytes. No directories are listed, and the paths are never collected to the driver.

Each file is read and decompressed once, into a scratch table of lines. All parsing scans that
table, which is splittable, so the lines of one large gzip file can be parsed by many tasks.
"""

from __future__ import annotations

from collections.abc import Generator, Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when
from pyspark.sql.pandas.types import from_arrow_schema

from kinsift.functions.cells import split_cells
from kinsift.schema import MANIFEST
from kinsift.session import get_shuffle_partitions
from kinsift.sources.delivery import (
    COMMENT_PREFIX,
    Delivery,
    is_comment,
    list_manifest_files,
)
from kinsift.sources.filesystem import Folder
from kinsift.sources.scratch import Workspace
from kinsift.sources.shipping import ship_library
from kinsift.sources.text_files import Block, CorruptFileError, resolve_uri, probe_file

INDEX_COLUMNS = tuple(name for name in MANIFEST.columns if name != "entry_no")

# Split size for reading plain text files in parallel; gzip is not splittable.
BLOCK_BYTES = 128 << 20

_MAX_CORRUPT_FILES_REPORTED = 10

_FILE_INFO_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "location": pa.string(),
        "is_gzip": pa.bool_(),
        "size": pa.int64(),
    }
)

# A staging row is either a line, numbered within its block, or the block's ``summary``.
_LINE_FIELDS = {"line_no": pa.int64(), "line_text": pa.string()}
_SUMMARY_TYPE = pa.struct(
    {"n_lines": pa.int64(), "first": pa.struct(_LINE_FIELDS), "damage": pa.string()}
)
_STAGING_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "start": pa.int64(),
        **_LINE_FIELDS,
        "summary": _SUMMARY_TYPE,
    }
)


class InvalidIndexError(ValueError):
    """Raised when the index file is missing or malformed."""


@contextmanager
def open_delivery(
    spark: SparkSession,
    index_path: str,
    base_dir: str | None = None,
    skip_damaged: bool = False,
) -> Iterator[Delivery]:
    """Open the delivery described by an index file.

    Relative paths are resolved against ``base_dir``, which defaults to the index's directory.
    A truncated or corrupt compressed file raises a ``CorruptFileError`` that names the file. With
    ``skip_damaged``, the whole file is skipped instead, including lines before the corruption.
    """
    ship_library(spark)
    index = Folder(spark, index_path).path
    base = Folder(spark, base_dir or f"{index}/..").path
    with Workspace() as workspace:
        manifest = _read_index(spark, index, workspace)
        paths_df = (
            list_manifest_files(manifest)
            .select("file_path")
            .where("file_path != ''")
            .distinct()
        )
        paths_df = paths_df.repartition(get_shuffle_partitions(spark))
        file_metadata, lines = _read_files(paths_df, base, workspace, skip_damaged)
        yield Delivery(manifest, lines, file_metadata)


def _read_index(spark: SparkSession, index: str, workspace: Workspace) -> DataFrame:
    """Read the index as a manifest, matching columns by name; ``entry_no`` is the line number."""
    path_df = spark.range(1, numPartitions=1).select(lit(index).alias("file_path"))
    file_metadata, lines = _read_files(path_df, index, workspace)
    if (metadata_row := file_metadata.first()) is None:
        raise InvalidIndexError(f"{index} doesn't exist")
    header = metadata_row["first"]
    column_names = header.line_text.split("\t") if header else []
    if missing_columns := [
        column for column in INDEX_COLUMNS if column not in column_names
    ]:
        raise InvalidIndexError(
            f"{index} lacks the columns {', '.join(missing_columns)}"
        )

    entries = lines.where(~is_comment()).where(
        f"line_no > {header.line_no} AND line_text != ''"
    )
    entries = entries.withColumn("cells", expr(split_cells("line_text"))).selectExpr(
        "line_no AS entry_no",
        *[
            f"get(cells, {column_names.index(column)}) AS {column}"
            for column in INDEX_COLUMNS
        ],
        f"if(size(cells) < {len(column_names)}, line_no, NULL) AS cut_line",
    )
    entries_table = workspace.save(entries, cut_line=F.min("cut_line"))
    if line_no := entries_table.figures["cut_line"]:
        raise InvalidIndexError(f"line {line_no} of {index} has too few cells")
    return entries_table.rows.drop("cut_line")


def _read_files(
    paths_df: DataFrame, base: str, workspace: Workspace, skip_damaged: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return metadata (``first`` line and ``damage``) for the files that exist, and their lines."""
    existing_files = workspace.save(
        paths_df.mapInArrow(
            partial(_probe_files, base), from_arrow_schema(_FILE_INFO_SCHEMA)
        ),
        size=F.sum("size"),
    )
    n_blocks = (
        existing_files.n_rows + (existing_files.figures["size"] or 0) // BLOCK_BYTES
    )
    n_tasks = max(1, min(n_blocks, get_shuffle_partitions(paths_df.sparkSession)))
    max_offset = "if(is_gzip, 0, greatest(size - 1, 0))"
    blocks = existing_files.rows.selectExpr(
        "*", f"explode(sequence(0, {max_offset}, {BLOCK_BYTES}L)) AS start"
    )
    blocks = blocks.selectExpr(
        *"file_path location is_gzip start".split(),
        f"if(start + {BLOCK_BYTES} <= {max_offset}, start + {BLOCK_BYTES}, NULL) AS end",
    )
    staged = workspace.save(
        blocks.repartition(n_tasks).mapInArrow(
            _read_blocks, from_arrow_schema(_STAGING_SCHEMA)
        ),
        n_damaged=count("summary.damage"),
        last_start=F.max("start"),
    )
    lines = staged.rows.where("line_no IS NOT NULL")
    summaries = staged.rows.where("line_no IS NULL").select(
        "file_path", "start", "summary.*"
    )
    if staged.figures["last_start"]:
        cumulative_lines = F.sum("n_lines").over(
            Window.partitionBy("file_path").orderBy("start")
        )
        summaries = summaries.withColumn("n_before", cumulative_lines - col("n_lines"))
        line_offsets = summaries.where("start > 0").select(
            "file_path", "start", "n_before"
        )
        lines = lines.join(
            workspace.save(line_offsets).rows, ["file_path", "start"], "left"
        )
        lines = lines.withColumn("line_no", expr("line_no + coalesce(n_before, 0)"))
        first_line = col("first").withField("line_no", expr("first.line_no + n_before"))
        summaries = summaries.withColumn("first", first_line)
    if n_corrupt := staged.figures["n_damaged"]:
        corrupt_files = workspace.save(summaries.select("file_path", "damage").dropna())
        if not skip_damaged:
            messages = (
                row.damage
                for row in corrupt_files.rows.orderBy("damage").take(
                    _MAX_CORRUPT_FILES_REPORTED
                )
            )
            raise CorruptFileError(f"{n_corrupt} damaged: {'; '.join(messages)}")
        lines = lines.join(corrupt_files.rows, "file_path", "left_anti")
    first_line = F.min(when(col("damage").isNull(), col("first"))).alias("first")
    file_metadata = summaries.groupBy("file_path").agg(
        first_line, F.max("damage").alias("damage")
    )
    return file_metadata, lines.select("file_path", *_LINE_FIELDS)


def _probe_files(
    base: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for path in batch["file_path"].to_pylist():
            if file_info := probe_file(resolve_uri(base, path)):
                file, size = file_info
                rows.append(dict(file._asdict(), file_path=path, size=size))
        yield pa.RecordBatch.from_pylist(rows, _FILE_INFO_SCHEMA)


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        summaries = []
        for row in batch.to_pylist():
            path = row.pop("file_path")
            summary = yield from _read_block(path, Block(**row))
            summaries.append(
                {"file_path": path, "start": row["start"], "summary": summary}
            )
        yield pa.RecordBatch.from_pylist(summaries, _STAGING_SCHEMA)


def _read_block(path: str, block: Block) -> Generator[pa.RecordBatch, None, dict]:
    """Yield a block's lines as record batches, and return its summary."""
    n_lines, first_line, error_message = 0, None, None
    try:
        for lines in block.lines():
            batch_size = len(lines)
            if not first_line:
                idx = pc.index(pc.starts_with(lines, COMMENT_PREFIX), False).as_py()
                first_line = (
                    (n_lines + idx + 1, lines[idx].as_py()) if idx >= 0 else None
                )
            key_columns = [
                pa.repeat(path, batch_size),
                pa.repeat(block.start, batch_size),
                n_lines + 1 + np.arange(batch_size),
            ]
            yield pa.record_batch(
                [*key_columns, lines, pa.nulls(batch_size, _SUMMARY_TYPE)],
                schema=_STAGING_SCHEMA,
            )
            n_lines += batch_size
    except CorruptFileError as error:
        error_message = str(error)
    return {"n_lines": n_lines, "first": first_line, "damage": error_message}
