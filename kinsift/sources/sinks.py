"""Writers for lookup-optimized Parquet and spreadsheet-friendly delimited text."""

from __future__ import annotations

import itertools
import posixpath
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from kinsift.functions.quoting import quoted_name, quoted_text
from kinsift.session import get_shuffle_partitions
from kinsift.sources.scratch import NO_SUCCESS_MARKER_OPTIONS, observe_metrics
from kinsift.sources.shipping import ship_library
from kinsift.sources.text_files import get_file_system

_PLAIN_DECIMAL_FORMAT = "0.0" + "#" * 32

# Escape the backslash first, so that the other escape sequences aren't double-escaped.
_ESCAPES = {"\\": r"\\", "\t": r"\t", "\n": r"\n", "\r": r"\r", "\0": r"\0"}


def write_parquet(rows: DataFrame, folder: str, lookup: Sequence[str] = ()) -> int:
    """Write ``rows`` to a new folder and return the row count.

    Each file is sorted by the ``lookup`` columns and has Bloom filters on them, so a point lookup
    skips nearly all pages. This substitutes for an index and needs no shuffle.
    """
    observed_df, observation = observe_metrics(
        rows.sortWithinPartitions(*lookup) if lookup else rows
    )
    observed_df.write.options(
        **bloom_filter_options(lookup), **NO_SUCCESS_MARKER_OPTIONS
    ).parquet(folder)
    return observation.get["n_rows"]


def bloom_filter_options(columns: Sequence[str]) -> dict[str, str]:
    options = {f"parquet.bloom.filter.enabled#{column}": "true" for column in columns}
    return options | {"parquet.bloom.filter.adaptive.enabled": "true"}


def write_delimited(
    rows: DataFrame, folder: str, separator: str = "\t", header: bool = True
) -> int:
    """Write ``rows`` to a new folder, one text file per partition, and return the row count.

    File name order preserves the sort order of the input. Each file has its own header, and nulls
    are empty fields. TSV output is never quoted, so it can be parsed with a plain split: tabs,
    line breaks and backslashes in values are backslash-escaped. With other separators, values are
    quoted if they contain a line break or the separator.
    """
    observed_df, observation = observe_metrics(rows)
    escapes = _ESCAPES if separator == "\t" else {}
    field_exprs = [
        f"{_format_field(quoted_name(name), data_type, escapes)} AS "
        + quoted_name(name.translate(str.maketrans(escapes)))
        for name, data_type in rows.dtypes
    ]
    observed_df.selectExpr(*field_exprs).write.options(
        sep=separator,
        header=header,
        extension="tsv" if escapes else "csv",
        quote="" if escapes else '"',
        nullValue="",
        emptyValue="",
        comment="\0",
        escape='"',
        escapeQuotes=False,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    ).csv(folder)
    return observation.get["n_rows"]


def write_text_files(
    lines_df: DataFrame, folder: str, gzip_suffix: str = ".gz"
) -> None:
    """Write ``line_text``, ordered by ``line_no``, to each ``file_path`` under ``folder``.

    Spark's built-in writers choose their own file names, so tasks stream the lines out through
    Arrow's file systems instead. Each file is published atomically, and task retries are
    idempotent. Paths that end in ``gzip_suffix`` are compressed.
    """

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = get_file_system(folder)
        for path, chunks in itertools.groupby(
            _concat_lines_by_path(batches), key=lambda item: item[0]
        ):
            target_path = posixpath.normpath(posixpath.join(base_path, path))
            if not target_path.startswith(f"{base_path}/"):
                raise ValueError(f"{path} lies outside of {base_path}")
            temp_path = f"{posixpath.dirname(target_path)}/.{uuid.uuid4().hex}"
            fs.create_dir(posixpath.dirname(target_path))
            compression = "gzip" if path.endswith(gzip_suffix) else None
            with fs.open_output_stream(temp_path, compression) as out:
                for _, chunk in chunks:
                    out.write(chunk)
            fs.move(temp_path, target_path)
        yield from ()

    ship_library(lines_df.sparkSession)
    partitioned_df = lines_df.repartition(
        get_shuffle_partitions(lines_df.sparkSession), "file_path"
    )
    sorted_df = partitioned_df.sortWithinPartitions("file_path", "line_no").select(
        "file_path", "line_text"
    )
    sorted_df.mapInArrow(write_files, "nothing int").write.format("noop").mode(
        "append"
    ).save()


def _concat_lines_by_path(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Buffer]]:
    """Yield the path and concatenated lines of each file in each batch."""
    for batch in batches:
        paths = pc.run_end_encode(batch["file_path"])
        terminated_lines = pc.binary_join_element_wise(
            batch["line_text"], "\n", "", null_handling="replace"
        )
        lines_by_path = pa.ListArray.from_arrays(
            [0, *paths.run_ends.to_pylist()], terminated_lines
        )
        for path, text in zip(
            paths.values.to_pylist(), pc.binary_join(lines_by_path, "")
        ):
            yield path, text.as_buffer()


def _format_field(column: str, data_type: str, escapes: dict[str, str]) -> str:
    """Return a SQL expression that formats a column for delimited output.

    Small doubles such as allele frequencies are written as 0.0001 rather than Spark's 1.0E-4.
    """
    if data_type == "double":
        decimal_expr = f"format_number({column}, '{_PLAIN_DECIMAL_FORMAT}')"
        return f"if(abs({column}) BETWEEN 1e-15 AND 1e-3, {decimal_expr}, string({column}))"
    if data_type.startswith(("array", "map", "struct", "variant")):
        return f"to_json({column})"
    if data_type == "string":
        for character, escape_sequence in escapes.items():
            column = f"replace({column}, char({ord(character)}), {quoted_text(escape_sequence)})"
    return column
