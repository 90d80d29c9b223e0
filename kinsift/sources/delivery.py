"""Parse and validate a delivery: a manifest of families, and the lines of five files per family.

In every file, lines starting with ``#`` are comments and the first non-comment line is the header
(pedigree files have none). The rest are data lines, and invalid ones are tagged with a ``problem``.
Variant files vary in the number and position of their per-sample columns, so each is parsed using
its own header. Headers are joined to the lines, so one Spark job parses the files of all families.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, struct, when

from kinsift.functions.cells import (
    select_cell_ranges,
    first_cells,
    has_min_cells,
    split_cells,
    try_cast_numeric,
)
from kinsift.operators.skew import KeyStats
from kinsift.schema import ALLELE_ID_FIELDS, GENES, SAMPLES, VARIANT_FIELDS
from kinsift.sources.scratch import ScratchTable, save
from kinsift.sources.store import read_tables

# Deduplication order: of the lines that share a key, the first is kept.
LOAD_ORDER = ("entry_no", "line_no")

GENOTYPE_PREFIX, QUALITY_PREFIX = "GT_", "GQ_"

COMMENT_PREFIX = "#"


@dataclass(frozen=True)
class FileKind:
    """A file type: the manifest column with its path, and its ordered cells (None if unused)."""

    name: str
    cells: tuple[str | None, ...]

    @property
    def selector(self) -> str:
        """SQL predicate that matches files and lines of this kind."""
        return f"(kind = '{self.name}')"

    def split(self, line_expr: str, required_cells: Iterable[str]) -> str:
        """Return a SQL expression that splits a line up to the last of ``required_cells``."""
        return split_cells(
            first_cells(line_expr, max(map(self.cells.index, required_cells)) + 1)
        )

    def cell(self, name: str) -> str:
        """Return a SQL expression that extracts cell ``name`` from the ``cells`` array column."""
        return f"get(cells, {self.cells.index(name)})"


GENE_FILE = FileKind(
    "gene_file",
    (None, "gene", "gado_zscore", "exomiser_gene_pheno_score", None, None, None)
    + tuple(GENES.columns)[1:],
)
VARIANT_FILE = FileKind("variant_file", tuple(VARIANT_FIELDS))
PAIR_FILE = FileKind("comphet_file", ("rec_id", "gene", "v1", "v2", "num_aff"))
PEDIGREE_FILE = FileKind("pedigree_file", tuple(SAMPLES.columns))
RANK_FILE = FileKind("gado_file", (None, "gene", "gene_rank"))
FILE_KINDS = (GENE_FILE, VARIANT_FILE, PAIR_FILE, PEDIGREE_FILE, RANK_FILE)


class Delivery(NamedTuple):
    """A raw delivery: one ``manifest`` row per index entry, and one ``lines`` row per file line.

    ``openings`` is optional metadata for every existing file, even empty ones: its ``file_path``,
    its ``first`` non-comment line and, if it is corrupt and yields no lines, the ``damage`` error.
    """

    manifest: DataFrame
    lines: DataFrame
    openings: DataFrame | None = None

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> Delivery:
        return cls(*read_tables(spark, data_dir, "manifest", "file_lines"))

    def parse(self, *kinds: FileKind) -> ParsedDelivery:
        """Find the header of each file of ``kinds`` (default: all) and validate its data lines."""
        kinds = kinds or FILE_KINDS
        with save(
            summarize_files(self, kinds), last_first=F.max("first_no")
        ) as file_summaries:
            file_stats = KeyStats.of(
                _describe_files(self, kinds, file_summaries),
                weight="n_lines",
                checksum=expr(
                    "bit_xor(xxhash64(entry_no, n_all, pid, tot_aff, kind, checksum))"
                ),
                n_absent=count_if("is_absent"),
                n_samples=expr("coalesce(sum(array_size(samples)), 0)"),
            )
        lines = self.lines.select("file_path", "line_no", "line_text").filter(
            ~is_comment()
        )
        joined_lines = file_stats.attach(lines, ["file_path"], spread_by=["line_no"])
        data_lines = joined_lines.filter("line_no IS DISTINCT FROM header_no")
        metrics = file_stats.saved.figures
        return ParsedDelivery(
            self.manifest,
            file_stats.saved.rows,
            _extract_calls(_validate_lines(data_lines)),
            fingerprint=f"{(metrics['checksum'] or 0) % 2**64:016x}",
            n_arrived_files=file_stats.saved.n_rows - metrics["n_absent"],
            n_absent_files=metrics["n_absent"],
            n_genotype_columns=metrics["n_samples"],
        )


@dataclass(frozen=True)
class ParsedDelivery:
    """A delivery's data lines, repeated for each manifest entry and kind that lists their file.

    ``files`` has one row per entry and kind, with the file's ``n_lines`` (0 if missing),
    ``n_comments`` and ``header_no``. ``lines`` has ``entry_no``, ``pid``, ``tot_aff``, ``kind``,
    ``file_path``, ``line_no``, ``problem`` and the line's ``text``. For valid variant lines, the
    per-sample cells are moved from ``text`` to ``calls``, and ``rec_id`` and ``var_uniqueid`` are
    populated. For rank file lines, ``n_ranked`` is the number of valid lines in the file.
    ``fingerprint`` changes whenever the manifest or a listed file changes.
    """

    manifest: DataFrame
    files: DataFrame
    lines: DataFrame
    fingerprint: str
    n_arrived_files: int
    n_absent_files: int
    n_genotype_columns: int

    def good(self, kind: FileKind, *cell_names: str) -> DataFrame:
        """Return the valid lines of ``kind``, with ``cell_names`` added as string columns."""
        valid_lines = self.lines.filter(f"{kind.selector} AND problem IS NULL")
        if not cell_names:
            return valid_lines
        cell_columns = {name: expr(kind.cell(name)) for name in cell_names}
        split_lines = valid_lines.withColumn(
            "cells", expr(kind.split("text", cell_names))
        )
        return split_lines.withColumns(cell_columns).drop("cells")

    def bad_lines(self) -> DataFrame:
        """Return the invalid lines, plus one row with a null line number per corrupt file."""
        invalid_lines = to_quarantine_rows(
            self.lines.filter("problem IS NOT NULL"), col("problem")
        )
        if "damage" not in self.files.columns:
            return invalid_lines
        corrupt_files = self.files.filter("damage IS NOT NULL")
        error_rows = corrupt_files.selectExpr("*", "NULL AS line_no", "damage AS text")
        return invalid_lines.union(to_quarantine_rows(error_rows, lit("damaged_file")))

    def line_counts(self, bad_lines: DataFrame) -> DataFrame:
        """Count comment, header, valid and invalid lines per entry and kind; flag missing files.

        Only the small ``bad_lines`` set is aggregated, which avoids another scan of the delivery.
        """
        bad_counts = bad_lines.groupBy("entry_no", "kind").agg(
            count("line_no").alias("n_bad")
        )
        files = self.files.withColumn(
            "n_headers", col("header_no").isNotNull().cast("bigint")
        )
        return (
            files.join(bad_counts, ["entry_no", "kind"], "left")
            .fillna(0, "n_bad")
            .selectExpr(
                *"entry_no kind pid file_path n_lines n_comments n_headers".split(),
                "n_lines - n_comments - n_headers - n_bad AS n_good",
                "n_bad",
                "is_absent",
                "bigint(array_size(samples)) AS n_genotype_columns",
            )
        )

    @contextmanager
    def staged(self) -> Iterator[ParsedDelivery]:
        """Materialize the parsed lines in a scratch table, for jobs that build several tables.

        It is partitioned by kind and problem, so reading invalid lines skips all valid ones.
        """
        with save(self.lines, partition_by=["kind", "problem"]) as scratch_table:
            yield replace(self, lines=scratch_table.rows)


def is_comment() -> Column:
    return col("line_text").startswith(COMMENT_PREFIX)


def with_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("cells", expr(split_cells("text")))


def to_quarantine_rows(
    lines: DataFrame, reason: Column, *extra_columns: Column
) -> DataFrame:
    """Convert data lines to quarantine rows with their location, text and rejection reason."""
    return lines.select(
        *"entry_no kind pid file_path line_no".split(),
        col("text").alias("line_text"),
        reason.alias("reason"),
        *extra_columns,
    )


def list_manifest_files(
    manifest: DataFrame, kinds: Sequence[FileKind] = FILE_KINDS
) -> DataFrame:
    """Return one row per entry and kind, with the family id, sample counts and nullable path."""
    file_structs = ", ".join(
        f"struct('{k.name}' AS kind, {k.name} AS file_path)" for k in kinds
    )
    return manifest.selectExpr(
        "entry_no",
        "pedigree AS pid",
        f"{try_cast_numeric('n_all_samples', 'bigint')} AS n_all",
        f"{try_cast_numeric('n_affected_samples', 'bigint')} AS tot_aff",
        "n_affected_samples AS tot_aff_text",
        f"inline(array({file_structs}))",
    )


def summarize_files(delivery: Delivery, kinds: Sequence[FileKind]) -> DataFrame:
    """Compute line statistics and a checksum for each file of ``kinds`` in a single pass.

    All aggregates are numeric, so Spark can use hash aggregation and avoid a sort.
    """
    lines = delivery.lines
    if set(kinds) != set(FILE_KINDS):
        lines = lines.join(
            list_manifest_files(delivery.manifest, kinds), "file_path", "left_semi"
        )
    return lines.groupBy("file_path").agg(
        count("*").alias("n_lines"),
        count_if(is_comment()).alias("n_comments"),
        count_if(~is_comment() & expr(_is_rank_candidate("line_text"))).alias(
            "n_could_rank"
        ),
        expr("bit_xor(xxhash64(line_no, line_text))").alias("checksum"),
        F.min(when(~is_comment(), col("line_no"))).alias("first_no"),
    )


def _is_rank_candidate(line_expr: str) -> str:
    return has_min_cells(line_expr, len(RANK_FILE.cells))


def _get_first_non_comment_lines(
    lines: DataFrame, file_summaries: ScratchTable
) -> DataFrame:
    """Return each file's first non-comment line; a line number prefilter keeps the join small."""
    candidates = lines.filter(
        col("line_no") <= lit(file_summaries.figures["last_first"])
    )
    first_line_keys = file_summaries.rows.selectExpr("file_path", "first_no AS line_no")
    first_lines = candidates.join(
        first_line_keys, ["file_path", "line_no"], "left_semi"
    ).filter(~is_comment())
    return first_lines.groupBy("file_path").agg(
        F.min(struct("line_no", "line_text")).alias("first")
    )


def _describe_files(
    delivery: Delivery, kinds: Sequence[FileKind], file_summaries: ScratchTable
) -> DataFrame:
    """Join the output of ``list_manifest_files`` with each file's summary and header."""
    first_lines = delivery.openings
    if first_lines is None:
        first_lines = _get_first_non_comment_lines(delivery.lines, file_summaries)
    files = (
        list_manifest_files(delivery.manifest, kinds)
        .join(file_summaries.rows, "file_path", "left")
        .join(first_lines.withColumn("is_there", lit(True)), "file_path", "left")
    )
    n_ranked = f"n_could_rank - int({_is_rank_candidate('first.line_text')})"
    return _with_column_layout(
        files.fillna(0, ["n_lines", "n_comments"]).selectExpr(
            "* EXCEPT (first, first_no, n_could_rank, is_there)",
            "n_lines = 0 AND is_there IS NULL AS is_absent",
            f"if({RANK_FILE.selector}, {n_ranked}, NULL) AS n_ranked",
            f"if({PEDIGREE_FILE.selector}, NULL, first.line_no) AS header_no",
            f"if({VARIANT_FILE.selector}, {split_cells('first.line_text')}, NULL) AS header",
        )
    )


def _with_column_layout(files: DataFrame) -> DataFrame:
    """Derive the positions of the fixed and per-sample columns from each variant ``header``.

    Both are stored as runs of adjacent columns, usually one or two, that can be sliced from a line
    without splitting all of it. ``samples`` holds each sample's GT and GQ index within the
    per-sample cells.
    """
    is_genotype = f"startswith(name, '{GENOTYPE_PREFIX}')"
    is_per_sample = f"({is_genotype} OR startswith(name, '{QUALITY_PREFIX}'))"
    sample_id = f"substr(name, {len(GENOTYPE_PREFIX) + 1})"
    files_with_runs = files.selectExpr(
        "*",
        f"filter(header, name -> {is_per_sample}) AS names",
        f"transform(header, name -> NOT {is_per_sample}) AS is_fixed",
        """array_compact(transform(
            is_fixed, (fixed, at) -> if(fixed <=> get(is_fixed, at + 1), NULL, at + 1)
        )) AS ends""",
        """transform(ends, (last, nth) -> named_struct(
            'last', last, 'n', last - coalesce(get(ends, nth - 1), 0), 'fixed', is_fixed[last - 1]
        )) AS runs""",
    )
    return files_with_runs.selectExpr(
        *files.columns,
        "array_size(header) AS n_columns",
        "array_size(header) - array_size(names) AS n_fixed",
        "filter(runs, run -> run.fixed) AS fixed_runs",
        "filter(runs, run -> NOT run.fixed) AS sample_runs",
        f"""transform(filter(names, name -> {is_genotype}), name -> named_struct(
            'sampleid', {sample_id},
            'gt_at', int(array_position(names, name)) - 1,
            'gq_at', int(array_position(names, '{QUALITY_PREFIX}' || {sample_id})) - 1
        )) AS samples""",
    )


def _validate_lines(data_lines: DataFrame) -> DataFrame:
    """Add a ``problem`` column with each line's validation error, or null if the line is valid."""
    min_cells_cases = " ".join(
        f"WHEN '{kind.name}' THEN {len(kind.cells)}" for kind in FILE_KINDS
    )
    has_enough_cells = has_min_cells("line_text", f"CASE kind {min_cells_cases} END")
    return data_lines.selectExpr(
        "*",
        f"""CASE
            WHEN NOT {VARIANT_FILE.selector} THEN if({has_enough_cells}, NULL, 'too_few_cells')
            WHEN n_fixed != {len(VARIANT_FIELDS)} THEN 'unusable_header'
            WHEN NOT {has_min_cells("line_text", "n_columns")} THEN 'too_few_cells'
            WHEN {has_min_cells("line_text", "n_columns + 1")} THEN 'too_many_cells'
        END AS problem""",
    )


def _extract_calls(validated_lines: DataFrame) -> DataFrame:
    """Extract the per-sample calls, record id and allele id from valid variant lines."""
    sliced_lines = validated_lines.selectExpr(
        "*",
        f"{select_cell_ranges('line_text', 'fixed_runs')} AS fixed_text",
        f"{split_cells(select_cell_ranges('line_text', 'sample_runs'))} AS sample_cells",
    )
    id_cells = VARIANT_FILE.split("fixed_text", ALLELE_ID_FIELDS)
    return sliced_lines.selectExpr("*", f"{id_cells} AS cells").selectExpr(
        *"entry_no pid tot_aff tot_aff_text kind file_path line_no problem n_ranked".split(),
        f"if({VARIANT_FILE.selector} AND problem IS NULL, fixed_text, line_text) AS text",
        f"{first_cells('fixed_text', 1)} AS rec_id",
        f"concat_ws('_', {', '.join(map(VARIANT_FILE.cell, ALLELE_ID_FIELDS))}) AS var_uniqueid",
        """transform(samples, sample -> named_struct(
            'sampleid', sample.sampleid,
            'gt', get(sample_cells, sample.gt_at),
            'gq', get(sample_cells, sample.gq_at)
        )) AS calls""",
    )
