"""Data quality jobs: validate deliveries before loading and find store issues that drop report rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from kinsift.arguments import ensure_list
from kinsift.functions.cells import MISSING, split_cells, try_cast_numeric
from kinsift.functions.genotypes import UNKNOWN_PARENT
from kinsift.operators.pairs import SIDES, explode_member_ids
from kinsift.operators.skew import KeyStats
from kinsift.plans import layouts
from kinsift.schema import ALLELE_ID_FIELDS, VARIANT_FIELDS
from kinsift.sources.delivery import (
    GENOTYPE_PREFIX,
    LOAD_ORDER,
    PAIR_FILE,
    PEDIGREE_FILE,
    QUALITY_PREFIX,
    VARIANT_FILE,
    Delivery,
    with_fields,
)
from kinsift.sources.store import Store, read_tables

# Allele annotations that should be the same on every record of the allele.
COHORT_WIDE_ANNOTATIONS = ("end_pos", "max_pop_af", "cohort_af", "cadd_phredscore")


def file_line_accounting(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count each manifest entry's file lines by category; write invalid lines to ``quarantine``."""
    delivery = Delivery.from_tables(spark, data_dir).parse()
    with Store(spark, out_dir).update() as update:
        quarantine = update.replace("quarantine", delivery.bad_lines()).rows
    return delivery.line_counts(quarantine).drop("is_absent", "n_genotype_columns")


def manifest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the manifest against the delivered files; return one row per finding."""
    delivery = Delivery.from_tables(spark, data_dir)
    parsed = delivery.parse()
    manifest = delivery.manifest

    def to_findings(problem: str, rows: DataFrame, subject: Column) -> DataFrame:
        return rows.select(
            lit(problem).alias("problem"), "entry_no", subject.alias("subject")
        )

    def find_invalid_counts(column: str) -> DataFrame:
        is_invalid = f"coalesce({try_cast_numeric(column, 'bigint')} < 0, true)"
        return to_findings("bad_count", manifest.filter(is_invalid), lit(column))

    first_entries = manifest.groupBy("pedigree").agg(
        F.min("entry_no").alias("entry_no")
    )
    duplicate_entries = manifest.join(
        first_entries.select("entry_no"), "entry_no", "left_anti"
    )
    samples_by_entry = parsed.good(PEDIGREE_FILE, "sample_id").groupBy("entry_no")
    count_mismatches = (
        parsed.files.filter(f"{PEDIGREE_FILE.selector} AND n_lines > 0 AND n_all >= 0")
        .join(
            samples_by_entry.agg(count_distinct("sample_id").alias("n_people")),
            "entry_no",
            "left",
        )
        .filter("coalesce(n_people, 0) != n_all")
    )
    delivered_files = delivery.lines.select("file_path").distinct()
    unlisted_files = _anti_join(delivered_files, parsed.files.select("file_path"))
    unlisted_files = unlisted_files.withColumn("entry_no", lit(None).cast("bigint"))
    return reduce(
        DataFrame.union,
        [
            to_findings("absent_file", parsed.files.filter("n_lines = 0"), col("kind")),
            to_findings("repeated_pedigree", duplicate_entries, col("pedigree")),
            find_invalid_counts("n_all_samples"),
            find_invalid_counts("n_affected_samples"),
            to_findings("sample_count_differs", count_mismatches, col("pid")),
            to_findings("unlisted_file", unlisted_files, col("file_path")),
        ],
    )


def variant_header_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the samples in each entry's variant header and pedigree file, and where each appears."""
    delivery = Delivery.from_tables(spark, data_dir).parse(VARIANT_FILE, PEDIGREE_FILE)
    header_columns = delivery.files.select(
        "entry_no", "pid", posexplode("header").alias("at", "name")
    )
    header_samples = header_columns.selectExpr(
        "entry_no",
        "pid",
        f"substr(name, {len(GENOTYPE_PREFIX) + 1}) AS sample_id",
        f"if(startswith(name, '{GENOTYPE_PREFIX}'), at, NULL) AS gt_column",
        f"if(startswith(name, '{QUALITY_PREFIX}'), at, NULL) AS gq_column",
        "false AS in_pedigree",
    ).filter("gt_column IS NOT NULL OR gq_column IS NOT NULL")
    pedigree_samples = delivery.good(PEDIGREE_FILE, "sample_id").selectExpr(
        "entry_no", "pid", "sample_id", "true AS in_pedigree"
    )
    return (
        header_samples.unionByName(pedigree_samples, allowMissingColumns=True)
        .groupBy("entry_no", "pid", "sample_id")
        .agg(
            F.min("gt_column").alias("gt_column"),
            F.min("gq_column").alias("gq_column"),
            F.max("in_pedigree").alias("in_pedigree"),
        )
    )


def unresolved_pair_members(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List pair members with no matching record; write their lines to ``pair_quarantine``."""
    delivery = Delivery.from_tables(spark, data_dir).parse(VARIANT_FILE, PAIR_FILE)
    unresolved_sides = [when(col(f"{side}_allele").isNull(), side) for side in SIDES]
    unresolved_lines = layouts.unresolved_pairs(
        layouts.resolve_pairs(delivery),
        array_compact(array(*unresolved_sides)).alias("sides"),
    )
    with Store(spark, out_dir).update() as update:
        quarantine = update.replace("pair_quarantine", unresolved_lines).rows
    members = quarantine.selectExpr(
        "*", f"{split_cells('line_text')} AS cells", "explode(sides) AS side"
    )
    return members.selectExpr(
        *"entry_no line_no side pid".split(),
        f"{PAIR_FILE.cell('rec_id')} AS pair_rec_id",
        f"if(side = 'v1', {PAIR_FILE.cell('v1')}, {PAIR_FILE.cell('v2')}) AS missing_rec_id",
    )


def ignored_record_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List variant lines dropped as duplicates and count the cells differing from the first line."""
    delivery = Delivery.from_tables(spark, data_dir).parse(VARIANT_FILE)
    lines = layouts.get_record_lines(delivery).select("var_dbid", *LOAD_ORDER, "text")
    first_lines = lines.groupBy("var_dbid").agg(
        F.min(struct(*LOAD_ORDER, "text")).alias("kept"), count("*").alias("n_lines")
    )
    duplicates = (
        KeyStats.of(first_lines.filter("n_lines > 1"), "n_lines")
        .attach(lines, ["var_dbid"], spread_by=LOAD_ORDER)
        .filter("entry_no != kept.entry_no OR line_no != kept.line_no")
    )
    cell_matches = (
        f"zip_with({split_cells('text')}, {split_cells('kept.text')}, (a, b) -> a = b)"
    )
    return duplicates.withColumn("cells", expr(cell_matches)).selectExpr(
        *LOAD_ORDER,
        "var_dbid",
        "kept.entry_no AS kept_entry_no",
        "kept.line_no AS kept_line_no",
        "array_size(array_remove(cells, true)) AS n_differing",
        " AND ".join(map(VARIANT_FILE.cell, ALLELE_ID_FIELDS)) + " AS same_allele",
    )


def variant_cell_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each variant column: missing values, failed casts and numeric range."""
    lines = with_fields(
        Delivery.from_tables(spark, data_dir).parse(VARIANT_FILE).good(VARIANT_FILE)
    )

    def is_of_type(data_type: str) -> str:
        positions = [
            str(i)
            for i, field_type in enumerate(VARIANT_FIELDS.values())
            if field_type == data_type
        ]
        return f"at IN ({', '.join(positions)})"

    cells = lines.select(posexplode("cells").alias("at", "cell")).selectExpr(
        "at",
        "cell",
        f"""CASE
            WHEN {is_of_type("double")} THEN {try_cast_numeric("cell", "double")}
            WHEN {is_of_type("bigint")} THEN double({try_cast_numeric("cell", "bigint")})
        END AS number""",
    )
    profile = cells.groupBy("at").agg(
        count("*").alias("n_cells"),
        count_if(col("cell") == MISSING).alias("n_na"),
        count_if(col("cell") == "").alias("n_empty"),
        count("number").alias("n_numbers"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
    )
    return profile.selectExpr(
        f"get(split('{' '.join(VARIANT_FIELDS)}', ' '), at) AS column_name",
        *"n_cells n_na n_empty".split(),
        f"if({is_of_type('string')}, 0, n_cells - n_na - n_empty - n_numbers) AS n_junk",
        "min_value",
        "max_value",
    )


def store_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows that reference a missing gene score, record, sample or family."""
    records, pairs, calls, families, samples, gene_scores = read_tables(
        spark, data_dir, "vars", "comphet", "genos", "families", "samples", "genes_hpo"
    )

    def count_orphans(
        problem: str, rows: DataFrame, item: Column, valid_keys: DataFrame
    ) -> DataFrame:
        """Count orphaned rows, aggregating first so the join sees one row per family and item."""
        references = rows.select("pid", item.alias("item"))
        counts = references.groupBy("pid", "item").agg(count("*").alias("n_rows"))
        orphans = _anti_join(counts, valid_keys)
        return orphans.select(lit(problem).alias("problem"), "pid", "item", "n_rows")

    record_ids = records.selectExpr("var_dbid AS item")
    scored_genes = gene_scores.selectExpr("pid", "gene AS item")
    sample_ids = samples.selectExpr("pid", "sample_id AS item")
    parent_ids = array_remove(
        array_distinct(array("father_id", "mother_id")), UNKNOWN_PARENT
    )
    family_tables = {"vars": records, "comphet": pairs, "samples": samples}
    findings = [
        count_orphans("record_without_gene_score", records, col("gene"), scored_genes),
        count_orphans("pair_without_gene_score", pairs, col("gene"), scored_genes),
        count_orphans("pair_without_member", pairs, explode_member_ids(), record_ids),
        count_orphans("call_without_sample", calls, col("sampleid"), sample_ids),
        count_orphans(
            "parent_without_sample", samples, explode(parent_ids), sample_ids
        ),
        *[
            count_orphans("unknown_family", rows, lit(name), families.select("pid"))
            for name, rows in family_tables.items()
        ],
    ]
    return reduce(DataFrame.union, findings)


def allele_annotation_conflicts(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = COHORT_WIDE_ANNOTATIONS
) -> DataFrame:
    """Find alleles with conflicting annotations, whose cohort-wide row would depend on load order.

    Conflicts are detected with a min, max and count per allele; distinct values are then counted
    only for the conflicting alleles.
    """
    records, columns = Store(spark, data_dir).table("vars"), ensure_list(columns)
    has_conflict = " OR ".join(
        f"min({name}) != max({name}) OR count({name}) NOT IN (0, count(*))"
        for name in columns
    )
    alleles = records.groupBy("var_uniqueid").agg(
        count("*").alias("n_records"), expr(has_conflict).alias("disagree")
    )
    conflict_stats = KeyStats.of(
        alleles.filter("disagree").drop("disagree"), "n_records"
    )
    column_stats = [f"""struct(
            '{name}' AS column_name,
            count(DISTINCT {name}) + int(count({name}) < count(*)) AS n_values,
            double(min({name})) AS min_value,
            double(max({name})) AS max_value
        )""" for name in columns]
    return (
        conflict_stats.attach(records, ["var_uniqueid"], spread_by=["var_dbid"])
        .groupBy("var_uniqueid", "n_records")
        .agg(
            expr(f"array({', '.join(column_stats)})").alias("spreads"),
            count_distinct("pid").alias("n_families"),
        )
        .select("var_uniqueid", inline("spreads"), "n_records", "n_families")
        .filter("n_values > 1")
    )


def _anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join on the columns of ``keys``, in a form Spark won't push below an aggregate in ``rows``."""
    flagged_keys = keys.withColumn("_known", lit(True))
    return (
        rows.join(flagged_keys, keys.columns, "left")
        .filter("_known IS NULL")
        .drop("_known")
    )
