"""Jobs that report candidate variants from a wide store, ranked within each family.

Each report overwrites its table and its TSV export in ``out_dir``, both named after the job.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from kinsift.arguments import ensure_list
from kinsift.functions import genotypes as G
from kinsift.functions import predicates as P
from kinsift.functions.vocabulary import DEFAULT_THRESHOLDS, DEVELOPMENTAL_GENES, Limits
from kinsift.operators.numbering import with_row_number
from kinsift.operators.pairs import filter_pairs_by_members
from kinsift.plans import screening
from kinsift.plans.screening import (
    CODING_PAIRS,
    DE_NOVO,
    DOUBLE_HITS,
    EFFECT_COLUMNS,
    EXONIC_SV,
    FREQUENCY_COLUMNS,
    DELETERIOUSNESS_COLUMNS,
    RANKED_GENE_COLUMNS,
    RECESSIVE,
    REGULATORY_SV,
    SCREENS,
    SITE_COLUMNS,
    SPAN_COLUMNS,
    SPLICE,
    Cohort,
    ReportType,
    Screen,
)
from kinsift.schema import COMPHET, VARS
from kinsift.session import run_concurrently
from kinsift.sources.filesystem import Folder
from kinsift.sources.scratch import leaving_no_scratch, save
from kinsift.sources.store import Store, Update, read_tables

RARE_RECORDS = "rare_vars"
RARE_PAIRS = "comphet_rare"

# Export names that analysts' tools depend on: the panel's file name and each screen's file prefix.
PANEL_FILE = "dnm_DDD_genes.tsv"
FILE_PREFIXES = {SPLICE: "splice", EXONIC_SV: "exonicSV", REGULATORY_SV: "regSV"}


def write_rare_tables(update: Update, cohort: Cohort, replace: bool = False) -> Cohort:
    """Write ``rare_vars`` and ``comphet_rare``; return the cohort restricted to those tables."""
    write = update.replace if replace else update.create
    rare_df = cohort.rare_records()
    records, pairs = run_concurrently(
        update.spark,
        [
            partial(write, RARE_RECORDS, rare_df, VARS.lookup),
            partial(
                write,
                RARE_PAIRS,
                filter_pairs_by_members(cohort.pairs, rare_df),
                COMPHET.lookup,
            ),
        ],
    )
    return cohort._replace(records=records.rows, pairs=pairs.rows)


def panel_de_novo_records(
    cohort: Cohort, genes: Sequence[str] = DEVELOPMENTAL_GENES
) -> DataFrame:
    """Return rare de novo records in ``genes``, regardless of consequence."""
    condition = _is_panel_de_novo(cohort.limits, genes)
    columns = (
        *RANKED_GENE_COLUMNS,
        *SITE_COLUMNS,
        *EFFECT_COLUMNS,
        *FREQUENCY_COLUMNS,
        *DELETERIOUSNESS_COLUMNS,
    )
    columns += ("remm_score", "sup_dnm", "het_aff", "tot_aff", "n_all")
    return screening.build_record_report(cohort, condition, columns, trios_only=True)


def find_dominant_records(
    cohort: Cohort, gene: str = "VHL", study: str = "VHL", strict_groups: bool = False
) -> DataFrame:
    """Return rare dominant records for a gene and study that meet their variant group's score threshold."""
    condition = (col("gene") == gene) & P.in_study(study) & P.is_dominant()
    condition &= P.passes_group_limits(cohort.limits, strict_groups)
    columns = (
        *RANKED_GENE_COLUMNS,
        *SITE_COLUMNS,
        "var_type",
        *EFFECT_COLUMNS,
        *FREQUENCY_COLUMNS,
        *DELETERIOUSNESS_COLUMNS,
    )
    columns += ("remm_score", "linsight", "hom_aff", "tot_aff", "n_all")
    return screening.build_record_report(cohort, condition, columns)


def rare_records(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Select the records that are rare both in populations and in the sender's cohort."""
    return Store(spark, data_dir).table("vars").filter(P.is_rare(limits))


def build_rare_pairs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Write the rare records and the pairs with two rare members; fail if either table exists."""
    with Store(spark, out_dir).update() as update:
        return write_rare_tables(update, Cohort.read(spark, data_dir, limits)).pairs


def denovo_panel_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = DEFAULT_THRESHOLDS,
    genes: Sequence[str] = DEVELOPMENTAL_GENES,
) -> DataFrame:
    """Report rare de novo candidates in a gene panel, by default developmental-disorder genes."""
    report_df = panel_de_novo_records(Cohort.read(spark, data_dir, limits), genes)
    with Store(spark, out_dir).update() as update:
        return screening.publish_report(update, "denovo_panel_report", report_df).rows


def dominant_gene_report(
    spark: SparkSession,
    data_dir: str,
    limits: Limits = DEFAULT_THRESHOLDS,
    gene: str = "VHL",
    study: str = "VHL",
    strict_groups: bool = False,
) -> DataFrame:
    """Find dominant candidates in a suspected gene, in families whose id contains the study tag."""
    return find_dominant_records(
        Cohort.read(spark, data_dir, limits), gene, study, strict_groups
    )


def splice_recessive_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Report rare recessive variants that are predicted to disrupt splicing."""
    cohort = Cohort.read(spark, data_dir, limits)
    return _publish_report(RECESSIVE, SPLICE, cohort, Store(spark, out_dir))


def splice_denovo_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Report rare de novo variants that are predicted to disrupt splicing."""
    cohort = Cohort.read(spark, data_dir, limits)
    return _publish_report(DE_NOVO, SPLICE, cohort, Store(spark, out_dir))


def splice_pairs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Write the rare pairs with a splice-disrupting member, flagging those with a coding partner."""
    cohort = Cohort.read(spark, data_dir, limits)
    return _publish_pairs(SPLICE, cohort, Store(spark, out_dir)).drop("both_hits")


@leaving_no_scratch()
def double_splice_pairs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Write the rare pairs in which both members disrupt splicing."""
    pairs_df = screening.find_double_hit_pairs(
        SPLICE, Cohort.read(spark, data_dir, limits)
    )
    with Store(spark, out_dir).update() as update:
        output_df = pairs_df.select(*COMPHET.columns)
        return update.replace("double_splice_pairs", output_df, COMPHET.lookup).rows


def splice_coding_pair_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Report both members of each rare pair of a splice-disrupting and a coding variant."""
    cohort = Cohort.read(spark, data_dir, limits)
    return _publish_report(CODING_PAIRS, SPLICE, cohort, Store(spark, out_dir))


def splice_screen(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Write all tables and exports of the splice screen; return its candidates by report."""
    cohort = Cohort.read(spark, data_dir, limits)
    return _run_screen(SPLICE, cohort, Store(spark, out_dir), SITE_COLUMNS)


def exonic_sv_recessive_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Report rare recessive structural variants that overlap exons."""
    cohort = Cohort.read(spark, data_dir, limits)
    return _publish_report(RECESSIVE, EXONIC_SV, cohort, Store(spark, out_dir))


def exonic_sv_denovo_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Report rare de novo structural variants that overlap exons."""
    cohort = Cohort.read(spark, data_dir, limits)
    return _publish_report(DE_NOVO, EXONIC_SV, cohort, Store(spark, out_dir))


def exonic_sv_pairs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Write the rare pairs with an exonic structural variant, flagging the partner's type."""
    cohort = Cohort.read(spark, data_dir, limits)
    return _publish_pairs(EXONIC_SV, cohort, Store(spark, out_dir))


def exonic_sv_coding_pair_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Report both members of each rare pair of an exonic structural and a coding variant."""
    cohort = Cohort.read(spark, data_dir, limits)
    return _publish_report(CODING_PAIRS, EXONIC_SV, cohort, Store(spark, out_dir))


def double_exonic_sv_pair_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Report both members of each rare pair of two exonic structural variants."""
    cohort = Cohort.read(spark, data_dir, limits)
    return _publish_report(DOUBLE_HITS, EXONIC_SV, cohort, Store(spark, out_dir))


def exonic_sv_screen(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Write all tables and exports for structural variants in exons; return the candidates."""
    cohort = Cohort.read(spark, data_dir, limits)
    return _run_screen(EXONIC_SV, cohort, Store(spark, out_dir), SPAN_COLUMNS)


def regulatory_sv_recessive_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Report rare recessive structural variants in distal regulatory elements."""
    cohort = Cohort.read(spark, data_dir, limits)
    return _publish_report(RECESSIVE, REGULATORY_SV, cohort, Store(spark, out_dir))


def regulatory_sv_denovo_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Report rare de novo structural variants in distal regulatory elements."""
    cohort = Cohort.read(spark, data_dir, limits)
    return _publish_report(DE_NOVO, REGULATORY_SV, cohort, Store(spark, out_dir))


def regulatory_sv_pairs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Write the rare pairs with a regulatory structural variant, flagging coding partners."""
    cohort = Cohort.read(spark, data_dir, limits)
    return _publish_pairs(REGULATORY_SV, cohort, Store(spark, out_dir)).drop(
        "both_hits"
    )


def regulatory_sv_coding_pair_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Report both members of each rare pair of a regulatory structural and a coding variant."""
    cohort = Cohort.read(spark, data_dir, limits)
    return _publish_report(CODING_PAIRS, REGULATORY_SV, cohort, Store(spark, out_dir))


def regulatory_sv_screen(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Write all tables and exports for regulatory structural variants; return the candidates."""
    cohort = Cohort.read(spark, data_dir, limits)
    return _run_screen(REGULATORY_SV, cohort, Store(spark, out_dir), SPAN_COLUMNS)


@leaving_no_scratch()
def all_screen_pairs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Write the pair tables of all screens in one pruned pass; return the pairs by screen."""
    cohort = Cohort.read(spark, data_dir, limits)
    flagged_df = save(screening.flag_pairs(SCREENS, cohort, always_prune=True)).rows
    with Store(spark, out_dir).update() as update:
        writes = [
            partial(screening.publish_pairs, update, screen, flagged_df)
            for screen in SCREENS
        ]
        tables = zip(SCREENS, run_concurrently(spark, writes))
    labeled_dfs = [
        df.select(lit(screen.name).alias("screen"), "*") for screen, df in tables
    ]
    return reduce(DataFrame.union, labeled_dfs)


def x_linked_recessive_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Report rare chrX variants that an affected male inherited from an unaffected carrier mother."""
    tables = read_tables(spark, data_dir, "vars", "genos", "samples", "genes_hpo")
    records_df, calls_df, samples_df, gene_scores_df = tables
    mothers_df = samples_df.filter(col("affected") == G.UNAFFECTED).select(
        "pid", "sample_id"
    )
    sons_df = (
        samples_df.filter((col("sex") == G.MALE) & (col("affected") == G.AFFECTED))
        .filter(col("mother_id") != G.UNKNOWN_PARENT)
        .join(mothers_df.toDF("pid", "mother_id"), ["pid", "mother_id"], "left_semi")
    )
    carrier_calls_df = calls_df.filter(G.is_carrier()).withColumnRenamed(
        "sampleid", "sample_id"
    )
    maternal_calls_df = carrier_calls_df.filter("gt = 1").selectExpr(
        "pid", "var_uniqueid", "sample_id AS mother_id", "gq AS mother_gq"
    )
    inherited_df = carrier_calls_df.join(sons_df, ["pid", "sample_id"]).join(
        maternal_calls_df, ["pid", "var_uniqueid", "mother_id"]
    )
    report_df = (
        records_df.filter(P.is_rare(limits) & expr("chr = 'chrX' AND hom_unaff = 0"))
        .join(inherited_df, ["pid", "var_uniqueid"])
        .join(gene_scores_df, ["pid", "gene"])
        .select(
            *"var_dbid sample_id pid mother_id gene gado_perc var_uniqueid var_type".split(),
            *EFFECT_COLUMNS,
            *"max_pop_af cohort_af cadd_phredscore gt gq mother_gq".split(),
        )
    )
    with Store(spark, out_dir).update() as update:
        return screening.publish_report(
            update, "x_linked_recessive_report", report_df
        ).rows


def publish_report_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = DEFAULT_THRESHOLDS,
    archive_dir: str | None = None,
) -> DataFrame:
    """Export all eleven reports to one directory under their standard names; return their rows.

    No rows from earlier exports remain in the directory. Superseded exports are moved to
    ``archive_dir``, which must be on the same file system and defaults to the output directory's
    path with a ``-superseded`` suffix.
    """
    cohort = Cohort.read(spark, data_dir, limits)
    store = Store(spark, out_dir)
    store.archive = Folder(spark, archive_dir or f"{store.folder.path}-superseded").path
    builders = {PANEL_FILE: panel_de_novo_records} | {
        f"{prefix}_{kind.label}_vars.tsv": partial(kind.build, screen)
        for screen, prefix in FILE_PREFIXES.items()
        for kind in screening.get_report_types(screen)
    }
    with store.update() as update, leaving_no_scratch() as save_result:
        filtered_cohort = screening.prefilter_cohort(
            cohort, also=_is_panel_de_novo(limits)
        )

        def export(name: str) -> DataFrame:
            report_df = save(builders[name](filtered_cohort)).rows
            screening.export_report(update, name, report_df)
            return report_df.withColumn("export_name", lit(name))

        exported_dfs = run_concurrently(
            spark, [partial(export, name) for name in builders]
        )
        output_columns = (
            "pid",
            "gado_perc",
            "var_dbid",
            "gene",
            *SITE_COLUMNS,
            "consequence",
        )
        df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), exported_dfs
        )
        df = df.select("export_name", *output_columns)
        numbered_df = with_row_number(
            df, "export_name", screening.report_sort_order(df), "row_no"
        )
        result_df = save_result(numbered_df).rows
    return result_df.select("export_name", "row_no", *output_columns).withColumnRenamed(
        "var_dbid", "pair_id"
    )


def _is_panel_de_novo(
    limits: Limits, genes: Sequence[str] = DEVELOPMENTAL_GENES
) -> Column:
    return col("gene").isin(ensure_list(genes)) & P.is_presumed_de_novo(limits)


@leaving_no_scratch()
def _publish_report(
    kind: ReportType, screen: Screen, cohort: Cohort, store: Store
) -> DataFrame:
    with store.update() as update:
        return kind.publish(update, screen, cohort).rows


@leaving_no_scratch()
def _publish_pairs(screen: Screen, cohort: Cohort, store: Store) -> DataFrame:
    with store.update() as update:
        return screening.publish_pairs(
            update, screen, screening.flag_pairs([screen], cohort)
        )


@leaving_no_scratch()
def _run_screen(
    screen: Screen, cohort: Cohort, store: Store, place: Sequence[str]
) -> DataFrame:
    """Run one screen and return the distinct variants in each of its reports."""
    with store.update() as update:
        screening.run_screens(update, [screen], cohort)
    columns = (*RANKED_GENE_COLUMNS, *place, "consequence")
    report_dfs = [
        store.table(kind.name(screen)).select(lit(kind.label).alias("report"), *columns)
        for kind in screening.get_report_types(screen)
    ]
    return reduce(DataFrame.union, report_dfs).distinct()
