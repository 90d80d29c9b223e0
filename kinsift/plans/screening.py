"""Screen a variant class for recessive, de novo and compound heterozygous inheritance.

A ``Screen`` defines the variant predicates and report columns. The functions here build its reports
from DataFrames and publish them as tables and as exports ranked within each family.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, desc_nulls_last, expr, struct

from kinsift.functions import predicates as P
from kinsift.functions import vocabulary as terms
from kinsift.functions.vocabulary import DEFAULT_THRESHOLDS, Limits
from kinsift.inspection import estimate_size_bytes
from kinsift.operators.joins import shuffled_if_many
from kinsift.operators.pairs import (
    prefilter_by_hits,
    both_members,
    with_member_attributes,
    explode_member_structs,
    either_member,
    with_member_flags_from_struct,
    with_member_flags,
    join_member_records,
)
from kinsift.schema import COMPHET
from kinsift.session import run_concurrently
from kinsift.sources.scratch import save
from kinsift.sources.sinks import write_delimited
from kinsift.sources.store import Store, Update, WriteResult

# Column groups used to compose the report schemas.
RANKED_GENE_COLUMNS = ("pid", "gene", "gado_perc")
SITE_COLUMNS = ("chr", "start_pos", "ref_allele", "alt_allele")
SPAN_COLUMNS = ("chr", "start_pos", "end_pos", "ref_allele", "alt_allele")
EFFECT_COLUMNS = ("consequence", "aa_change")
FREQUENCY_COLUMNS = ("max_pop_af", "cohort_af", "cohort_het", "cohort_hom")
DELETERIOUSNESS_COLUMNS = (
    "spliceai_snp_spliceai_max",
    "spliceai_indel_spliceai_max",
    "cadd_phredscore",
)
CARRIER_COLUMNS = ("het_aff", "het_unaff", "tot_aff", "n_all")

# All columns that the exported reports filter on or select, for pair members and single records.
_MEMBER_COLUMNS = (
    *SPAN_COLUMNS,
    *EFFECT_COLUMNS,
    *DELETERIOUSNESS_COLUMNS,
    *FREQUENCY_COLUMNS,
    "var_type",
)
_SEGREGATION_COLUMNS = (
    "tot_aff",
    "het_aff",
    "hom_aff",
    "het_unaff",
    "hom_unaff",
    "sup_rec",
    "sup_dnm",
)
_RECORD_COLUMNS = ("pid", "gene", *_MEMBER_COLUMNS, "remm_score", *_SEGREGATION_COLUMNS)

COHORT_TABLES = ("vars", "comphet", "families", "genes_hpo")

# Up to this size, joining the records to the pairs directly is faster than pruning them first.
PRUNE_THRESHOLD_CONF = "spark.kinsift.pruneAboveBytes"
PRUNE_THRESHOLD_BYTES = 256 << 20


class Cohort(NamedTuple):
    """The wide-layout input tables for screens, and the thresholds to apply to them.

    Two joins may be precomputed: ``gene_scores`` may include ``has_family`` and ``n_all``, and
    ``pairs`` may include the member structs added by ``get_pairs_with_members``.
    """

    records: DataFrame
    pairs: DataFrame
    families: DataFrame
    gene_scores: DataFrame
    limits: Limits = DEFAULT_THRESHOLDS

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_THRESHOLDS
    ) -> Cohort:
        return cls.of(Store(spark, data_dir), limits)

    @classmethod
    def of(cls, store: Store, limits: Limits = DEFAULT_THRESHOLDS) -> Cohort:
        return cls(*map(store.table, COHORT_TABLES), limits)

    @property
    def knows_members(self) -> bool:
        return "v1_record" in self.pairs.columns

    def ranked(self, rows: DataFrame) -> DataFrame:
        """Inner join ``rows`` to families and gene scores, adding ``n_all`` and the score columns."""
        if "n_all" not in self.gene_scores.columns:
            return rows.join(self.families, "pid").join(
                self.gene_scores, ["pid", "gene"]
            )
        return rows.join(self.gene_scores.filter("has_family"), ["pid", "gene"])

    def for_many_reports(self) -> Cohort:
        """Prevent broadcasts of the large tables, since every report would broadcast them again."""
        *tables, limits = self
        tasks = [partial(shuffled_if_many, df) for df in tables]
        return Cohort(*run_concurrently(self.records.sparkSession, tasks), limits)

    def rare_records(self) -> DataFrame:
        return self.records.filter(P.is_rare(self.limits))

    def only(self, condition: Column) -> Cohort:
        """Return the cohort with its records filtered by ``condition``."""
        return self._replace(records=self.records.filter(condition))

    def around(self, is_hit: Column, always_prune: bool = False) -> Cohort:
        """Prune the cohort to approximately the rare pairs with a hit that all affected samples carry."""
        threshold_bytes = self.pairs.sparkSession.conf.get(
            PRUNE_THRESHOLD_CONF, str(PRUNE_THRESHOLD_BYTES)
        )
        if self.knows_members or not (
            always_prune or estimate_size_bytes(self.records) > int(threshold_bytes)
        ):
            return self
        segregating_pairs = self.pairs.filter(P.all_affected_carry_pair())
        pairs, records = prefilter_by_hits(
            segregating_pairs, self.rare_records(), is_hit
        )
        return self._replace(pairs=pairs, records=records)


@dataclass(frozen=True)
class Screen:
    """A variant class, with predicates for single records (``is_candidate``) and pair members.

    ``record_columns`` are the variant columns of the recessive and de novo reports, and
    ``member_columns`` those of the report of pairs with a partner in ``coding_partners``. Double-hit
    pairs get a table if ``lists_double_hits`` is set, and a report if ``double_hit_columns`` is too.
    """

    name: str
    is_candidate: Callable[[Limits], Column]
    is_pair_hit: Callable[[Limits], Column]
    is_de_novo: Callable[[Limits], Column]
    coding_partners: tuple[str, ...]
    record_columns: tuple[str, ...]
    member_columns: tuple[str, ...]
    lists_double_hits: bool = False
    double_hit_columns: tuple[str, ...] = ()


SPLICE = Screen(
    "splice",
    is_candidate=P.disturbs_splicing,
    is_pair_hit=P.only_disturbs_splicing,
    is_de_novo=P.is_de_novo,
    coding_partners=terms.CODING_PAIRED_WITH_SPLICE,
    record_columns=(
        *SITE_COLUMNS,
        *EFFECT_COLUMNS,
        *FREQUENCY_COLUMNS,
        *DELETERIOUSNESS_COLUMNS,
    ),
    member_columns=(
        *SPAN_COLUMNS,
        *EFFECT_COLUMNS,
        *DELETERIOUSNESS_COLUMNS,
        *FREQUENCY_COLUMNS,
    ),
    lists_double_hits=True,
)
EXONIC_SV = Screen(
    "exonic_sv",
    is_candidate=lambda _: P.is_exonic_sv(),
    is_pair_hit=lambda _: P.is_exonic_sv(),
    is_de_novo=P.is_presumed_de_novo,
    coding_partners=terms.CODING_PAIRED_WITH_STRUCTURAL,
    record_columns=(*SPAN_COLUMNS, "consequence", *FREQUENCY_COLUMNS),
    member_columns=(
        *SPAN_COLUMNS,
        *EFFECT_COLUMNS,
        "cadd_phredscore",
        *FREQUENCY_COLUMNS,
    ),
    lists_double_hits=True,
    double_hit_columns=(*SPAN_COLUMNS, *EFFECT_COLUMNS, *FREQUENCY_COLUMNS),
)
REGULATORY_SV = Screen(
    "regulatory_sv",
    is_candidate=lambda _: P.is_regulatory_sv(),
    is_pair_hit=lambda _: P.is_regulatory_sv(),
    is_de_novo=P.is_de_novo,
    coding_partners=terms.CODING_PAIRED_WITH_STRUCTURAL,
    record_columns=EXONIC_SV.record_columns,
    member_columns=EXONIC_SV.member_columns,
)
SCREENS = (SPLICE, EXONIC_SV, REGULATORY_SV)


def build_record_report(
    cohort: Cohort, condition: Column, columns: Sequence[str], trios_only: bool = False
) -> DataFrame:
    """Return distinct rare records matching ``condition``, with family size and gene percentile.

    Both lookup tables have unique keys, so records can be deduplicated before the joins. That
    shuffles on all columns, which lets adaptive query execution split a skewed family in either
    join. Bucketed gene scores aren't shuffled at all.
    """
    record_columns = [name for name in columns if name not in ("gado_perc", "n_all")]
    records = cohort.rare_records().filter(condition).select(*record_columns).distinct()
    ranked = cohort.ranked(records)
    if trios_only:
        ranked = ranked.filter(P.is_trio_or_larger(cohort.limits))
    return ranked.select(*columns)


def recessive_report(screen: Screen, cohort: Cohort) -> DataFrame:
    condition = screen.is_candidate(cohort.limits) & P.is_recessive()
    return build_record_report(
        cohort,
        condition,
        (*RANKED_GENE_COLUMNS, *screen.record_columns, "hom_aff", *CARRIER_COLUMNS),
    )


def de_novo_report(screen: Screen, cohort: Cohort) -> DataFrame:
    condition = screen.is_candidate(cohort.limits) & screen.is_de_novo(cohort.limits)
    columns = (
        *RANKED_GENE_COLUMNS,
        *screen.record_columns,
        "sup_dnm",
        *CARRIER_COLUMNS,
    )
    return build_record_report(cohort, condition, columns, trios_only=True)


def flag_pairs(
    screens: Sequence[Screen], cohort: Cohort, always_prune: bool = False
) -> DataFrame:
    """Return the rare pairs carried by all affected samples that have a hit in any of ``screens``.

    Each member gets a hit flag and a coding flag per screen, using only two joins in total.
    """
    predicates = {}
    for screen in screens:
        predicates[f"{screen.name}_hit"] = screen.is_pair_hit(cohort.limits)
        predicates[f"{screen.name}_coding"] = P.has_consequence(screen.coding_partners)
    is_hit = reduce(or_, [predicates[f"{screen.name}_hit"] for screen in screens])
    cohort = cohort.around(is_hit, always_prune)
    segregating_pairs = cohort.pairs.filter(P.all_affected_carry_pair())
    has_hit = reduce(or_, [either_member(f"{screen.name}_hit") for screen in screens])
    return with_member_flags(
        segregating_pairs, cohort.rare_records(), **predicates
    ).filter(has_hit)


def filter_hit_pairs(screen: Screen, flagged: DataFrame) -> DataFrame:
    """Return the ``flagged`` pairs with a hit, marking whether its partner is coding or also a hit."""
    hit_flag = f"{screen.name}_hit"
    coding_flag = f"{screen.name}_coding"
    return flagged.filter(either_member(hit_flag)).select(
        *COMPHET.columns,
        expr(
            f"(v1_{hit_flag} AND v2_{coding_flag}) OR (v2_{hit_flag} AND v1_{coding_flag})"
        ).alias("with_coding"),
        both_members(hit_flag).alias("both_hits"),
    )


def coding_pair_report(
    screen: Screen, cohort: Cohort, pairs: DataFrame | None = None
) -> DataFrame:
    """Return both members of each pair of a hit and a coding variant.

    Pass the output of ``filter_hit_pairs`` as ``pairs`` to reuse it.
    """
    is_hit = screen.is_pair_hit(cohort.limits)
    is_coding = P.has_consequence(screen.coding_partners)
    cohort = cohort.only(is_hit | is_coding)
    if pairs is None:
        pairs = get_pairs_with_members(
            cohort.around(is_hit), screen.member_columns, hit=is_hit, coding=is_coding
        )
        coding_pairs = pairs.filter("(v1_hit AND v2_coding) OR (v2_hit AND v1_coding)")
        members = explode_member_structs(coding_pairs, "record")
    else:
        members = join_member_records(
            pairs.filter("with_coding"), cohort.rare_records()
        )
    return _build_member_report(cohort.ranked(members), screen.member_columns, "n_all")


def find_double_hit_pairs(screen: Screen, cohort: Cohort) -> DataFrame:
    """Return the pairs in which both members are hits, filtering to hits before the joins."""
    hit_cohort = cohort.only(screen.is_pair_hit(cohort.limits))
    return filter_hit_pairs(screen, flag_pairs([screen], hit_cohort))


def double_hit_report(
    screen: Screen, cohort: Cohort, pairs: DataFrame | None = None
) -> DataFrame:
    """Return the distinct members of each double-hit pair.

    Pass the output of ``filter_hit_pairs`` as ``pairs`` to reuse it.
    """
    hit_cohort = cohort.only(is_hit := screen.is_pair_hit(cohort.limits))
    if pairs is None:
        pairs = get_pairs_with_members(
            hit_cohort, screen.double_hit_columns, hit=is_hit
        ).filter(both_members("hit"))
        members = explode_member_structs(pairs, "record")
    else:
        members = join_member_records(
            pairs.filter("both_hits"), hit_cohort.rare_records()
        )
    scored_members = members.join(cohort.gene_scores, ["pid", "gene"])
    return _build_member_report(scored_members, screen.double_hit_columns)


def report_sort_order(rows: DataFrame) -> list[Column]:
    """Return sort keys: family, then descending gene percentile, keeping pair members adjacent."""
    tiebreakers = [
        name
        for name in ("var_dbid", "gene", *SITE_COLUMNS, "consequence")
        if name in rows.columns
    ]
    return [asc("pid"), desc_nulls_last("gado_perc"), *map(asc, tiebreakers)]


def export_report(update: Update, name: str, rows: DataFrame) -> None:
    """Overwrite the export ``name`` with one or more part files sorted by ``report_sort_order``."""
    update.export(name, partial(write_delimited, rows.orderBy(report_sort_order(rows))))


def publish_report(update: Update, name: str, rows: DataFrame) -> WriteResult:
    """Overwrite the report's table and its export, which lists each family's top-ranked genes first."""
    result = update.replace(name, rows)
    export_report(update, name, result.rows)
    return result


@dataclass(frozen=True)
class ReportType:
    """A type of screen report: its label in listings, table name pattern and builder function."""

    label: str
    name_pattern: str
    build: Callable[..., DataFrame]
    is_of_pairs: bool = False

    def name(self, screen: Screen) -> str:
        return self.name_pattern.format(screen.name)

    def publish(
        self, update: Update, screen: Screen, cohort: Cohort, *pairs: DataFrame
    ) -> WriteResult:
        return publish_report(
            update, self.name(screen), self.build(screen, cohort, *pairs)
        )


RECESSIVE = ReportType("recessive", "{}_recessive_report", recessive_report)
DE_NOVO = ReportType("dnm", "{}_denovo_report", de_novo_report)
CODING_PAIRS = ReportType(
    "comphet", "{}_coding_pair_report", coding_pair_report, is_of_pairs=True
)
DOUBLE_HITS = ReportType(
    "both_comphet", "double_{}_pair_report", double_hit_report, is_of_pairs=True
)


def get_report_types(screen: Screen) -> list[ReportType]:
    report_types = [RECESSIVE, DE_NOVO, CODING_PAIRS]
    return [*report_types, DOUBLE_HITS] if screen.double_hit_columns else report_types


def publish_pairs(update: Update, screen: Screen, flagged: DataFrame) -> DataFrame:
    """Overwrite the screen's hit pairs table and its subset tables, and return the hit pairs."""
    pairs = _write_pairs(update, screen, flagged)
    run_concurrently(update.spark, _build_subset_writers(update, screen, pairs))
    return pairs


def run_screens(update: Update, screens: Sequence[Screen], cohort: Cohort) -> None:
    """Overwrite all tables and exports of ``screens``, sharing a single pass over the pairs."""
    cohort = cohort.for_many_reports()

    def publish_pair_outputs(screen: Screen, flagged: DataFrame) -> None:
        pairs = _write_pairs(update, screen, flagged)
        report_writers = [
            partial(report_type.publish, update, screen, cohort, pairs)
            for report_type in get_report_types(screen)
            if report_type.is_of_pairs
        ]
        run_concurrently(
            update.spark, report_writers + _build_subset_writers(update, screen, pairs)
        )

    def publish_all_pair_outputs() -> None:
        with ExitStack() as stack:
            flagged = flag_pairs(screens, cohort)
            if len(screens) > 1:
                flagged = stack.enter_context(save(flagged)).rows
            run_concurrently(
                update.spark,
                [partial(publish_pair_outputs, s, flagged) for s in screens],
            )

    record_report_writers = [
        partial(report_type.publish, update, screen, cohort)
        for screen in screens
        for report_type in get_report_types(screen)
        if not report_type.is_of_pairs
    ]
    run_concurrently(update.spark, [publish_all_pair_outputs, *record_report_writers])


def get_pairs_with_members(
    cohort: Cohort, columns: Sequence[str], **predicates: Column
) -> DataFrame:
    """Return rare pairs carried by all affected samples, with a ``record`` struct of ``columns`` per member."""
    if cohort.knows_members:
        return with_member_flags_from_struct(cohort.pairs, "record", **predicates)
    segregating_pairs = cohort.pairs.filter(P.all_affected_carry_pair())
    return with_member_attributes(
        segregating_pairs, cohort.rare_records(), record=struct(*columns), **predicates
    )


def prefilter_cohort(cohort: Cohort, also: Column) -> Cohort:
    """Filter the cohort to the rows the ``SCREENS`` reports need and materialize it in scratch tables.

    Records matching ``also`` are kept too. The pairs are pre-joined to their member records, so all
    reports share one join of pairs and records, and one scan of the gene scores.
    """
    save_tasks = [
        lambda: save(_filter_reportable_records(cohort, also)),
        lambda: save(_filter_reportable_pairs(cohort)),
    ]
    records, pairs = run_concurrently(cohort.records.sparkSession, save_tasks)
    gene_keys = (
        records.rows.select("pid", "gene")
        .union(pairs.rows.select("pid", "gene"))
        .distinct()
    )
    gene_keys = shuffled_if_many(gene_keys, records.n_rows + pairs.n_rows)
    scores = save(
        cohort.gene_scores.select(*RANKED_GENE_COLUMNS).join(
            gene_keys, ["pid", "gene"], "left_semi"
        )
    )
    records, pairs, scores = (
        shuffled_if_many(t.rows, t.n_rows) for t in (records, pairs, scores)
    )
    return cohort._replace(records=records, pairs=pairs, gene_scores=scores)


def _filter_reportable_records(cohort: Cohort, also: Column) -> DataFrame:
    """Return rare records that are recessive or de novo candidates in any screen, or match ``also``."""
    predicates = [
        screen.is_candidate(cohort.limits)
        & (P.is_recessive() | screen.is_de_novo(cohort.limits))
        for screen in SCREENS
    ]
    return (
        cohort.rare_records()
        .filter(reduce(or_, predicates, also))
        .select(*_RECORD_COLUMNS)
    )


def _filter_reportable_pairs(cohort: Cohort) -> DataFrame:
    """Return pairs of a hit and another hit or coding variant, in ``get_pairs_with_members`` format."""
    is_hit = reduce(or_, [screen.is_pair_hit(cohort.limits) for screen in SCREENS])
    is_coding = P.has_consequence(
        sorted({term for s in SCREENS for term in s.coding_partners})
    )
    pruned = cohort.only(is_hit | is_coding).around(is_hit)
    pairs = get_pairs_with_members(pruned, _MEMBER_COLUMNS, hit=is_hit)
    return pairs.filter(either_member("hit")).drop("v1_hit", "v2_hit")


def _build_member_report(
    members: DataFrame, columns: Sequence[str], *family_columns: str
) -> DataFrame:
    return members.select(
        *RANKED_GENE_COLUMNS,
        "var_dbid",
        *columns,
        "num_aff",
        "tot_aff",
        *family_columns,
    )


def _write_pairs(update: Update, screen: Screen, flagged: DataFrame) -> DataFrame:
    return update.replace(
        f"{screen.name}_pairs", filter_hit_pairs(screen, flagged), COMPHET.lookup
    ).rows


def _build_subset_writers(
    update: Update, screen: Screen, pairs: DataFrame
) -> list[Callable[[], WriteResult]]:
    subsets = {f"{screen.name}_coding_pairs": "with_coding"}
    if screen.lists_double_hits:
        subsets[f"double_{screen.name}_pairs"] = "both_hits"
    return [
        partial(
            update.replace,
            name,
            pairs.filter(flag).select(*COMPHET.columns),
            COMPHET.lookup,
        )
        for name, flag in subsets.items()
    ]
