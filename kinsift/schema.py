"""Table definitions (columns, keys and lookup columns) for the three store layouts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

_TYPES = {
    "string": StringType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "timestamp": TimestampType(),
    "variant": VariantType(),
}


@dataclass(frozen=True)
class StorageLayout:
    """Physical layout of a table in a searchable store; see ``sources/filing.py`` for details.

    Rows are partitioned by ``owner``. ``scoped_id`` is a key prefixed with the owner's id. Within a
    partition, rows are either clustered on the ``curve`` columns or bucketed by ``bucket_key``.
    A partition or bucket count of 0 is derived from the row count on first write, and then fixed.
    """

    owner: str | None = None
    scoped_id: str | None = None
    curve: list[list[str]] = field(default_factory=list)
    bucket_key: list[str] = field(default_factory=list)
    n_shelves: int = 0
    n_buckets: int = 0


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: column names, SQL types and unique key.

    Rows are range-partitioned into files by the ``filed_by`` columns, so a point lookup can skip
    all other files. Each file is sorted by the ``lookup`` columns. A searchable store uses the
    ``searchable`` layout instead.
    """

    name: str
    columns: dict[str, str]
    key: tuple[str, ...] = ()
    lookup: tuple[str, ...] = ()
    filed_by: tuple[str, ...] = ()
    searchable: StorageLayout | None = None

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, _TYPES[t]) for name, t in self.columns.items()]
        )

    def arranged(self, df: DataFrame, partition_cols: Sequence[str] = ()) -> DataFrame:
        """Range-partition ``df`` by ``partition_cols``, which defaults to ``filed_by``.

        The key columns are appended so that a heavily skewed value can span several files.
        """
        return df.repartitionByRange(
            *dict.fromkeys([*(partition_cols or self.filed_by), *self.key])
        )

    def only(self, *names: str) -> Table:
        return replace(self, columns={name: self.columns[name] for name in names})

    def plus(self, **columns: str) -> Table:
        return replace(self, columns=self.columns | columns)


def _parse_columns(ddl: str) -> dict[str, str]:
    return dict(column.split() for column in ddl.split(","))


def _select_variant_fields(names: str) -> dict[str, str]:
    return {name: VARIANT_FIELDS[name] for name in names.split()}


# Allele annotation scores; for most, higher means more deleterious.
SCORES = _parse_columns("""
    cadd_phredscore double, cadd_rawscore double, dann_score double, ccr_pct double,
    lof_tolerance double, fire_score double, linsight double, remm_score double,
    dbscsnv_ada double, dbscsnv_rf double, phylop100 double, revel_score double,
    expecto_max_value double, ncboost_score double, dbnsfp_pp2_hdiv double, dbnsfp_pp2_hvar double,
    spliceai_snp_spliceai_max double, spliceai_snp_spliceai_dp double,
    spliceai_indel_spliceai_max double, spliceai_indel_spliceai_dp double,
    mcap_score double, reg_constraint double
""")

# 0/1 flags for the types of genomic region that an allele overlaps.
REGION_FLAGS = _parse_columns("""
    lowmappability bigint, lowcomplexity bigint, segdup bigint, refseqreg bigint, dnase bigint,
    tfbs bigint, panelapp bigint, topvariablegenes bigint, ucne bigint
""")

# The 64 fixed (not per-sample) fields of a variant line, in file order.
VARIANT_FIELDS = _parse_columns("""
    rec_id string, var_id string, gene string, chr string, start_pos bigint, end_pos bigint,
    ref_allele string, alt_allele string, var_type string, aa_change string, known_ids string,
    max_pop_af double, cohort_af double, cohort_calls bigint, cohort_het bigint, cohort_hom bigint,
    reg_id string, db_source string, reg_type string, closest_gene_dist bigint,
    consequence string, d_score double, a_score double,
    sup_rec bigint, sup_dom bigint, sup_dnm bigint, sup_comphet_mum string, sup_comphet_dad string,
    num_hq_calls bigint, hom_aff bigint, hom_unaff bigint, het_aff bigint, het_unaff bigint
""") | SCORES | REGION_FLAGS

# Variant fields grouped by what they describe: the allele, its effect on a gene, and its carriers.
ALLELE_ID_FIELDS = ("chr", "start_pos", "ref_allele", "alt_allele")
ALLELE_FIELDS = _select_variant_fields("""
    chr start_pos end_pos ref_allele alt_allele var_type known_ids
    max_pop_af cohort_af cohort_calls cohort_het cohort_hom
""") | SCORES | REGION_FLAGS
EFFECT_FIELDS = _select_variant_fields(
    "gene aa_change reg_id db_source reg_type closest_gene_dist consequence d_score a_score"
)
SEGREGATION_FIELDS = _select_variant_fields(
    "sup_rec sup_dom sup_dnm num_hq_calls hom_aff hom_unaff het_aff het_unaff"
)

_RECORD_IDS = _parse_columns(
    "var_dbid string, var_uniqueid string, pid string, tot_aff bigint"
)

# Raw delivery tables: the manifest and the lines of the files it lists.
MANIFEST = Table(
    "manifest",
    _parse_columns("""
        entry_no bigint, pedigree string, gene_file string, variant_file string,
        comphet_file string, pedigree_file string, gado_file string,
        n_all_samples string, n_affected_samples string
    """),
    key=("entry_no",),
)
FILE_LINES = Table(
    "file_lines",
    _parse_columns(
        "file_path string, line_no bigint, line_text string, written_at timestamp"
    ),
    key=("file_path", "line_no"),
)

# Tables shared by all layouts.
FAMILIES = Table(
    "families",
    _parse_columns("pid string, n_all bigint, n_affected bigint"),
    key=("pid",),
    lookup=("pid",),
)
SAMPLES = Table(
    "samples",
    _parse_columns("""
        pid string, sample_id string, father_id string, mother_id string,
        sex bigint, affected bigint
    """),
    key=("pid", "sample_id"),
    lookup=("pid", "sample_id"),
)
GENES = Table(
    "genes",
    _parse_columns("""
        gene string, pli_exac double, pli_gnomad double, max_transcript_length bigint,
        gdi_score double, gdi_phred double, eds double, rvis double
    """),
    key=("gene",),
    lookup=("gene",),
)
GENES_HPO = Table(
    "genes_hpo",
    _parse_columns("""
        pid string, gene string,
        gado_zscore double, exomiser_gene_pheno_score double, gado_perc double
    """),
    key=("pid", "gene"),
    lookup=("pid", "gene"),
    searchable=StorageLayout("pid", bucket_key=["pid", "gene"]),
)

# Wide layout: one denormalized row per variant record of a family.
VARS = Table(
    "vars",
    _RECORD_IDS | VARIANT_FIELDS,
    key=("var_dbid",),
    lookup=("consequence", "pid", "var_dbid", "var_uniqueid"),
    filed_by=("pid",),
    searchable=StorageLayout(
        "pid", "var_dbid", [["pid"], ["gene"], ["consequence"], ["max_pop_af"]]
    ),
)
COMPHET = Table(
    "comphet",
    _parse_columns("""
        var_dbid string, pid string, tot_aff bigint, gene string,
        v1 string, v2 string, num_aff bigint
    """),
    key=("var_dbid",),
    lookup=("pid", "v1", "v2"),
    filed_by=("pid",),
    searchable=StorageLayout("pid", "var_dbid"),
)
GENOS = Table(
    "genos",
    _parse_columns(
        "var_uniqueid string, sampleid string, pid string, gt bigint, gq bigint"
    ),
    key=("var_uniqueid", "sampleid"),
    lookup=("var_uniqueid", "sampleid"),
    filed_by=("sampleid",),
    searchable=StorageLayout(
        "sampleid", curve=[["sampleid"], ["var_uniqueid"], ["gt", "gq"]]
    ),
)
GENOS_WITH_TEXT = GENOS.plus(gt_text="string", gq_text="string")

# Split layout: family calls and allele scores in separate tables.
SPLIT_CALLS = Table(
    "vars",
    {
        name: data_type
        for name, data_type in VARS.columns.items()
        if name not in ALLELE_FIELDS
    },
    key=("var_dbid",),
    lookup=("var_uniqueid", "gene", "pid", "var_dbid"),
)
SPLIT_SCORES = Table(
    "vars_scores", {"var_uniqueid": "string"} | ALLELE_FIELDS, lookup=("var_uniqueid",)
)

# Normalized layout: one row per allele. Here var_dbid is the allele id, not a family's record id.
ALLELES = Table(
    "vars",
    {"var_dbid": "string"} | ALLELE_FIELDS,
    key=("var_dbid",),
    lookup=("var_dbid",),
)
CONSEQUENCE = Table(
    "consequence",
    {"var_dbid": "string"} | EFFECT_FIELDS,
    key=("var_dbid", "gene", "reg_id", "consequence"),
    lookup=("var_dbid", "gene"),
)
SEGREGATION = Table(
    "segregation",
    _parse_columns("pid string, var_dbid string")
    | SEGREGATION_FIELDS
    | {"comphet_aff": "bigint"},
    key=("pid", "var_dbid"),
    lookup=("var_dbid", "pid"),
)
PAIR_MEMBERS = Table(
    "comphet",
    _parse_columns("var_dbid string, gene string, single_var string"),
    key=("var_dbid", "gene", "single_var"),
    lookup=("var_dbid", "gene", "single_var"),
)

# Quarantine and audit tables written by each load, tagged with the delivery fingerprint.
_SOURCE_FILE_COLUMNS = _parse_columns(
    "delivery string, entry_no bigint, kind string, pid string, file_path string"
)
BAD_LINES = Table(
    "bad_lines",
    _SOURCE_FILE_COLUMNS
    | _parse_columns("line_no bigint, line_text string, reason string"),
)
UNRESOLVED_PAIRS = Table("unresolved_pairs", BAD_LINES.columns)
FILE_REPORT = Table(
    "file_report",
    _SOURCE_FILE_COLUMNS | _parse_columns("""
        is_absent boolean, n_lines bigint, n_comments bigint, n_headers bigint,
        n_good bigint, n_bad bigint, n_genotype_columns bigint
    """),
)

# Non-numeric values found in numeric columns: one row per affected stored row, keyed by column.
NON_NUMBERS = Table(
    "non_numbers",
    _parse_columns("table_name string, row_key string, pid string, cells variant"),
    lookup=("table_name", "row_key"),
)

# Manually curated tables that are not part of a delivery.
GENE_PANELS = Table(
    "gene_panels", _parse_columns("panel string, gene string, inheritance string")
)
VARIANT_REVIEWS = Table(
    "variant_reviews",
    _parse_columns(
        "review_id bigint, var_uniqueid string, verdict string, reviewed_at timestamp"
    ),
)

_COMMON_TABLES = (GENES_HPO, GENES, SAMPLES, FAMILIES)
WIDE_TABLES = (VARS, GENOS, COMPHET, *_COMMON_TABLES)

# The tables of each layout, largest first.
LAYOUTS = {
    "wide": WIDE_TABLES,
    "split": (SPLIT_SCORES, SPLIT_CALLS, GENOS, COMPHET, *_COMMON_TABLES),
    "normalized": (SEGREGATION, ALLELES, CONSEQUENCE, PAIR_MEMBERS, *_COMMON_TABLES),
}

INPUT_TABLES = {
    table.name: table
    for table in (MANIFEST, FILE_LINES, *WIDE_TABLES, GENE_PANELS, VARIANT_REVIEWS)
}
