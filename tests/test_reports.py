import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from kinsift.functions.vocabulary import Limits
from kinsift.plans import colocated, extracts, reports, screening
from kinsift.plans.screening import COHORT_TABLES, Cohort
from kinsift.sources.store import Store, TableExistsError
from tests.compare import (
    assert_same_rows,
    read_export_files,
    read_export_lines,
    snapshot_files,
    local,
    sorted_rows,
)
from tests.made_up import make_call, make_pair, make_record

RECESSIVE_SPLICE = {"sup_rec": 1, "hom_unaff": 0, "spliceai_snp_spliceai_max": 0.6}


def make_cohort(tables, records, percentiles=None):
    """Write the variant records along with matching family and gene score rows."""
    family_genes = {(row["pid"], row["gene"]) for row in records}
    return tables(
        vars=records,
        families=[{"pid": pid, "n_all": 3} for pid in {pid for pid, _ in family_genes}],
        genes_hpo=[
            {"pid": pid, "gene": gene, "gado_perc": (percentiles or {}).get(gene)}
            for pid, gene in family_genes
        ],
    )


def test_export_is_sorted_and_preserves_values(spark, tables, out_dir):
    aa_changes = {"unscored": None, "low": "", "high": ' p."é" '}
    records = [
        make_record(
            pid, gene, gene=gene, aa_change=aa_change, cohort_af=0.0, **RECESSIVE_SPLICE
        )
        for pid in ("b", "B")
        for gene, aa_change in aa_changes.items()
    ]
    data_dir = make_cohort(tables, records, {"low": 0.1, "high": 0.9})

    report = reports.splice_recessive_report(spark, data_dir, out_dir)

    [[header, *lines]] = read_export_files(
        Store(spark, out_dir).export_path("splice_recessive_report")
    )
    assert header == report.columns
    indices = list(
        map(header.index, ("pid", "gado_perc", "aa_change", "max_pop_af", "cohort_af"))
    )
    assert [[line[i] for i in indices] for line in lines] == [
        [pid, percentile, aa_change, "0.0001", "0.0"]
        for pid in ("B", "b")
        for percentile, aa_change in (("0.9", ' p."é" '), ("0.1", ""), ("", ""))
    ]


def test_export_escapes_tabs_and_newlines(spark, tables, out_dir):
    escaped = {
        "a\tb\r\nc": r"a\tb\r\nc",
        r"a\tb": r"a\\tb",
        '"quoted"\n': r'"quoted"\n',
    }
    records = [
        make_record("A", text, aa_change=text, **RECESSIVE_SPLICE) for text in escaped
    ]
    reports.splice_recessive_report(spark, make_cohort(tables, records), out_dir)
    header, *lines = read_export_lines(f"{out_dir}/splice_recessive_report")
    assert list(map(len, lines)) == [len(header)] * 3
    assert {line[header.index("aa_change")] for line in lines} == set(escaped.values())


def test_republishing_moves_stale_rows_out_of_output_dir(
    spark, tables, empty_dir, out_dir
):
    def contains_row(folder):
        return any(b"EARLIER" in content for content in snapshot_files(folder).values())

    data_dir = make_cohort(tables, [make_record("EARLIER", "v1", **RECESSIVE_SPLICE)])
    assert reports.publish_report_files(
        spark, data_dir, out_dir
    ).count() == 1 and contains_row(out_dir)
    assert reports.publish_report_files(spark, empty_dir, out_dir).count() == 0
    assert len(list(local(out_dir).glob("*.tsv"))) == 11 and not contains_row(out_dir)
    assert contains_row(f"{out_dir}-superseded")


def test_rerun_with_empty_result_overwrites_table_and_export(spark, tables, out_dir):
    data_dir = make_cohort(tables, [make_record("A", "v1", **RECESSIVE_SPLICE)])
    assert reports.splice_recessive_report(spark, data_dir, out_dir).count() == 1
    report = reports.splice_recessive_report(
        spark, data_dir, out_dir, Limits(min_splice_score=0.7)
    )
    store = Store(spark, out_dir)
    assert store.table("splice_recessive_report").count() == 0
    assert read_export_files(f"{out_dir}/splice_recessive_report") == [[report.columns]]


def test_export_is_sorted_across_part_files(spark, cohort_dir, out_dir, as_if_large):
    report = reports.splice_coding_pair_report(spark, cohort_dir, out_dir)
    files = read_export_files(
        Store(spark, out_dir).export_path("splice_coding_pair_report")
    )
    assert len(files) > 1 and all(file[0] == report.columns for file in files)
    sort_keys = [
        (row[0], -float(row[2] or "-inf"), row[3]) for file in files for row in file[1:]
    ]
    assert sort_keys == sorted(sort_keys) and len(sort_keys) == report.count()


@pytest.mark.parametrize(
    "screen, n_tables, n_exports",
    [
        (reports.splice_screen, 6, 3),
        (reports.exonic_sv_screen, 7, 4),
        (reports.regulatory_sv_screen, 5, 3),
    ],
)
def test_screen_publishes_all_outputs_in_one_commit(
    spark, awkward_dir, out_dir, screen, n_tables, n_exports
):
    screen(spark, awkward_dir, out_dir)
    store = Store(spark, out_dir)
    assert store.version == 1
    assert (len(store.table_names()), len(store.export_names())) == (
        n_tables,
        n_exports,
    )


def test_rare_tables_are_never_overwritten(spark, tables, out_dir):
    reports.build_rare_pairs(spark, tables(vars=[make_record("A", "v1")]), out_dir)
    with pytest.raises(TableExistsError):
        reports.build_rare_pairs(spark, tables(), out_dir)
    assert Store(spark, out_dir).table("rare_vars").count() == 1


@pytest.mark.parametrize("strict, positions", [(False, [1, 2, 4]), (True, [4])])
def test_linsight_and_indel_scores_apply_outside_their_group_unless_strict(
    spark, tables, strict, positions
):
    score_cols = (
        "linsight",
        "spliceai_indel_spliceai_max",
        "remm_score",
        "cadd_phredscore",
    )
    records = [
        make_record(
            "x-Eye-1",
            score_col,
            gene="RHO",
            start_pos=pos,
            het_aff=1,
            het_unaff=0,
            **{score_col: 20.0},
        )
        for pos, score_col in enumerate(score_cols, start=1)
    ]
    data_dir = make_cohort(tables, records)
    report = reports.dominant_gene_report(
        spark, data_dir, gene="RHO", study="eYE", strict_groups=strict
    )
    assert sorted_rows(report.select("start_pos")) == [(pos,) for pos in positions]


def test_family_files_have_safe_unique_names_and_per_family_headers(
    spark, tables, tmp_path
):
    out_dir = str(tmp_path / "with space é 5%")
    pids = ("a b", "a_b", "A B", "../é/b", "")
    data_dir = tables(
        vars=[make_record(pid, rec_id) for pid in pids for rec_id in ("v10", "v9")],
        genos=[
            make_call("a b", "mum", "chr4_100_A_G", -1),
            make_call("a b", "dad", "other", 1),
        ],
    )
    extracts.export_family_variant_files(
        spark, tables(vars=[make_record("earlier", "v1")]), out_dir
    )

    lines_df = extracts.export_family_variant_files(spark, data_dir, out_dir)

    folder = local(Store(spark, out_dir).export_path(extracts.FAMILY_FILES))
    expected = [
        "".join(f"{text}\n" for p, _, text in sorted_rows(lines_df) if p == pid)
        for pid in pids
    ]
    assert sorted(file.read_text() for file in folder.iterdir()) == sorted(expected)
    assert len({file.name.lower() for file in folder.glob("*.tsv")}) == len(pids)
    assert expected[0].splitlines()[:2] == [
        "var_dbid\tvar_uniqueid\tgene\tconsequence\tGT_dad\tGT_mum",
        "a b_v10\tchr4_100_A_G\tVHL\tmissense_variant\tNA\t-1",
    ]


def test_family_spanning_multiple_arrow_batches_writes_one_file(
    spark, tables, out_dir, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    data_dir = tables(vars=[make_record("A", f"v{n}") for n in range(9)])
    extracts.export_family_variant_files(spark, data_dir, out_dir)
    [file] = local(Store(spark, out_dir).export_path(extracts.FAMILY_FILES)).iterdir()
    first_column = [line.split("\t")[0] for line in file.read_text().splitlines()]
    assert first_column == ["var_dbid", *(f"A_v{n}" for n in range(9))]


def test_all_reports_are_published_under_standard_names(spark, awkward_dir, out_dir):
    listing = sorted_rows(reports.publish_report_files(spark, awkward_dir, out_dir))
    folders = list(local(out_dir).glob("*.tsv"))
    assert len(folders) == 11
    for folder in folders:
        header, *lines = read_export_lines(str(folder))
        listed_rows = sorted(row[1:] for row in listing if row[0] == folder.name)
        exported_rows = [
            (line[0], line[1], line[header.index("consequence")]) for line in lines
        ]
        assert exported_rows == [(row[1], row[4], row[-1]) for row in listed_rows]


def test_reports_share_cohort_table_scans(spark, cohort_dir, out_dir, monkeypatch):
    scanned_tables = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        input_files = " ".join(writer._df.inputFiles())
        scanned_tables.extend(
            [name for name in COHORT_TABLES if f"/{name}.parquet" in input_files]
        )
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    reports.publish_report_files(spark, cohort_dir, out_dir)
    assert [
        scanned_tables.count(name) for name in ("vars", "comphet", "genes_hpo")
    ] == [2, 1, 1]


@pytest.mark.parametrize("prune_above", [0, screening.PRUNE_THRESHOLD_BYTES])
def test_prefilter_preserves_reports_with_null_or_duplicate_keys(
    spark, tables, configure, prune_above
):
    configure(screening.PRUNE_THRESHOLD_CONF, prune_above)
    carriers = {
        "sup_rec": 1,
        "sup_dnm": 1,
        "hom_unaff": 0,
        "het_unaff": 0,
        "cohort_het": 1,
    }
    variants = {
        "splice": {"consequence": "intron_variant", "spliceai_snp_spliceai_max": 0.9},
        "exonic": {"consequence": "exonic_sv", "var_type": "DEL"},
        "distant": {"consequence": "enhancer_variant", "var_type": "DUP"},
        "coding": {"gene": "DSP"},
        "unknown": {"consequence": None, "var_type": None, "gene": None},
    }
    pids = ("once", "twice", "unlisted", None)
    records = [
        make_record(pid, name, **fields, **carriers)
        for pid in pids
        for name, fields in variants.items()
    ]
    pairs = [
        make_pair(pid, v1 + v2, v1, v2)
        for pid in pids
        for v1 in variants
        for v2 in variants
    ]
    null_key_pairs = [
        make_pair("once", "lone", "exonic", "coding") | {name: None}
        for name in ("v2", "gene")
    ]
    rows_by_table = {
        "vars": [*records, make_record("once", "exonic", start_pos=7)],
        "comphet": pairs + null_key_pairs,
        "families": [{"pid": pid, "n_all": 3} for pid in pids if pid != "unlisted"],
        "genes_hpo": [
            {"pid": pid, "gene": gene} for pid in pids for gene in ("VHL", "DSP", None)
        ],
    }
    with_duplicates = {
        name: rows + [r for r in rows if r["pid"] == "twice"]
        for name, rows in rows_by_table.items()
    }
    cohort = Cohort.read(spark, tables(**with_duplicates))

    prefiltered = screening.prefilter_cohort(cohort, also=col("gene") == "DSP")

    expected = colocated.build_all_reports(cohort)
    for name, report in colocated.build_all_reports(prefiltered).items():
        assert not report.isEmpty(), name
        assert_same_rows(report, expected[name])
