import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kinsift.plans import (
    extracts,
    loader,
    loads,
    maintenance,
    maintenance_sql,
    reports_sql,
)
from kinsift.sources.delivery import Delivery
from kinsift.sources.store import Store
from tests.compare import (
    assert_same_rows,
    read_export_files,
    get_file_min_max,
    snapshot_files,
    sorted_rows,
    run_sql,
)
from tests.made_up import (
    entry,
    file_lines,
    make_pair,
    make_record,
    variant_file,
    write_table,
)


def test_merge_is_idempotent(spark, awkward_dir, out_dir):
    source_snapshot = snapshot_files(awkward_dir)
    first = sorted_rows(
        maintenance.append_delivery_to_store(spark, awkward_dir, out_dir)
    )
    second = sorted_rows(
        maintenance.append_delivery_to_store(spark, awkward_dir, out_dir)
    )
    assert second == [
        (name, n_after, n_incoming, 0, n_after)
        for name, _, n_incoming, _, n_after in first
    ]
    source_df = Store(spark, awkward_dir).table("vars")
    merged_df = Store(spark, out_dir).table("vars")
    assert set(sorted_rows(source_df)) < set(sorted_rows(merged_df))
    assert snapshot_files(awkward_dir) == source_snapshot


def test_merge_above_broadcast_limit_matches_reference_sql(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(loader, "MAX_BROADCAST_IDS", 0)
    counts_df = maintenance.append_delivery_to_store(spark, awkward_dir)
    assert_same_rows(counts_df, run_sql(awkward_dir, maintenance_sql.MERGE_COUNTS))


def test_merge_creates_missing_tables(spark, tmp_path, out_dir):
    write_table(tmp_path / "manifest.parquet", "manifest", [entry(1, "A")])
    write_table(tmp_path / "file_lines.parquet", "file_lines", [])
    counts = sorted_rows(
        maintenance.append_delivery_to_store(spark, str(tmp_path), out_dir)
    )
    assert len(counts) == 7 and ("families", 0, 1, 1, 1) in counts


def test_redelivery_overwrites_only_redelivered_families(spark, tables, out_dir):
    data_dir = tables(
        vars=[
            make_record("A", "v1"),
            make_record("A", "v2"),
            make_record("B", "v1"),
            make_record("C", "v1"),
        ],
        comphet=[make_pair(pid, "c1", "v1", "v2") for pid in "ABC"],
        manifest=[
            entry(1, "A"),
            entry(2, "A"),
            entry(3, "A"),
            entry(4, "B"),
            entry(5, "C"),
        ],
        file_lines=[
            *file_lines("1/variant_file", variant_file([{"rec_id": "outdated"}])),
            *file_lines(
                "2/variant_file", variant_file([{"rec_id": "v2"}, {"rec_id": "v3"}])
            ),
            *file_lines("2/comphet_file", ["title", "c9\tVHL\tv2\tv3\t1"]),
            *file_lines("3/comphet_file", ["title", "without_records\tVHL\tv2\tv3\t1"]),
            *file_lines("5/variant_file", variant_file([{"rec_id": "v1"}])),
        ],
    )
    changes_df = maintenance.replace_redelivered_families(spark, data_dir, out_dir)
    assert [row[:3] for row in sorted_rows(changes_df)] == [
        ("A", "v1", "deleted"),
        ("A", "v2", "replaced"),
        ("A", "v3", "inserted"),
        ("C", "v1", "replaced"),
    ]
    snapshot = snapshot_files(out_dir)
    assert_same_rows(
        maintenance.replace_redelivered_families(spark, data_dir, out_dir), changes_df
    )
    assert snapshot_files(out_dir) == snapshot
    assert_same_rows(
        Store(spark, out_dir).table("record_changes").select(changes_df.columns),
        changes_df,
    )
    for job in (maintenance.replace_redelivered_families, maintenance.compact_store):
        job(spark, data_dir, out_dir)
        store = Store(spark, out_dir)
        records = sorted_rows(store.table("vars").select("var_dbid", "gene"))
        assert records == [
            ("A_v2", "NA"),
            ("A_v3", "NA"),
            ("B_v1", "VHL"),
            ("C_v1", "NA"),
        ]
        assert sorted_rows(store.table("comphet").select("var_dbid")) == [
            ("A_c9",),
            ("B_c1",),
        ]


def test_compacted_copy_preserves_tables_and_metadata(
    spark, awkward_dir, out_dir, tmp_path
):
    loads.load_split_store(spark, awkward_dir, out_dir)
    original = Store(spark, out_dir)
    copy_dir = str(tmp_path / "copy")
    maintenance.compact_store(spark, out_dir, copy_dir)
    loads.load_split_store(spark, awkward_dir, copy_dir)
    compacted = Store(spark, copy_dir)
    assert (compacted.table_names(), compacted.notes) == (
        original.table_names(),
        original.notes,
    )
    for name in ("vars_scores", "bad_lines", "file_report"):
        assert_same_rows(compacted.table(name), original.table(name))


def test_compaction_merges_small_files_and_sorts_rows(spark, out_dir):
    with Store(spark, out_dir).update() as update:
        for start in range(4):
            update.append(
                "seen", spark.range(start, 40, 4, numPartitions=2), lookup=["id"]
            )
        assert len(update.table("seen").inputFiles()) == 8
    maintenance.compact_store(spark, out_dir, out_dir)
    [file] = Store(spark, out_dir).table("seen").inputFiles()
    assert pq.read_table(file)["id"].to_pylist() == list(range(40))


def test_file_min_max_ranges_allow_data_skipping(
    spark, cohort_dir, out_dir, tmp_path, as_if_large
):
    loads.load_wide_store(spark, cohort_dir, out_dir)
    extracts.gene_knockout_lookup(
        spark, cohort_dir, frequency_dir := str(tmp_path / "frequency")
    )
    extracts.clustered_carrier_lookup(
        spark, cohort_dir, gene_dir := str(tmp_path / "gene")
    )
    for store_dir, table, column in [
        (out_dir, "vars", "pid"),
        (out_dir, "comphet", "pid"),
        (frequency_dir, "vars", "max_pop_af"),
        (frequency_dir, "genos", "gt"),
        (gene_dir, "vars", "gene"),
    ]:
        ranges = get_file_min_max(Store(spark, store_dir).table(table), column)
        assert len(ranges) >= 6 and all(
            a[1] <= b[0] for a, b in zip(ranges, ranges[1:])
        )


def test_withdrawal_purges_families_from_all_output_files(spark, tables, out_dir):
    family_alleles = {("GONE", "shared"), ("GONE", "private"), ("B", "shared")}
    data_dir = tables(
        vars=[
            make_record(pid, allele, var_uniqueid=allele)
            for pid, allele in family_alleles
        ],
        comphet=[make_pair("GONE", "c1", "v1", "v2")],
        variant_reviews=[
            {"var_uniqueid": a} for a in ("shared", "private", "private", "unknown")
        ],
    )
    counts = sorted_rows(
        maintenance.withdraw_families(spark, data_dir, out_dir, pids=["GONE"])
    )
    assert [row for row in counts if row[1]] == [
        ("comphet", 1, 1, 0),
        ("variant_reviews", 4, 2, 2),
        ("vars", 3, 2, 1),
    ]
    files = [path for path in snapshot_files(out_dir) if path.suffix == ".parquet"]
    contents = str([pq.read_table(file).to_pylist() for file in files])
    assert (
        "unknown" in contents and "GONE" not in contents and "private" not in contents
    )
    rerun_counts = sorted_rows(
        maintenance.withdraw_families(spark, data_dir, out_dir, pids=["GONE"])
    )
    assert rerun_counts == [
        (name, n_after, 0, n_after) for name, _, _, n_after in counts
    ]
    with pytest.raises(ValueError, match="earlier versions"):
        maintenance.withdraw_families(spark, data_dir, out_dir, pids=["B"])


def test_withdrawal_preserves_columns_not_in_schema(spark, tmp_path, out_dir):
    rows = [make_record(pid, "v1", remark=f"about {pid}") for pid in ("GONE", "B")]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "vars.parquet")
    maintenance.withdraw_families(spark, str(tmp_path), out_dir, pids="GONE")
    assert Store(spark, out_dir).table("vars").toArrow().to_pylist() == rows[1:]


@pytest.mark.parametrize(
    "options",
    [
        {"layout": "split"},
        {"layout": "normalized"},
        {"searchable": True, "keep_non_numbers": True},
    ],
    ids=["split", "normalized", "searchable"],
)
def test_withdrawal_writes_complete_store_for_each_layout(
    spark, tables, out_dir, tmp_path, options
):
    lines = []
    for i, unique_chrom in enumerate(["private", "other"]):
        rows = [
            {"rec_id": f"v{n}", "chr": name}
            for n, name in enumerate(["shared", unique_chrom])
        ]
        lines += file_lines(f"{i}/variant_file", variant_file(rows))
        lines += file_lines(f"{i}/comphet_file", ["title", "c\tVHL\tv0\tv1\t1"])
    data_dir = tables(manifest=[entry(0, "GONE"), entry(1, "B")], file_lines=lines)
    source = Store(spark, str(tmp_path / "source"))
    loader.load_delivery(Delivery.from_tables(spark, data_dir), source, **options)

    counts = sorted_rows(
        maintenance.withdraw_families(spark, source.folder.path, out_dir, ["GONE"])
    )

    target = Store(spark, out_dir)
    log_tables = {"bad_lines", "file_report", "unresolved_pairs"}
    assert set(target.table_names()) == set(source.table_names()) - log_tables
    assert target.notes == {
        key: value for key, value in source.notes.items() if key != "deliveries"
    }
    assert target.filing("vars") == source.filing("vars")
    assert all(
        bool(n_before) == bool(n_removed) == bool(n)
        for _, n_before, n_removed, n in counts
    )
    contents = str(
        [target.table(name).toJSON().collect() for name, _, _, n in counts if n]
    )
    assert "shared" in contents and "GONE" not in contents and "private" not in contents


def test_empty_strings_in_score_columns_become_null(spark, tmp_path, out_dir):
    values = ["", " ", "NA", "1.5"]
    columns = (
        "var_dbid pid aa_change sup_comphet_mum sup_comphet_dad max_pop_af".split()
    )
    records = dict.fromkeys([*columns, "cadd_phredscore"], values) | {
        "closest_gene_dist": [0] * 4
    }
    pq.write_table(pa.table(records), tmp_path / "vars.parquet")
    pq.write_table(
        pa.table({"gene": values, "rvis": values}), tmp_path / "genes.parquet"
    )
    write_table(tmp_path / "genes_hpo.parquet", "genes_hpo", [{"pid": "", "gene": ""}])

    for _ in range(2):
        cleaned_df = maintenance.null_blank_cells(spark, str(tmp_path), out_dir)
        store = Store(spark, out_dir)
        expected = {(value, value or None) for value in values}
        assert (
            set(sorted_rows(cleaned_df.select("aa_change", "cadd_phredscore")))
            == expected
        )
        assert set(sorted_rows(store.table("genes"))) == expected
        assert sorted_rows(store.table("genes_hpo")) == [("", "", None, None, None)]
        assert store.version == 1


def test_refreshed_reports_reflect_merged_store(spark, cohort_dir, out_dir, tmp_path):
    row_counts = sorted_rows(
        maintenance.refresh_store_and_all_reports(spark, cohort_dir, out_dir)
    )
    store = Store(spark, out_dir)
    for name in ("vars", "comphet", "families", "genes_hpo"):
        pq.write_table(store.table(name).toArrow(), tmp_path / f"{name}.parquet")
    report_queries = {
        "denovo_panel_report": reports_sql.PANEL_DE_NOVO_RECORDS,
        "dominant_gene_report": reports_sql.DOMINANT_RECORDS,
        "splice_recessive_report": reports_sql.SPLICE_RECESSIVE,
        "splice_denovo_report": reports_sql.SPLICE_DE_NOVO,
        "splice_coding_pair_report": reports_sql.SPLICE_CODING_MEMBERS,
        "exonic_sv_recessive_report": reports_sql.EXONIC_SV_RECESSIVE,
        "exonic_sv_denovo_report": reports_sql.EXONIC_SV_DE_NOVO,
        "exonic_sv_coding_pair_report": reports_sql.EXONIC_SV_CODING_MEMBERS,
        "double_exonic_sv_pair_report": reports_sql.DOUBLE_EXONIC_SV_MEMBERS,
        "regulatory_sv_recessive_report": reports_sql.REGULATORY_SV_RECESSIVE,
        "regulatory_sv_denovo_report": reports_sql.REGULATORY_SV_DE_NOVO,
        "regulatory_sv_coding_pair_report": reports_sql.REGULATORY_SV_CODING_MEMBERS,
    }
    derived_table_queries = {
        "rare_vars": reports_sql.RARE_RECORDS,
        "comphet_rare": reports_sql.RARE_PAIRS,
        "double_splice_pairs": reports_sql.DOUBLE_SPLICE_PAIRS,
        "exonic_sv_pairs": reports_sql.EXONIC_SV_PAIRS,
    }
    for name, query in (report_queries | derived_table_queries).items():
        expected = run_sql(tmp_path, query)
        assert_same_rows(store.table(name), expected)
        assert (name, expected.num_rows, name in report_queries) in row_counts
        if name in report_queries:
            [lines] = read_export_files(store.export_path(name))
            assert len(lines) == expected.num_rows + 1
    assert store.table("vars").count() > Store(spark, cohort_dir).table("vars").count()
