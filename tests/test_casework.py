"""Tests that per-family reports match the cohort reports and prune unrelated partitions."""

import pytest

from kinsift.cli import main
from kinsift.operators import joins
from kinsift.plans import casework, maintenance
from kinsift.plans.reports_sql import VARIANTS_BY_REPORT
from kinsift.sources.store import Store
from tests.compare import assert_same_rows, read_export_lines, local, run_sql
from tests.made_up import make_pair, make_record

RECESSIVE_DELETION = {
    "var_type": "DEL",
    "consequence": "exonic_sv",
    "sup_rec": 1,
    "hom_unaff": 0,
}


def test_pairs_include_members_from_other_families(spark, awkward_dir, out_dir):
    maintenance.compact_store(spark, awkward_dir, out_dir, searchable=True)
    actual = casework.publish_family_reports(
        Store(spark, out_dir), Store(spark), ["A_1", "#7", "#7"]
    )
    expected = run_sql(
        awkward_dir, f"FROM ({VARIANTS_BY_REPORT}) WHERE pid IN ('A_1', '#7')"
    )
    assert "splice_coding_pair_report" in expected["report"].to_pylist()
    assert_same_rows(actual, expected)


def test_family_report_reads_only_its_partition(spark, tables, tmp_path):
    pids = [f"F{n}" for n in range(40)]
    records = [make_record(pid, "lost", **RECESSIVE_DELETION) for pid in pids]
    data_dir = tables(
        vars=records + [make_record(pid, "changed") for pid in pids],
        comphet=[make_pair(pid, "both", "lost", "changed") for pid in pids],
        families=[{"pid": pid, "n_all": 1} for pid in pids],
        genes_hpo=[{"pid": pid, "gene": "VHL", "gado_perc": 0.5} for pid in pids],
    )
    store_dir = str(tmp_path / "store")
    reports_dir = str(tmp_path / "reports")
    maintenance.compact_store(spark, data_dir, store_dir, searchable=True)
    [partition] = spark.sql("SELECT pmod(xxhash64('F7'), 8)").first()
    files = list(local(store_dir).glob("data/*/shelf=*/*.parquet"))
    other_files = [file for file in files if file.parent.name != f"shelf={partition}"]
    assert len(other_files) >= 0.75 * len(files)
    # Corrupt the other partitions' files so that the job fails if it opens any of them.
    for file in other_files:
        file.write_bytes(b"not Parquet")

    main(["report", store_dir, reports_dir, "F7"])

    reports = Store(spark, reports_dir)
    exports = {
        name: read_export_lines(reports.export_path(name))[1:]
        for name in reports.export_names()
    }
    assert len(exports) == 11
    assert {
        name: [line[0] for line in lines] for name, lines in exports.items() if lines
    } == {
        "case_exonic_sv_recessive_report": ["F7"],
        "case_exonic_sv_coding_pair_report": ["F7", "F7"],
    }


def test_tables_over_row_limit_are_not_broadcast(
    spark, awkward_dir, broadcasts, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
    monkeypatch.setattr(casework, "MAX_BROADCAST_IDS", 2)
    actual = casework.publish_family_reports(
        Store(spark, awkward_dir), Store(spark), ["A_1", "#7"]
    )
    assert broadcasts and all(columns == {"pid"} for columns in broadcasts)
    expected = run_sql(
        awkward_dir, f"FROM ({VARIANTS_BY_REPORT}) WHERE pid IN ('A_1', '#7')"
    )
    assert_same_rows(actual, expected)


def test_rejects_unknown_family(spark, awkward_dir, out_dir):
    with pytest.raises(ValueError, match="has no family nobody$"):
        casework.publish_family_reports(
            Store(spark, awkward_dir), Store(spark, out_dir), "nobody"
        )
    assert not local(out_dir).exists()
