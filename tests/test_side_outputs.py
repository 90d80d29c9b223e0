"""Test the side outputs of jobs against hand-computed expected rows."""

import pytest

from kinsift.plans import audits, genetics, loads, maintenance
from kinsift.sources.store import Store
from tests.compare import read_export_lines, sorted_rows
from tests.made_up import make_call, entry, file_lines, make_sample, variant_file

SPLICE_HIT = {
    "rec_id": "v1",
    "gene": "VHL",
    "consequence": "intron_variant",
    "sup_rec": 1,
}
SPLICE_HIT |= {
    "max_pop_af": 0,
    "cohort_af": 0,
    "hom_unaff": 0,
    "spliceai_snp_spliceai_max": 0.9,
}

TRUNCATED_SAMPLE = ("1/pedigree_file", 20, "A\tcut", "too_few_cells")
TRUNCATED_VARIANT = ("1/variant_file", 30, "v2\tcut", "too_few_cells")
UNRESOLVED_PAIR = ("1/comphet_file", 30, "c2\tVHL\tv1\tv2\t1", "unknown_member")


@pytest.fixture
def delivery(tables):
    files = {
        "pedigree_file": ["A\tkid\t0\t0\t1\t2", TRUNCATED_SAMPLE[2]],
        "variant_file": [*variant_file([SPLICE_HIT]), TRUNCATED_VARIANT[2]],
        "comphet_file": ["title", "c1\tVHL\tv1\tv1\t1", UNRESOLVED_PAIR[2]],
        "gene_file": ["title", "x\tVHL" + "\tNA" * 12],
    }
    lines = [
        line
        for kind, raw_lines in files.items()
        for line in file_lines(f"1/{kind}", raw_lines)
    ]
    return tables(manifest=[entry(1, "A")], file_lines=lines)


@pytest.mark.parametrize(
    "job, table, expected",
    [
        (
            audits.file_line_accounting,
            "quarantine",
            [TRUNCATED_SAMPLE, TRUNCATED_VARIANT],
        ),
        (audits.unresolved_pair_members, "pair_quarantine", [UNRESOLVED_PAIR]),
        (loads.load_samples, "samples_set_aside", [TRUNCATED_SAMPLE]),
        (loads.normalized_pair_members, "comphet_set_aside", [UNRESOLVED_PAIR]),
        (loads.normalized_segregation, "segregation_set_aside", [UNRESOLVED_PAIR]),
    ],
)
def test_rejected_lines_are_quarantined(spark, delivery, out_dir, job, table, expected):
    job(spark, delivery, out_dir)
    quarantine_df = (
        Store(spark, out_dir)
        .table(table)
        .select("file_path", "line_no", "line_text", "reason")
    )
    assert sorted_rows(quarantine_df) == expected


def test_each_recessive_report_is_exported_for_delivery(spark, delivery, out_dir):
    maintenance.delivery_to_recessive_candidates(spark, delivery, out_dir)
    expected_by_screen = {
        "splice": [["A", "VHL"]],
        "exonic_sv": [],
        "regulatory_sv": [],
    }
    for screen, expected in expected_by_screen.items():
        lines = read_export_lines(f"{out_dir}/{screen}_recessive_report")
        assert [line[:2] for line in lines] == [["pid", "gene"], *expected]


def test_sex_check_flags_sample_swap_but_tolerates_single_bad_call(spark, tables):
    samples = {
        "dad": (1, "1121"),
        "mum": (2, "2222"),
        "son": (1, "2122"),
        "girl": (2, "112"),
    }
    data_dir = tables(
        samples=[make_sample("A", name, sex=sex) for name, (sex, _) in samples.items()],
        genos=[
            make_call("A", name, f"chrX_{site}_A_G", int(gt))
            for name, (_, genotypes) in samples.items()
            for site, gt in enumerate(genotypes)
        ],
    )
    result_df = genetics.sample_sex_check(spark, data_dir)
    assert sorted_rows(result_df.select("sample_id", "inferred_sex", "disagrees")) == [
        ("dad", 2, True),
        ("girl", 2, False),
        ("mum", 1, True),
        ("son", None, False),
    ]
