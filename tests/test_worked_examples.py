"""Tests on small family datasets with manually calculated expected results."""

from kinsift.plans import extracts, genetics, genetics_sql, maintenance, reports
from tests.compare import assert_same_rows, sorted_rows, run_sql
from tests.made_up import (
    make_call,
    entry,
    file_lines,
    make_pair,
    make_sample,
    make_record,
    variant_file,
)

GENE_PHENOTYPE_SCORES = [{"pid": "A", "gene": "VHL", "gado_perc": 0.9}]


def test_x_linked_recessive_report_requires_unaffected_heterozygous_mother(
    spark, tables
):
    genotypes = {"chrX_1": (2, 1), "chrX_2": (2, 2), "chrX_3": (2, 0), "chrX_4": (0, 1)}
    genotypes["chr1_5"] = (2, 1)
    children = {"son": (1, 2), "daughter": (2, 2), "healthy son": (1, 1)}
    data = tables(
        vars=[
            make_record("A", a, var_uniqueid=a, chr=a[:4], hom_unaff=0)
            for a in genotypes
        ],
        samples=[make_sample("A", "mum", affected=1)]
        + [
            make_sample("A", n, "0", "mum", sex=sex, affected=status)
            for n, (sex, status) in children.items()
        ],
        genos=[
            make_call("A", "mum", allele, mother_gt)
            for allele, (_, mother_gt) in genotypes.items()
        ]
        + [
            make_call("A", name, a, child_gt)
            for a, (child_gt, _) in genotypes.items()
            for name in children
        ],
        genes_hpo=GENE_PHENOTYPE_SCORES,
    )
    report_df = reports.x_linked_recessive_report(spark, data)
    assert sorted_rows(
        report_df.select("var_uniqueid", "sample_id", "mother_id", "gado_perc")
    ) == [("chrX_1", "son", "mum", 0.9)]


def test_reanalysis_distinguishes_updated_alleles_from_added_or_removed_alleles(
    spark, tables
):
    recessive_fields = {"sup_rec": 1, "hom_unaff": 0, "cohort_af": 0.0}
    stored_afs = {"kept": 0.0, "common now": 0.0, "rare now": 0.5, "gone": 0.0}
    incoming_afs = {"kept": 0.0, "common now": 0.5, "rare now": 0.0, "new": 0.0}
    rows = [
        recessive_fields | {"rec_id": a, "chr": a, "max_pop_af": af}
        for a, af in incoming_afs.items()
    ]
    data = tables(
        vars=[
            make_record(
                "A",
                allele,
                var_uniqueid=f"{allele}_NA_NA_NA",
                max_pop_af=frequency,
                **recessive_fields,
            )
            for allele, frequency in stored_afs.items()
        ]
        + [make_record("not sent again", "v", **recessive_fields)],
        families=[{"pid": pid, "n_all": 3} for pid in ("A", "not sent again")],
        manifest=[entry(1, "A")],
        file_lines=file_lines(
            "1/variant_file", variant_file(row | {"gene": "VHL"} for row in rows)
        ),
    )
    changes_df = maintenance.reanalysis_candidate_changes(spark, data)
    assert sorted_rows(
        changes_df.select("var_uniqueid", "model", "change_type", "in_both")
    ) == [
        ("common now_NA_NA_NA", "recessive", "lost", True),
        ("gone_NA_NA_NA", "recessive", "lost", False),
        ("new_NA_NA_NA", "recessive", "gained", False),
        ("rare now_NA_NA_NA", "recessive", "gained", True),
    ]


def test_knockout_requires_high_quality_homozygous_call_of_rare_severe_allele(
    spark, tables
):
    severe_fields = {"consequence": "stop_gained"}
    data = tables(
        vars=[
            make_record(pid, a, var_uniqueid=a, **severe_fields)
            for pid, a in ("Ax", "Ay", "Bx")
        ]
        + [
            make_record(
                "A", "c", var_uniqueid="common", max_pop_af=0.5, **severe_fields
            )
        ]
        + [make_record("A", "m", var_uniqueid="mild")],
        samples=[
            make_sample("A", "ill", affected=2),
            make_sample("A", "well", affected=1),
        ],
        genos=[make_call("A", "ill", allele, 2) for allele in "xy"]
        + [make_call("A", "well", allele, 2) for allele in ("common", "mild")]
        + [
            make_call("A", "well", "x", 1),
            make_call("A", "well", "y", 2, 19),
            make_call("B", "unlisted", "x", 2),
        ],
    )
    assert sorted_rows(extracts.gene_knockout_lookup(spark, data)) == [
        ("VHL", 2, 2, 1, 0, 1)
    ]


def test_trio_compound_het_counts_biparental_combinations_against_reported_pairs(
    spark, tables
):
    trio_genotypes = {
        "p1": "110",
        "p2": "120",
        "m1": "101",
        "m2": "102",
        "either": "111",
        "twice": "210",
    }
    sample_ids = ("kid", "dad", "mum")
    data = tables(
        vars=[
            make_record("A", allele, var_uniqueid=allele) for allele in trio_genotypes
        ]
        + [make_record("A", "alone", var_uniqueid="p1", gene="DSP")]
        + [make_record("A", "again", var_uniqueid="m2", max_pop_af=None)],
        samples=[make_sample("A", *sample_ids, affected=2)],
        genos=[
            make_call("A", n, a, int(gt))
            for a, gts in trio_genotypes.items()
            for n, gt in zip(sample_ids, gts)
        ],
        comphet=[
            make_pair("A", "one way", "p1", "m1"),
            make_pair("A", "and the other", "m1", "p1"),
            make_pair("A", "by another record", "again", "p2"),
            make_pair("A", "one parent", "p1", "p2"),
            make_pair("A", "another gene", "p1", "m2", gene="DSP"),
        ],
        genes_hpo=GENE_PHENOTYPE_SCORES,
    )
    result = genetics.trio_compound_het_genes(spark, data).toArrow()
    assert sorted_rows(result) == [
        ("A", "kid", "VHL", 0.9, ["p1", "p2"], ["m1", "m2"], 2)
    ]
    assert_same_rows(result, run_sql(data, genetics_sql.COMPOUND_HET_GENES))
