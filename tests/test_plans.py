"""Test the physical plans of jobs whose input tables are too large to broadcast."""

import contextlib
import io
import re

import pytest

from kinsift.plans import candidates, genetics, layouts, screening
from kinsift.plans.screening import SPLICE, Cohort
from kinsift.sources.delivery import PEDIGREE_FILE, Delivery, summarize_files

pytestmark = pytest.mark.usefixtures("as_if_large")


def explain_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def test_frequency_filters_are_pushed_down_and_columns_are_pruned(spark, cohort_dir):
    plan = explain_plan(
        screening.recessive_report(SPLICE, Cohort.read(spark, cohort_dir))
    )
    assert "LessThan(max_pop_af,0.01), LessThan(cohort_af,0.05)" in plan
    assert "dann_score" not in plan


def test_flag_pairs_uses_two_joins_for_all_screens(spark, cohort_dir):
    plan = explain_plan(
        screening.flag_pairs(screening.SCREENS, Cohort.read(spark, cohort_dir))
    )
    assert len(re.findall(r"^\(\d+\) \w*Join", plan, re.M)) == 2


def test_pair_report_scans_vars_only_twice(spark, cohort_dir):
    plan = explain_plan(
        screening.coding_pair_report(SPLICE, Cohort.read(spark, cohort_dir))
    )
    assert plan.count("/vars.parquet]") == 2


def test_summarize_files_avoids_sort_aggregate_and_covers_only_requested_files(
    spark, cohort_dir
):
    delivery = Delivery.from_tables(spark, cohort_dir)
    summary_df = summarize_files(delivery, [PEDIGREE_FILE])
    assert "SortAggregate" not in explain_plan(summary_df)
    pedigree_paths = {row.pedigree_file for row in delivery.manifest.collect()}
    assert set() < {row.file_path for row in summary_df.collect()} <= pedigree_paths


def test_duplicate_lines_are_dropped_before_shuffle(spark, cohort_dir):
    plan = explain_plan(layouts.genes(Delivery.from_tables(spark, cohort_dir).parse()))
    assert re.search(r"row_number\(\), 1, Partial", plan)


@pytest.mark.parametrize(
    "job",
    [
        lambda spark, data_dir: screening.coding_pair_report(
            SPLICE, Cohort.read(spark, data_dir)
        ),
        candidates.panel_screen,
        candidates.family_top_genes,
        candidates.unsolved_families,
        candidates.deletion_unmasked_variants,
        genetics.cohort_allele_counts,
        genetics.pair_phase_by_parents,
        genetics.gene_burden_test,
        genetics.homozygosity_runs,
    ],
)
def test_plan_has_no_cross_join_forced_broadcast_or_python_udf(spark, cohort_dir, job):
    plan = explain_plan(job(spark, cohort_dir))
    assert not re.search("Cartesian|NestedLoop|BroadcastExchange|Python", plan)
