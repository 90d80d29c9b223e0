"""Test SQL access to stores: named tables, screen predicates as functions, and non-numeric cells."""

import re

import duckdb
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, when

from kinsift import cli
from kinsift.functions import predicates as P
from kinsift.functions import vocabulary as terms
from kinsift.functions.vocabulary import Limits
from kinsift.inspection import iter_plan_nodes
from kinsift.plans import loads, maintenance, non_numbers, scripting
from kinsift.plans.sql_access import query_store, screen_functions
from kinsift.schema import VARIANT_FIELDS, StorageLayout
from kinsift.session import new_session
from kinsift.sources.catalog import attach, build_duckdb_views_script, register
from kinsift.sources.store import Store
from tests.compare import (
    assert_same_rows,
    read_export_lines,
    snapshot_files,
    sorted_rows,
    run_sql,
)
from tests.made_up import entry, file_lines, variant_file

APPENDED_ROWS = [("new", "2"), ("new", "3"), ("old", "1"), ("old", "2")]
EXPECTED_TABLES = {
    "grown": APPENDED_ROWS,
    "bucketed": APPENDED_ROWS,
    "changed": APPENDED_ROWS[:3],
}


def make_labelled_df(spark, label, *ids):
    return spark.createDataFrame(
        [(label, str(n)) for n in ids], "label string, pid string"
    )


@pytest.fixture
def store(spark, tmp_path):
    """Return a store with an appended, an upserted and a bucketed table."""
    test_store = Store(spark, str(tmp_path / "it's a [store], 100%"))
    with test_store.update() as update:
        for label, ids in {"old": (1, 2), "new": (2, 3)}.items():
            df = make_labelled_df(spark, label, *ids)
            update.append("grown", df)
            update.upsert("changed", df, ["pid"])
            update.append(
                "bucketed", df, filing=StorageLayout("pid", bucket_key=["pid", "label"])
            )
    return test_store


def assert_store_tables_visible(session, prefix=""):
    for name, rows in EXPECTED_TABLES.items():
        assert sorted_rows(session.sql(f"SELECT * FROM {prefix}{name}")) == rows


def test_attach_pins_store_version_without_copying_data(spark, store):
    session = new_session(spark)
    files_before = snapshot_files(store.folder.path)
    attach(session, store.folder.path)
    assert snapshot_files(
        store.folder.path
    ) == files_before and not spark.catalog.tableExists("grown")
    with store.update() as update:
        update.append("grown", make_labelled_df(spark, "later", 9))
    assert_store_tables_visible(session)
    assert (
        attach(session, store.folder.path).version == 2
        and session.table("grown").count() == 5
    )
    with pytest.raises(FileNotFoundError):
        attach(session, f"{store.folder.path}-mistyped")


def test_register_creates_external_tables_visible_to_other_sessions(spark, store):
    files_before = snapshot_files(store.folder.path)
    register(spark, store.folder.path, "cohort")
    try:
        assert_store_tables_visible(spark.newSession(), "cohort.")
        distinct_df = spark.sql("SELECT DISTINCT pid, label FROM cohort.bucketed")
        assert "Exchange" not in {
            node.nodeName() for node in iter_plan_nodes(distinct_df)
        }
        with pytest.raises(AnalysisException, match="already exists"):
            register(spark, store.folder.path, "cohort")
    finally:
        spark.sql("DROP DATABASE cohort CASCADE")
    assert snapshot_files(store.folder.path) == files_before


def test_duckdb_views_read_store_or_plain_folder(spark, store, awkward_dir):
    with duckdb.connect() as connection:
        for folder in (store.folder.path, awkward_dir):
            connection.execute(build_duckdb_views_script(spark, folder))
        assert {
            name: sorted(connection.table(name).fetchall()) for name in EXPECTED_TABLES
        } == EXPECTED_TABLES
        assert len(connection.table("families").fetchall()) == 8


def test_sql_functions_match_screen_predicates(spark, awkward_dir):
    thresholds = Limits(
        population_frequency=1e-05, min_splice_score=0.5, max_cohort_carriers=1
    )
    variant_class = when(P.only_disturbs_splicing(thresholds), "splice").when(
        P.is_exonic_sv(), "exonic_sv"
    )
    variant_class = variant_class.when(P.is_regulatory_sv(), "regulatory_sv")
    is_coding = P.has_consequence(terms.CODING_PAIRED_WITH_STRUCTURAL)
    expected_exprs = {
        "is_rare": P.is_rare(thresholds),
        "has_splice_score": P.has_splice_score(0.5),
        "disturbs_splicing": P.disturbs_splicing(thresholds),
        "only_disturbs_splicing": P.only_disturbs_splicing(thresholds),
        "is_structural": P.has_type(terms.STRUCTURAL_TYPES),
        "is_exonic_sv": P.is_exonic_sv(),
        "is_regulatory_sv": P.is_regulatory_sv(),
        "is_severe": P.has_consequence(terms.SEVERE_CONSEQUENCES),
        "is_coding": is_coding,
        "is_coding_beside_splice": P.has_consequence(terms.CODING_PAIRED_WITH_SPLICE),
        "variant_class": variant_class.when(is_coding, "coding"),
        "variant_group": P.variant_group(thresholds),
        "is_recessive": P.is_recessive(),
        "is_dominant": P.is_dominant(),
        "is_de_novo": P.is_de_novo(thresholds),
        "is_presumed_de_novo": P.is_presumed_de_novo(thresholds),
        "is_trio_or_larger": P.is_trio_or_larger(thresholds),
        "in_study": P.in_study("Vhl"),
        "is_developmental_gene": col("gene").isin(*terms.DEVELOPMENTAL_GENES),
        "all_affected_carry": P.all_affected_carry_pair(),
    }
    scalar_functions = {
        name: sql
        for name, sql in screen_functions().items()
        if "RETURNS TABLE" not in sql
    }
    assert list(scalar_functions) == list(expected_exprs)
    param_lists = (
        re.findall(r"(\w+) (?:STRING|BIGINT|DOUBLE)", sql)
        for sql in scalar_functions.values()
    )
    calls = [
        f"{name}({', '.join(params)}) AS {name}"
        for name, params in zip(scalar_functions, param_lists)
    ]
    inputs = [
        "*",
        "spliceai_snp_spliceai_max AS snp_score",
        "cohort_het AS n_all",
        "'Vhl' AS tag",
    ]
    inputs += ["spliceai_indel_spliceai_max AS indel_score", "hom_aff AS num_aff"]
    sql = f"SELECT var_dbid, {', '.join(calls)} FROM (SELECT {', '.join(inputs)} FROM vars)"
    records_df = Store(spark, awkward_dir).table("vars").selectExpr(*inputs)
    expected = records_df.select(
        "var_dbid", *(expr.alias(name) for name, expr in expected_exprs.items())
    )
    assert_same_rows(query_store(spark, awkward_dir, sql, thresholds), expected)


@pytest.mark.parametrize(
    "pairs", ["pairs_by_member() p", "comphet p JOIN LATERAL members_of(v1, v2)"]
)
def test_table_functions_join_pairs_to_members_with_equi_joins(
    spark, awkward_dir, pairs
):
    query_template = "SELECT p.var_dbid, v.gene FROM {} JOIN {} v ON v.var_dbid {}"
    result_df = query_store(
        spark,
        awkward_dir,
        query_template.format(pairs, "rare_records()", "= member_id"),
    )
    nodes = list(iter_plan_nodes(result_df))
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & {
        node.nodeName() for node in nodes
    }
    scans = [
        node.metadata() for node in nodes if node.nodeName().startswith("Scan parquet")
    ]
    assert any(
        "LessThan(max_pop_af,0.01)" in scan.apply("PushedFilters") for scan in scans
    )
    rare_subquery = "(FROM vars WHERE max_pop_af < 0.01 AND cohort_af < 0.05)"
    assert_same_rows(
        result_df,
        run_sql(
            awkward_dir,
            query_template.format("comphet p", rare_subquery, "IN (v1, v2)"),
        ),
    )


def test_scripted_screen_overwrites_table_and_sorts_export(spark, awkward_dir, out_dir):
    empty_report = scripting.scripted_pair_screen(
        spark, awkward_dir, out_dir, limits=Limits(0.0)
    )
    assert empty_report.count() == 0
    report = scripting.scripted_pair_screen(spark, awkward_dir, out_dir)
    header, *lines = read_export_lines(f"{out_dir}/damaging_pairs.tsv")
    sort_keys = [(line[2], -float(line[4] or "-inf"), line[0]) for line in lines]
    assert (
        header == report.columns
        and sort_keys == sorted(sort_keys)
        and 0 < len(sort_keys) == report.count()
    )


def test_cli_runs_sql_queries_and_lookups(spark, awkward_dir, capsys):
    query = "SELECT count(*) * 111 FROM families WHERE is_trio_or_larger(n_all)"
    cli.main(["sql", awkward_dir, query])
    assert "666" in capsys.readouterr().out
    cli.main(["run", "search_store", awkward_dir, "--set", "alleles=chr9_1_A_T"])
    assert re.findall(r"\| *(\w+)\| *(\w+)\| *chr", capsys.readouterr().out) == [
        ("allele", "f2")
    ]


def test_non_numeric_cells_stay_in_sync_across_loads_and_replacements(
    spark, tables, out_dir
):
    def make_delivery(*records):
        defaults = dict.fromkeys(VARIANT_FIELDS, 1)
        lines = file_lines(
            "1/variant_file", variant_file(defaults | record for record in records)
        )
        return tables(manifest=[entry(1, "A", n_all_samples="three")], file_lines=lines)

    first_dir = make_delivery(
        {"rec_id": "v1", "max_pop_af": "0.12,0.4", "linsight": "NA", "ucne": "NA"}
    )
    second_dir = make_delivery(
        {"rec_id": "v1", "d_score": " . "}, {"rec_id": "v2", "end_pos": "1.5"}
    )
    family_cell = ("families", "A", "n_all", "three")
    v2_cell = ("vars", "A_v2", "end_pos", "1.5")
    v1_cells = [
        ("vars", "A_v1", "max_pop_af", "0.12,0.4"),
        ("vars", "A_v1", "ucne", "NA"),
    ]
    assert sorted_rows(loads.load_keeping_non_numbers(spark, first_dir, out_dir)) == [
        family_cell,
        *v1_cells,
    ]

    loads.load_wide_store(spark, second_dir, out_dir)
    store = Store(spark, out_dir)
    assert sorted_rows(non_numbers.read_non_numeric_cells(store)) == [
        family_cell,
        *v1_cells,
        v2_cell,
    ]
    raw_text_df = non_numbers.read_with_raw_text(store, "vars", "max_pop_af")
    result_df = raw_text_df.select("rec_id", "max_pop_af", "max_pop_af_text")
    assert sorted_rows(result_df) == [("v1", None, "0.12,0.4"), ("v2", 1.0, None)]
    path_query = "SELECT max(cells:end_pos::string) FROM non_numbers"
    assert sorted_rows(query_store(spark, out_dir, path_query)) == [("1.5",)]

    maintenance.replace_redelivered_families(spark, second_dir, out_dir)
    cells_after_replace = sorted_rows(
        non_numbers.read_non_numeric_cells(Store(spark, out_dir))
    )
    assert cells_after_replace == [
        family_cell,
        ("vars", "A_v1", "d_score", " . "),
        v2_cell,
    ]
