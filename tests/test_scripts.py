import sqlite3
from contextlib import closing

import pyarrow.parquet as pq
import pytest

from kinsift import cli
from kinsift.plans.scripting import (
    EXAMPLE_SCRIPT,
    SQLITE_COLUMNS,
    SQLITE_TABLES,
    CartesianJoinError,
    run_report_script,
)
from kinsift.session import build_session
from kinsift.sources.scratch import SHARED_FOLDER_SETTING
from kinsift.sources.store import Store, TableExistsError
from tests.compare import assert_same_rows, read_export_files, sorted_rows, run_sql
from tests.made_up import make_record

SQLITE_SCRIPT = """
PRAGMA cache_size = 1000;
BEGIN;
UPDATE vars SET aa_change = NULL WHERE aa_change == '';
UPDATE vars SET LinSight = coalesce(LinSight, 0), gene = 'a, where' WHERE gene IN ('vhl', 'DSP');
UPDATE vars SET DANN_score = 0 WHERE DANN_score == '';
DELETE FROM comphet WHERE num_aff > 1;
CREATE TABLE Scored AS SELECT * FROM vars
    WHERE ReMM_score != 'NA' AND ReMM_score > 0.5 AND pid LIKE '%VHL%'; /* a ; in a comment */
CREATE INDEX scored_id ON Scored (var_dbID);
CREATE TEMP VIEW carried AS SELECT * FROM comphet WHERE num_aff = tot_aff;
CREATE TABLE members AS
    SELECT p.var_dbID, m.start, m.end, m.ref, m.gene, m.aa_change,
        m.LinSight, m.LinSight, n_all
    FROM carried p INNER JOIN Scored AS m ON (m.var_dbID = p.v1 OR m.var_dbID = p.v2)
    JOIN family ON family.pid = p.pid
    WHERE p.v1 IN (SELECT var_dbID FROM vars WHERE cohort_het = 5) OR p.gene = 'it''s; "NA" LIKE';
INSERT INTO members SELECT * FROM members WHERE start IS NULL;
COMMIT;
"""

SQLITE_QUERY = """
SELECT DISTINCT fit.pid, fit.gado_perc, m.LinSight, m.LinSight
FROM comphet p JOIN genes_hpo fit ON (fit.gene = p.gene AND fit.pid = p.pid)
JOIN vars AS m ON (m.var_dbID = p.v1 OR m.var_dbID = p.v2)
WHERE m.var_type IN ("SNV", "BND") AND m.LinSight != "NA" AND (
    v1 IN (SELECT var_dbID FROM Scored WHERE gene == "VHL") OR v2 IN (SELECT var_dbID FROM Scored)
)
ORDER BY fit.pid, fit.gado_perc DESC, m.LinSight
"""


@pytest.fixture
def run(spark, awkward_dir, out_dir, tmp_path):
    def run_script(sql, **options):
        (script := tmp_path / "script.sql").write_text(sql)
        return run_report_script(spark, awkward_dir, out_dir, str(script), **options)

    return run_script


def test_example_script_matches_duckdb(spark, cohort_dir, out_dir):
    outputs = sorted_rows(run_report_script(spark, cohort_dir, out_dir))
    store = Store(spark, out_dir)
    setup_sql = EXAMPLE_SCRIPT.read_text().partition(".mode")[0]
    members_sql = "SELECT var_dbid, v1 AS member_id FROM comphet UNION SELECT var_dbid, v2 FROM comphet"
    setup_sql = f"CREATE VIEW pair_members AS {members_sql}; {setup_sql}"
    for name in ("lof_records", "lof_knockouts", "lof_pairs"):
        expected = run_sql(cohort_dir, f"FROM {name}", setup=setup_sql)
        assert_same_rows(store.table(name), expected)
        assert (name, "table", expected.num_rows) in outputs and expected.num_rows
    assert store.export_names() == ["lof_knockouts.tsv", "lof_pair_genes.tsv"]
    assert not spark.catalog.tableExists("lof_records")


def test_sqlite_dialect_script_matches_sqlite(spark, awkward_dir, out_dir, run):
    with closing(sqlite3.connect(":memory:")) as connection:
        for name in ("vars", "comphet", "genes_hpo", "families"):
            pdf = pq.read_table(f"{awkward_dir}/{name}.parquet").to_pandas()
            pdf = pdf.rename(columns=SQLITE_COLUMNS)
            pdf.to_sql(SQLITE_TABLES.get(name, name), connection, index=False)
        connection.executescript(SQLITE_SCRIPT)
        expected_members = connection.execute("SELECT * FROM members").fetchall()
        expected_export = connection.execute(SQLITE_QUERY.replace('"', "'")).fetchall()

    script = (
        f"{SQLITE_SCRIPT} CREATE TABLE listed AS {SQLITE_QUERY}; SELECT * FROM listed"
    )
    run(script, sqlite=True, allow_all_pairs=True)

    store = Store(spark, out_dir)
    [[_, *lines]] = read_export_files(store.export_path("result"))
    assert lines and lines == [
        ["" if v is None else str(v) for v in row] for row in expected_export
    ]
    members_df = store.table("members")
    assert members_df.columns[1:4] == ["start_pos", "end_pos", "ref_allele"]
    assert "LinSight_1" in members_df.columns
    assert expected_members and sorted(sorted_rows(members_df), key=hash) == sorted(
        expected_members, key=hash
    )


def test_export_preserves_source_table_sort_order(spark, out_dir, run, as_if_large):
    run("""
        CREATE TABLE ranked AS SELECT var_dbid, gene FROM vars ORDER BY var_dbid DESC;
        .mode list
        .header OFF
        .output ../ranked.txt
        SELECT * FROM ranked;""")
    ids = [
        line.split("|")[0]
        for file in read_export_files(f"{out_dir}/_._ranked.txt")
        for [line] in file
    ]
    assert len(ids) == 1509 and ids == sorted(ids, reverse=True)


def test_tables_persist_across_scripts_and_failed_script_rolls_back(
    spark, out_dir, run
):
    run("CREATE TABLE one AS SELECT pid FROM families")
    with pytest.raises(TableExistsError):
        run("CREATE TABLE two AS SELECT * FROM one; CREATE TABLE one AS SELECT 1 AS n;")
    with pytest.raises(ValueError, match="unsupported statement: .shell"):
        run("DROP TABLE one;\n.shell ls\n")
    assert Store(spark, out_dir).table_names() == ["one"]
    assert sorted_rows(run("SELECT * FROM one WHERE pid = 'a'")) == [
        ("result", "export", 1)
    ]


def test_each_script_run_reads_current_source_data(spark, tables, out_dir, tmp_path):
    (script := tmp_path / "script.sql").write_text("SELECT * FROM families")
    for n_families in (1, 2):
        data_dir = tables(families=[{"pid": str(n)} for n in range(n_families)])
        outputs_df = run_report_script(spark, data_dir, out_dir, str(script))
        assert sorted_rows(outputs_df) == [("result", "export", n_families)]


@pytest.mark.parametrize(
    "tables_joined",
    [
        "comphet p JOIN vars v ON v.var_dbid = p.v1 OR v.var_dbid = p.v2 LIMIT 5",
        "comphet p JOIN vars v ON p.v1 = v.var_dbid OR p.v2 = v.var_dbid",
        "comphet p LEFT JOIN vars v ON v.var_dbid IN (p.v1, p.v2)",
        "vars v, comphet p WHERE v.var_dbid IN (p.v1, p.v2)",
        "comphet p WHERE EXISTS (SELECT 1 FROM vars v WHERE v.var_dbid IN (p.v1, p.v2))",
        "families p WHERE n_all < (SELECT count(*) FROM comphet, vars v WHERE v.var_dbid > v1)",
    ],
)
def test_cartesian_join_is_rejected_regardless_of_syntax(
    run, as_if_large, tables_joined
):
    with pytest.raises(CartesianJoinError, match="pair_members"):
        run(f"SELECT p.pid FROM {tables_joined}")


def test_cartesian_check_ignores_single_row_joins_and_string_literals(run, as_if_large):
    outputs_df = run("""
        CREATE TEMPORARY FUNCTION share(part BIGINT, whole BIGINT) RETURN part / whole;
        CREATE TABLE total AS SELECT sum(n_all) AS n FROM families WHERE pid <> 'CartesianProduct';
        CREATE TABLE shares AS SELECT pid, share(n_all, n) AS part FROM families, total;
        SELECT pid, n FROM families, (SELECT count(*) AS n FROM vars);""")
    assert sorted_rows(outputs_df) == [
        ("result", "export", 8),
        ("shares", "table", 8),
        ("total", "table", 1),
    ]


def test_pair_members_view_replaces_cartesian_join(spark, awkward_dir, out_dir, run):
    query_template = "SELECT p.var_dbid, v.gene FROM {} p JOIN vars v ON v.var_dbid {}"
    run(
        f"CREATE TABLE members AS {query_template.format('pair_members', '= p.member_id')}"
    )
    expected = run_sql(awkward_dir, query_template.format("comphet", "IN (p.v1, p.v2)"))
    assert_same_rows(Store(spark, out_dir).table("members"), expected)


def test_permanent_view_is_rejected(run):
    with pytest.raises(ValueError, match="unsupported statement: CREATE VIEW"):
        run("CREATE VIEW everyone AS SELECT * FROM samples")


def test_script_runs_in_reconfigured_session(spark, awkward_dir, tmp_path):
    (script := tmp_path / "script.sql").write_text("SELECT 1 AS one")
    original_folder = spark.conf.get(SHARED_FOLDER_SETTING)
    build_session(settings={SHARED_FOLDER_SETTING: str(tmp_path / "shared")})
    try:
        outputs_df = run_report_script(spark, awkward_dir, script_path=str(script))
    finally:
        build_session(settings={SHARED_FOLDER_SETTING: original_folder})
    assert sorted_rows(outputs_df) == [("result", "export", 1)] and any(
        tmp_path.glob("shared/*/result")
    )


def test_cli_passes_thresholds_and_saves_result(spark, tables, out_dir, capsys):
    data_dir = tables(
        vars=[make_record("A", "v1"), make_record("A", "v2", max_pop_af=0.005)]
    )
    cli.main(
        [
            "run",
            "rare_records",
            data_dir,
            "--out",
            out_dir,
            "--set",
            "population_frequency=0.001",
        ]
    )
    assert "A_v1" in capsys.readouterr().out
    assert Store(spark, out_dir).table("rare_records").count() == 1
    cli.main(["jobs"])
    assert "splice_screen\n    Write all tables" in capsys.readouterr().out


def test_cli_accepts_scalar_for_list_option(spark, tables, out_dir, tmp_path):
    de_novo_fields = {"sup_dnm": 1, "het_unaff": 0, "hom_unaff": 0, "cohort_het": 1}
    pids = ("KINDRED_1", "1001", "K")
    data_dir = tables(
        vars=[make_record(pid, "v1", **de_novo_fields) for pid in pids],
        families=[{"pid": pid, "n_all": 3} for pid in pids],
        genes_hpo=[{"pid": pid, "gene": "VHL"} for pid in pids],
    )
    cli.main(
        ["run", "denovo_panel_report", data_dir, "--out", out_dir, "--set", "genes=VHL"]
    )
    assert Store(spark, out_dir).table("denovo_panel_report").count() == 3
    for pid in pids[:2]:
        copy_dir = str(tmp_path / pid)
        cli.main(
            [
                "run",
                "withdraw_families",
                data_dir,
                "--out",
                copy_dir,
                "--set",
                f"pids={pid}",
            ]
        )
        assert {
            row.pid for row in Store(spark, copy_dir).table("vars").collect()
        } == set(pids) - {pid}
