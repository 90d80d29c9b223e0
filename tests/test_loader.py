import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import raise_error

from kinsift.inspection import iter_plan_nodes
from kinsift.plans import layout_queries, layout_queries_sql, layouts, loads, loads_sql
from kinsift.plans.loader import LoadStopped, load_delivery
from kinsift.schema import VARIANT_FIELDS
from kinsift.sources.delivery import VARIANT_FILE, Delivery
from kinsift.sources.store import Store
from tests.compare import assert_same_rows, snapshot_files, local, sorted_rows, run_sql
from tests.made_up import entry, file_lines, variant_file

COMMON_TABLES = {
    "families": loads_sql.FAMILIES,
    "samples": loads_sql.SAMPLES,
    "genes": loads_sql.GENES,
    "genes_hpo": loads_sql.FAMILY_GENE_SCORES,
}
WIDE_TABLES = COMMON_TABLES | {
    "vars": loads_sql.WIDE_RECORDS,
    "comphet": loads_sql.PAIRS,
}


def load(spark, data_dir, out_dir, *args, **kwargs):
    store = Store(spark, out_dir)
    load_delivery(Delivery.from_tables(spark, data_dir), store, *args, **kwargs)
    return store


def assert_tables(store, data_dir, queries):
    for name, query in queries.items():
        assert_same_rows(store.table(name), run_sql(data_dir, query))


def make_single_file_delivery(tables, pedigree, *rows):
    lines = file_lines("1/variant_file", variant_file(rows))
    return tables(manifest=[entry(1, pedigree)], file_lines=lines)


def test_split_store_tables_and_queries_match_reference_sql(
    spark, awkward_dir, out_dir
):
    store = load(spark, awkward_dir, out_dir, "split", genotypes=True)
    layout_tables = {"comphet": loads_sql.PAIRS, "genos": loads_sql.GENOTYPES}
    assert_tables(store, awkward_dir, COMMON_TABLES | layout_tables)
    assert len(store.table("vars").columns) == 25
    rare_df = layout_queries.filter_rare_calls(
        store.table("vars"), store.table("vars_scores")
    )
    assert_same_rows(rare_df, run_sql(awkward_dir, layout_queries_sql.RARE_CALLS))


def test_normalized_store_tables_and_queries_match_reference_sql(
    spark, awkward_dir, out_dir
):
    store = load(spark, awkward_dir, out_dir, "normalized")
    layout_tables = {
        "consequence": loads_sql.CONSEQUENCES,
        "segregation": loads_sql.SEGREGATION,
        "comphet": loads_sql.PAIR_MEMBERS,
    }
    assert_tables(store, awkward_dir, COMMON_TABLES | layout_tables)
    assert store.table("unresolved_pairs").count() > 0
    input_dfs = map(store.table, ("vars", "consequence", "segregation", "families"))
    expected = run_sql(awkward_dir, layout_queries_sql.RECESSIVE_ALLELES)
    assert_same_rows(layout_queries.recessive_alleles(*input_dfs), expected)


def test_failed_load_commits_nothing_and_is_resumable(
    spark, awkward_dir, out_dir, monkeypatch
):
    original_fn = layouts.wide_records
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="lost executor"
    ):
        error_col = raise_error("lost executor").cast("string")
        patch.setattr(
            layouts,
            "wide_records",
            lambda *a, **k: original_fn(*a, **k).withColumn("gene", error_col),
        )
        load(spark, awkward_dir, out_dir)
    assert Store(spark, out_dir).table_names() == []
    written_dirs = set(local(out_dir).glob("data/genes*"))

    store = load(spark, awkward_dir, out_dir)

    assert_tables(store, awkward_dir, WIDE_TABLES)
    assert (
        len(written_dirs) == 2
        and set(local(out_dir).glob("data/genes*")) == written_dirs
    )
    snapshot = snapshot_files(out_dir)
    load(spark, awkward_dir, out_dir)
    assert snapshot_files(out_dir) == snapshot


def test_task_retries_do_not_lose_or_duplicate_rows(spark, awkward_dir, out_dir):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost executor")

    manifest, lines, _ = Delivery.from_tables(spark, awkward_dir)
    flaky_delivery = Delivery(
        manifest, lines.mapInArrow(fail_on_first_attempt, lines.schema)
    )
    store = Store(spark, out_dir)

    result = load_delivery(flaky_delivery, store)

    assert_tables(store, awkward_dir, WIDE_TABLES)
    assert result.n_added == {name: store.table(name).count() for name in WIDE_TABLES}


def test_stopped_load_is_not_resumed_when_input_files_change(spark, tables, out_dir):
    with pytest.raises(LoadStopped):
        load(
            spark,
            make_single_file_delivery(tables, "A", {"rec_id": "v1"}),
            out_dir,
            max_tables=2,
        )
    assert list(local(out_dir).glob("data/vars-*"))
    store = load(
        spark, make_single_file_delivery(tables, "A", {"rec_id": "v2"}), out_dir
    )
    assert sorted_rows(store.table("vars").select("var_dbid")) == [("A_v2",)]


def test_incremental_loads_insert_only_new_keys(spark, tables, out_dir):
    first = make_single_file_delivery(tables, "A", {"rec_id": "v1", "gene": "first"})
    second = make_single_file_delivery(
        tables, "A", {"rec_id": "v1", "gene": "revised"}, {"rec_id": "v2"}
    )
    for delivery in (first, second, first):
        store = load(spark, delivery, out_dir, "split")
    calls_df = store.table("vars").select("var_dbid", "gene")
    assert sorted_rows(calls_df) == [("A_v1", "first"), ("A_v2", "NA")]
    assert store.table("vars_scores").count() == 3
    assert store.version == 2 and not store.has("genos")
    with pytest.raises(ValueError, match="has the split layout"):
        load(spark, first, out_dir, "wide")


def test_options_keep_genotype_text_and_deduplicate_scores_by_allele(spark, tables):
    rows = [{"GT_kid": "0/1", "linsight": 0.1}, {"GT_kid": "1", "linsight": 0.2}]
    lines = file_lines(
        "1/variant_file", variant_file(rows, [*VARIANT_FIELDS, "GT_kid"])
    )
    parsed = Delivery.from_tables(
        spark, tables(manifest=[entry(1, "A")], file_lines=lines)
    ).parse()
    calls_df = layouts.genotypes(parsed, with_text=True)
    assert sorted_rows(calls_df.select("gt", "gt_text")) == [(None, "0/1")]
    assert sorted_rows(
        layouts.split_scores(parsed, one_per_allele=True).select("linsight")
    ) == [(0.1,)]


def test_bad_lines_scan_skips_valid_lines(spark, tables):
    # Synthetic input: valid lines mixed with truncated, empty, null and duplicate lines.
    raw_lines = variant_file([{"rec_id": f"v{n}"} for n in range(20)]) + [
        "cut\tshort",
        "",
        None,
    ]
    lines = file_lines("1/variant_file", raw_lines)
    manifest = [entry(1, "A"), entry(2, None, variant_file="1/variant_file")]
    data_dir = tables(manifest=manifest, file_lines=lines + lines[-4:])
    parsed = Delivery.from_tables(spark, data_dir).parse()

    with parsed.staged() as staged:
        bad_df = staged.bad_lines()
        n_bad = len(bad_df.collect())
        [scan] = (
            node
            for node in iter_plan_nodes(bad_df)
            if node.nodeName().startswith("Scan parquet")
        )
        assert scan.metrics().apply("numOutputRows").value() == n_bad == 8
        assert_same_rows(bad_df, parsed.bad_lines())
        assert_same_rows(layouts.split_scores(staged), layouts.split_scores(parsed))
        assert staged.good(VARIANT_FILE).count() == 42


def test_percentiles_round_half_toward_positive_infinity(spark, tables):
    ranks = {"a": 1, "b": 17, "c": "NA", "d": 3} | {f"filler{n}": 16 for n in range(11)}
    lines = [
        "title",
        "x\td\t9",
        *[f"x\t{gene}\t{rank}" for gene, rank in ranks.items()],
        "x\tcut",
    ]
    data_dir = tables(
        manifest=[entry(1, "A")], file_lines=file_lines("1/gado_file", lines)
    )
    result_df = loads.gene_rank_percentiles(spark, data_dir).filter("length(gene) = 1")
    assert sorted_rows(result_df.select("gene", "n_ranked", "gado_perc")) == [
        ("a", 16, 0.938),
        ("b", 16, -0.062),
        ("c", 16, None),
        ("d", 16, 0.813),
    ]


def test_lookup_columns_are_sorted_and_have_bloom_or_dictionary_filters(
    spark, awkward_dir, out_dir
):
    loads.load_wide_store_with_genotypes(spark, awkward_dir, out_dir)

    [genos_file] = local(out_dir).glob("data/genos-*/*.parquet")
    alleles = pq.read_table(genos_file)["var_uniqueid"].to_pylist()
    assert alleles == sorted(alleles)

    # Parquet omits the Bloom filter for a column that is fully dictionary-encoded.
    [vars_file] = local(out_dir).glob("data/vars-*/*.parquet")
    metadata_sql = f"""
        SELECT path_in_schema, CASE WHEN bloom_filter_length > 0 THEN 'bloom'
            WHEN contains(encodings, 'DICTIONARY') THEN 'dictionary' END
        FROM parquet_metadata(['{genos_file}', '{vars_file}'])"""
    filter_types = dict(sorted_rows(run_sql(out_dir, metadata_sql)))
    assert (
        filter_types["var_dbid"] == "bloom"
        and filter_types["var_uniqueid"]
        and filter_types["sampleid"]
    )
