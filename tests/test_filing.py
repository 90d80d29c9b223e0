"""Tests for clustering, partition pruning, data skipping and shuffle avoidance in searchable stores."""

import itertools
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    expr,
    input_file_name,
    lit,
    spark_partition_id,
    xxhash64,
)

from kinsift.functions import hilbert
from kinsift.functions.hilbert import hilbert_index
from kinsift.functions.ranks import binary_search_rank
from kinsift.functions.vocabulary import Limits
from kinsift.inspection import iter_plan_nodes
from kinsift.plans import (
    colocated,
    extracts,
    extracts_sql,
    lookups,
    maintenance,
    reports_sql,
    screening,
)
from kinsift.plans.loader import load_delivery
from kinsift.plans.screening import SPLICE, Cohort
from kinsift.schema import GENOS, VARIANT_FIELDS, VARS, WIDE_TABLES, StorageLayout
from kinsift.sources import filing
from kinsift.sources.delivery import Delivery
from kinsift.sources.filing import ROWS_PER_FILE_SETTING
from kinsift.sources.store import Store
from tests.compare import (
    assert_same_rows,
    get_file_min_max,
    local,
    sorted_rows,
    run_sql,
)
from tests.made_up import entry, file_lines, make_record, variant_file

PARTITIONED_TABLES = [table for table in WIDE_TABLES if table.searchable]


@pytest.fixture(scope="module")
def searchable(spark, cohort_dir, tmp_path_factory):
    store_dir = str(tmp_path_factory.mktemp("searchable") / "a store's [copy], 100%")
    maintenance.compact_store(spark, cohort_dir, store_dir, searchable=True)
    return Store(spark, store_dir)


def shuffled_columns(rows):
    shuffles = (node for node in iter_plan_nodes(rows) if node.nodeName() == "Exchange")
    return {name for node in shuffles for name in node.schema().fieldNames()}


def count_files_scanned(rows):
    rows.toArrow()
    scans = (
        node
        for node in iter_plan_nodes(rows)
        if node.nodeName().startswith("Scan parquet")
    )
    return sum(scan.metrics().apply("numFiles").value() for scan in scans)


@pytest.mark.parametrize(
    "n_dimensions, n_bits", [(1, 4), (2, 4), (3, 3), (4, 3), (5, 2)]
)
def test_hilbert_curve_is_bijective_and_continuous(spark, n_dimensions, n_bits):
    side = 1 << n_bits
    coords = [
        expr(f"int(id div {side**axis} % {side})") for axis in range(n_dimensions)
    ]
    grid_df = spark.range(side**n_dimensions).select(
        hilbert_index(coords, n_bits), array(*coords)
    )
    indices, points = zip(*sorted(grid_df.collect()))
    assert indices == tuple(range(side**n_dimensions))
    for point, next_point in itertools.pairwise(points):
        assert sum(abs(a - b) for a, b in zip(point, next_point)) == 1


def test_binary_search_rank_counts_bounds_below_value(spark):
    values_df = spark.sql("SELECT explode(array(NULL, 0, 1, 2, 3, 7, 8)) AS value")
    ranks_df = values_df.select(
        binary_search_rank(lit([1, 2, 2, 2, 7]), 5, col("value"))
    )
    assert [rank for rank, in ranks_df.collect()] == [0, 0, 0, 1, 4, 4, 5]


def test_batched_hilbert_position_matches_sql_without_higher_order_functions(
    spark, monkeypatch
):
    n_rows = 25_000
    dimensions = [["text"], ["score"], ["gt", "gq"], ["id"]]
    df = spark.range(n_rows).selectExpr(
        "id",
        "elt(int(1 + id % 5), NULL, '', 'é', 'Z', '🧬') || hash(id) % 90 AS text",
        "array(NULL, double('nan'), double('inf'), -0d, 0d, hash(id) / 7)[int(id % 6)] AS score",
        "nullif(hash(id, 1) % 3, -2) AS gt",
        "nullif(hash(id, 2) % 20, 0) AS gq",
    )
    batched_df = df.select(
        "id", hilbert.compute_hilbert_position(df, n_rows, dimensions).alias("place")
    )
    assert not any(
        "lambdafunction" in node.toString() for node in iter_plan_nodes(batched_df)
    )
    monkeypatch.setattr(hilbert, "MIN_BATCHED_ROWS", n_rows + 1)
    sql_df = df.select(
        "id", hilbert.compute_hilbert_position(df, n_rows, dimensions).alias("place")
    )
    assert sorted_rows(batched_df) == sorted_rows(sql_df)


def test_clustered_write_produces_balanced_ranges_under_skew(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr(filing, "MIN_STRETCH_ROWS", 100)
    df = spark.range(8000).selectExpr("id", "greatest(id, 3999) AS score", "'A' AS pid")
    with Store(spark, out_dir).update() as update:
        stored_df = update.create(
            "scores", df, ["id"], StorageLayout("pid", curve=[["score"]])
        ).rows
    stats_df = stored_df.groupBy(input_file_name()).agg(
        count("*"), F.max("score") - F.min("score")
    )
    file_stats = [row[1:] for row in stats_df.collect()]
    assert len(file_stats) == 8 and all(
        700 < n < 1300 and span < 1400 for n, span in file_stats
    )
    assert_same_rows(stored_df, df)


def test_clustering_computes_curve_and_range_bounds_in_one_pass(spark, monkeypatch):
    monkeypatch.setattr(filing, "MIN_STRETCH_ROWS", 100)
    n_rows = 2 * hilbert.SAMPLE_ROWS
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    df = spark.range(n_rows).selectExpr(
        "nullif(id % 5000, 7) AS key", "nullif(id % 9, 0) AS gq"
    )
    tracked_df = df.mapInArrow(count_rows, df.schema)
    clustered_df = filing._cluster_by_curve(
        tracked_df, n_rows, StorageLayout(curve=[["gq"]]), ["key"], n_rows
    )
    assert n_read.value == n_rows
    assert "ArrowEvalPython" in {
        node.nodeName() for node in iter_plan_nodes(clustered_df)
    }
    assert_same_rows(clustered_df.drop("_position"), df)


def test_stored_table_is_clustered_without_staging_copy(
    spark, awkward_dir, out_dir, monkeypatch
):
    monkeypatch.setattr(filing, "save", lambda _: pytest.fail("the table was copied"))
    calls_df = Store(spark, awkward_dir).table(GENOS.name)
    with Store(spark, out_dir).update() as update:
        written = update.create(GENOS.name, calls_df, GENOS.lookup, GENOS.searchable)
    assert written.n_rows == calls_df.count()
    assert_same_rows(written.rows, calls_df)


@pytest.mark.parametrize("table", [VARS, GENOS], ids=lambda table: table.name)
def test_lookup_on_any_clustering_dimension_skips_most_files(
    spark, cohort_dir, out_dir, configure, table
):
    columns = [name for dimension in table.searchable.curve for name in dimension]
    df = Store(spark, cohort_dir).table(table.name).select(*{*columns, *table.lookup})
    values = df.toArrow().to_pydict()
    configure(ROWS_PER_FILE_SETTING, len(values[columns[0]]) // 250)
    with Store(spark, out_dir).update() as update:
        single_partition_layout = replace(table.searchable, n_shelves=1)
        stored_df = update.create(
            table.name, df, table.lookup, single_partition_layout
        ).rows

    def fraction_scanned(column, lookup_values):
        ranges = get_file_min_max(stored_df, column)
        n_scanned = sum(
            low <= value <= high for value in lookup_values for low, high in ranges
        )
        return n_scanned / len(lookup_values) / len(stored_df.inputFiles())

    for column, *_ in table.searchable.curve:
        sampled_values = [value for value in values[column][::40] if value is not None]
        assert (
            fraction_scanned(column, [2] if column == "gt" else sampled_values) < 0.5
        ), column


def test_family_and_sample_lookups_prune_partitions(spark, cohort_dir, searchable):
    plain_store = Store(spark, cohort_dir)
    _, sample, pid, *_ = plain_store.table("genos").first()
    for lookup_fn, key in [
        (lookups.records_of_family, pid),
        (lookups.calls_of_sample, sample),
    ]:
        assert_same_rows(lookup_fn(searchable, key), lookup_fn(plain_store, key))
        # The partition may be split across two write tasks, and so across two files.
        assert count_files_scanned(lookup_fn(searchable, key)) in (1, 2)
        assert len(lookup_fn(searchable, key).inputFiles()) in (1, 2)
    assert len(searchable.table("vars").inputFiles()) >= 8


def test_record_lookups_share_one_scan_and_return_all_matches(spark, tables):
    records = [
        *[make_record("A", "all", max_pop_af=0.0)] * 2,
        make_record("A", "unknown", gene=None, consequence=None, max_pop_af=None),
        make_record("A", "rarest", gene=None, consequence=None, max_pop_af=0.0),
        make_record(
            None, "gene", var_dbid=None, consequence="stop_gained", max_pop_af=None
        ),
    ]
    params = lookups.Lookups(
        gene="VHL", consequence="missense_variant", frequency=1e-5, alleles=[]
    )
    matches_df = lookups.search_store(spark, tables(vars=records), params)

    assert Counter((row.lookup, row.item) for row in matches_df.collect()) == {
        ("gene", "A_all"): 2,
        ("gene", None): 1,
        ("consequence", "A_all"): 2,
        ("frequency", "A_all"): 2,
        ("frequency", "A_rarest"): 1,
    }
    [scan] = (
        node
        for node in iter_plan_nodes(matches_df)
        if node.nodeName().startswith("Scan parquet")
    )
    assert "LessThan(max_pop_af" in scan.metadata().apply("PushedFilters")


def test_lookup_jobs_do_not_copy_searchable_store(
    spark, cohort_dir, searchable, out_dir
):
    for job, query in {
        extracts.clustered_carrier_lookup: extracts_sql.GENE_CARRIERS,
        extracts.gene_knockout_lookup: extracts_sql.GENE_KNOCKOUTS,
    }.items():
        actual = job(spark, searchable.folder.path, out_dir)
        assert_same_rows(actual, run_sql(cohort_dir, query))
    assert not local(out_dir).exists()


def test_reports_rank_records_without_shuffling_gene_scores(
    spark, cohort_dir, searchable, as_if_large
):
    queries = {
        screening.recessive_report: reports_sql.SPLICE_RECESSIVE,
        screening.coding_pair_report: reports_sql.SPLICE_CODING_MEMBERS,
    }
    for build_report, query in queries.items():
        assert "gado_perc" in shuffled_columns(
            build_report(SPLICE, Cohort.read(spark, cohort_dir))
        )
        report_df = build_report(SPLICE, Cohort.of(searchable))
        assert "gado_perc" not in shuffled_columns(report_df)
        assert_same_rows(report_df, run_sql(cohort_dir, query))
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("kinsift")
    ]


def test_colocated_reports_avoid_shuffles_and_split_large_family_across_tasks(
    spark, searchable, out_dir, as_if_large
):
    store = Store(spark, out_dir)
    with store.update() as update:
        cohort = colocated.build_bucketed_cohort(update, searchable)
    assert not any(map(shuffled_columns, colocated.build_all_reports(cohort).values()))
    ranked_df = screening.build_record_report(
        cohort, lit(True), ["pid", "gene", "var_dbid"]
    )
    by_family = ranked_df.withColumn("task", spark_partition_id()).groupBy("pid")
    assert (
        max(by_family.agg(count("*"), count_distinct("task")).drop("pid").collect())[1]
        >= 4
    )

    for thresholds, version in [
        (Limits(min_splice_score=0.2), 1),
        (Limits(cohort_frequency=0.1), 2),
    ]:
        with store.update() as update:
            colocated.build_bucketed_cohort(update, searchable, thresholds)
        assert store.version == version


def test_single_family_delivery_prunes_most_files(
    spark, searchable, tables, out_dir, as_if_large
):
    existing = searchable.table("vars").filter("pid RLIKE '^[A-Z]+_[0-9]+$'").first()
    rows = [
        {"rec_id": existing.rec_id, "GT_kid": 1},
        {"rec_id": "new", "chr": "chr1", "GT_kid": 1},
    ]
    files = {
        "variant_file": variant_file(rows, [*VARIANT_FIELDS, "GT_kid"]),
        "comphet_file": ["title", f"pair\tVHL\t{existing.rec_id}\tnew\t1"],
        "gene_file": ["title", "x\tNEW" + "\tNA" * 12],
    }
    lines = [
        line
        for kind, raw_lines in files.items()
        for line in file_lines(f"1/{kind}", raw_lines)
    ]
    delivery = Delivery.from_tables(
        spark, tables(manifest=[entry(1, existing.pid)], file_lines=lines)
    )
    store = maintenance.ensure_working_copy(spark, searchable.folder.path, out_dir)
    partition_keys_by_table = {"genos": ["kid"], "genes_hpo": [existing.pid]}
    all_files, pruned_files = [], {}
    for table in PARTITIONED_TABLES:
        keys = partition_keys_by_table.get(
            table.name, [existing.pid, existing.pid.split("_")[0]]
        )
        partitions = [
            h % 8 for h in spark.range(1).select(*map(xxhash64, map(lit, keys))).first()
        ]
        paths = list(
            local(searchable.folder.path).glob(f"data/{table.name}-*/*/*.parquet")
        )
        all_files += paths
        pruned_files |= {
            p: p.read_bytes() for p in paths if int(p.parent.name[6:]) not in partitions
        }

    try:
        for path, content in pruned_files.items():
            path.write_bytes(bytes(len(content)))
        added_counts = load_delivery(delivery, store, genotypes=True).n_added
    finally:
        for path, content in pruned_files.items():
            path.write_bytes(content)

    assert len(pruned_files) >= 0.75 * len(all_files)
    assert [added_counts[table.name] for table in PARTITIONED_TABLES] == [1, 2, 1, 1]
    assert (
        lookups.records_of_family(store, existing.pid).filter("rec_id = 'new'").count()
        == 1
    )
    keys_df = store.table("genes_hpo").groupBy("pid", "gene").count()
    assert (
        not shuffled_columns(keys_df)
        and keys_df.count() == searchable.table("genes_hpo").count() + 1
    )


def test_append_detects_existing_keys_in_other_partitions_and_with_mismatched_prefix(
    spark, tables, out_dir
):
    existing = [make_record(f"A_{n}", "v") for n in range(9)] + [
        make_record("B", "v", var_dbid="A_stray")
    ]
    incoming = [
        {"rec_id": name} for name in (*(f"{n}_v" for n in range(9)), "stray", "new")
    ]
    lines = file_lines("1/variant_file", variant_file(incoming))
    data_dir = tables(vars=existing, manifest=[entry(1, "A")], file_lines=lines)
    counts = maintenance.append_to_searchable_store(spark, data_dir, out_dir)
    assert ("vars", 10, 11, 1, 11) in sorted_rows(counts)

    maintenance.replace_redelivered_families(spark, data_dir, out_dir)
    store = Store(spark, out_dir)
    assert [lookups.records_of_family(store, pid).count() for pid in "AB"] == [11, 1]


def test_working_copy_stays_searchable_and_keeps_non_numeric_values_without_rewrite(
    spark, tables, out_dir
):
    def write_delivery(pid):
        lines = variant_file([{"rec_id": "r", "cadd_phredscore": f"{pid},0.4"}])
        return tables(
            manifest=[entry(1, pid)], file_lines=file_lines("1/variant_file", lines)
        )

    source = Store(spark)
    delivery_a, delivery_b = (
        Delivery.from_tables(spark, write_delivery(pid)) for pid in "AB"
    )
    load_delivery(delivery_a, source, searchable=True, keep_non_numbers=True)
    assert lookups.records_of_family(source, "B").count() == 0

    working_copy = maintenance.ensure_working_copy(spark, source.folder.path, out_dir)
    load_delivery(delivery_b, working_copy, searchable=True)
    assert set(source.table("vars").inputFiles()) < set(
        working_copy.table("vars").inputFiles()
    )
    non_numeric_df = working_copy.table("non_numbers").filter("table_name = 'vars'")
    assert sorted_rows(non_numeric_df.select("pid").distinct()) == [("A",), ("B",)]


def test_searchable_load_rejects_split_layout_and_existing_plain_store(
    spark, empty_dir, out_dir
):
    delivery = Delivery.from_tables(spark, empty_dir)
    with pytest.raises(ValueError, match="only a wide store"):
        load_delivery(delivery, Store(spark, out_dir), "split", searchable=True)
    plain_store = maintenance.ensure_working_copy(spark, empty_dir, out_dir)
    with pytest.raises(ValueError, match="compact_store"):
        load_delivery(delivery, plain_store, searchable=True)
