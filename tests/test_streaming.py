"""Streams end with the batch result, whatever the order, the batches and the crashes."""

import os
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from kinsift.inspection import iter_plan_nodes
from kinsift.plans.common_sql import PARSED_DELIVERY_CTE
from kinsift.plans.loader import LoadStopped, load_delivery
from kinsift.plans.maintenance import compact_store, ensure_working_copy
from kinsift.schema import VARS, WIDE_TABLES
from kinsift.sources.delivery import Delivery
from kinsift.sources.filesystem import Folder
from kinsift.sources.store import Store
from kinsift.streaming import arrivals, ingest, monitors
from kinsift.streaming import final_tables_sql as final
from kinsift.streaming.runner import Pace, UnfollowableSourceError
from tests.compare import assert_same_rows, local, sorted_rows, run_sql
from tests.made_up import (
    START_TIME,
    make_edge_case_cohort,
    entry,
    file_lines,
    make_pair,
    make_record,
    variant_file,
    write_table,
)

STREAMS = [
    (ingest.stream_load_variants, ["file_lines"], final.LOADED_RECORDS),
    (arrivals.stream_family_readiness, ["file_lines"], final.READINESS),
    (arrivals.stream_daily_file_volume, ["file_lines"], final.DAILY_VOLUME),
    (monitors.stream_denovo_alerts, ["vars"], final.DE_NOVO_ALERTS),
    (monitors.stream_allele_counts, ["genos"], final.CARRIER_COUNTS),
    (monitors.stream_rare_pairs, ["vars", "comphet"], final.RARE_PAIRS),
]


def write_stream_file(folder, table, rows):
    files = folder / f"{table}.parquet"
    nth = len(list(files.glob("*")))
    write_table(files / f"{nth}.parquet", table, rows)
    os.utime(files / f"{nth}.parquet", (START_TIME.timestamp() + nth,) * 2)


@pytest.mark.parametrize(
    "job, streamed, statement", STREAMS, ids=[s[0].__name__ for s in STREAMS]
)
def test_shuffled_rows_with_crashes_before_and_after_publishing(
    spark, tmp_path, out_dir, monkeypatch, configure, job, streamed, statement
):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    cohort = make_edge_case_cohort(seed=1)
    data_dir = str(tmp_path)
    for table, rows in cohort.items():
        random.Random(7).shuffle(rows)
        if table in streamed:
            (tmp_path / f"{table}.parquet").mkdir()
        else:
            write_table(tmp_path / f"{table}.parquet", table, rows)
    publish = Folder.publish_text

    def crash_before(*_):
        raise OSError("power cut")

    def crash_after(*arguments):
        publish(*arguments)
        crash_before()

    n_before_any_file = job(spark, data_dir, out_dir).count()
    assert n_before_any_file == len(cohort["manifest"]) * (
        job is arrivals.stream_family_readiness
    )
    for third, crash in enumerate([crash_after, crash_before, None]):
        for table in streamed:
            write_stream_file(tmp_path, table, cohort[table][third::3])
        if crash:
            failure = pytest.raises(StreamingQueryException, match="power cut")
            with monkeypatch.context() as broken, failure:
                broken.setattr(Folder, "publish_text", crash)
                job(spark, data_dir, out_dir)

    caught_up = job(spark, data_dir, out_dir, Pace(files_per_batch=1))
    assert_same_rows(caught_up, run_sql(data_dir, statement))
    assert Store(spark, out_dir).version == 4
    if job is ingest.stream_load_variants:
        bad = "SELECT entry_no, line_no FROM data_lines WHERE kind = 'variant_file' AND NOT is_good"
        set_aside = (
            Store(spark, out_dir).table(ingest.SET_ASIDE).select("entry_no", "line_no")
        )
        assert_same_rows(set_aside, run_sql(data_dir, f"{PARSED_DELIVERY_CTE} {bad}"))


def test_a_late_header_withdraws_records_and_lets_displaced_lines_win(
    spark, tmp_path, out_dir
):
    write_table(
        tmp_path / "manifest.parquet", "manifest", [entry(1, "A"), entry(2, "A_1")]
    )
    texts = ["too\tshort", *variant_file([{"rec_id": "1_v"}])]
    header, *first = file_lines("1/variant_file", texts)
    second = file_lines("2/variant_file", variant_file([{"rec_id": "v"}]))
    winners = []
    for lines in (second, first, [header]):
        write_stream_file(tmp_path, "file_lines", lines)
        records = ingest.stream_load_variants(spark, str(tmp_path), out_dir)
        winners.append(sorted_rows(records.select("var_dbid", "entry_no")))
    assert winners == [[("A_1_v", 2)], [("A_1_v", 1)], [("A_1_v", 2)]]


@pytest.mark.parametrize(
    "most, n_broadcasts", [(monitors.MAX_BROADCAST_PEOPLE, 1), (1, 0)]
)
def test_people_are_broadcast_once_each_or_not_at_all(
    spark, awkward_dir, monkeypatch, most, n_broadcasts
):
    monkeypatch.setattr(monitors, "MAX_BROADCAST_PEOPLE", most)
    calls, samples = map(Store(spark, awkward_dir).table, ["genos", "samples"])
    (joined := monitors.with_affected_status(calls, samples)).toArrow()
    sent = (
        node
        for node in iter_plan_nodes(joined)
        if node.nodeName() == "BroadcastExchange"
    )
    n_sent = [node.metrics().apply("numOutputRows").value() for node in sent]
    assert n_sent == [samples.count()] * n_broadcasts
    counts = monitors.stream_allele_counts(spark, awkward_dir)
    assert_same_rows(counts, run_sql(awkward_dir, final.CARRIER_COUNTS))


def test_only_undecided_pairs_keep_waiting(spark, tmp_path, out_dir):
    write_stream_file(
        tmp_path,
        "comphet",
        [make_pair("A", "c1", "v1", "late"), make_pair("A", "c2", "common", "late")],
    )
    write_stream_file(
        tmp_path,
        "vars",
        [make_record("A", "v1"), make_record("A", "common", max_pop_af=None)],
    )
    assert monitors.stream_rare_pairs(spark, str(tmp_path), out_dir).count() == 0
    waiting = Store(spark, out_dir).table(monitors.WAITING_PAIRS)
    assert sorted_rows(waiting.select("var_dbid")) == [("A_c1",)]

    write_stream_file(tmp_path, "vars", [make_record("A", "late")])
    assert monitors.stream_rare_pairs(spark, str(tmp_path), out_dir).count() == 1
    assert Store(spark, out_dir).table(monitors.WAITING_PAIRS).count() == 0


def test_monitors_follow_the_loads_of_a_store(
    spark, cohort_dir, out_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(monitors, "MAX_SEEN_FOLDERS", 1)
    store = ensure_working_copy(spark, cohort_dir, out_dir)
    jobs = STREAMS[3:]

    def catch_up(job):
        return job(spark, out_dir, str(tmp_path / job.__name__))

    before = [catch_up(job).count() for job, _, _ in jobs]
    with pytest.raises(OSError, match="power cut"), store.update() as update:
        update.append("genos", store.table("genos"))
        raise OSError("power cut")
    load_delivery(Delivery.from_tables(spark, cohort_dir), store, genotypes=True)
    for table in WIDE_TABLES:
        pq.write_table(
            store.table(table.name).toArrow(), tmp_path / f"{table.name}.parquet"
        )
    for (job, _, statement), n_before in zip(jobs, before):
        expected = run_sql(tmp_path, statement)
        assert 0 < n_before < expected.num_rows
        assert_same_rows(catch_up(job), expected)

    compact_store(spark, out_dir, out_dir)
    unchanged = run_sql(tmp_path, final.CARRIER_COUNTS)
    assert_same_rows(catch_up(monitors.stream_allele_counts), unchanged)
    with Store(spark, out_dir).update() as update:
        update.replace("genos", update.table("genos").filter("gt = 1"))
    with pytest.raises(UnfollowableSourceError, match="rewritten"):
        catch_up(monitors.stream_allele_counts)


def test_a_running_follower_sees_each_load_once_across_a_restart(
    spark, tables, out_dir, tmp_path
):
    cohort = ensure_working_copy(
        spark, tables(vars=[make_record("A", "stored")]), out_dir
    )
    results = Store(spark, str(tmp_path / "results"))

    def load(*rec_ids, **options):
        cells = [
            {"rec_id": name, "max_pop_af": 0, "cohort_af": len(name) - 1}
            for name in rec_ids
        ]
        lines = file_lines("1/variant_file", variant_file(cells))
        delivery = Delivery.from_tables(
            spark, tables(manifest=[entry(1, "A")], file_lines=lines)
        )
        load_delivery(delivery, Store(spark, out_dir), **options)

    follower = monitors.start_rare_records_stream(
        cohort, results, Pace(every="200 milliseconds")
    )
    try:
        load("a", "common")
        with pytest.raises(LoadStopped):
            load("x", max_tables=1)
        load("a", "b")
        follower.processAllAvailable()
    finally:
        follower.stop()
    seen = [("a", 1), ("b", 2), ("stored", 0)]
    assert sorted_rows(results.table("rare_vars").select("rec_id", "load_no")) == seen

    compact_store(spark, out_dir, out_dir, searchable=True)
    load("c")
    final_table = monitors.stream_rare_records(spark, out_dir, results.folder.path)
    assert sorted_rows(final_table.select("rec_id", "load_no")) == sorted(
        [*seen, ("c", 3)]
    )
    assert final_table.columns == [*VARS.columns, "load_no"]
    with pytest.raises(UnfollowableSourceError, match="catching up"):
        monitors.stream_allele_counts(spark, out_dir, pace=Pace(every="1 second"))


def test_no_batch_writes_the_history_of_the_rare_pairs_again(
    spark, tmp_path, out_dir, monkeypatch
):
    monkeypatch.setattr(monitors, "MAX_SEEN_FOLDERS", 1)
    write_stream_file(tmp_path, "comphet", [make_pair("A", "in vain", "v0", "never")])
    write_stream_file(tmp_path, "comphet", [make_pair("A", "at last", "v0", "v3")])
    for n in range(4):
        write_stream_file(tmp_path, "vars", [make_record("A", f"v{n}")])
    found = monitors.stream_rare_pairs(
        spark, str(tmp_path), out_dir, Pace(files_per_batch=1)
    )
    assert sorted_rows(found.select("var_dbid")) == [("A_at last",)]

    def written(table):
        files = local(out_dir).glob(f"data/{table}-*/*.parquet")
        return Counter(
            name for f in files for name in pq.read_table(f)["var_dbid"].to_pylist()
        )

    assert sorted(written(monitors.SEEN_RECORDS).values()) == [1, 1, 2, 2]
    assert written(monitors.WAITING_PAIRS)["A_in vain"] <= 2


def test_a_source_that_does_not_exist_gives_no_false_all_clear(spark, tmp_path):
    with pytest.raises(UnfollowableSourceError, match="doesn't exist"):
        monitors.stream_rare_pairs(spark, str(tmp_path / "mistyped"))
