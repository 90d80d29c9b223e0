from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest

from kinsift.operators.graph import connected_components
from kinsift.session import run_concurrently
from kinsift.sources import store as store_module
from kinsift.sources.filesystem import Folder
from kinsift.sources.scratch import (
    SHARED_FOLDER_SETTING,
    leaving_no_scratch,
    save,
    get_shared_folder,
)
from kinsift.sources.store import Store, TableExistsError
from tests.compare import snapshot_files, local, sorted_rows


def numbers(spark, *ids, tag="old"):
    return spark.createDataFrame(pa.table({"id": ids, "tag": [str(tag)] * len(ids)}))


def test_update_commits_tables_atomically(spark, out_dir):
    with Store(spark, out_dir).update() as update:
        update.create("one", numbers(spark, 1))
        assert Store(spark, out_dir).table_names() == []
        update.create("two", numbers(spark, 2))
    assert Store(spark, out_dir).table_names() == ["one", "two"]


def test_failed_update_rolls_back(spark, out_dir):
    store = Store(spark, out_dir)
    with store.update() as update:
        update.create("one", numbers(spark, 1))
    with pytest.raises(TableExistsError), store.update() as update:
        update.append("one", numbers(spark, 2))
        update.create("one", numbers(spark, 3))
    assert sorted_rows(Store(spark, out_dir).table("one")) == [(1, "old")]
    assert len(store.unused_folders()) == 1


def test_reader_keeps_snapshot_when_table_is_replaced(spark, out_dir):
    with Store(spark, out_dir).update() as update:
        update.create("one", numbers(spark, 1))
    reader = Store(spark, out_dir)
    with Store(spark, out_dir).update() as update:
        update.replace("one", numbers(spark, 2))
    assert sorted_rows(reader.table("one")) == [(1, "old")]
    assert sorted_rows(Store(spark, out_dir).table("one")) == [(2, "old")]


def test_store_opens_after_oldest_commit_is_deleted(spark, out_dir):
    store = Store(spark, out_dir)
    for step in range(3):
        with store.update() as update:
            update.notes["step"] = step
    min(Path(out_dir, "commits").glob("*.json")).unlink()
    assert Store(spark, out_dir).notes == {"step": 2}


def export(spark, out_dir, name, text):
    with Store(spark, out_dir).update() as update:
        update.export(name, lambda path: Folder(spark, path).publish_text(text, text))


def test_export_recovers_to_stable_path_after_crash(spark, out_dir, monkeypatch):
    export(spark, out_dir, "report.tsv", "first")
    with monkeypatch.context() as patch:
        patch.setattr(Store, "_move_exports_into_place", lambda _: None)
        export(spark, out_dir, "report.tsv", "second")
    assert (local(Store(spark, out_dir).export_path("report.tsv")) / "second").exists()
    export(spark, out_dir, "other.tsv", "third")
    assert [file.name for file in Path(out_dir).glob("report.tsv/[a-z]*")] == ["second"]
    [superseded_dir] = Store(spark, out_dir).unused_folders()
    assert (local(superseded_dir) / "first").exists()


def test_export_rejects_conflicting_or_reserved_names(spark, out_dir):
    Path(out_dir, "notes").mkdir(parents=True)
    for name, error in {
        "notes": FileExistsError,
        "data": ValueError,
        "..": ValueError,
    }.items():
        with pytest.raises(error):
            export(spark, out_dir, name, "text")


def test_second_concurrent_writer_is_rejected(spark, out_dir):
    first_writer = Store(spark, out_dir)
    second_writer = Store(spark, out_dir)
    with first_writer.update() as update:
        update.create("one", numbers(spark, 1))
    with pytest.raises(FileExistsError), second_writer.update() as update:
        update.create("two", numbers(spark, 2))
    assert Store(spark, out_dir).table_names() == ["one"]


def test_upserts_and_deletes_apply_in_order_across_compactions(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_UPSERTS", 2)
    store, expected = Store(spark, out_dir), {}
    for step, ids in enumerate([(1, 2, 3), (2, 4), (1, 2), (5,), (3, 4)]):
        with store.update() as update:
            update.upsert("one", numbers(spark, *ids, tag=step), ["id"])
            expected |= dict.fromkeys(ids, str(step))
            if step == 2:
                update.delete("one", numbers(spark, 1, 4).select("id"))
                del expected[1], expected[4]
        assert sorted_rows(store.table("one")) == sorted(expected.items())


def test_append_rejects_schema_mismatch(spark, out_dir):
    with pytest.raises(ValueError, match="tag"), Store(
        spark, out_dir
    ).update() as update:
        update.create("one", numbers(spark, 1))
        update.append("one", numbers(spark, 2).drop("tag"))


def test_modifying_copy_leaves_source_unchanged(spark, tables, tmp_path):
    source_dir = tables(families=[{"pid": "A"}, {"pid": "B"}])
    files_before = snapshot_files(source_dir)
    store = Store(spark, str(tmp_path / "a [copy] of 100%"))
    with store.update() as update:
        update.adopt(Store(spark, source_dir), ["families"])
        update.delete("families", spark.sql("SELECT 'A' AS pid"))
    assert sorted_rows(store.table("families")) == [("B", None, None)]
    assert snapshot_files(source_dir) == files_before


def test_scratch_table_is_saved_in_shared_folder_and_deleted_on_exit(spark):
    with save(spark.range(3)) as scratch_table:
        folder = local(scratch_table.folder.path)
        assert folder.parent == Path(spark.conf.get(SHARED_FOLDER_SETTING))
        assert scratch_table.n_rows == scratch_table.rows.count() == 3
    assert not folder.exists() and folder.parent.exists()


def test_loops_and_jobs_clean_up_intermediate_scratch_tables(spark):
    shared_folder = Folder(spark, get_shared_folder(spark))
    names_before = set(shared_folder.names())
    with leaving_no_scratch():
        run_concurrently(spark, [lambda: save(spark.range(3))])
    components = connected_components(
        spark.range(12).selectExpr("id AS a", "id + 1 AS b")
    )
    assert set(shared_folder.names()) - names_before == {
        local(components.folder.path).name
    }


def test_cluster_requires_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
