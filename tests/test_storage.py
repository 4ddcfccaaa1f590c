from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from starmart import Warehouse
from starmart.model import BATCH_ID, BIGINT, Field, Table
from starmart.plans.layout import cluster_tables
from starmart.session import run_in_parallel
from starmart.storage.folders import (
    ConcurrentWriteError,
    read_latest_manifest,
    write_manifest,
)
from starmart.storage.outputs import store_table
from starmart.storage.scratch import materialize, short_lived_scratch
from tests.builders import make_df, collect_sorted_rows

NOTES = Table(
    name="notes", comment="", key="id", fields=(Field("id", BIGINT), Field("text"))
)
BATCHED = Table(
    name="batched", comment="", by_batch=True, fields=(Field("id", BIGINT), BATCH_ID)
)


def test_changes_are_visible_only_after_publish(spark, warehouse):
    previous_release = warehouse.open()
    with warehouse.change() as draft:
        assert draft.append(NOTES, spark.range(3)) == 3
        assert draft.read(NOTES).count() == 3
        assert warehouse.read(NOTES).count() == 0
    assert collect_sorted_rows(warehouse.read(NOTES)) == [
        (0, None),
        (1, None),
        (2, None),
    ]
    assert previous_release.read(NOTES).count() == 0


def test_failed_job_leaves_only_orphaned_directories(spark, warehouse):
    with pytest.raises(ZeroDivisionError), warehouse.change() as draft:
        draft.append(NOTES, spark.range(3))
        raise ZeroDivisionError
    assert warehouse.read(NOTES).count() == 0
    assert len(warehouse.unused_folders()) == 1


def test_second_concurrent_writer_is_rejected(spark, warehouse):
    first_draft = warehouse.begin()
    second_draft = warehouse.begin()
    first_draft.append(NOTES, spark.range(1))
    second_draft.append(NOTES, spark.range(5))
    warehouse.publish(first_draft)
    with pytest.raises(ConcurrentWriteError):
        warehouse.publish(second_draft)
    assert warehouse.read(NOTES).count() == 1


def test_query_can_overwrite_its_source_table(spark, warehouse):
    with warehouse.change() as draft:
        draft.append(NOTES, spark.range(4))
        draft.add_columns(NOTES, Field("twice", BIGINT))
        filtered_df = draft.read(NOTES).filter("id > 1")
        draft.replace(NOTES, filtered_df.withColumn("twice", expr("id * 2")))
    assert collect_sorted_rows(warehouse.read(NOTES), "id", "twice") == [(2, 4), (3, 6)]


def test_highest_key_includes_attached_files(spark, warehouse, tmp_path):
    spark.range(90, 100).write.parquet(str(tmp_path / "export"))
    with warehouse.change() as draft:
        assert draft.highest_key(NOTES) == 0
        draft.attach(NOTES, str(tmp_path / "export"))
        draft.append(NOTES, spark.range(3))
    assert warehouse.begin().highest_key(NOTES) == 99


def test_batches_are_read_and_dropped_independently(spark, warehouse):
    rows = [
        {"id": n, "batch_id": batch_id} for n, batch_id in enumerate([1, 10, -1, None])
    ]
    with warehouse.change() as draft:
        draft.append(BATCHED, make_df(spark, BATCHED, rows))
        draft.drop_batch(BATCHED, 1)
    release = warehouse.open()
    assert release.batches(BATCHED) == {-1, 10}
    assert collect_sorted_rows(release.read(BATCHED)) == [(1, 10), (2, -1), (3, None)]
    assert len(release.read(BATCHED, [10]).inputFiles()) == 1


def test_copied_warehouse_reads_its_own_files(spark, warehouse, tmp_path):
    with warehouse.change() as draft:
        draft.append(NOTES, spark.range(2))
    shutil.copytree(tmp_path / "warehouse", tmp_path / "a copy")
    notes_df = Warehouse(spark, str(tmp_path / "a copy")).read(NOTES)
    assert notes_df.count() == 2 and all(
        "copy/notes" in uri for uri in notes_df.inputFiles()
    )


def test_failed_overwrite_preserves_existing_output(spark, tmp_path):
    unrelated_file = tmp_path / "keep.txt"
    unrelated_file.write_text("not ours")
    store_table(spark.range(5), str(tmp_path))
    store_table(spark.range(2), str(tmp_path))
    with pytest.raises(PySparkException):
        store_table(spark.range(9).filter("assert_true(id < 8) IS NULL"), str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/current").count() == 2
    assert unrelated_file.exists()


def test_non_output_directory_is_not_overwritten(spark, tmp_path):
    (tmp_path / "current").mkdir()
    with pytest.raises(FileExistsError):
        store_table(spark.range(5), str(tmp_path))
    assert [path.name for path in tmp_path.rglob("*")] == ["current"]


def test_finds_latest_manifest_among_many_releases(spark, tmp_path):
    for version in range(1, 20):
        write_manifest(spark, str(tmp_path), version, {"n": version})
        assert read_latest_manifest(spark, str(tmp_path)) == (version, {"n": version})


def test_materialize_writes_to_checkpoint_directory(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(spark.range(3), "test").inputFiles()
    assert files and all(
        str(Path(checkpoint_dir.removeprefix("file:"))) in uri for uri in files
    )


def test_short_lived_scratch_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3), "test")
    with short_lived_scratch(spark):
        [scoped_df] = run_in_parallel(spark, lambda: materialize(outer_df, "test"))
        files = [Path(uri.removeprefix("file://")) for uri in scoped_df.inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert outer_df.count() == 3


def test_small_directories_are_compacted(spark, warehouse):
    with warehouse.change() as draft:
        for row_id in range(4):
            draft.append(
                BATCHED,
                make_df(spark, BATCHED, [{"id": row_id, "batch_id": row_id % 2}]),
            )
    cluster_tables(warehouse, max_folders=1)
    release = warehouse.open()
    assert len(release.stored(BATCHED).folders) == 2
    assert collect_sorted_rows(release.read(BATCHED, [1])) == [(1, 1), (3, 1)]
