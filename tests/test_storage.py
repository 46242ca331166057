"""Tests for output publishing, stored tables and the shared directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from demandcast.cluster import (
    materialize,
    require_shared_dir,
    run_concurrently,
    new_scratch_path,
    get_shared_dir,
)
from demandcast.sources.files import read_files, unpack_files
from demandcast.sources.publishing import CommitLog, publish, get_published_path
from demandcast.sources.storage import Folder
from demandcast.sources.stored_table import AppendOnlyTable, VersionedTable
from tests.support.tables import rows


def test_only_successful_run_replaces_published_output(spark, output):
    with pytest.raises(FileNotFoundError):
        get_published_path(spark, output)
    with publish(spark, output) as first_path:
        spark.range(1).write.parquet(first_path)
    with pytest.raises(InterruptedError), publish(spark, output) as interrupted_path:
        spark.range(2).write.parquet(interrupted_path)
        raise InterruptedError
    assert get_published_path(spark, output) == first_path
    with publish(spark, output) as third_path:
        spark.range(3).write.parquet(third_path)
    assert spark.read.parquet(get_published_path(spark, output)).count() == 3


def test_commit_log_rejects_conflicting_commit(spark, output):
    first_writer = CommitLog(spark, output)
    second_writer = CommitLog(spark, output)
    first_writer.append({"by": "first"})
    with pytest.raises(FileExistsError):
        second_writer.append({"by": "second"})
    assert CommitLog(spark, output).latest() == {"by": "first"}


def test_publishing_tolerates_expired_commits(spark, output):
    # Simulate a commit log after a retention policy has deleted commits 1 and 3.
    commits_dir = Path(output, "_commits")
    commits_dir.mkdir(parents=True)
    for version in (2, 4):
        (commits_dir / f"{version:08d}.json").write_text(
            f'{{"folder": "run {version}"}}'
        )
    assert get_published_path(spark, output) == f"{output}/run 4"
    with publish(spark, output) as fifth_path:
        assert "run-00000005" in fifth_path
    assert get_published_path(spark, output) == fifth_path


def test_append_is_idempotent_per_batch(spark, output, monkeypatch):
    def append_batch(batch_id, num_rows):
        AppendOnlyTable(spark, output, {"id": "bigint"}).append(
            batch_id, spark.range(num_rows)
        )

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move", raise_interrupted)
        append_batch(0, 1)
    assert AppendOnlyTable(spark, output, {"id": "bigint"}).read().count() == 0
    for batch_id, num_rows in [(0, 1), ("a/b", 10), (0, 1), (1, 0), ("a/b", 10)]:
        append_batch(batch_id, num_rows)
    assert AppendOnlyTable(spark, output, {"id": "bigint"}).read().count() == 11


def totals(spark, path):
    return VersionedTable(
        spark, path, {"key": "bigint", "total": "bigint"}, F.expr("int(key DIV 10)")
    )


def add(spark, path, batch_id, *changes):
    def sum_by_key(combined_df):
        return combined_df.groupBy("key").agg(F.sum("total").alias("total"))

    totals(spark, path).upsert(
        batch_id, spark.createDataFrame(changes, ["key", "total"]), sum_by_key
    )


def test_upsert_rewrites_only_affected_partitions(spark, output):
    add(spark, output, 0, (1, 1), (2, 1), (25, 1))
    unaffected_files = totals(spark, output).read([2]).inputFiles()
    add(spark, output, 1, (1, 5), (-15, 2))
    assert rows(totals(spark, output).read()) == [(-15, 2), (1, 6), (2, 1), (25, 1)]
    assert totals(spark, output).read([2]).inputFiles() == unaffected_files


def test_upsert_applies_batch_exactly_once_after_replay_or_failed_commit(
    spark, output, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    add(spark, output, "a", (1, 1))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CommitLog, "append", raise_interrupted)
        add(spark, output, "b", (1, 10))
    assert rows(totals(spark, output).read()) == [(1, 1)]
    for batch_id, change in [("b", (1, 10)), ("b", (1, 10)), ("a", (1, 1))]:
        add(spark, output, batch_id, change)
    assert rows(totals(spark, output).read()) == [(1, 11)]


def test_upsert_accepts_out_of_order_batch_ids(spark, output):
    for batch_id in (2, 0, 2, 1, 0, 4):
        add(spark, output, batch_id, (1, 10**batch_id))
    assert rows(totals(spark, output).read()) == [(1, 10111)]
    assert [
        candidate_id
        for candidate_id in range(6)
        if not totals(spark, output).has_applied(candidate_id)
    ] == [3, 5]


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_unpack_files_preserves_ids_names_and_content(spark, tmp_path, scheme):
    files = [(-1, "_a b/녹%20+[1].csv", b"\0"), (2**62, ".csv", b"two")]
    output_dir = f"{scheme}{tmp_path}/some files"
    unpack_files(
        spark.createDataFrame(files, "file_id long, file_name string, content binary"),
        output_dir,
    )
    actual_df = read_files(spark, output_dir, ".csv", ids_in_names=True)
    assert rows(actual_df, "file_id", "file_name", "content") == files


def test_unpack_files_is_idempotent(spark, output):
    files_df = spark.sql("SELECT 1L AS file_id, 'a.csv' AS file_name, X'01' AS content")
    for _ in range(2):
        unpack_files(files_df, output)
    assert [path.name for path in Path(output).iterdir()] == ["id1_a.csv"]


def test_intermediate_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_path(spark, "job").startswith(f"{checkpoint_dir}/job-")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 3


def test_cluster_never_falls_back_to_local_dir():
    def make_fake_session(master):
        context = SimpleNamespace(
            master=master, getCheckpointDir=lambda: None, setCheckpointDir=id
        )
        return SimpleNamespace(conf={}, sparkContext=context)

    assert Path(get_shared_dir(make_fake_session("local[2]"))).is_dir()
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_dir(make_fake_session(master))


def test_require_shared_dir_fails_when_executor_writes_are_not_visible(
    spark, tmp_path, monkeypatch
):
    require_shared_dir(spark, str(tmp_path / "mounted"))
    monkeypatch.setattr(Folder, "count", lambda *_: 0)
    with pytest.raises(RuntimeError, match="not shared by all executors"):
        require_shared_dir(spark, str(tmp_path / "private"))


def test_run_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(5).count, spark.range(2).count) == [5, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(5).count, lambda: 1 / 0)
