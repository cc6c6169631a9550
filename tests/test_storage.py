from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from stackmine.plans.concurrency import run_concurrently
from stackmine.sources.folders import Folder
from stackmine.sources.scratch import (
    IterationCheckpoint,
    materialize,
    scratch_path,
    scratch_scope,
)
from stackmine.sources.stores import AppendTable, UpsertTable
from tests.compare import assert_same_rows


def _get_input_file_path(df):
    return Path(urlparse(df.inputFiles()[0]).path)


def test_failed_write_publishes_nothing_and_completed_write_is_reused(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "table"))

    def write_and_fail(path):
        spark.range(9).write.parquet(path)
        raise OSError("stopped")

    with pytest.raises(OSError, match="stopped"):
        folder.publish(write_and_fail)
    assert not folder.exists()
    assert folder.table(lambda: spark.range(2)).count() == 2
    assert folder.table(lambda: pytest.fail("built twice")).count() == 2


def test_publish_rejects_externally_created_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        Folder(spark, str(tmp_path)).publish(spark.range(1).write.parquet)


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = AppendTable(Folder(spark, str(tmp_path)), "id bigint")
    assert table.read().isEmpty()
    for batch_id, n_rows in [(0, 2), (1, 0), (2, 1), (2, 5)]:
        table.append(batch_id, spark.range(n_rows))
    assert_same_rows(table.read(), [(0,), (0,), (1,)])


def test_upserts_replace_rows_by_key_across_snapshots(spark, tmp_path):
    table = UpsertTable(
        Folder(spark, str(tmp_path)), "key bigint, value int", ["key"], snapshot_every=3
    )
    expected = {}
    for value, (start, end) in enumerate(
        [(0, 4), (0, 2), (1, 5), (4, 6), (0, 0), (0, 1), (7, 8)]
    ):
        table.upsert(
            value * 2,
            spark.range(start, end).selectExpr(
                "nullif(id, 0) AS key", f"{value} AS value"
            ),
        )
        expected |= {key or None: value for key in range(start, end)}
        assert_same_rows(table.read(), expected.items())
    assert all("batch=12/" in path for path in table.read().inputFiles())


def test_scratch_path_is_under_shared_checkpoint_dir(spark):
    path = scratch_path(spark)
    assert path.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=r"spark\.checkpoint\.dir"):
        scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_scratch_scope_deletes_only_its_own_data(spark):
    unscoped_file = _get_input_file_path(materialize(spark.range(1)))
    with scratch_scope(spark):
        (scoped_file,) = run_concurrently(
            spark, lambda: _get_input_file_path(materialize(spark.range(1)))
        )
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()


def test_iteration_checkpoint_retains_only_latest_write(spark):
    checkpoint = IterationCheckpoint()
    first_file = _get_input_file_path(first_df := checkpoint.write(spark.range(1)))
    assert_same_rows(checkpoint.write(first_df.selectExpr("id + 1 AS id")), [(1,)])
    assert not first_file.exists()


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, lambda: "second") == [
        3,
        "second",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
