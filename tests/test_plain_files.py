import errno
import fcntl
import os
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from pyspark.sql.functions import col, concat_ws, lit

from stackmine.sources import plain_files
from stackmine.sources.folders import Folder
from stackmine.sources.scratch import task_count

FILES = {
    "a/1/f": b"one\r\n",
    "a/1/g": b"",
    "a/2/f.gz": b"two",
    "b/é/f": b"three",
    "top": b"four",
}


@pytest.fixture
def attempt(tmp_path, monkeypatch):
    """Return a function that runs one write task attempt in the current process."""

    def run_attempt(attempt_id, files):
        monkeypatch.setattr(
            plain_files.TaskContext,
            "get",
            lambda: SimpleNamespace(taskAttemptId=lambda: attempt_id),
        )
        batch = pa.record_batch({"path": list(files), "content": list(files.values())})
        (output_batch,) = plain_files._write_file_batches(
            f"file:{tmp_path}", iter([batch])
        )
        assert output_batch["path"].to_pylist() == list(files)

    return run_attempt


def _read_files_recursively(root):
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in Path(root).rglob("*")
        if path.is_file()
    }


def _is_locked(directory):
    fd = os.open(directory, os.O_RDONLY)
    try:
        fcntl.flock(fd, fcntl.LOCK_EX | fcntl.LOCK_NB)
    except BlockingIOError:
        return True
    finally:
        os.close(fd)
    return False


def test_single_partition_is_written_by_all_tasks_and_read_back_in_write_order(
    spark, tmp_path
):
    root = Folder(spark, str(tmp_path / "out"))
    df = spark.range(2000, numPartitions=1)
    plain_files.write_files(
        df, concat_ws("/", "id", lit("f")), col("id").cast("string"), root, "paths"
    )
    paths_per_task = [
        pq.read_table(part_file)["path"].to_pylist()
        for part_file in (tmp_path / "out/paths").glob("part-*")
    ]
    assert (
        len(paths_per_task) == task_count(spark)
        and max(map(len, paths_per_task)) < 1000
    )

    paths_df = spark.range(1999, -1, -1).select(
        concat_ws("/", "id", lit("f")).alias("path")
    )
    partitions = plain_files.read_files(root, paths_df).rdd.glom().collect()
    assert sorted(
        [path for path, _ in partition] for partition in partitions
    ) == sorted(paths_per_task)
    assert dict(row for partition in partitions for row in partition) == {
        f"{n}/f": b"%d" % n for n in range(2000)
    }


def test_task_holds_lock_while_moving_completed_directories_into_shared_parent(
    attempt, tmp_path, monkeypatch
):
    rename_calls, original_rename = [], os.rename

    def spy_rename(source, target):
        rename_calls.append(
            (Path(target), _read_files_recursively(source), _is_locked(tmp_path))
        )
        original_rename(source, target)

    monkeypatch.setattr(os, "rename", spy_rename)
    attempt(0, {"a/1/f": b"x", "a/2/f": b"y"})
    assert rename_calls == [
        (tmp_path / "a/1", {"f": b"x"}, True),
        (tmp_path / "a/2", {"f": b"y"}, True),
    ]
    assert not _is_locked(tmp_path)


@pytest.mark.parametrize(
    "system", [LocalFileSystem(), SubTreeFileSystem("/", LocalFileSystem())]
)
def test_task_retry_overwrites_output_and_leaves_no_staging_files(
    attempt, tmp_path, monkeypatch, system
):
    monkeypatch.setattr(plain_files, "open_root", lambda root: (system, str(tmp_path)))
    attempt(0, dict.fromkeys(FILES, b"from the first attempt"))
    attempt(1, FILES)
    assert _read_files_recursively(tmp_path) == FILES and not list(tmp_path.rglob("_*"))
    assert list(
        plain_files._read_many(system, [f"{tmp_path}/{path}" for path in FILES])
    ) == list(FILES.values())


def test_write_succeeds_on_filesystem_without_lock_support(
    attempt, tmp_path, monkeypatch
):
    def failing_flock(fd, operation):
        raise OSError(errno.ENOLCK, "no locks")

    monkeypatch.setattr(fcntl, "flock", failing_flock)
    attempt(0, FILES)
    assert _read_files_recursively(tmp_path) == FILES


def test_task_fails_when_target_directory_conflicts_with_existing_file(
    attempt, tmp_path
):
    (tmp_path / "1").write_bytes(b"in the way")
    with pytest.raises(OSError):
        attempt(0, {"1/f": b"x"})
    assert (tmp_path / "1").read_bytes() == b"in the way" and not _is_locked(tmp_path)


def test_file_prefetch_is_bounded(tmp_path, monkeypatch):
    fadvise_calls = []
    monkeypatch.setattr(os, "posix_fadvise", lambda *args: fadvise_calls.append(args))
    for n in range(250):
        (tmp_path / str(n)).write_bytes(b"%d" % n)
    contents = plain_files._read_many(
        LocalFileSystem(), [f"{tmp_path}/{n}" for n in range(250)]
    )
    assert next(contents) == b"0" and len(fadvise_calls) == 100
    assert list(contents) == [b"%d" % n for n in range(1, 250)]
