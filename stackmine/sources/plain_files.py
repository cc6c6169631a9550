"""Read and write plain files on executors, for cases that Spark's built-in data sources do not support.

Spark's writers do not allow custom file names. Its readers skip every name that starts with an
underscore, such as ``__init__.py``, and hold the full file listing in a single process.
"""

import errno
import os
import posixpath
import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager, suppress
from functools import partial
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import from_arrow_type

from stackmine.operators.joins import union_all
from stackmine.sources.folders import Folder
from stackmine.sources.scratch import materialize, task_count

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SOURCE_FILE_STRUCT = pa.struct(
    [
        ("project_id", pa.int64()),
        ("file_path", pa.string()),
        ("source_text", pa.string()),
    ]
)
_FILE_STRUCT = pa.struct([("path", pa.string()), ("content", pa.binary())])
_FILES_PER_BATCH = 500
_MAX_OPEN_FILES = 100


def open_root(root: str) -> tuple[FileSystem, str]:
    """Resolve a ``Folder.qualified_path`` to its file system and base path, for use inside a task."""
    return FileSystem.from_uri(quote(root, safe="/:@"))


def _repartition_in_storage_order(files: DataFrame) -> DataFrame:
    """Repartition and sort by ``path``, so that reads and writes access files in the same order.

    Files written together are adjacent on disk, which matters once they no longer fit in the page cache.
    """
    return files.repartition(
        task_count(files.sparkSession), "path"
    ).sortWithinPartitions("path")


@contextmanager
def _lock_folder(folder: str) -> Iterator[None]:
    """Hold an exclusive lock on ``folder``. The lock is only an optimization, so it is skipped if unavailable."""
    with ExitStack() as stack:
        with suppress(ImportError, OSError):
            import fcntl

            descriptor = os.open(folder, os.O_RDONLY)
            stack.callback(os.close, descriptor)
            fcntl.flock(descriptor, fcntl.LOCK_EX)
        yield


def _write_mounted(
    base: str, workspace: str, files: Sequence[tuple[str, bytes]]
) -> None:
    """Stage each file and its directory in the task's private ``workspace``, then move the directories into place.

    The kernel lets only one process at a time add entries to a directory, while the others spin. To avoid
    this contention, the expensive steps run in the workspace and only the final renames are serialized.
    """
    moves = []
    for index, (path, content) in enumerate(files):
        staging_dir, (target_dir, name) = (
            f"{workspace}/{index}",
            f"{base}/{path}".rsplit("/", 1),
        )
        os.mkdir(staging_dir)
        with open(f"{staging_dir}/{name}", "wb") as stream:
            stream.write(content)
        moves.append((staging_dir, target_dir, name))
    for parent in {posixpath.dirname(target_dir) for _, target_dir, _ in moves}:
        os.makedirs(parent, exist_ok=True)
    with _lock_folder(base):
        for staging_dir, target_dir, name in moves:
            try:
                os.rename(staging_dir, target_dir)
            except OSError as error:
                if error.errno not in (errno.EEXIST, errno.ENOTEMPTY):
                    raise
                os.replace(f"{staging_dir}/{name}", f"{target_dir}/{name}")
                os.rmdir(staging_dir)


def _write_remote(
    system: FileSystem, base: str, attempt: str, files: Sequence[tuple[str, bytes]]
) -> None:
    for path, content in files:
        target_dir = posixpath.dirname(f"{base}/{path}")
        system.create_dir(target_dir)
        with system.open_output_stream(f"{target_dir}/{attempt}") as stream:
            stream.write(content)
        system.move(f"{target_dir}/{attempt}", f"{base}/{path}")


@contextmanager
def _file_writer(root: str) -> Iterator[Callable[[Sequence[tuple[str, bytes]]], None]]:
    system, base = open_root(root)
    # Attempts of the same task can run concurrently, so each writes to a unique temporary name and then renames.
    attempt = f"_attempt-{TaskContext.get().taskAttemptId()}"
    if isinstance(system, LocalFileSystem):
        os.makedirs(workspace := f"{base}/{attempt}")
        yield partial(_write_mounted, base, workspace)
        os.rmdir(workspace)
    else:
        yield partial(_write_remote, system, base, attempt)


def _write_file_batches(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with _file_writer(root) as write:
        for batch in batches:
            files = zip(
                batch["path"].to_pylist(), batch["content"].to_pylist(), strict=True
            )
            for chunk in batched(files, _FILES_PER_BATCH):
                write(chunk)
            yield batch.select(["path"])


def write_files(
    df: DataFrame,
    path: Column,
    text: Column,
    root: Folder,
    listing_dir: str | None = None,
) -> None:
    """Publish ``root`` with one UTF-8 file per row, at the row's relative ``path``.

    If ``listing_dir`` is set, the paths are also written to that subdirectory as a Parquet table.
    """
    files = _repartition_in_storage_order(
        df.select(path.alias("path"), text.cast("binary").alias("content"))
    )

    def write(staging_dir: str) -> None:
        written_paths = files.mapInArrow(
            partial(_write_file_batches, staging_dir), "path string"
        )
        if listing_dir:
            written_paths.write.parquet(f"{staging_dir}/{listing_dir}")
        else:
            written_paths.write.format("noop").mode("append").save()

    root.publish(write)


def _iter_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
    return (path for batch in batches for path in batch["path"].to_pylist())


def list_files(root: Folder, name_filter: Callable[[str], bool]) -> DataFrame:
    """Recursively list the ``path`` of each file under ``root`` that passes ``name_filter``, skipping hidden folders.

    The listing is a distributed breadth-first traversal that repartitions between levels. Listing a
    single directory cannot be split, so each directory is handled by one task.
    """
    if not root.exists():
        raise FileNotFoundError(f"{root.path} does not exist")
    root_uri = root.qualified_path()
    n_tasks = task_count(root.spark)

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = open_root(root_uri)
        entries = (
            entry
            for path in _iter_paths(batches)
            for entry in system.get_file_info(FileSelector(f"{base}/{path}"))
        )
        matches = (
            e
            for e in entries
            if (name_filter(e.base_name) if e.is_file else e.base_name[0] not in "_.")
        )
        for chunk in batched(matches, _FILES_PER_BATCH):
            paths = [posixpath.relpath(entry.path, base) for entry in chunk]
            yield pa.record_batch(
                {"path": paths, "is_file": [entry.is_file for entry in chunk]}
            )

    folders = root.spark.range(1, numPartitions=1).select(lit("").alias("path"))
    file_dfs = []
    while not folders.isEmpty():
        partitioned_folders = (
            folders.repartition(n_tasks, "path") if file_dfs else folders
        )
        level_entries = materialize(
            partitioned_folders.mapInArrow(list_folders, "path string, is_file boolean")
        )
        file_dfs.append(level_entries.where("is_file"))
        folders = level_entries.where(~col("is_file"))
    return union_all(file_dfs).select("path")


def read_files(root: Folder, paths: DataFrame) -> DataFrame:
    """Return ``(path, content)`` for each ``path`` that is a file under ``root``, without listing directories."""
    if not root.exists():
        raise FileNotFoundError(f"{root.path} does not exist")
    root_uri = root.qualified_path()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = open_root(root_uri)
        for chunk in batched(_iter_paths(batches), _FILES_PER_BATCH):
            entries = zip(
                chunk,
                system.get_file_info([f"{base}/{path}" for path in chunk]),
                strict=True,
            )
            existing_paths = [path for path, entry in entries if entry.is_file]
            contents = list(
                _read_many(system, [f"{base}/{path}" for path in existing_paths])
            )
            yield pa.record_batch(
                [existing_paths, contents], schema=pa.schema(_FILE_STRUCT)
            )

    return _repartition_in_storage_order(paths).mapInArrow(
        read_partition, from_arrow_type(_FILE_STRUCT)
    )


def _read_bytes(system: FileSystem, path: str) -> bytes:
    with system.open_input_stream(path, compression=None) as stream:
        return stream.read()


def _read_many(system: FileSystem, paths: Sequence[str]) -> Iterator[bytes]:
    """Yield the content of each file. On a mounted file system, files are prefetched in chunks to overlap I/O."""
    if not (isinstance(system, LocalFileSystem) and hasattr(os, "posix_fadvise")):
        yield from (_read_bytes(system, path) for path in paths)
        return
    for chunk in batched(paths, _MAX_OPEN_FILES):
        with ExitStack() as stack:
            streams = [
                stack.enter_context(open(path, "rb", buffering=0)) for path in chunk
            ]
            for stream in streams:
                os.posix_fadvise(stream.fileno(), 0, 0, os.POSIX_FADV_WILLNEED)
            yield from (stream.readall() for stream in streams)


def _read_text(system: FileSystem, path: str) -> str | None:
    try:
        return _read_bytes(system, path).decode()
    except (PermissionError, UnicodeDecodeError):
        return None


def _read_project(
    system: FileSystem, base: str, project_id: int, project_path: str
) -> Iterator[tuple]:
    display_path = project_path.rstrip("/")
    path = posixpath.normpath(posixpath.join(base, project_path))
    if not f"{path}/".startswith(f"{base.rstrip('/')}/"):
        return
    file_type = system.get_file_info(path).type
    if file_type == FileType.File:
        yield project_id, display_path, _read_text(system, path)
    elif file_type == FileType.Directory:
        for entry in system.get_file_info(FileSelector(path)):
            if entry.is_file and (
                entry.base_name.endswith(".py") or entry.base_name == "requirements.txt"
            ):
                yield project_id, f"{display_path}/{entry.base_name}", _read_text(
                    system, entry.path
                )


def _read_projects(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    system, base = open_root(root)
    files = (
        file
        for batch in batches
        for row in batch.to_pylist()
        for file in _read_project(system, base, **row)
    )
    for chunk in batched(files, _FILES_PER_BATCH):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, _SOURCE_FILE_STRUCT))


def read_source_files(projects: DataFrame, root: str) -> DataFrame:
    """Return ``(project_id, file_path, source_text)`` for each ``project_path``, resolved relative to ``root``.

    A file is read regardless of its extension. For a directory, the top-level Python files and
    ``requirements.txt`` are read. Paths that are missing or resolve outside ``root`` are skipped, and
    unreadable files have a null ``source_text``.
    """
    spark = projects.sparkSession
    paths = projects.select("project_id", "project_path").repartition(
        task_count(spark), "project_id"
    )
    read_partition = partial(_read_projects, Folder(spark, root).qualified_path())
    return paths.mapInArrow(read_partition, from_arrow_type(_SOURCE_FILE_STRUCT))
