"""Small-file I/O and folder utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Collection, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

_managed_folders: dict[str, set[str]] = defaultdict(set)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def generate_unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified path, including its scheme."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def make_application_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder in ``parent`` that is deleted on application exit."""
    path = f"{parent}/{generate_unique_name(prefix)}"
    make_folder(spark, path)
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named folder in ``parent`` that is deleted when the context exits."""
    path = f"{parent}/{generate_unique_name(prefix)}"
    make_folder(spark, path)
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)


def move(spark: SparkSession, source: str, destination: str) -> None:
    file_system, hadoop_path = _get_filesystem_and_path(spark, source)
    if not file_system.rename(
        hadoop_path, _get_filesystem_and_path(spark, destination)[1]
    ):
        raise OSError(f"could not move {source} to {destination}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith((".", "_")))


def allocate_managed_folder(parent: str, prefix: str) -> str:
    """Return a new unique path in ``parent`` and register it as managed by this run."""
    name = generate_unique_name(prefix)
    _managed_folders[parent].add(name)
    return f"{parent}/{name}"


def remove_managed_folder(spark: SparkSession, path: str) -> None:
    """Delete a path from ``allocate_managed_folder``; raise ``KeyError`` for any other path."""
    parent, _, name = path.rpartition("/")
    _managed_folders[parent].remove(name)
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.delete(hadoop_path, True)


def remove_managed_folders(
    spark: SparkSession, parent: str, keep: Collection[str]
) -> list[str]:
    """Delete this run's managed folders in ``parent``, except those named in ``keep``.

    Returns the unmanaged paths in ``parent`` that are not in ``keep``, without deleting them.
    """
    for name in _managed_folders[parent].difference(keep):
        remove_managed_folder(spark, f"{parent}/{name}")
    return [
        f"{parent}/{name}" for name in list_names(spark, parent) if name not in keep
    ]


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a new text file atomically, so readers never see a partial write."""
    if exists(spark, path):
        raise FileExistsError(path)
    staging_path = f"{path.rpartition('/')[0]}/{generate_unique_name('.draft')}"
    file_system, hadoop_path = _get_filesystem_and_path(spark, staging_path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    move(spark, staging_path, path)
