"""File and folder utilities for any Hadoop-compatible file system."""

from collections.abc import Iterator
from datetime import datetime, timedelta, timezone

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names directly under ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def list_files_recursive(
    spark: SparkSession, folder: str
) -> Iterator[tuple[str, int, datetime]]:
    """Yield the relative path, size and modification time of every file under ``folder``, if it exists."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    pending_dirs = [("", hadoop_path)] if fs.exists(hadoop_path) else []
    while pending_dirs:
        prefix, hadoop_path = pending_dirs.pop()
        for status in fs.listStatus(hadoop_path):
            relative_path = prefix + status.getPath().getName()
            if status.isDirectory():
                pending_dirs.append((f"{relative_path}/", status.getPath()))
            else:
                since_epoch = timedelta(milliseconds=status.getModificationTime())
                yield relative_path, status.getLen(), datetime.fromtimestamp(
                    0, timezone.utc
                ) + since_epoch


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of path segments from the file system root to ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``. The catalog would resolve a relative path against its own location."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def create(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target`` on the same file system. ``target`` must not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, source)
    if exists(spark, target) or not fs.rename(
        hadoop_path, _get_fs_and_path(spark, target)[1]
    ):
        raise OSError(f"cannot move {source} to {target}")


def delete_on_exit(spark: SparkSession, scratch_path: str) -> None:
    """Mark a scratch folder created by this application for deletion on exit."""
    fs, hadoop_path = _get_fs_and_path(spark, scratch_path)
    fs.deleteOnExit(hadoop_path)
