"""Folder utilities for any Hadoop-compatible file system that the session can access."""

import uuid

from pyspark.sql import SparkSession

_managed_folders: set[str] = set()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def get_content_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when files at `path` are added, removed or rewritten."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    modification_time = file_system.getFileStatus(hadoop_path).getModificationTime()
    return f"{summary.getFileCount()}_{summary.getLength()}_{modification_time}"


def finished_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the names of the folders in `parent` that contain a `_SUCCESS` marker."""
    file_system, marker_glob = _resolve_hadoop_path(spark, f"{parent}/*/_SUCCESS")
    markers = file_system.globStatus(marker_glob) or []
    return [marker.getPath().getParent().getName() for marker in markers]


def new_managed_folder(prefix: str) -> str:
    """Register and return a unique path starting with `prefix`. Only such paths can be removed."""
    folder = f"{prefix}-{uuid.uuid4().hex}"
    _managed_folders.add(folder)
    return folder


def remove_managed_folder(spark: SparkSession, folder: str) -> None:
    """Delete `folder` if this process got it from `new_managed_folder`; otherwise do nothing."""
    if folder in _managed_folders:
        file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
        file_system.delete(hadoop_path, True)
        _managed_folders.discard(folder)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
