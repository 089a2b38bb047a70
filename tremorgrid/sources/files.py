"""Inspect paths and create marker files on any Hadoop-compatible file system."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists or, for a glob pattern, whether any path matches."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path) or bool(file_system.globStatus(hadoop_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isDirectory()
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def find_first_existing_path(spark: SparkSession, *paths: str | None) -> str:
    """Return the first path that exists, skipping unset (``None``) fallbacks."""
    candidates = [path for path in paths if path]
    for path in candidates:
        if exists(spark, path):
            return path
    raise FileNotFoundError(f"None of these paths exists: {', '.join(candidates)}")


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under ``folder`` that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def first_file_name(spark: SparkSession, path: str) -> str | None:
    """Return the name of an arbitrary data file at or under ``path``, or ``None`` if there is none."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    listing = file_system.listFiles(hadoop_path, True)
    while listing.hasNext():
        name = listing.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return name
    return None


def is_table_or_empty(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is absent, an empty directory, or contains only Spark part files and markers."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return True
    _, spark_files_glob = _resolve_hadoop_path(
        spark, f"{escape_glob(path)}/{{part-,_,.}}*"
    )
    return len(file_system.listStatus(hadoop_path)) == len(
        file_system.globStatus(spark_files_glob) or []
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. It has no content, so it cannot be partially written."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def delete_on_exit(spark: SparkSession, path: str) -> None:
    """Register a scratch directory that this application has just created for deletion on exit."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
