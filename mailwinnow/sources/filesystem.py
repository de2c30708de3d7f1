"""File utilities for any Hadoop-compatible file system."""

import json
import re
from collections.abc import Iterator
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    sc = spark.sparkContext
    jvm_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(sc._jsc.hadoopConfiguration()), jvm_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so it resolves consistently on every node."""
    filesystem, jvm_path = hadoop_path(spark, path)
    return filesystem.makeQualified(jvm_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    filesystem, jvm_path = hadoop_path(spark, path)
    return filesystem.exists(jvm_path)


def is_hidden(name: str) -> bool:
    """Return whether Spark skips a file with this name when reading a folder."""
    return name.startswith(".") or name.startswith("_") and "=" not in name


def list_files_recursive(spark: SparkSession, path: str) -> Iterator[str]:
    """Lazily list all non-hidden files at or under the path."""
    filesystem, jvm_path = hadoop_path(spark, path)

    def walk(parent: JavaObject) -> Iterator[str]:
        entries = filesystem.listStatusIterator(parent)
        while entries.hasNext():
            entry = entries.next()
            child = entry.getPath()
            if not is_hidden((child_path := child.toString()).rpartition("/")[2]):
                yield from walk(child) if entry.isDirectory() else [child_path]

    return walk(jvm_path)


def read_first_bytes(spark: SparkSession, path: str, n_bytes: int) -> bytes:
    """Read up to `n_bytes` from the start of a file."""
    filesystem, jvm_path = hadoop_path(spark, path)
    stream = filesystem.open(jvm_path)
    try:
        return bytes(stream.readNBytes(n_bytes))
    finally:
        stream.close()


def list_folder_names(spark: SparkSession, folder: str) -> list[str]:
    """List a folder's entry names, fetched from the JVM in one call. Names must have no commas."""
    filesystem, jvm_path = hadoop_path(spark, folder)
    if not filesystem.exists(jvm_path):
        return []
    jvm = spark.sparkContext._jvm
    paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        filesystem.listStatus(jvm_path)
    )
    joined_paths = jvm.org.apache.commons.lang3.ArrayUtils.toString(paths).removesuffix(
        "}"
    )
    return re.findall(
        rf"/{re.escape(jvm_path.getName())}/([^/,]+)(?:,|\Z)", joined_paths
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    filesystem, jvm_path = hadoop_path(spark, path)
    filesystem.mkdirs(jvm_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    filesystem, jvm_path = hadoop_path(spark, path)
    filesystem.create(jvm_path, False).close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small value to a new JSON file."""
    filesystem, jvm_path = hadoop_path(spark, path)
    stream = filesystem.create(jvm_path, False)
    try:
        stream.write(json.dumps(value).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON file written by `write_json`."""
    filesystem, jvm_path = hadoop_path(spark, path)
    stream = filesystem.open(jvm_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def require_disjoint_folders(spark: SparkSession, *folders: str) -> None:
    """Raise `ValueError` if any two folders are identical or nested."""
    sorted_paths = sorted(
        qualify_path(spark, folder).rstrip("/") + "/" for folder in folders
    )
    for path, next_path in zip(sorted_paths, sorted_paths[1:]):
        if next_path.startswith(path):
            raise ValueError(f"the folders {path} and {next_path} must not overlap")
