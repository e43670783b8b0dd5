"""List folders and write marker files on any supported file system, using Spark's Hadoop client."""

import re
from collections.abc import Iterator

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI. A path without a scheme resolves to the cluster's default file system."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.makeQualified(jvm_path).toString()


def arrow_location(spark: SparkSession, path: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for use in Python tasks. Both can be serialized to executors."""
    uri = qualify_path(spark, path)
    return FileSystem.from_uri(re.sub("^file:/+", "/", re.sub("^s3[an]:", "s3:", uri)))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def write_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Write a small file. Omit ``content`` to create an empty marker whose name records a completed step."""
    file_system, jvm_path = hadoop_path(spark, path)
    stream = file_system.create(jvm_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def glob_paths(spark: SparkSession, folder: str, *patterns: str) -> list[list[str]]:
    """Return the paths matching one glob pattern per level, each as a list of components relative to ``folder``."""
    file_system, jvm_path = hadoop_path(spark, "/".join([folder, *patterns]))
    matches = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.globStatus(jvm_path)
    )
    if not matches:
        return []
    # Concatenate in the JVM, because fetching a long listing with one Py4J call per entry is slow.
    listing = (
        getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
        .unsafeWrapArray(matches)
        .mkString("\0")
    )
    return [path.split("/")[-len(patterns) :] for path in listing.split("\0")]


def _names(spark: SparkSession, path: str) -> Iterator[str]:
    file_system, jvm_path = hadoop_path(spark, path)
    entries = file_system.listStatus(jvm_path) if file_system.exists(jvm_path) else []
    return (entry.getPath().getName() for entry in entries)


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether a path contains anything Spark would read. Names starting with ``_`` or ``.`` are ignored."""
    return any(not name.startswith(("_", ".")) for name in _names(spark, path))


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Return the values of the ``column=value`` partitions directly under a path, or ``[]`` if it doesn't exist."""
    return [
        name.removeprefix(f"{column}=")
        for (name,) in glob_paths(spark, path, f"{column}=*")
    ]
