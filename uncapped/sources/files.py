"""Directory listing and marker file helpers. They use the Hadoop API to support any file system Spark can read."""

from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file or directory in a listing."""

    name: str
    path: str
    is_folder: bool


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that later jobs resolve it to the same location."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[FileEntry]:
    """List a directory's direct children, sorted by name. Return an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    children = [
        (status.getPath(), status.isDirectory())
        for status in file_system.listStatus(hadoop_path)
    ]
    return sorted(
        FileEntry(child.getName(), child.toString(), is_folder)
        for child, is_folder in children
    )


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
