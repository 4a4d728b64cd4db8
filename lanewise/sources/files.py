"""File utilities built on the Hadoop FileSystem API, supporting any URI that Spark can read."""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql import SparkSession

from lanewise.errors import MissingInputError

if TYPE_CHECKING:
    from py4j.java_gateway import JavaObject


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def require_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or raise ``MissingInputError`` if it does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"Input not found: {path}")
    return path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def commit_marker_path(folder: str) -> str:
    """Return the path of the ``_SUCCESS`` marker that Spark creates when a write commits."""
    return f"{folder}/_SUCCESS"


def is_committed(spark: SparkSession, folder: str) -> bool:
    return exists(spark, commit_marker_path(folder))


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a data file at or under ``path`` is added, removed or rewritten."""
    file_system, hadoop_path = _get_filesystem_and_path(
        spark, require_path(spark, path)
    )
    status = file_system.getFileStatus(hadoop_path)
    if status.isFile():
        return f"{status.getLen()}-{status.getModificationTime()}"
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    file_count, digest = listing.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return f"{file_count}-{digest}"


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write bytes to a small file, overwriting it if it exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small control file as UTF-8 text."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small control file as UTF-8 text, or return ``None`` if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def make_temporary_folder(spark: SparkSession, parent: str, name: str) -> str:
    """Create a new folder that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/{name}"
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder created by the current run."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.cancelDeleteOnExit(hadoop_path)
    file_system.delete(hadoop_path, True)
