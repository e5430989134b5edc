"""File utilities for any Hadoop-compatible file system configured in Spark."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to avoid one Py4J call per entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    return sorted(path.rpartition("/")[2] for path in listing.splitlines())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small metadata file as text."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small metadata file, so readers never see a partial write."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


@contextmanager
def replacing_file(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging directory for a single Spark part file, which then replaces `path`.

    Readers see either the complete old file or the complete new one. The staging directory is
    always deleted.
    """
    fs, target = resolve_hadoop_path(spark, path)
    if exists(spark, path) and not is_file(spark, path):
        raise OSError(f"{path} is a folder")
    if fs.getUri().getScheme() == "file":
        # Use the raw file system to avoid leaving a checksum file next to a file other tools use.
        fs = fs.getRawFileSystem()
    staging_dir = f"{path}.{uuid.uuid4().hex}.draft"
    try:
        yield staging_dir
        (part_file,) = [
            name for name in list_names(spark, staging_dir) if name.startswith("part-")
        ]
        _, source = resolve_hadoop_path(spark, f"{staging_dir}/{part_file}")
        if not fs.rename(source, target):
            _rename_with_overwrite(spark, source, target)
    finally:
        fs.delete(resolve_hadoop_path(spark, staging_dir)[1], True)


def _rename_with_overwrite(spark: SparkSession, source, target) -> None:
    """Rename over an existing target on file systems such as HDFS, where a plain rename fails."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(spark._jsc.hadoopConfiguration())
    context.rename(source, target, options)
