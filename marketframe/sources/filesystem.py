"""File operations that Spark's reader and writer lack, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from contextlib import closing

from pyspark.sql import SparkSession


def require_paths(**paths: str | None) -> None:
    """Raise ``ValueError`` if any path argument is None or blank."""
    missing = [
        name for name, path in paths.items() if not path or not str(path).strip()
    ]
    if missing:
        raise ValueError(f"missing path: {', '.join(missing)}")


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create ``folder`` if needed and return its fully qualified URI, which resolves identically on every node."""
    fs, path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)
    return fs.makeQualified(path).toUri().toASCIIString()


def make_arrow_folder(spark: SparkSession, folder: str) -> str:
    """Create ``folder`` if needed and return a URI compatible with the Arrow file systems that tasks write to."""
    return re.sub("^s3[an]://", "s3://", make_folder(spark, folder))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``, or an empty list if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def read_small_file(spark: SparkSession, location: str) -> str | None:
    """Return the contents of a text file, or None if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, location)
    if not fs.exists(path):
        return None
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_small_file_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Create a file atomically by writing a temporary file and renaming it."""
    fs, path = _resolve_hadoop_path(spark, location)
    overwrite_small_file(spark, f"{location}.draft", text)
    if not fs.rename(path.suffix(".draft"), path):
        raise OSError(f"could not create {location}")


def overwrite_small_file(spark: SparkSession, location: str, text: str) -> None:
    """Overwrite a file with ``text``. An interrupted write may leave it empty."""
    fs, path = _resolve_hadoop_path(spark, location)
    with closing(fs.create(path)) as stream:
        stream.write(text.encode())


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
