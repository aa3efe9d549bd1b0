"""File system operations missing from the DataFrame API, for any storage Spark can access."""

import re
from typing import Any

from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.exists(hadoop_path)


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is on a local or network disk rather than HDFS or an object store."""
    return resolve(spark, path)[0].getUri().getScheme() == "file"


def make_dirs(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = resolve(spark, folder)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder within one file system."""
    file_system, hadoop_path = resolve(spark, source)
    if not file_system.rename(hadoop_path, resolve(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under `folder` that match a glob pattern."""
    file_system, hadoop_path = resolve(spark, f"{escape_glob(folder)}/{pattern}")
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in `path`, since Spark's readers treat every path as a glob."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)
