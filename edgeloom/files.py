"""File utilities for any file system that Spark supports: HDFS, object stores or local."""

from __future__ import annotations

import json
from typing import Any
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder within one file system."""
    fs, hadoop_path = resolve_hadoop_path(spark, source)
    if not fs.rename(hadoop_path, resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which doesn't depend on the default file system."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically, failing if it already exists."""
    if exists(spark, path):
        raise FileExistsError(path)
    temp_path = f"{path}.{uuid4().hex}.draft"
    fs, hadoop_path = resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_path, path)


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a JSON file atomically, failing if it already exists."""
    write_bytes(spark, path, json.dumps(content, indent=1).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
