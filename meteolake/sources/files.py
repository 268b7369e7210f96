"""File operations that the DataFrame API does not provide, for any Hadoop file system."""

from __future__ import annotations

import json
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = resolve(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def has_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, hadoop_path = resolve(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory unless ``path`` already exists."""
    fs, hadoop_path = resolve(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files at or under ``path``."""
    fs, hadoop_path = resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so that equivalent paths compare equal."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def require_apart(spark: SparkSession, source: str, target: str) -> None:
    """Raise ``ValueError`` if ``target`` equals, contains or is nested under ``source``."""
    shorter, longer = sorted(
        (f"{qualify_path(spark, path)}/" for path in (source, target)), key=len
    )
    if longer.startswith(shorter):
        raise ValueError(f"the output {target} overlaps the input {source}")


def require_absent(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if the output path already exists."""
    if exists(spark, path):
        raise FileExistsError(f"{path} exists already; name a new folder")


def publish(spark: SparkSession, draft: str, target: str) -> None:
    """Rename the completed staging directory ``draft`` to ``target``, which must not exist."""
    require_absent(spark, target)
    fs, hadoop_path = resolve(spark, draft)
    if not fs.rename(hadoop_path, resolve(spark, target)[1]):
        raise OSError(f"could not rename {draft} to {target}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting any existing one."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, note: dict[str, Any]) -> None:
    """Write a small JSON object to ``path``."""
    write_bytes(spark, path, json.dumps(note).encode())


def read_json(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Return the object written by :func:`write_json`, or None if it is missing or truncated."""
    fs, hadoop_path = resolve(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except ValueError:
        return None
    finally:
        stream.close()


def empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    nulls = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.sql(f"SELECT {', '.join(nulls)} WHERE false")


def read_tree(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Recursively read all Parquet files under ``paths``, skipping hidden directories."""
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)


def read_tree_or_empty(spark: SparkSession, schema: StructType, path: str) -> DataFrame:
    """Like :func:`read_tree`, but return an empty DataFrame if ``path`` does not exist yet."""
    return (
        read_tree(spark, schema, path)
        if exists(spark, path)
        else empty_df(spark, schema)
    )
