"""Small-file I/O and path listing on any Hadoop-compatible file system."""

import json
import uuid

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, in ascending order."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a path or glob pattern matches any file or directory."""
    return bool(glob_paths(spark, path))


def _write_temp_json(spark: SparkSession, path: str, content: dict):
    fs, target_path = _get_filesystem_and_path(spark, path)
    _, temp_path = _get_filesystem_and_path(
        spark, f"{target_path.getParent().toString()}/.draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()
    return fs, temp_path, target_path


def create_json(spark: SparkSession, path: str, content: dict) -> None:
    """Atomically create a small JSON file, failing if it already exists."""
    fs, temp_path, target_path = _write_temp_json(spark, path, content)
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(f"{path} was created by another writer")


def replace_json(spark: SparkSession, path: str, content: dict) -> None:
    """Write a JSON file like :func:`create_json`, but overwrite any existing file."""
    fs, temp_path, target_path = _write_temp_json(spark, path, content)
    hadoop = spark._jvm.org.apache.hadoop.fs
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(temp_path, target_path, rename_options)


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a file written by :func:`create_json`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
