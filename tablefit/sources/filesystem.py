"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def last_match(spark: SparkSession, directory: str, pattern: str) -> str | None:
    """Return the lexicographically last name in `directory` that matches a glob pattern, or None."""
    fs, hadoop_path = _resolve(spark, directory)
    if not fs.isDirectory(hadoop_path):
        return None
    matches = fs.globStatus(_resolve(spark, f"{escape_glob(directory)}/{pattern}")[1])
    return matches[-1].getPath().getName() if matches else None


def create_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_file(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a randomly named directory under `parent` and delete it on exit."""
    path = f"{parent}/temporary-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve(spark, path)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise OSError(f"Cannot make the new folder {path}")
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)
