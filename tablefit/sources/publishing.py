"""Versioned output directories with atomic publishing.

Each run writes to a new numbered directory and commits it with an empty marker file::

    output/000000001-9f3a1c2e/summary/...
    output/000000001-9f3a1c2e.done

Readers use the highest committed version. Reruns therefore replace the result atomically, failed
runs are never visible, and no file is overwritten or deleted, on both HDFS and object stores. Each
output supports one writer at a time; cleanup of old versions is left to the retention policy.
"""

import uuid
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tablefit.sources import filesystem

NUMBER_DIGITS = 9


class Version(NamedTuple):
    number: int
    folder: str


def find_version(
    spark: SparkSession, output: str, number: int | None = None
) -> Version | None:
    """Return the given committed version (default: latest), or None. Versions start at 1."""
    prefix = (
        "[0-9]" * NUMBER_DIGITS if number is None else f"{number:0{NUMBER_DIGITS}d}"
    )
    marker = filesystem.last_match(spark, output, f"{prefix}-*.done")
    if marker is None:
        return None
    return Version(
        int(marker[:NUMBER_DIGITS]), f"{output}/{marker.removesuffix('.done')}"
    )


def version_folder(spark: SparkSession, output: str, number: int | None = None) -> str:
    """Return the directory of the given version (default: latest), raising if it is missing."""
    version = find_version(spark, output, number)
    if version is None:
        raise FileNotFoundError(
            f"{output} lacks a published version {number or ''}".rstrip()
        )
    return version.folder


def resolve_input(spark: SparkSession, path: str, table_name: str) -> str:
    """Return the table's latest path if `path` is a versioned output, otherwise `path` itself."""
    version = find_version(spark, path)
    return f"{version.folder}/{table_name}" if version else path


def version_count(spark: SparkSession, output: str) -> int:
    """Return the total number of versions ever published."""
    version = find_version(spark, output)
    return version.number if version else 0


@contextmanager
def new_version(spark: SparkSession, output: str) -> Iterator[str]:
    """Yield a new version directory and commit it if the block succeeds."""
    number = version_count(spark, output) + 1
    version_dir = f"{output}/{number:0{NUMBER_DIGITS}d}-{uuid.uuid4().hex[:8]}"
    yield version_dir
    filesystem.create_file(spark, f"{version_dir}.done")


def write_tables(
    output_dir: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write each table as Parquet under its name and return DataFrames backed by those files.

    Writes run concurrently because most reports are too small to saturate the cluster alone.
    """
    spark = next(iter(tables.values())).sparkSession

    def write(name: str) -> DataFrame:
        tables[name].write.parquet(f"{output_dir}/{name}")
        return spark.read.schema(tables[name].schema).parquet(f"{output_dir}/{name}")

    with ThreadPoolExecutor(len(tables)) as pool:
        # Each write gets its own copy of the caller's job group and scheduler pool.
        futures = {
            n: pool.submit(inheritable_thread_target(spark)(write), n) for n in tables
        }
        return {name: future.result() for name, future in futures.items()}


def publish(output: str, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Publish the tables as a new version and return DataFrames backed by the written files."""
    with new_version(next(iter(tables.values())).sparkSession, output) as version_dir:
        return write_tables(version_dir, tables)


def read_published(spark: SparkSession, output: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the latest published version."""
    return spark.read.parquet(f"{version_folder(spark, output)}/{table_name}")
