"""Scratch storage and caching for intermediate results, resilient to executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tablefit.sources.filesystem import temporary_folder

CHECKPOINT_DIR = "spark.checkpoint.dir"

_temp_folder: ContextVar[str | None] = ContextVar(
    "temporary scratch folder", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
    if not sc.getCheckpointDir():
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tablefit-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{_temp_folder.get() or _application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Place this block's scratch paths in a temporary directory that is deleted on exit."""
    with temporary_folder(spark, _application_folder(spark)) as temp_dir:
        token = _temp_folder.set(temp_dir)
        try:
            yield
        finally:
            _temp_folder.reset(token)


def materialize(
    rows: DataFrame, prefix: str, partition_by: str | None = None
) -> DataFrame:
    """Write the DataFrame to scratch Parquet files and read it back to avoid recomputation."""
    spark = rows.sparkSession
    path = scratch_path(spark, prefix)
    rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for the duration of the block. Lost partitions are recomputed.

    The cache is populated eagerly; otherwise concurrent jobs would each compute the DataFrame.
    """
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


def _application_folder(spark: SparkSession) -> str:
    return f"{shared_folder(spark)}/tablefit-{spark.sparkContext.applicationId}"
