"""Materialize intermediate tables for corpus jobs with large rows and heavy shuffles."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tablefit.sources.workspace import scratch_path, temporary_scratch

# Send small Arrow batches to Python workers during a write, and delete its shuffle files afterwards.
WRITE_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
# Small row groups and frequent size checks bound writer and reader memory for multi-megabyte rows.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 100,
}


def write_table(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write a new Parquet table with `WRITE_SETTINGS` applied, then restore the session config."""
    conf = df.sparkSession.conf
    original_conf = {key: conf.get(key) for key in WRITE_SETTINGS}
    try:
        for key, value in WRITE_SETTINGS.items():
            conf.set(key, value)
        df.write.options(**PARQUET_OPTIONS).parquet(
            path, partitionBy=partition_by or None
        )
    finally:
        for key, value in original_conf.items():
            conf.set(key, value)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to shared storage and read it back, so it is computed once and survives executor loss."""
    return _write_and_reload(df, scratch_path(df.sparkSession, label))


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of `compute`, then delete the intermediate scratch tables it created."""
    path = scratch_path(spark, label)
    with temporary_scratch(spark):
        return _write_and_reload(compute(), path)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
