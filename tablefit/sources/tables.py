"""Batch and streaming Parquet readers, and a helper to build small DataFrames from local data."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tablefit.sources import filesystem

STREAM_BYTES_PER_CORE = 256 << 20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader whose micro-batch size limit scales with cluster parallelism."""
    batch_bytes = spark.sparkContext.defaultParallelism * STREAM_BYTES_PER_CORE
    return spark.readStream.option("maxBytesPerTrigger", batch_bytes)


def stream_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet files as a stream, inferring the schema from the existing files."""
    reader = stream_reader(spark).schema(spark.read.parquet(path).schema)
    if filesystem.is_file(spark, path):
        # The file source requires a directory or a glob, so match a single file with a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def from_records(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from tuples, in one partition so it writes as one ordered file.

    Arrow embeds the values in the query plan, so no Python task has to run.
    """
    struct_type = StructType.fromDDL(schema)
    columns = list(zip(*records, strict=True)) or [()] * len(struct_type)
    arrow_table = pa.table([pa.array(values) for values in columns], struct_type.names)
    return spark.createDataFrame(arrow_table, struct_type).coalesce(1)
