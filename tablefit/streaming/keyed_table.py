"""Merge-on-read upserts on plain Parquet: append changes, then read the latest row per key."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tablefit.operators.grouping import latest_versions
from tablefit.sources.publishing import new_version, version_count, version_folder


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table that keeps the row with the highest `version` for each key.

    Upserts are idempotent, and stale rows never overwrite newer ones. Parts are compacted on a
    binary-counter schedule, so after n batches a reader opens at most log2(n) + 1 parts and no row
    has been rewritten more than log2(n) times.
    """

    folder: str
    keys: Sequence[str]
    version: str

    def upsert(self, df: DataFrame) -> None:
        spark = df.sparkSession
        n_batches = version_count(spark, self.folder)
        if parts_to_compact := set(_live_parts(n_batches)) - set(
            _live_parts(n_batches + 1)
        ):
            part_dirs = (
                version_folder(spark, self.folder, number)
                for number in parts_to_compact
            )
            df = df.unionByName(spark.read.schema(df.schema).parquet(*part_dirs))
        with new_version(spark, self.folder) as new_part_dir:
            latest_versions(df, self.keys, self.version).write.parquet(new_part_dir)

    def live_folders(self, spark: SparkSession) -> list[str]:
        """Return the part directories in the current snapshot. Retention may delete all others."""
        part_numbers = _live_parts(version_count(spark, self.folder))
        return [version_folder(spark, self.folder, number) for number in part_numbers]

    def read(self, spark: SparkSession) -> DataFrame:
        part_dirs = self.live_folders(spark)
        if not part_dirs:
            raise FileNotFoundError(f"Nothing has been stored in {self.folder}")
        df = spark.read.parquet(*part_dirs)
        return (
            df if len(part_dirs) == 1 else latest_versions(df, self.keys, self.version)
        )


def _live_parts(n_batches: int) -> Iterator[int]:
    """Yield the live part numbers, e.g. for 13 batches: 13, 12 (batches 9-12) and 8 (1-8)."""
    while n_batches:
        yield n_batches
        n_batches &= n_batches - 1
