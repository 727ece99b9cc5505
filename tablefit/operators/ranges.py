"""Range-partition a numeric column so that ordered computations can run in parallel."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tablefit.functions.hashing import DEFAULT_SEED

ROWS_PER_RANGE = 200_000
MAX_RANGES = 100_000
SAMPLES_PER_RANGE = 20


@dataclass(frozen=True)
class ValueRanges:
    """Range boundaries for the ``value`` column. They balance the load and never affect results."""

    cuts: tuple[float, ...] = ()

    @classmethod
    def balanced(
        cls, values: DataFrame, n_rows: int, rows_per_range: int
    ) -> "ValueRanges":
        """Build roughly equal-sized ranges from a random sample, like Spark's range partitioner."""
        n_ranges = min(math.ceil(n_rows / rows_per_range), MAX_RANGES)
        if n_ranges <= 1:
            return cls()
        fraction = min(1.0, n_ranges * SAMPLES_PER_RANGE / n_rows)
        sample = (
            values.select("value")
            .sample(fraction, DEFAULT_SEED)
            .toArrow()["value"]
            .to_numpy()
        )
        step = max(1, len(sample) // n_ranges)
        return cls(tuple(np.unique(np.sort(sample)[step::step] + 0.0).tolist()))

    def assign(self, values: DataFrame) -> DataFrame:
        """Add ``range_no``, a bucket index that is non-decreasing in ``value``."""
        if not self.cuts:
            return values.withColumn("range_no", lit(0.0))
        splits = [-math.inf, *self.cuts, math.inf]
        # Adding 0.0 normalises -0.0, which Bucketizer's binary search would order below 0.0.
        normalised_df = values.withColumn("value", col("value") + 0.0)
        return Bucketizer(
            splits=splits, inputCol="value", outputCol="range_no"
        ).transform(normalised_df)
