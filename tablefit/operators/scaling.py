"""Standardise features using statistics computed from the training set only."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import when

from tablefit.functions.columns import column
from tablefit.functions.numbers import finite_or_null
from tablefit.operators.profile import column_statistics


def standardise(
    df: DataFrame, train_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add ``z_<feature>`` z-scores based on the training mean and sample standard deviation.

    A feature with fewer than two distinct training values scores 0. Missing values become null.
    """
    train_stats = (
        column_statistics(train_df, features)
        .select("measure", "mean", "stddev")
        .collect()
    )
    z_scores = {}
    for name, mean, stddev in sorted(
        train_stats, key=lambda row: features.index(row.measure)
    ):
        value = finite_or_null(column(name))
        z_scores[f"z_{name}"] = (
            (value - mean) / stddev if stddev else when(value.isNotNull(), 0.0)
        )
    return df.withColumns(z_scores)
