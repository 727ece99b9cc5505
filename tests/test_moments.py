"""Tests that per-group moments merge into full-table moments, regardless of how rows are grouped."""

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, log2

from tablefit.operators.moments import Moments, collect_moments


@pytest.mark.parametrize("width", [3, 8], ids=["aggregates", "matrix products"])
def test_merged_group_moments_match_full_table(spark, width):
    feature_exprs = (
        f"1e8 + {i + 1} * 100 * sin(id * {i + 1}) AS `x.{i}`" for i in range(width - 1)
    )
    df = spark.range(0, 3000, 1, 5).selectExpr(
        "id", "0.07D AS constant", *feature_exprs
    )
    columns = df.columns[1:]
    group_moments = collect_moments(df, columns, floor(log2(col("id") + 1)))
    total = sum(group_moments.values(), Moments.empty(columns))

    values = df.drop("id").toPandas().to_numpy()
    assert group_moments[0].n == 1 and group_moments[99].n == 0 and total.n == 3000
    assert total.means[0] == 0.07 and not total.products[0].any()
    np.testing.assert_allclose(total.means, values.mean(axis=0), rtol=1e-12)
    np.testing.assert_allclose(
        total.products / 2999, np.cov(values.T), rtol=1e-9, atol=1e-5
    )


def test_collect_moments_raises_when_group_limit_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr("tablefit.operators.moments.MAX_GROUPS", 3)
    with pytest.raises(ValueError, match="More than 3 groups"):
        collect_moments(spark.range(4), ["id"], col("id"))
