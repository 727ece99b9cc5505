import numpy as np
import pytest

from tablefit.operators.density import kernel_densities
from tablefit.operators.histogram import compute_histograms, compute_column_stats
from tablefit.plans import profiles
from tablefit.sources.tables import from_records
from tests.support import INF, NAN, assert_same_rows, load_frame

RNG = np.random.default_rng(7)
SAMPLES = {
    "five values": np.array([1.0, 2, 3, 4, 10]),
    "on the edges": np.arange(101) * (0.7 / 100),
    "long tails": RNG.standard_cauchy(3000),
    "far outlier": np.append(RNG.normal(size=3000), 1e6),
    "large offset": 1e8 + RNG.normal(size=500) * 300,
    "tiny scale": RNG.normal(size=500) * 1e-12,
}


def make_df_with_stats(spark, values):
    df = from_records(spark, zip([*map(float, values), None, NAN, INF]), "v double")
    return df, compute_column_stats(df, ["v"])


def exact_density(values, grid):
    bandwidth = np.std(values, ddof=1) * len(values) ** -0.2
    kernels = np.exp(-0.5 * np.square(np.subtract.outer(grid, values) / bandwidth))
    density = kernels.mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))
    return np.where(density < 1e-30, 0, density)


@pytest.mark.parametrize("name", SAMPLES)
def test_histograms_match_numpy(spark, name):
    actual = (
        compute_histograms(*make_df_with_stats(spark, SAMPLES[name]))
        .orderBy("bin_no")
        .toPandas()
    )
    counts, edges = np.histogram(SAMPLES[name], 100)
    assert actual.n_values.tolist() == counts.tolist()
    assert actual.bin_lo.tolist() == edges[:-1].tolist()
    assert actual.bin_hi.tolist() == edges[1:].tolist()
    assert (actual.density * np.diff(edges)).sum() == pytest.approx(1)


def test_counts_respect_edges_when_bin_width_is_below_float_precision(spark):
    values = 1e16 + np.array([0.0, 2, 2, 4, 6])
    actual = (
        compute_histograms(*make_df_with_stats(spark, values))
        .orderBy("bin_no")
        .toPandas()
    )
    expected = np.bincount(
        np.searchsorted(actual.bin_lo, values, side="right") - 1, minlength=100
    )
    assert actual.n_values.tolist() == expected.tolist()


def test_constant_column_has_widened_bins_and_null_kde(spark):
    df, stats = make_df_with_stats(spark, [5, 5])
    expected = [("v", 0, 4.5, 5.0, 0, 0.0), ("v", 1, 5.0, 5.5, 2, 2.0)]
    assert_same_rows(compute_histograms(df, stats, bins=2).collect(), expected)
    kde_df = kernel_densities(df, stats, points=2)
    assert kde_df.collect() == [("v", 0, 5.0, None), ("v", 1, 5.0, None)]


def test_column_without_finite_values_returns_no_rows(spark):
    df, stats = make_df_with_stats(spark, [])
    assert (
        compute_histograms(df, stats).isEmpty()
        and kernel_densities(df, stats).isEmpty()
    )


@pytest.mark.parametrize("name", SAMPLES)
def test_default_kde_matches_exact_density(spark, name):
    values = SAMPLES[name]
    actual = (
        kernel_densities(*make_df_with_stats(spark, values))
        .orderBy("point_no")
        .toPandas()
    )
    grid = values.min() + np.arange(500) * (np.ptp(values) / 499)
    assert actual.x.tolist() == grid.tolist()
    np.testing.assert_allclose(
        actual.density, exact_density(values, grid), rtol=1e-9, atol=0
    )


def test_approximate_kde_is_within_a_tenth_of_a_percent(spark, data_dir):
    days_pdf = load_frame(data_dir, "store_days")
    curves = (
        profiles.wide_densities_approx(spark, data_dir).toPandas().groupby("measure")
    )
    assert curves.size().to_dict() == {
        name: 500 for name in days_pdf.columns[4:] if days_pdf[name].count()
    }
    for measure, curve in curves:
        values = days_pdf[measure].dropna().to_numpy(float)
        if np.ptp(values):
            expected = exact_density(values, curve.x.to_numpy())
            np.testing.assert_allclose(curve.density, expected, rtol=1e-3, atol=2e-30)
        else:
            assert curve.density.isna().all()
