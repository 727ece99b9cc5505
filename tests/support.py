"""Assertion helpers and NumPy reference implementations for the tests."""

import contextlib
import hashlib
import io
import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

NAN, INF = math.nan, math.inf


def run_sql(query, data_dir):
    """Run a DuckDB query over the Parquet tables in `data_dir` and return column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def assert_same_rows(actual, expected, rel=1e-9, absolute=1e-9):
    """Assert that two collections of rows match, ignoring order and with a tolerance for floats."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected, strict=True):
        matches = (
            _is_close(a, b, rel, absolute)
            for a, b in zip(row, expected_row, strict=True)
        )
        assert all(matches), f"{row} instead of {expected_row}"


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _is_close(a, b, rel, absolute):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=absolute) or (a != a and b != b)
    return a == b


def assert_quartiles_within_one_percent(quartiles, values):
    values = np.asarray(values)
    assert list(quartiles) == sorted(quartiles)
    for probability, quartile in zip((0.25, 0.5, 0.75), quartiles, strict=True):
        assert quartile in values
        assert (values < quartile).sum() <= (probability + 0.01) * len(values) + 1
        assert (values <= quartile).sum() >= (probability - 0.01) * len(values) - 1


def explain_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def load_frame(data_dir, table):
    """Load a Parquet table into pandas, with missing and infinite numbers as NaN."""
    return pd.read_parquet(f"{data_dir}/{table}.parquet").replace([INF, -INF], NAN)


def md5_of(key):
    return hashlib.md5(f"42|{key}".encode()).hexdigest()


def trains(key):
    return int(md5_of(key)[:8], 16) % 10000 < 8000


def least_squares(train_pdf, features, target):
    """Return the least-squares intercept and slopes with minimum-norm standardised coefficients."""
    x = train_pdf[features].to_numpy(float)
    y = train_pdf[target].to_numpy(float)
    scale = np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), INF)
    slopes = (
        np.linalg.lstsq((x - x.mean(axis=0)) / scale, y - y.mean(), rcond=1e-9)[0]
        / scale
    )
    return y.mean() - slopes @ x.mean(axis=0), slopes


def reference_regression_metrics(actual, predicted):
    mse = float(np.mean((np.asarray(actual) - predicted) ** 2))
    return mse, math.sqrt(mse), float(1 - mse / np.var(actual))


def linear_evaluation(pdf, features, target):
    """Fit OLS on a hash-based split; return train and test sizes, and test MSE, RMSE and R2."""
    complete_pdf = pdf.dropna(subset=[*features, target])
    train_mask = complete_pdf.row_id.map(trains)
    intercept, slopes = least_squares(complete_pdf[train_mask], features, target)
    test_pdf = complete_pdf[~train_mask]
    predicted = intercept + test_pdf[features].to_numpy(float) @ slopes
    return (
        int(train_mask.sum()),
        len(test_pdf),
        *reference_regression_metrics(test_pdf[target], predicted),
    )
