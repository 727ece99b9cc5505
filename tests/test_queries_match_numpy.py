"""Check queries against pandas and NumPy implementations that are independent of their SQL."""

import pandas as pd
import pytest

from tablefit.plans import features, linear_models, profiles
from tablefit.retail import ALL_MEASURES, MAIN_FEATURES, MAIN_MEASURES
from tests.support import (
    assert_same_rows,
    least_squares,
    load_frame,
    md5_of,
    reference_regression_metrics,
    trains,
)


@pytest.fixture(scope="module")
def lines(data_dir):
    return load_frame(data_dir, "cleaned_lines")


@pytest.fixture(scope="module")
def examples(lines):
    return lines.dropna(subset=MAIN_MEASURES)


def fit_and_predict(train, test):
    intercept, coefficients = least_squares(train, MAIN_FEATURES, "profit")
    return test.assign(
        predicted=intercept + test[MAIN_FEATURES].to_numpy(float) @ coefficients
    )


def assert_matches_numpy(actual_df, expected_rows):
    """Assert that a DataFrame matches rows of NumPy values, treating expected NaNs as nulls."""
    casts = [
        {"double": float, "string": str}.get(dtype, int)
        for _, dtype in actual_df.dtypes
    ]
    expected = (
        [None if pd.isna(v) else cast(v) for cast, v in zip(casts, row)]
        for row in expected_rows
    )
    assert_same_rows(actual_df.collect(), expected)


def test_table_preview(spark, data_dir):
    first_rows = pd.read_parquet(f"{data_dir}/cleaned_lines.parquet").nsmallest(
        5, "row_id"
    )
    expected = first_rows[["row_id", *MAIN_MEASURES]].reset_index(drop=True)
    actual = profiles.table_preview(spark, data_dir).toPandas()
    pd.testing.assert_frame_equal(actual, expected, check_dtype=False, check_exact=True)


def test_column_choice_validation(spark, data_dir, lines):
    def validate_choice(feature_cols, target):
        if feature_cols is None or len(feature_cols) == 0:
            return "no_features", None, None
        if not target:
            return "no_target", None, None
        if not {*feature_cols, target} <= set(ALL_MEASURES):
            return "unknown_column", None, None
        if target in feature_cols:
            return "target_is_feature", None, None
        return (
            "ok",
            len(set(feature_cols)),
            len(lines.dropna(subset=[*set(feature_cols), target])),
        )

    choices = pd.read_parquet(f"{data_dir}/column_choices.parquet").itertuples(
        index=False
    )
    expected = [
        (key, *validate_choice(feature_cols, target))
        for key, feature_cols, target in choices
    ]
    assert_matches_numpy(features.column_choice_validation(spark, data_dir), expected)


def test_split_balance(spark, data_dir, lines):
    expected = [
        (
            split,
            name,
            values.count(),
            values.isna().sum(),
            *values.agg(["mean", "std", "min", "max"]),
        )
        for split, group in lines.groupby(
            lines.row_id.map(lambda key: "train" if trains(key) else "test")
        )
        for name, values in group[ALL_MEASURES].items()
    ]
    assert_matches_numpy(features.split_balance(spark, data_dir), expected)


def test_shipping_days_by_year(spark, data_dir):
    order_lines = load_frame(data_dir, "order_lines").sort_values("exported_at")
    latest = order_lines.drop_duplicates("row_id", keep="last")
    order_dates = pd.to_datetime(latest.order_date)
    shipping_days = (pd.to_datetime(latest.ship_date) - order_dates).dt.days
    expected = [
        (
            *keys,
            len(days),
            days.isna().sum(),
            (days < 0).sum(),
            days.mean(),
            days.min(),
            days.max(),
        )
        for keys, days in shipping_days.groupby(
            [order_dates.dt.year, latest.ship_mode], dropna=False
        )
    ]
    assert_matches_numpy(features.shipping_days_by_year(spark, data_dir), expected)


def test_linear_errors_by_discount(spark, data_dir, examples):
    is_train = examples.row_id.map(trains)
    expected = []
    for discount, group in fit_and_predict(
        examples[is_train], examples[~is_train]
    ).groupby("discount"):
        mse = ((group.profit - group.predicted) ** 2).mean()
        expected.append(
            (
                discount,
                len(group),
                group.profit.mean(),
                group.predicted.mean(),
                mse,
                mse**0.5,
            )
        )
    assert_matches_numpy(
        linear_models.linear_errors_by_discount(spark, data_dir), expected
    )


def test_linear_cross_validation(spark, data_dir, examples):
    folds = examples.row_id.map(lambda key: int(md5_of(key)[:8], 16) % 10_000 // 2_000)
    expected = []
    for fold in range(5):
        test = fit_and_predict(examples[folds != fold], examples[folds == fold])
        expected.append(
            (
                fold,
                sum(folds != fold),
                len(test),
                *reference_regression_metrics(test.profit, test.predicted),
            )
        )
    assert_matches_numpy(
        linear_models.linear_cross_validation(spark, data_dir), expected
    )


def test_linear_yearly_backtest(spark, data_dir, examples):
    years, expected = examples.order_year, []
    for year in sorted(years.dropna().unique())[1:]:
        test = fit_and_predict(examples[years < year], examples[years == year])
        metrics = (
            *reference_regression_metrics(test.profit, test.predicted),
            test.profit.sum(),
            test.predicted.sum(),
        )
        expected.append((year, sum(years < year), len(test), *metrics))
    assert_matches_numpy(
        linear_models.linear_yearly_backtest(spark, data_dir), expected
    )
