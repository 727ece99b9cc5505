"""Cross-validation, backtesting and feature selection for linear models.

Each function scans the input once, regardless of how many models it compares.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from tablefit.functions.columns import column, quoted
from tablefit.functions.hashing import DEFAULT_SEED
from tablefit.operators.linear import EVALUATION_SCHEMA, LinearModel, train_test_moments
from tablefit.operators.moments import Moments, collect_moments
from tablefit.operators.roles import model_rows, require_types
from tablefit.operators.split import fold_number
from tablefit.sources.tables import from_records

TIE_TOLERANCE = 1e-12
# MSE is a difference of moments, so it is only accurate to this fraction of the target variance.
NOISE_FLOOR = 1e-14


def cross_validate(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    key: str,
    num_folds: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run k-fold cross-validation and return the evaluation metrics for each ``fold``."""
    columns = [*features, target]
    examples = model_rows(df, features, target)
    moments = collect_moments(examples, columns, fold_number(key, num_folds, seed))
    results = []
    for fold in range(num_folds):
        train = sum(
            (moments[k] for k in range(num_folds) if k != fold), Moments.empty(columns)
        )
        model = LinearModel.from_moments(train, features, target)
        results.append((fold, *model.evaluate(moments[fold])))
    return from_records(df.sparkSession, results, f"fold int, {EVALUATION_SCHEMA}")


def backtest(
    df: DataFrame, features: Sequence[str], target: str, period_col: str
) -> DataFrame:
    """Evaluate each period after the first with a model fitted on all earlier periods.

    `period_col` is an ``int`` column such as a year. The result contains each period's evaluation
    metrics, ``actual_total`` and ``predicted_total``.
    """
    require_types(df, {period_col: "int"})
    examples = model_rows(df, features, target).filter(column(period_col).isNotNull())
    moments = collect_moments(examples, [*features, target], column(period_col))
    periods = sorted(moments)
    results = []
    for period, train in zip(
        periods[1:], accumulate(map(moments.get, periods[:-1])), strict=True
    ):
        model = LinearModel.from_moments(train, features, target)
        test = moments[period]
        mean_pred = model.mean_prediction(test)
        totals = float(test.means[-1]) * test.n, (
            None if mean_pred is None else mean_pred * test.n
        )
        results.append((period, *model.evaluate(test), *totals))
    metrics_schema = f"{EVALUATION_SCHEMA}, actual_total double, predicted_total double"
    return from_records(
        df.sparkSession, results, f"{quoted(period_col)} int, {metrics_schema}"
    )


def forward_selection(
    split_df: DataFrame, candidates: Sequence[str], target: str
) -> DataFrame:
    """Run forward feature selection and return ``round_no, feature, train_mse, test_mse``.

    Each step adds the candidate that minimises training MSE, breaking ties by name. Test MSE is
    reported but does not affect the selection.
    """
    train, test = train_test_moments(split_df, candidates, target)
    variance = float(train.products[-1, -1]) / max(train.n, 1)
    selected, results, mse = [], [], variance
    for step in range(1, len(candidates) + 1):
        remaining = sorted(set(candidates) - set(selected))
        models = {
            n: LinearModel.from_moments(train, [*selected, n], target)
            for n in remaining
        }
        errors = {
            n: min(model.evaluate(train).mse or 0.0, mse) for n, model in models.items()
        }
        tie_threshold = (
            min(errors.values()) * (1 + TIE_TOLERANCE) + variance * NOISE_FLOOR
        )
        best = min(remaining, key=lambda name: errors[name] > tie_threshold)
        selected.append(best)
        mse, is_fitted = errors[best], models[best].coefficients is not None
        results.append(
            (step, best, mse if is_fitted else None, models[best].evaluate(test).mse)
        )
    schema = "round_no int, feature string, train_mse double, test_mse double"
    return from_records(split_df.sparkSession, results, schema)
