"""Single-pass least-squares regression on standardised features, with an intercept."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import zip_longest
from typing import NamedTuple

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tablefit.functions.columns import column, to_columns
from tablefit.functions.numbers import finite_or_null
from tablefit.operators.model import read_model_metadata, write_model_metadata
from tablefit.operators.moments import Moments, collect_moments
from tablefit.operators.roles import model_rows, require_numeric
from tablefit.operators.split import TEST
from tablefit.sources.tables import from_records
from tablefit.sources.workspace import cached

# Components with a relative variance below this are treated as rounding noise from collinearity.
RANK_TOLERANCE = 1e-12

TRAIN_GROUP, TEST_GROUP = 0, 1
EVALUATION_SCHEMA = "n_train bigint, n_test bigint, mse double, rmse double, r2 double"
TERMS_SCHEMA = (
    "term string, raw_coefficient double, scaled_coefficient double, "
    "train_mean double, train_stddev double"
)


class Evaluation(NamedTuple):
    """Training and test row counts, and test metrics. Undefined metrics are None."""

    n_train: int
    n_test: int
    mse: float | None = None
    rmse: float | None = None
    r2: float | None = None


@dataclass(frozen=True)
class LinearModel:
    """A fitted model with its feature order and scaling. Coefficients are in the original units.

    A model without training rows has no coefficients and predicts null.
    """

    features: list[str]
    target: str
    n_train: int
    target_mean: float | None = None
    means: list[float] | None = None
    stddevs: list[float] | None = None
    coefficients: list[float] | None = None

    @classmethod
    def from_moments(
        cls, train_moments: Moments, features: Sequence[str], target: str
    ) -> "LinearModel":
        """Fit a model by solving the normal equations for the standardised features.

        Constant features get a coefficient of 0. For collinear features, the minimum-norm solution
        on the standardised scale is used.
        """
        moments = train_moments.select([*features, target])
        if not moments.n or not np.isfinite(moments.products).all():
            return cls(list(features), target, moments.n)
        norms = np.sqrt(np.diag(moments.products))[:-1]
        scale = np.divide(1, norms, out=np.zeros_like(norms), where=norms > 0)
        correlations = moments.products[:-1, :-1] * scale * scale[:, None]
        target_products = moments.products[:-1, -1] * scale
        solution = np.linalg.lstsq(correlations, target_products, RANK_TOLERANCE)[0]
        *means, target_mean = moments.means.tolist()
        stddevs = moments.stddevs[:-1].tolist()
        coefficients = (solution * scale + 0.0).tolist()
        return cls(
            list(features), target, moments.n, target_mean, means, stddevs, coefficients
        )

    @property
    def intercept(self) -> float | None:
        if self.coefficients is None:
            return None
        return self.target_mean - float(np.dot(self.coefficients, self.means))

    def named_coefficients(self) -> dict[str, float | None]:
        return dict(zip_longest(self.features, self.coefficients or []))

    def score(self, df: DataFrame, output: str = "predicted") -> DataFrame:
        """Add the prediction, or null where a feature is missing. Supports streaming input."""
        require_numeric(df, self.features)
        return df.withColumn(output, self._prediction())

    def mean_prediction(self, moments: Moments) -> float | None:
        """Compute a dataset's mean prediction from its moments."""
        if self.coefficients is None or not moments.n:
            return None
        mean_deltas = moments.select(self.features).means - self.means
        return self.target_mean + float(np.dot(self.coefficients, mean_deltas))

    def evaluate(self, test_moments: Moments) -> Evaluation:
        """Compute test metrics from moments, with MSE as residual variance plus squared bias."""
        if self.coefficients is None or not test_moments.n:
            return Evaluation(self.n_train, test_moments.n)
        test_moments = test_moments.select([*self.features, self.target])
        residual_weights = np.append(self.coefficients, -1.0)
        bias = self.mean_prediction(test_moments) - test_moments.means[-1]
        mse = float(
            max(residual_weights @ test_moments.products @ residual_weights, 0.0)
            / test_moments.n
            + bias * bias
        )
        variance = float(test_moments.products[-1, -1]) / test_moments.n
        r2 = 1 - mse / variance if variance else None
        return Evaluation(self.n_train, test_moments.n, mse, math.sqrt(mse), r2)

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return raw and scaled coefficients and intercept, with scaling statistics; see `TERMS_SCHEMA`."""
        if self.coefficients is None:
            feature_terms = [(name, None, None, None, None) for name in self.features]
        else:
            feature_params = zip(
                self.features, self.coefficients, self.means, self.stddevs, strict=True
            )
            feature_terms = [
                (name, coef, coef * stddev, mean, stddev if self.n_train > 1 else None)
                for name, coef, mean, stddev in feature_params
            ]
        intercept = ("intercept", self.intercept, self.target_mean, None, None)
        return from_records(spark, [*feature_terms, intercept], TERMS_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        write_model_metadata(spark, path, self)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        return cls(**read_model_metadata(spark, path))

    def _prediction(self) -> Column:
        if self.coefficients is None:
            return lit(None).cast("double")
        feature_params = zip(self.features, self.means, self.coefficients, strict=True)
        contributions = (
            (finite_or_null(column(name)) - mean) * coef
            for name, mean, coef in feature_params
        )
        return sum(contributions, lit(self.target_mean))


def fit_linear(
    train_df: DataFrame, features: Sequence[str], target: str
) -> LinearModel:
    """Fit the feature scaling and coefficients on complete rows."""
    moments = collect_moments(
        model_rows(train_df, features, target), [*features, target], lit(0)
    )
    return LinearModel.from_moments(moments[0], features, target)


def split_group_id() -> Column:
    """Map the train/test ``side`` column to a group ID for aggregating moments."""
    return when(col("side") == TEST, TEST_GROUP).otherwise(TRAIN_GROUP)


def train_test_moments(
    split_df: DataFrame, features: Sequence[str], target: str
) -> tuple[Moments, Moments]:
    """Compute training and test moments over complete rows in a single pass."""
    moments = collect_moments(
        model_rows(split_df, features, target), [*features, target], split_group_id()
    )
    return moments[TRAIN_GROUP], moments[TEST_GROUP]


def fit_and_evaluate(
    split_df: DataFrame, features: Sequence[str], target: str
) -> tuple[LinearModel, Evaluation]:
    """Fit on the training set and evaluate on the test set, scanning the data once."""
    train_moments, test_moments = train_test_moments(split_df, features, target)
    model = LinearModel.from_moments(train_moments, features, target)
    return model, model.evaluate(test_moments)


def fit_mllib_linear(
    train_df: DataFrame, features: Sequence[str], target: str
) -> PipelineModel:
    """Fit the equivalent MLlib pipeline, for tools that expect a `PipelineModel`.

    The assembler, scaler and regression run on cached input. Predictions are written to ``predicted``.
    """
    stages = [
        VectorAssembler(
            inputCols=list(features), outputCol="assembled", handleInvalid="keep"
        ),
        StandardScaler(inputCol="assembled", outputCol="standardised", withMean=True),
        LinearRegression(
            featuresCol="standardised", labelCol=target, predictionCol="predicted"
        ),
    ]
    examples_df = model_rows(train_df, features, target).select(
        *to_columns([*features, target])
    )
    with cached(examples_df):
        return Pipeline(stages=stages).fit(examples_df)
