"""Random forest regression that uses all training rows and is reproducible across clusters.

MLlib splits features only at a limited number of thresholds, so rows that share the same bin for
every feature (a grid *cell*) are indistinguishable to every tree. Precomputing the thresholds lets
them cover long tails and allows scoring to run once per cell instead of once per row.

MLlib seeds its bootstrap per partition. Rows are therefore hash-partitioned by key, with a
partition count that depends only on the row count.

MLlib traverses every tree for every row at each level, and stores two numbers per row and tree.
Above `MAX_WALKED_ROWS`, trees are trained on per-cell aggregates of each bootstrap sample instead
(see `bagging`). The random draws differ, but the sampling and split logic are the same.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    when,
    xxhash64,
)

from tablefit.functions.columns import as_double, column
from tablefit.functions.formatting import format_fixed
from tablefit.functions.hashing import DEFAULT_SEED
from tablefit.functions.numbers import all_finite, finite_or_null
from tablefit.operators.bagging import grow_trees
from tablefit.operators.forest_export import as_mllib_forest
from tablefit.operators.grouping import get_fixed_partition_count
from tablefit.operators.lookup import Lookup
from tablefit.operators.model import read_model_metadata, write_model_metadata
from tablefit.operators.roles import model_rows, require_numeric
from tablefit.sources.tables import from_records
from tablefit.sources.workspace import cached, shared_folder

THRESHOLD_PROBES = 1000
MIN_TASK_EXAMPLES = 1000
MAX_TASK_EXAMPLES = 100_000
SMALL_TABLE_TASKS = 8
MAX_BROADCAST_CELLS = 50_000
MAX_WALKED_ROWS = 100_000
MAX_DEPTH = 30


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for bagged squared-error trees that consider all features at every split."""

    trees: int = 200
    max_depth: int = 8
    bins: int = 32
    seed: int = DEFAULT_SEED


DEFAULT_SETTINGS = ForestSettings()


@dataclass(frozen=True)
class _FeatureGrid:
    """Grid of cells defined by each feature's bin thresholds."""

    thresholds: list[list[float]]

    @property
    def bins(self) -> list[str]:
        """Names of the bin index columns, one per feature."""
        return [f"_bin{i}" for i in range(len(self.thresholds))]

    @property
    def shape(self) -> list[int]:
        """Number of bins per feature."""
        return [len(cut_points) + 1 for cut_points in self.thresholds]

    @property
    def count(self) -> int:
        return math.prod(self.shape)

    def assign(self, df: DataFrame, features: Sequence[str]) -> DataFrame:
        """Add the `bins` columns. Missing values are binned as 0.0, so the caller must mask them."""
        input_cols = {
            f"_input{i}": coalesce(finite_or_null(column(name)), lit(0.0)) + 0.0
            for i, name in enumerate(features)
        }
        splits = [[-math.inf, *cut_points, math.inf] for cut_points in self.thresholds]
        bucketizer = Bucketizer(
            splitsArray=splits, inputCols=list(input_cols), outputCols=self.bins
        )
        binned = bucketizer.transform(df.withColumns(input_cols)).drop(*input_cols)
        return binned.withColumns({name: expr(f"int({name})") for name in self.bins})

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per grid cell with its bin indices."""
        bin_exprs, stride = [], 1
        for name, cut_points in zip(self.bins, self.thresholds, strict=True):
            bin_exprs.append(f"int(id div {stride} % {len(cut_points) + 1}) AS {name}")
            stride *= len(cut_points) + 1
        return spark.range(self.count).selectExpr(*bin_exprs)

    def with_vectors(self, binned: DataFrame) -> DataFrame:
        return binned.withColumn("_vector", array_to_vector(array(*self.bins)))


@dataclass(frozen=True)
class Forest:
    """A fitted random forest and its feature order. Predicts null if it had no training rows."""

    features: list[str]
    target: str
    n_train: int
    target_range: list[float] | None = None
    thresholds: list[list[float]] | None = None
    trees: RandomForestRegressionModel | None = None

    @property
    def origin(self) -> float:
        """Offset subtracted from the target for training, to avoid precision loss in its variance."""
        target_min, target_max = self.target_range
        return min(max(0.0, target_min), target_max)

    def score(self, df: DataFrame, output: str = "predicted") -> DataFrame:
        """Add the mean prediction across trees, or null where a feature is missing."""
        require_numeric(df, self.features)
        if self.trees is None:
            return df.withColumn(output, lit(None).cast("double"))
        cells = _FeatureGrid(self.thresholds)
        scored_df = self._predict_cells(cells, cells.assign(df, self.features))
        # Clamp to the training range, which a mean of training values can exceed only through rounding.
        target_min, target_max = map(lit, self.target_range)
        prediction = least(
            greatest(col("_prediction") + self.origin, target_min), target_max
        )
        is_valid = all_finite([*self.features, "_prediction"])
        result_df = scored_df.withColumn(output, when(is_valid, prediction))
        return result_df.drop("_prediction", *cells.bins)

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return each feature's share of the reduction in squared error, averaged across trees."""
        shares = [0.0] * len(self.features)
        if self.trees is not None:
            shares = self.trees.featureImportances.toArray().tolist()
        return importance_table(spark, self.features, shares)

    def save(self, spark: SparkSession, path: str) -> None:
        write_model_metadata(spark, path, self, without=["trees"])
        if self.trees is not None:
            self.trees.save(f"{path}/trees")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forest":
        forest = cls(**read_model_metadata(spark, path))
        if not forest.n_train:
            return forest
        return replace(forest, trees=RandomForestRegressionModel.load(f"{path}/trees"))

    def _predict_cells(self, cells: _FeatureGrid, binned: DataFrame) -> DataFrame:
        """Add ``_prediction`` by scoring the full grid if it is small, otherwise only non-empty cells."""
        spark = binned.sparkSession

        def predict(df: DataFrame) -> DataFrame:
            return self.trees.transform(cells.with_vectors(df)).drop("_vector")

        if cells.count <= MAX_BROADCAST_CELLS:
            return binned.join(
                broadcast(predict(cells.table(spark))), cells.bins, "left"
            )
        if binned.isStreaming:
            return predict(binned)
        # Traversing hundreds of trees is slow, so repartition even a few megabytes for parallelism.
        distinct_cells_df = (
            binned.select(*cells.bins)
            .distinct()
            .repartition(get_fixed_partition_count(spark))
        )
        # Sort for cache locality: adjacent cells follow nearly the same path through every tree.
        predictions_df = predict(distinct_cells_df.sortWithinPartitions(*cells.bins))
        return Lookup.build(predictions_df, cells.bins).attach(binned)


def fit_forest(
    train_df: DataFrame,
    features: Sequence[str],
    target: str,
    key: str,
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> Forest:
    """Fit a forest on unscaled complete rows. `key` identifies rows, making retries deterministic."""
    complete_df = model_rows(train_df, features, target)
    y = as_double(target)
    n, target_min, target_max = complete_df.agg(
        F.count("*"), F.min(y), F.max(y)
    ).first()
    if not n:
        return Forest(list(features), target, n)
    forest = Forest(list(features), target, n, [target_min, target_max])
    fit = _fit_on_rows if n <= MAX_WALKED_ROWS else partial(_fit_on_aggregates, n)
    with cached(
        _partition_examples(forest, complete_df, key, settings.seed)
    ) as examples_df:
        input_cols = examples_df.columns[2:]
        cells = _FeatureGrid(
            _compute_bin_thresholds(examples_df, input_cols, settings.bins)
        )
        trees = fit(cells.assign(examples_df, input_cols), cells, settings)
    return replace(forest, thresholds=cells.thresholds, trees=trees)


def importance_table(
    spark: SparkSession, features: Sequence[str], shares: Sequence[float]
) -> DataFrame:
    """Return ``feature, importance, place, shown``, ranked from 1 for the least important feature."""
    ranked = enumerate(sorted(zip(shares, features, strict=True)), 1)
    records = [(feature, importance, rank) for rank, (importance, feature) in ranked]
    importance_df = from_records(
        spark, records, "feature string, importance double, place int"
    )
    return importance_df.withColumn("shown", format_fixed(col("importance"), 3))


def _tree_params(settings: ForestSettings) -> dict[str, int | str]:
    col_params = {
        "featuresCol": "_vector",
        "labelCol": "label",
        "predictionCol": "_prediction",
    }
    return col_params | {
        "maxDepth": settings.max_depth,
        "maxBins": settings.bins,
        "seed": settings.seed,
    }


def _fit_on_rows(
    binned: DataFrame, cells: _FeatureGrid, settings: ForestSettings
) -> RandomForestRegressionModel:
    # MLlib checkpoints its cached node IDs to this directory to truncate their lineage.
    shared_folder(binned.sparkSession)
    estimator = RandomForestRegressor(
        numTrees=settings.trees,
        featureSubsetStrategy="all",
        cacheNodeIds=True,
        **_tree_params(settings),
    )
    # Sort for cache locality: rows in the same cell follow the same path through every tree.
    return estimator.fit(
        cells.with_vectors(binned.sortWithinPartitions(*cells.bins, "draw", "label"))
    )


def _fit_on_aggregates(
    n_rows: int, binned: DataFrame, cells: _FeatureGrid, settings: ForestSettings
) -> RandomForestRegressionModel:
    # Fail fast: MLlib would also reject these settings, but only after training has finished.
    if (
        settings.trees < 1
        or settings.bins < 2
        or not 0 <= settings.max_depth <= MAX_DEPTH
    ):
        raise ValueError(
            f"A forest needs a tree, two bins and a depth from 0 to {MAX_DEPTH}, got {settings}"
        )
    nodes = grow_trees(
        binned,
        cells.bins,
        n_rows,
        settings.trees,
        settings.max_depth,
        settings.seed,
        cells.shape,
    )
    return as_mllib_forest(
        binned.sparkSession, nodes, len(cells.bins), _tree_params(settings)
    )


def _partition_examples(
    forest: Forest, df: DataFrame, key: str, seed: int
) -> DataFrame:
    """Select ``draw``, ``label`` and the features, with deterministic partitioning and row order."""
    examples_df = df.select(
        xxhash64(column(key), lit(seed)).alias("draw"),
        (as_double(forest.target) - forest.origin).alias("label"),
        *(as_double(name).alias(f"x{i}") for i, name in enumerate(forest.features)),
    )
    # Each task sends statistics for all nodes, so keep the partition count low for small inputs.
    min_partitions = min(SMALL_TABLE_TASKS, forest.n_train // MIN_TASK_EXAMPLES + 1)
    n_partitions = max(min_partitions, forest.n_train // MAX_TASK_EXAMPLES)
    return examples_df.repartition(n_partitions, "draw").sortWithinPartitions(
        *examples_df.columns
    )


def _compute_bin_thresholds(
    examples_df: DataFrame, input_cols: Sequence[str], bins: int
) -> list[list[float]]:
    """Compute each feature's bin thresholds from its approximate quantiles over all examples.

    Each partition is a random sample, so quantiles are sketched per partition and then combined by
    taking their medians. Unlike merging sketches, this does not depend on task completion order.
    """
    probabilities = lit(np.linspace(0, 1, THRESHOLD_PROBES))
    sketches = (
        percentile_approx(x, probabilities, 2 * THRESHOLD_PROBES).alias(x)
        for x in input_cols
    )
    per_partition_df = (
        examples_df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .agg(*sketches)
    )
    quantiles_df = per_partition_df.select(posexplode(arrays_zip(*input_cols))).select(
        "pos", "col.*"
    )
    medians = (
        expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {x}) AS {x}")
        for x in input_cols
    )
    quantiles = quantiles_df.groupBy("pos").agg(*medians).toArrow()
    return [
        _choose_thresholds(np.sort(quantiles[x].to_numpy()), bins) for x in input_cols
    ]


def _choose_thresholds(quantiles: np.ndarray, bins: int) -> list[float]:
    """Choose bin thresholds from a feature's evenly spaced quantiles.

    Low-cardinality features are split between consecutive distinct values. Otherwise, half the
    thresholds are equal-frequency and half are equal-width: equal-frequency binning alone would put
    a long tail, where errors are largest, in a single bin.
    """
    distinct_values = np.unique(quantiles)
    if len(distinct_values) == 1:
        cut_points = distinct_values
    elif len(distinct_values) <= bins:
        cut_points = distinct_values[:-1] / 2 + distinct_values[1:] / 2
    else:
        # Exclude the minimum and maximum so that a single outlier cannot distort the thresholds.
        steps = np.linspace(0, 1, (bins - 1) // 2)
        equal_width = quantiles[1] * (1 - steps) + quantiles[-2] * steps
        equal_frequency = np.quantile(
            quantiles, np.linspace(0, 1, bins // 2 + 2)[1:-1], method="higher"
        )
        cut_points = np.concatenate([equal_width, equal_frequency])
    return np.unique(cut_points + 0.0).tolist()
