"""Interpretable tree summaries: the best split per feature and a shallow regression tree."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, shiftright, when

from tablefit.functions.columns import as_double, literal_at
from tablefit.operators.profile import unpivot_values
from tablefit.operators.ranges import ROWS_PER_RANGE, ValueRanges
from tablefit.operators.roles import complete_rows, model_rows, validate_model_columns
from tablefit.operators.split_search import best_splits, weight_sums
from tablefit.sources.tables import from_records
from tablefit.sources.workspace import materialize

FEATURE_TIE_TOLERANCE = 1e-12
NODE_TIE_TOLERANCE = 1e-9
MAX_READABLE_DEPTH = 8


def best_split_by_feature(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    rows_per_task: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Return ``feature, threshold, sse_reduction`` with each side's row count and mean target.

    Each feature uses the rows where it and the target are finite. Constant features are omitted.
    """
    validate_model_columns(df, features, target)
    valid_df = complete_rows(df, [target])
    examples_df, offset, ranges = _prepare_examples(
        valid_df, features, target, rows_per_task
    )
    return best_splits(
        _unpivot_features(examples_df, features),
        ["position"],
        ranges,
        FEATURE_TIE_TOLERANCE,
    ).select(
        literal_at(features, col("position")).alias("feature"),
        "threshold",
        col("reduction").alias("sse_reduction"),
        col("left_weight").alias("n_left"),
        col("right_weight").alias("n_right"),
        (col("left_mean") + offset).alias("mean_left"),
        (col("right_mean") + offset).alias("mean_right"),
    )


def tree_rules(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    max_depth: int = 4,
    rows_per_task: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Fit an exact regression tree and return ``node_id, n, mean_target, feature, threshold``.

    The root is node 1, and node k has the children 2k (at or below the threshold) and 2k + 1.
    Leaves have a null feature. All complete rows are used, and each level is searched in one pass.
    """
    if not 1 <= max_depth <= MAX_READABLE_DEPTH:
        raise ValueError(
            f"depth must lie between 1 and {MAX_READABLE_DEPTH}, got {max_depth}"
        )
    valid_df = model_rows(df, features, target)
    examples_df, offset, ranges = _prepare_examples(
        valid_df, features, target, rows_per_task
    )
    # Rows with identical features follow the same path, so pre-aggregate them once for all levels.
    target_bounds = F.min("y").alias("lowest"), F.max("y").alias("highest")
    aggregated_df = examples_df.groupBy(*examples_df.columns[: len(features)]).agg(
        *weight_sums(), *target_bounds
    )
    examples_df = materialize(aggregated_df, "tree-points")
    splits: dict[int, Row] = {}
    for level in range(max_depth):
        level_df = examples_df.withColumn("node", _route_to_node(splits)).filter(
            col("node") >= 1 << level
        )
        splits_df = best_splits(
            _unpivot_features(level_df, features, "node"),
            ["node"],
            ranges,
            NODE_TIE_TOLERANCE,
        )
        splits |= {split.node: split for split in splits_df.collect()}

    node_path = array(
        *(shiftright("leaf", levels_up) for levels_up in range(max_depth + 1))
    )
    nodes_df = (
        examples_df.withColumn("leaf", _route_to_node(splits))
        .select(explode(node_path).alias("node"), "*")
        .filter(col("node") > 0)
        .groupBy("node")
        .agg(*weight_sums(), F.min("lowest"), F.max("highest"))
    )
    rules, internal_nodes = [], {0}
    for node, n, total, min_target, max_target in sorted(nodes_df.collect()):
        if node // 2 in internal_nodes:
            is_impure = min_target < max_target
            rule = (None, None)
            mean_target = offset + total / n if is_impure else min_target
            # The search also splits pure nodes (constant target), so treat those as leaves here.
            if is_impure and node in splits:
                rule = features[splits[node].position], splits[node].threshold
                internal_nodes.add(node)
            rules.append((node, n, mean_target, *rule))
    schema = (
        "node_id int, n bigint, mean_target double, feature string, threshold double"
    )
    return from_records(df.sparkSession, rules, schema)


def _prepare_examples(
    df: DataFrame, features: Sequence[str], target: str, rows_per_task: int
) -> tuple[DataFrame, float, ValueRanges]:
    """Return the training examples, the target offset subtracted in ``total``, and value ranges.

    The offset is the point in the target's range closest to zero. It keeps running sums accurate
    when the target is far from zero and, unlike the mean, is not skewed by outliers.
    """
    examples_df = df.select(
        *(as_double(name).alias(f"x{i}") for i, name in enumerate(features)),
        as_double(target).alias("y"),
    )
    n, offset = examples_df.selectExpr(
        "count(*)", "least(greatest(0D, min(y)), max(y))"
    ).first()
    examples_df = examples_df.withColumns(
        {"weight": lit(1), "total": col("y") - offset}
    )
    if n <= rows_per_task:
        return examples_df, offset, ValueRanges()
    values = _unpivot_features(examples_df, features)
    return (
        examples_df,
        offset,
        ValueRanges.balanced(values, n * len(features), rows_per_task),
    )


def _unpivot_features(
    examples_df: DataFrame, features: Sequence[str], *keep: str
) -> DataFrame:
    feature_cols = [f"x{i}" for i in range(len(features))]
    return unpivot_values(examples_df, feature_cols, [*keep, "weight", "total"]).filter(
        "value IS NOT NULL"
    )


def _route_to_node(splits: Mapping[int, Row], node: int = 1) -> Column:
    """Return the ID of the deepest node that each row reaches under the given splits."""
    if node not in splits:
        return lit(node)
    goes_left = col(f"x{splits[node].position}") <= splits[node].threshold
    return when(goes_left, _route_to_node(splits, 2 * node)).otherwise(
        _route_to_node(splits, 2 * node + 1)
    )
