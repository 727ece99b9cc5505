"""Validate and evaluate analysts' feature and target choices, a table of ``features, target_name``.

Each choice uses only the rows that are complete in its own columns. Rows are grouped by missingness
pattern so that choices can share one pass: each sums the groups in which all its columns are present.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_size,
    coalesce,
    col,
    exists,
    lit,
    sort_array,
    when,
)

from tablefit.functions.columns import column
from tablefit.functions.numbers import all_finite, finite_or_null
from tablefit.operators.linear import (
    EVALUATION_SCHEMA,
    TEST_GROUP,
    TRAIN_GROUP,
    LinearModel,
    split_group_id,
)
from tablefit.operators.moments import Moments, collect_moments
from tablefit.operators.roles import require_numeric
from tablefit.sources.tables import from_records

# Maximum non-shared columns in a batch of choices, which bounds the number of missingness patterns.
COLUMNS_PER_PASS = 12
PICK_SCHEMA = "features array<string>, target_name string"
PICK_KEYS = ["features", "target_name"]


class _FeatureChoice(NamedTuple):
    features: list[str]
    target: str

    @property
    def names(self) -> set[str]:
        return {*self.features, self.target}


class _ChoiceBatch(NamedTuple):
    """Choices computed in one pass. The pattern bitmask has one bit per column not shared by all."""

    picks: list[_FeatureChoice]

    @property
    def names(self) -> list[str]:
        return sorted(set.union(*(choice.names for choice in self.picks)))

    @property
    def shared(self) -> list[str]:
        return sorted(set.intersection(*(choice.names for choice in self.picks)))

    @property
    def bits(self) -> dict[str, int]:
        return {
            name: 1 << i
            for i, name in enumerate(sorted(set(self.names) - set(self.shared)))
        }

    def with_patterns(self, df: DataFrame) -> DataFrame:
        flags = (
            when(all_finite([name]), bit).otherwise(0)
            for name, bit in self.bits.items()
        )
        usable_df = df.filter(all_finite(self.shared)) if self.shared else df
        return usable_df.withColumn("_pattern", sum(flags, lit(0)))

    def needs(self) -> Iterator[tuple[_FeatureChoice, int]]:
        """Yield each choice with the bitmask of the columns it requires."""
        bits = self.bits
        return (
            (choice, sum(bits.get(name, 0) for name in choice.names))
            for choice in self.picks
        )


def validate_choices(choices: DataFrame, known_columns: Sequence[str]) -> DataFrame:
    """Add a validation ``status`` to each choice, and deduplicate and sort its features."""
    features = col("features")
    target = col("target_name")

    def is_unknown(name: Column) -> Column:
        return name.isNull() | ~name.isin(*known_columns)

    status = (
        when(features.isNull() | (array_size(features) == 0), "no_features")
        .when(target.isNull() | (target == ""), "no_target")
        .when(exists(features, is_unknown) | is_unknown(target), "unknown_column")
        .when(array_contains(features, target), "target_is_feature")
        .otherwise("ok")
    )
    feature_set = sort_array(array_distinct(features))
    return choices.withColumns({"status": status, "features": feature_set})


def count_usable_rows(
    choices: DataFrame, df: DataFrame, known_columns: Sequence[str]
) -> DataFrame:
    """Return each choice with its ``status`` and, if valid, ``n_features`` and ``n_complete``."""
    require_numeric(df, known_columns)
    validated_df = validate_choices(choices, known_columns)
    results = []
    for batch in _plan_batches(validated_df):
        counts = batch.with_patterns(df).groupBy("_pattern").count().collect()
        for choice, required_mask in batch.needs():
            n_complete = sum(
                n for pattern, n in counts if pattern & required_mask == required_mask
            )
            results.append((*choice, len(choice.features), n_complete))
    schema = f"{PICK_SCHEMA}, n_features int, n_complete bigint"
    return validated_df.join(
        from_records(df.sparkSession, results, schema), PICK_KEYS, "left"
    )


def evaluate_choices(
    choices: DataFrame, split: DataFrame, known_columns: Sequence[str]
) -> DataFrame:
    """Fit a linear model for each valid choice and return the choice with its evaluation."""
    require_numeric(split, known_columns)
    validated_df = validate_choices(choices, known_columns)
    results = []
    for batch in _plan_batches(validated_df):
        names = batch.names
        # The fill value never affects a fit: each choice skips patterns missing any of its columns.
        filled_cols = {
            name: coalesce(finite_or_null(column(name)), lit(0.0)) for name in names
        }
        filled_df = batch.with_patterns(split).withColumns(filled_cols)
        group_moments = collect_moments(
            filled_df, names, col("_pattern") * 2 + split_group_id()
        )
        for choice, required_mask in batch.needs():
            split_moments = [Moments.empty(names)] * 2
            for group_id, moments in group_moments.items():
                pattern, split_id = divmod(group_id, 2)
                if pattern & required_mask == required_mask:
                    split_moments[split_id] += moments
            model = LinearModel.from_moments(split_moments[TRAIN_GROUP], *choice)
            results.append((*choice, *model.evaluate(split_moments[TEST_GROUP])))
    schema = f"{PICK_SCHEMA}, {EVALUATION_SCHEMA}"
    return validated_df.join(
        from_records(split.sparkSession, results, schema), PICK_KEYS
    )


def _plan_batches(validated_df: DataFrame) -> list[_ChoiceBatch]:
    """Batch the distinct valid choices into passes. The known columns bound how many are collected."""
    distinct_df = (
        validated_df.filter(col("status") == "ok").select(*PICK_KEYS).distinct()
    )
    batches: list[_ChoiceBatch] = []
    for choice in sorted(_FeatureChoice(*row) for row in distinct_df.collect()):
        if (
            batches
            and len(_ChoiceBatch([*batches[-1].picks, choice]).bits) <= COLUMNS_PER_PASS
        ):
            batches[-1].picks.append(choice)
        else:
            batches.append(_ChoiceBatch([choice]))
    return batches
