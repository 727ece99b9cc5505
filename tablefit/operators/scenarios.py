"""Parse and score what-if scenarios from raw form input in ``<feature>_text`` columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, nullif, when

from tablefit.functions.columns import column, to_columns
from tablefit.functions.formatting import format_dollars
from tablefit.functions.numbers import WHITESPACE_PATTERN, finite_or_null, parse_decimal
from tablefit.operators.model import Model


def parse_scenarios(
    requests_df: DataFrame, features: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Return the `keep` columns and each feature as a double, or null if not a finite number."""
    feature_cols = (
        parse_decimal(column(f"{name}_text"), WHITESPACE_PATTERN).alias(name)
        for name in features
    )
    parsed_df = requests_df.select(*to_columns(keep), *feature_cols)
    return parsed_df.withColumns(
        {name: finite_or_null(column(name)) for name in features}
    )


def with_bad_fields(scenarios_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``bad_fields``: a comma-separated list of null features, or null if there are none."""
    null_features = concat_ws(
        ",", *(when(column(name).isNull(), name) for name in features)
    )
    return scenarios_df.withColumn("bad_fields", nullif(null_features, lit("")))


def score_scenarios(model: Model, scenarios_df: DataFrame) -> DataFrame:
    """Add ``bad_fields`` and, for valid rows, ``prediction`` and its dollar string ``shown``."""
    scored_df = model.score(with_bad_fields(scenarios_df, model.features), "prediction")
    return scored_df.withColumn("shown", format_dollars(col("prediction")))
