"""Target encoding: replace each category by the mean target of its training rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    posexplode,
    when,
)

from tablefit.functions.aggregates import mean
from tablefit.functions.columns import as_double, column, literal_at
from tablefit.operators.lookup import Lookup, estimate_size_bytes
from tablefit.operators.roles import complete_rows
from tablefit.sources.tables import from_records


def fit_target_encoding(
    train_df: DataFrame, category_cols: Sequence[str], target: str
) -> DataFrame:
    """Compute ``column_name, category, n_train, mean_target`` for all category columns in one pass.

    Categories are compared as exact strings. Each column also gets a null-category row holding the
    global training mean, which is the fallback for null and unseen values.
    """
    # An extra constant category column yields the global mean in the same aggregation.
    global_position = len(category_cols)
    category_values = array(
        *(column(name).cast("string") for name in category_cols), lit("")
    )
    exploded_df = complete_rows(train_df, [target]).select(
        posexplode(category_values).alias("position", "category"),
        as_double(target).alias("y"),
    )
    # A null-target row ensures the global group exists even when there are no training rows.
    placeholder_df = from_records(
        train_df.sparkSession,
        [(global_position, "", None)],
        "position int, category string, y double",
    )
    means_df = (
        exploded_df.filter(col("category").isNotNull())
        .unionByName(placeholder_df)
        .groupBy("position", "category")
        .agg(count("y").alias("n_train"), mean(col("y")).alias("mean_target"))
    )
    is_category = col("position") < global_position
    col_name = literal_at(category_cols, col("position"))
    col_names = when(is_category, array(col_name)).otherwise(lit(list(category_cols)))
    return means_df.select(
        explode(col_names).alias("column_name"),
        when(is_category, col("category")).alias("category"),
        "n_train",
        "mean_target",
    )


def apply_target_encoding(
    df: DataFrame,
    encodings_df: DataFrame,
    output_cols: Mapping[str, str],
    smoothing: float = 0.0,
) -> DataFrame:
    """Add target-encoded columns. `output_cols` maps each category column to its output name.

    `encodings_df` should be a persisted result of `fit_target_encoding`, since it is read once per
    column. `smoothing` shrinks each mean towards the global mean with the weight of that many rows.
    """
    if smoothing < 0:
        raise ValueError(f"smoothing must not be negative, got {smoothing}")
    category = col("category")
    n = col("n_train")
    mean_target = col("mean_target")
    stats_df = encodings_df.groupBy("column_name").agg(
        F.max(when(category.isNull(), mean_target)),
        estimate_size_bytes(encodings_df.select(category, mean_target)),
    )
    stats_by_column = {name: stats for name, *stats in stats_df.collect()}
    if unknown := [name for name in output_cols if name not in stats_by_column]:
        raise ValueError(f"No encoding has been learned for {unknown}")
    for name, output_col in output_cols.items():
        global_mean, size_bytes = stats_by_column[name]
        fallback = lit(global_mean).cast("double")
        encoded = mean_target + (fallback - mean_target) * smoothing / (n + smoothing)
        lookup_df = encodings_df.filter(
            (col("column_name") == name) & category.isNotNull()
        )
        lookup = Lookup(
            lookup_df.select(category, encoded.alias("_encoded")),
            ["category"],
            size_bytes,
        )
        df = lookup.attach(df, on=[column(name).cast("string")])
        df = df.withColumn(output_col, coalesce("_encoded", fallback)).drop("_encoded")
    return df
