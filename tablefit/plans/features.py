"""Feature engineering queries: column selection, train/test splits, scaling and encoding."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from tablefit.operators import split
from tablefit.operators.choices import count_usable_rows
from tablefit.operators.encoding import apply_target_encoding, fit_target_encoding
from tablefit.operators.grouping import fill_missing_groups
from tablefit.operators.orders import with_date_features
from tablefit.operators.profile import column_statistics
from tablefit.operators.roles import assemble_features, complete_rows
from tablefit.operators.scaling import standardise
from tablefit.plans.inputs import (
    current_order_lines,
    profit_examples,
    split_cleaned_lines,
)
from tablefit.retail import (
    ALL_MEASURES,
    ENCODED_CATEGORIES,
    MAIN_FEATURES,
    MAIN_MEASURES,
    ROW_KEY,
    TARGET,
)
from tablefit.sources.publishing import publish
from tablefit.sources.tables import from_records, read_table
from tablefit.sources.workspace import materialize, scratch_path

# A customer or product needs about this many rows before its own mean outweighs the global mean.
ID_SMOOTHING = 10


def column_choice_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each feature/target selection and count the complete rows for valid ones."""
    choices = read_table(spark, data_dir, "column_choices")
    counts = count_usable_rows(
        choices, read_table(spark, data_dir, "cleaned_lines"), ALL_MEASURES
    )
    return counts.select("choice_id", "status", "n_features", "n_complete")


def weighted_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign cleaned order lines to an approximately 80/20 train/test split by key hash."""
    return split_cleaned_lines(spark, data_dir).select(ROW_KEY, "side")


def exact_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign cleaned order lines to a train/test split that holds out exactly 20%."""
    return split.exact_split(
        read_table(spark, data_dir, "cleaned_lines").select(ROW_KEY), ROW_KEY
    )


def keyless_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random 80/20 split of the raw export, which has no unique key."""
    split_df = split.random_split(read_table(spark, data_dir, "order_lines"))
    return split_df.select(ROW_KEY, "order_date", "region", TARGET, "side")


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train and test statistics per measure to check that the holdout is representative."""
    stats = column_statistics(
        split_cleaned_lines(spark, data_dir), ALL_MEASURES, by=["side"]
    )
    group_keys = product([split.TRAIN, split.TEST], ALL_MEASURES)
    expected = from_records(spark, group_keys, "side string, measure string")
    return fill_missing_groups(expected, stats, expected.columns, ["n", "n_missing"])


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble a (sales, quantity, discount) vector per complete row, with profit as the label."""
    lines = read_table(spark, data_dir, "cleaned_lines")
    return assemble_features(lines, MAIN_FEATURES, TARGET, keep=[ROW_KEY])


def standardised_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the main features in both splits by the training mean and standard deviation."""
    examples = profit_examples(spark, data_dir)
    scaled = standardise(examples, split.training_rows(examples), MAIN_FEATURES)
    return scaled.select(ROW_KEY, "side", *(f"z_{name}" for name in MAIN_FEATURES))


def shipping_days_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate shipping days for the latest order lines by order year and ship mode."""
    lines = current_order_lines(spark, data_dir, "order_date", "ship_date", "ship_mode")
    days = col("shipping_days")
    return (
        with_date_features(lines)
        .groupBy("order_year", "ship_mode")
        .agg(
            count("*").alias("n_lines"),
            count_if(days.isNull()).alias("n_unknown"),
            count_if(days < 0).alias("n_negative"),
            avg(days).alias("mean_days"),
            F.min(days).alias("min_days"),
            F.max(days).alias("max_days"),
        )
    )


def target_encoding_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save target encodings (mean training profit) for ship mode, segment and region."""
    lines = current_order_lines(spark, data_dir, *ENCODED_CATEGORIES, *MAIN_MEASURES)
    split_df = split.weighted_split(complete_rows(lines, MAIN_MEASURES), ROW_KEY)
    encodings = fit_target_encoding(
        split.training_rows(split_df), list(ENCODED_CATEGORIES), TARGET
    )
    published = publish(
        scratch_path(spark, "target-encoding"), {"encodings": encodings}
    )
    return published["encodings"].withColumnRenamed("mean_target", "mean_profit")


def smoothed_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode customer and product on the latest order lines.

    Smoothing shrinks rare categories towards the global mean training profit.
    """
    outputs = {"customer_id": "te_customer", "product_id": "te_product"}
    lines = current_order_lines(spark, data_dir, *outputs, TARGET).select(
        ROW_KEY, *outputs, TARGET
    )
    lines = materialize(split.weighted_split(lines, ROW_KEY), "current-lines")
    encodings = fit_target_encoding(split.training_rows(lines), list(outputs), TARGET)
    encoded = apply_target_encoding(
        lines, materialize(encodings, "encodings"), outputs, ID_SMOOTHING
    )
    return encoded.select(ROW_KEY, "side", *outputs.values())
