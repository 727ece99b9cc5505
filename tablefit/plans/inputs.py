"""Inputs shared by multiple queries."""

from pyspark.sql import DataFrame, SparkSession

from tablefit.operators.linear import LinearModel, fit_linear
from tablefit.operators.orders import latest_order_lines
from tablefit.operators.roles import model_rows
from tablefit.operators.split import training_rows, weighted_split
from tablefit.retail import MAIN_FEATURES, MAIN_MEASURES, ROW_KEY, TARGET
from tablefit.sources.tables import read_table


def current_order_lines(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    """Return the given columns from the latest version of each order line."""
    return latest_order_lines(read_table(spark, data_dir, "order_lines"), names)


def product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main measures of the latest order lines with a non-null ``product_id``."""
    lines = current_order_lines(spark, data_dir, "product_id", *MAIN_MEASURES)
    return lines.filter("product_id IS NOT NULL")


def store_measures(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Return the wide ``store_days`` table and its measure column names (``sales`` onwards)."""
    store_days = read_table(spark, data_dir, "store_days")
    return store_days, store_days.columns[store_days.columns.index("sales") :]


def split_cleaned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cleaned order lines, assigned to an 80/20 train/test split by key hash."""
    return weighted_split(read_table(spark, data_dir, "cleaned_lines"), ROW_KEY)


def profit_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned train and test rows with no missing sales, quantity, discount or profit."""
    return model_rows(split_cleaned_lines(spark, data_dir), MAIN_FEATURES, TARGET)


def fit_profit_model(examples: DataFrame) -> LinearModel:
    """Fit a linear model of profit on sales, quantity and discount using the training set."""
    return fit_linear(training_rows(examples), MAIN_FEATURES, TARGET)
