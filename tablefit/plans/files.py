"""Queries that read, validate, parse and write text data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablefit.functions.formatting import format_dollars, format_fixed
from tablefit.jobs.loading import POSITIONAL, run_typed_load
from tablefit.jobs.scoring import parse_requests
from tablefit.operators.scenarios import with_bad_fields
from tablefit.retail import MAIN_FEATURES, ROW_KEY, TARGET
from tablefit.sources import uploads
from tablefit.sources.csv_files import export_csv, read_exported_csv
from tablefit.sources.tables import read_table, table_path
from tablefit.sources.workspace import scratch_path


def csv_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned CSV files into a typed table and return it, quarantining malformed rows."""
    source = table_path(data_dir, "cleaned_csv")
    output = scratch_path(spark, "typed-load")
    return run_typed_load(spark, source, output, POSITIONAL)["records"]


def upload_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parse status, column count and row count of each uploaded CSV file."""
    return uploads.upload_status(read_table(spark, data_dir, "uploaded_files"))


def upload_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each uploaded CSV file's schema, using the narrowest type that fits each column."""
    return uploads.upload_schemas(read_table(spark, data_dir, "uploaded_files"))


def upload_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of all readable uploaded CSV files in long format."""
    return uploads.upload_cells(read_table(spark, data_dir, "uploaded_files"))


def csv_export_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw order lines to CSV and read them back unchanged."""
    lines = read_table(spark, data_dir, "order_lines")
    output = scratch_path(spark, "csv-export")
    export_csv(lines, output)
    return read_exported_csv(spark, output, lines.schema)


def scenario_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate what-if requests, parse their values as numbers and list any invalid fields."""
    requests = read_table(spark, data_dir, "scenario_inputs")
    return with_bad_fields(parse_requests(requests, MAIN_FEATURES), MAIN_FEATURES)


def amount_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each profit as a dollar amount and to two and three decimal places."""
    profit = col(TARGET)
    return read_table(spark, data_dir, "cleaned_lines").select(
        ROW_KEY,
        profit,
        format_dollars(profit).alias("dollars"),
        format_fixed(profit, 2).alias("two_places"),
        format_fixed(profit, 3).alias("three_places"),
    )
