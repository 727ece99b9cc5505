"""Shared input loaders, and jobs that ingest CSV files into typed tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tablefit.functions.numbers import all_finite
from tablefit.operators.orders import CLEAN, latest_order_lines
from tablefit.operators.roles import require_types
from tablefit.operators.split import random_split, weighted_split
from tablefit.retail import (
    ALL_MEASURES,
    CSV_HEADER,
    CSV_HEADINGS,
    EXPORT_COLUMNS,
    EXPORT_REQUIRED,
    EXPORT_TYPES,
    TARGET,
)
from tablefit.sources.csv_files import read_csv
from tablefit.sources.csv_import import import_records, read_whole_files
from tablefit.sources.csv_lines import (
    RECORD,
    REJECTED,
    SKIPPED,
    classify_lines,
    file_headers,
    key_text,
    parse_records,
    read_csv_lines,
)
from tablefit.sources.publishing import (
    new_version,
    publish,
    resolve_input,
    write_tables,
)
from tablefit.sources.workspace import materialize

# Output subdirectories for order lines (import and cleaning jobs) and CSV files (preparation job).
ORDER_LINES = "lines"
CLEANED_FILES = "cleaned"

SOURCE_FORMATS = PARQUET, CSV = "parquet", "csv"
LAYOUTS = CLEANED, POSITIONAL, INFERRED = "cleaned", "positional", "inferred"


class LoadedTable(NamedTuple):
    """Loaded records and the source file reports that the job should publish."""

    records: DataFrame
    reports: dict[str, DataFrame]


def load_export(
    spark: SparkSession, source: str, source_format: str = PARQUET
) -> LoadedTable:
    """Load the raw order export and validate its schema.

    `source` may be the output of an import or cleaning job. CSV files are imported as in
    `run_csv_import`, with rejected input reported in ``quarantine``.
    """
    if source_format not in SOURCE_FORMATS:
        raise ValueError(f"The source format must be one of {SOURCE_FORMATS}")
    if source_format == CSV:
        records_df = import_records(
            read_whole_files(spark, source), EXPORT_COLUMNS, EXPORT_REQUIRED
        )
        records_df = materialize(records_df, "imported-records")
        quarantine_df = records_df.filter("reason IS NOT NULL").drop(*EXPORT_COLUMNS)
        export_df = records_df.filter("reason IS NULL").select(*EXPORT_COLUMNS)
        return LoadedTable(export_df, {"quarantine": quarantine_df})
    export_df = spark.read.parquet(resolve_input(spark, source, ORDER_LINES))
    require_types(export_df, EXPORT_TYPES)
    if "verdict" in export_df.columns:
        export_df = export_df.filter(col("verdict") == CLEAN)
    return LoadedTable(export_df, {})


def run_csv_import(
    spark: SparkSession, source: str, output: str
) -> dict[str, DataFrame]:
    """Import the raw order export from CSV files into a typed table of the latest order lines.

    Publishes ``lines``, the latest version of each order line across all files, and ``quarantine``,
    every rejected file and record with its file name and rejection reason.
    """
    export_df, reports = load_export(spark, source, CSV)
    return publish(
        output,
        {ORDER_LINES: latest_order_lines(export_df, export_df.columns)} | reports,
    )


def load_table(
    spark: SparkSession, source: str, layout: str = CLEANED, split: bool = False
) -> LoadedTable:
    """Load CSV records with header names as columns. `source` may be a preparation job's output.

    * ``cleaned`` validates each line and fails unless every file has the expected header.
    * ``positional`` reads files the same way but allows mismatched headers.
    * ``inferred`` accepts any columns and infers their types from the data.

    The first two report each file's header in ``headers``. `split` adds a ``side`` column for an
    80/20 train/test split, assigned by Row ID, or randomly for the inferred layout.
    """
    if layout == INFERRED:
        df = read_csv(spark, resolve_input(spark, source, CLEANED_FILES))
        return LoadedTable(random_split(df) if split else df, {})
    lines_df, reports = _load_cleaned_lines(spark, source, layout)
    if not split:
        return LoadedTable(parse_records(lines_df, CSV_HEADER), reports)
    split_df = weighted_split(lines_df.withColumn("key", key_text()), "key")
    return LoadedTable(parse_records(split_df, CSV_HEADER, keep=["side"]), reports)


def sort_lines(lines_df: DataFrame) -> DataFrame:
    """Classify each line by ``kind`` and rename CSV headings to the cleaned table's column names."""
    rename_map = {heading: name for name, heading in CSV_HEADINGS.items()}
    return classify_lines(lines_df, CSV_HEADER).withColumnsRenamed(rename_map)


def build_load_results(classified_df: DataFrame) -> dict[str, DataFrame]:
    """Build ``records``, ``quarantine`` and ``files`` totals from the saved `sort_lines` output."""
    kind = col("kind")
    file_stats_df = classified_df.groupBy("file_name").agg(
        count_if(kind == RECORD).alias("n_records"),
        count_if(kind == SKIPPED).alias("n_skipped"),
        count_if(kind == REJECTED).alias("n_rejected"),
        count_if(all_finite(ALL_MEASURES)).alias("n_complete"),
        F.sum(TARGET).alias("profit_total"),
    )
    return {
        "records": classified_df.filter(kind == RECORD).select(*CSV_HEADINGS),
        "quarantine": classified_df.filter(kind == REJECTED).select(
            "file_name", "line_text"
        ),
        "files": file_stats_df,
    }


def run_typed_load(
    spark: SparkSession, source: str, output: str, layout: str = CLEANED
) -> dict[str, DataFrame]:
    """Load the cleaned CSV files into a typed table and quarantine malformed lines.

    Writes ``lines/kind=record`` and ``lines/kind=rejected`` in a single pass without a shuffle.
    Also publishes the ``headers`` report.
    """
    lines_df, reports = _load_cleaned_lines(spark, source, layout)
    lines_df = sort_lines(lines_df)
    with new_version(spark, output) as version_dir:
        lines_df.write.partitionBy("kind").parquet(f"{version_dir}/lines")
        reports = write_tables(version_dir, reports)
    return (
        build_load_results(
            spark.read.schema(lines_df.schema).parquet(f"{version_dir}/lines")
        )
        | reports
    )


def _load_cleaned_lines(spark: SparkSession, source: str, layout: str) -> LoadedTable:
    if layout not in (CLEANED, POSITIONAL):
        raise ValueError(f"This job cannot read files in the layout {layout!r}")
    lines_df = read_csv_lines(spark, resolve_input(spark, source, CLEANED_FILES))
    headers_df = file_headers(lines_df, CSV_HEADER)
    if layout == CLEANED:
        headers_df = materialize(headers_df, "headers")
        if (
            bad_header := headers_df.filter("status != 'ok'")
            .orderBy("file_name")
            .first()
        ):
            raise ValueError(
                f"The header of {bad_header.file_name} is {bad_header.status}; expected {','.join(CSV_HEADER)}."
                f" Choose the layout {INFERRED!r} to read columns by name, or {POSITIONAL!r}."
            )
    return LoadedTable(lines_df, {"headers": headers_df})
