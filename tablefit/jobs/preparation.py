"""Cleaning, feature preparation and end-to-end training jobs for the raw order export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, split

from tablefit.jobs.loading import (
    CLEANED_FILES,
    ORDER_LINES,
    PARQUET,
    LoadedTable,
    load_export,
)
from tablefit.operators.encoding import apply_target_encoding, fit_target_encoding
from tablefit.operators.evaluation import METRIC_COLUMNS
from tablefit.operators.linear import fit_and_evaluate
from tablefit.operators.orders import (
    REJECTED,
    clean_lines,
    latest_order_lines,
    with_date_features,
)
from tablefit.operators.roles import complete_rows
from tablefit.operators.split import training_rows, weighted_split
from tablefit.operators.summary import summary
from tablefit.retail import (
    ALL_FEATURES,
    CSV_HEADER,
    CSV_HEADINGS,
    DATE_FEATURES,
    ENCODED_CATEGORIES,
    EXPORT_TYPES,
    MAIN_MEASURES,
    ROW_KEY,
    TARGET,
)
from tablefit.sources.csv_files import export_csv, read_exported_csv
from tablefit.sources.publishing import new_version, write_tables
from tablefit.sources.tables import from_records
from tablefit.sources.workspace import materialize


def run_cleaning(
    spark: SparkSession, source: str, output: str, source_format: str = PARQUET
) -> dict[str, DataFrame]:
    """Deduplicate the raw export to its latest order lines, clean them, and reject invalid ones.

    Publishes all ``lines``, partitioned by ``verdict`` (``clean`` or ``rejected``), and an
    ``audit`` table of counts per problem. The output can be used as input to `run_preparation`.
    """
    export_df, reports = load_export(spark, source, source_format)
    lines_df = clean_lines(export_df)
    with new_version(spark, output) as version_dir:
        lines_df.write.partitionBy("verdict").parquet(f"{version_dir}/{ORDER_LINES}")
        written_df = spark.read.schema(lines_df.schema).parquet(
            f"{version_dir}/{ORDER_LINES}"
        )
        rejected_df = written_df.filter(col("verdict") == REJECTED)
        problems_df = rejected_df.select(
            explode(split("problems", ",")).alias("problem")
        )
        audit_df = problems_df.groupBy("problem").agg(count("*").alias("n_lines"))
        return {ORDER_LINES: written_df} | write_tables(
            version_dir, {"audit": audit_df} | reports
        )


def run_preparation(
    spark: SparkSession, source: str, output: str, source_format: str = PARQUET
) -> dict[str, DataFrame]:
    """Transform the raw export into cleaned CSV files for downstream jobs.

    Publishes the ``cleaned`` files, with date features and target-encoded categories, and the
    ``encodings``, which are fitted on the training rows only.
    """
    export = load_export(spark, source, source_format)
    with new_version(spark, output) as version_dir:
        prepared_df, prep_tables = _prepare(export, MAIN_MEASURES, version_dir)
        csv_df = prepared_df.select(*CSV_HEADINGS).toDF(*CSV_HEADER)
        export_csv(csv_df, f"{version_dir}/{CLEANED_FILES}")
    cleaned_df = read_exported_csv(
        spark, f"{version_dir}/{CLEANED_FILES}", csv_df.schema
    )
    return {CLEANED_FILES: cleaned_df.toDF(*CSV_HEADINGS)} | prep_tables


def run_raw_to_model(
    spark: SparkSession, source: str, output: str, source_format: str = PARQUET
) -> dict[str, DataFrame]:
    """Prepare the raw export, then fit and evaluate a linear model on all eight features.

    Publishes the ``prepared`` table, its ``summary``, the ``encodings``, the ``model``, and its
    coefficients and test metrics as ``figures``.
    """
    export = load_export(spark, source, source_format)
    with new_version(spark, output) as version_dir:
        prepared_df, prep_tables = _prepare(
            export, [*MAIN_MEASURES, *DATE_FEATURES], version_dir
        )
        written_tables = write_tables(
            version_dir, {"prepared": prepared_df.select(*CSV_HEADINGS, "side")}
        )
        model, evaluation = fit_and_evaluate(
            written_tables["prepared"], ALL_FEATURES, TARGET
        )
        model.save(spark, f"{version_dir}/model")
        model_stats = model.named_coefficients() | {"intercept": model.intercept}
        model_stats |= {
            label: getattr(evaluation, name) for label, name in METRIC_COLUMNS.items()
        }
        reports = {
            "summary": summary(written_tables["prepared"], MAIN_MEASURES),
            "figures": from_records(
                spark, model_stats.items(), "figure string, figure_value double"
            ),
        }
        return written_tables | prep_tables | write_tables(version_dir, reports)


def _prepare(
    export: LoadedTable, required_cols: list[str], version_dir: str
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Split and target-encode the latest order lines that have values for all `required_cols`.

    Returns the prepared DataFrame and the written tables (encodings and load reports).
    """
    latest_df = latest_order_lines(export.records, list(EXPORT_TYPES))
    lines_df = complete_rows(with_date_features(latest_df), required_cols)
    projected_df = lines_df.select(
        ROW_KEY, *MAIN_MEASURES, *DATE_FEATURES, *ENCODED_CATEGORIES
    )
    # Fitting and applying the encodings both read these rows; materialize to avoid a second shuffle.
    split_df = materialize(weighted_split(projected_df, ROW_KEY), "current-lines")
    encodings_df = fit_target_encoding(
        training_rows(split_df), list(ENCODED_CATEGORIES), TARGET
    )
    written_tables = write_tables(
        version_dir, {"encodings": encodings_df} | export.reports
    )
    return (
        apply_target_encoding(
            split_df, written_tables["encodings"], ENCODED_CATEGORIES
        ),
        written_tables,
    )
