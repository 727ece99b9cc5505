"""Profile the cleaned CSV files, compute a column's distribution, and fit the linear model."""

from pyspark.sql import DataFrame, SparkSession

from tablefit.functions.aggregates import DEFAULT_RANK_ERROR
from tablefit.functions.columns import column
from tablefit.jobs.loading import CLEANED, load_table
from tablefit.operators.correlation import correlation_matrix, heat_map
from tablefit.operators.density import kernel_densities
from tablefit.operators.evaluation import (
    actual_and_predicted,
    ideal_line,
    unpivot_metrics,
)
from tablefit.operators.histogram import compute_histograms, compute_column_stats
from tablefit.operators.linear import EVALUATION_SCHEMA, fit_and_evaluate
from tablefit.operators.profile import (
    column_statistics,
    preview,
    row_count,
    schema_table,
)
from tablefit.operators.roles import model_rows, require_numeric
from tablefit.operators.split import holdout_rows
from tablefit.operators.summary import pivot_summary
from tablefit.retail import (
    CORRELATION_ORDER,
    CSV_HEADINGS,
    DERIVED_FEATURES,
    MAIN_FEATURES,
    MAIN_MEASURES,
    TARGET,
    get_csv_headings,
)
from tablefit.sources.publishing import new_version, publish, write_tables
from tablefit.sources.tables import from_records
from tablefit.sources.workspace import cached

FEATURES = get_csv_headings(MAIN_FEATURES)
MEASURES = get_csv_headings(MAIN_MEASURES)
PROFIT = CSV_HEADINGS[TARGET]


def run_description(
    spark: SparkSession, source: str, output: str, layout: str = CLEANED
) -> dict[str, DataFrame]:
    """Profile sales, quantity, discount and profit in the cleaned CSV files.

    Publishes ``columns``, ``preview``, ``statistics`` and ``correlations``. The last two are also
    formatted for display as an eight-row ``summary`` and a ``heat_map`` labelled to two decimals.
    """
    df, reports = load_table(spark, source, layout)
    require_numeric(df, MEASURES)
    with cached(df.select(*MEASURES)) as measures_df, new_version(
        spark, output
    ) as version_dir:
        return _write_descriptive_reports(df, measures_df, reports, version_dir)


def run_profit_analysis(
    spark: SparkSession, source: str, output: str, layout: str = CLEANED
) -> dict[str, DataFrame]:
    """Profile the cleaned CSV files, then fit and evaluate the linear profit model (80/20 split).

    Publishes the `run_description` outputs, the ``model``, its ``coefficients`` and ``metrics``,
    the ``predictions`` for every test row, and a one-row ``overview``.
    """
    df, reports = load_table(spark, source, layout, split=True)
    require_numeric(df, MEASURES)
    projected_df = df.drop(*get_csv_headings(DERIVED_FEATURES))
    with cached(projected_df) as split_df, new_version(spark, output) as version_dir:
        profile_reports = _write_descriptive_reports(
            df.drop("side"), split_df, reports, version_dir
        )
        return profile_reports | _write_fit_reports(split_df, version_dir)


def run_distribution(
    spark: SparkSession, source: str, output: str, target: str, layout: str = CLEANED
) -> dict[str, DataFrame]:
    """Compute a column's 100-bin density histogram and 500-point kernel density estimate.

    Publishes both series in the ``chart`` table and the row count as ``loaded``.
    """
    if not target:
        raise ValueError("Choose a target column")
    df, reports = load_table(spark, source, layout)
    require_numeric(df, [target])
    with cached(df.select(column(target))) as target_df:
        column_stats = compute_column_stats(target_df, [target])
        histogram_df = compute_histograms(target_df, column_stats).selectExpr(
            "'histogram' AS series",
            "bin_no AS idx",
            "bin_lo AS x",
            "n_values",
            "density",
        )
        kde_df = kernel_densities(target_df, column_stats).selectExpr(
            "'curve' AS series", "point_no AS idx", "x", "density"
        )
        chart_df = histogram_df.unionByName(kde_df, allowMissingColumns=True)
        return publish(
            output, {"loaded": row_count(target_df), "chart": chart_df} | reports
        )


def _write_descriptive_reports(
    df: DataFrame,
    measures_df: DataFrame,
    reports: dict[str, DataFrame],
    version_dir: str,
) -> dict[str, DataFrame]:
    matrix_order = get_csv_headings(CORRELATION_ORDER)
    profile_tables = {
        "columns": schema_table(df),
        "preview": preview(df),
        "statistics": column_statistics(
            measures_df, MEASURES, rank_error=DEFAULT_RANK_ERROR
        ),
        "correlations": correlation_matrix(measures_df, matrix_order, missing="zero"),
    }
    written_tables = write_tables(version_dir, profile_tables | reports)
    display_tables = {
        "summary": pivot_summary(written_tables["statistics"], MEASURES),
        "heat_map": heat_map(written_tables["correlations"], matrix_order),
    }
    return written_tables | write_tables(version_dir, display_tables)


def _write_fit_reports(split_df: DataFrame, version_dir: str) -> dict[str, DataFrame]:
    spark = split_df.sparkSession
    examples_df = model_rows(split_df, FEATURES, PROFIT)
    model, evaluation = fit_and_evaluate(examples_df, FEATURES, PROFIT)
    model.save(spark, f"{version_dir}/model")
    predictions_df = actual_and_predicted(
        model, holdout_rows(examples_df), split_df.columns[:1]
    )
    line_bounds = ideal_line(predictions_df).first()
    overview_df = from_records(
        spark,
        [(split_df.count(), *evaluation, line_bounds.actual_lo, line_bounds.actual_hi)],
        f"n_records bigint, {EVALUATION_SCHEMA}, line_lo double, line_hi double",
    )
    reports = {
        "coefficients": model.terms(spark),
        "metrics": unpivot_metrics(overview_df),
        "predictions": predictions_df,
        "overview": overview_df,
    }
    return write_tables(version_dir, reports)
