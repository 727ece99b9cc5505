"""Run a job from the command line: ``python -m tablefit <job> <source> <output> [options]``."""

import argparse
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablefit.jobs import analysis, loading, preparation, scoring, training
from tablefit.plans.catalogue import Query, all_queries
from tablefit.sources.csv_files import export_csv
from tablefit.sources.publishing import read_published
from tablefit.streaming import following

OPTIONS = {
    "source": {
        "help": "the input file or folder, or the output of the job that comes before"
    },
    "output": {"help": "the folder in which results are published"},
    "table": {"help": "the name of a published table"},
    "values": {
        "nargs": "+",
        "help": "one number for each of the model's features, in order",
    },
    "to": {"help": "a new folder for the CSV files"},
    "data_dir": {
        "help": "the folder that holds the retailer's tables as <name>.parquet"
    },
    "--to": {"help": "a new folder in which to store the result as Parquet"},
    "--target": {"required": True, "help": "the column to chart or to predict"},
    "--features": {
        "required": True,
        "nargs": "+",
        "help": "the columns to predict from",
    },
    "--trees": {"type": int, "help": "how many trees to grow"},
    "--max-depth": {"type": int, "help": "how deep a tree may grow, at most 30"},
    "--model": {"required": True, "help": "the output of a job that publishes a model"},
    "--encodings": {
        "help": "the preparation that encoded the model's categories, if another job"
    },
    "--source-format": {
        "choices": loading.SOURCE_FORMATS,
        "help": "parquet, unless stated",
    },
    "--layout": {
        "choices": loading.LAYOUTS,
        "help": "insist on the cleaned header (default), only report others, or infer any columns",
    },
    "--baseline": {"required": True, "help": "the Parquet table to compare with"},
    "--interval": {
        "help": "such as '1 minute'; without it, stop when all input is read"
    },
}

# Reports that are small enough to print in full.
REPORT_NAMES = (
    "loaded",
    "columns",
    "preview",
    "summary",
    "heat_map",
    "audit",
    "coefficients",
    "figures",
    "importances",
    "metrics",
)


def predict(spark: SparkSession, model: str, values: Sequence[str]) -> None:
    """Print a published model's prediction for one set of feature values."""
    print(scoring.score_single_request(spark, model, values))


def show_table(spark: SparkSession, output: str, table: str) -> None:
    """Print the first rows of a published table."""
    read_published(spark, output, table).show(truncate=False)


def export_table(spark: SparkSession, output: str, table: str, to: str) -> None:
    """Export a published table to CSV for use in a spreadsheet or plotting tool."""
    export_csv(read_published(spark, output, table), to)


def run_query(
    spark: SparkSession, query: Query, data_dir: str, to: str | None = None
) -> None:
    """Run a predefined query on the retail tables and preview the result or write it to Parquet."""
    result_df = query(spark, data_dir)
    if to:
        result_df.write.parquet(to)
    else:
        result_df.show(truncate=False)


JOBS = {
    "import": (loading.run_csv_import, "source output"),
    "clean": (preparation.run_cleaning, "source output --source-format"),
    "prepare": (preparation.run_preparation, "source output --source-format"),
    "raw-to-model": (preparation.run_raw_to_model, "source output --source-format"),
    "load": (loading.run_typed_load, "source output --layout"),
    "describe": (analysis.run_description, "source output --layout"),
    "analyse": (analysis.run_profit_analysis, "source output --layout"),
    "distribution": (analysis.run_distribution, "source output --target --layout"),
    "train-forest": (
        training.run_forest_training,
        "source output --features --target --trees --max-depth --layout",
    ),
    "score": (
        scoring.run_batch_scoring,
        "source output --model --encodings --source-format",
    ),
    "whatif": (scoring.run_whatif, "source output --model"),
    "predict": (predict, "values --model"),
    "follow-csv": (following.follow_csv_files, "source output --interval"),
    "follow-orders": (following.follow_order_lines, "source output --interval"),
    "follow-summary": (following.follow_summary, "source output --interval"),
    "follow-correlations": (following.follow_correlations, "source output --interval"),
    "follow-drift": (
        following.follow_profit_drift,
        "source output --baseline --interval",
    ),
    "follow-model": (following.follow_linear_model, "source output --interval"),
    "follow-whatif": (following.follow_requests, "source output --model --interval"),
    "follow-metrics": (following.follow_model_runs, "source output --interval"),
    "show": (show_table, "output table"),
    "export": (export_table, "output table to"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and query, using their docstrings as help text."""
    parser = argparse.ArgumentParser(
        prog="tablefit", description="Profile tables and fit models."
    )
    jobs = parser.add_subparsers(required=True, metavar="job")
    for name, (job, options) in JOBS.items():
        _add_command(jobs, name, job, options).set_defaults(job=job)
    queries = _add_command(jobs, "query", run_query).add_subparsers(
        required=True, metavar="name"
    )
    for name, query in all_queries().items():
        _add_command(queries, name, query, "data_dir --to").set_defaults(
            job=run_query, query=query
        )
    return parser


def _add_command(
    subparsers, name: str, func: Callable, options: str = ""
) -> argparse.ArgumentParser:
    description = func.__doc__.replace("`", "")
    command = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    for option in options.split():
        command.add_argument(option, default=argparse.SUPPRESS, **OPTIONS[option])
    return command


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = vars(parser.parse_args(argv))
    job = args.pop("job")
    spark = SparkSession.builder.appName(f"tablefit {job.__name__}").getOrCreate()
    try:
        result = job(spark, **args)
    except (ValueError, FileNotFoundError, AnalysisException) as exc:
        parser.exit(1, f"tablefit: {exc}\n")
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result:
        _print_reports(result)


def _print_reports(results: Mapping[str, DataFrame]) -> None:
    print(f"published: {', '.join(results)}")
    for name in REPORT_NAMES:
        if name in results:
            print(name)
            results[name].show(100, truncate=False)
