"""Refit, serve and monitor models on streams."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    to_date,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tablefit.functions.columns import quoted
from tablefit.jobs.scoring import load_table_model
from tablefit.operators.evaluation import regression_metrics, filter_complete_pairs
from tablefit.operators.linear import (
    TEST_GROUP,
    TRAIN_GROUP,
    LinearModel,
    split_group_id,
)
from tablefit.operators.moments import moment_aggregates, read_moments
from tablefit.operators.roles import model_rows
from tablefit.operators.scenarios import score_scenarios, parse_scenarios
from tablefit.operators.split import weighted_split
from tablefit.retail import PAIR_KEY, REQUEST_KEY
from tablefit.sources.publishing import new_version, write_tables
from tablefit.sources.tables import from_records
from tablefit.streaming.keyed_table import KeyedTable
from tablefit.streaming.runner import (
    deduplicate_stream,
    large_state_config,
    start,
    start_running_aggregate,
)

ANSWER_SCHEMA = "scenario_id bigint, status string, prediction double, shown string, bad_fields string"


def start_linear_refit(
    stream_df: DataFrame,
    features: Sequence[str],
    target: str,
    key_col: str,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Refit on the cumulative data after each batch; publish ``model`` and a one-row ``fit`` report.

    The state holds only the moments of the train and test splits, so the latest model is evaluated
    on all test rows, including earlier batches, without storing any of them.
    """
    columns = [*features, target]
    split_df = weighted_split(model_rows(stream_df, features, target), key_col)
    moments_df = split_df.groupBy(split_group_id().alias("group")).agg(
        *moment_aggregates(columns)
    )
    coef_fields = ", ".join(f"{quoted(f'coef_{name}')} double" for name in features)
    schema = f"n_train bigint, n_test bigint, intercept double, {coef_fields}, test_rmse double"

    def refit(batch_df: DataFrame) -> None:
        spark = batch_df.sparkSession
        moments_by_split = read_moments(batch_df, columns)
        model = LinearModel.from_moments(
            moments_by_split[TRAIN_GROUP], features, target
        )
        metrics = model.evaluate(moments_by_split[TEST_GROUP])
        coefficients = model.coefficients or [None] * len(features)
        fit_row = (
            metrics.n_train,
            metrics.n_test,
            model.intercept,
            *coefficients,
            metrics.rmse,
        )
        with new_version(spark, output) as version_dir:
            model.save(spark, f"{version_dir}/model")
            write_tables(version_dir, {"fit": from_records(spark, [fit_row], schema)})

    return start_running_aggregate(moments_df, refit, output, interval)


def start_whatif(
    requests_df: DataFrame, model: str, output: str, interval: str | None = None
) -> StreamingQuery:
    """Score each request exactly once, using the model version published at query start."""
    spark = requests_df.sparkSession
    fitted_model = load_table_model(spark, model)
    scenarios_df = parse_scenarios(requests_df, fitted_model.features, [REQUEST_KEY])
    status = when(col("bad_fields").isNull(), "ok").otherwise("error")
    scored_df = score_scenarios(
        fitted_model, deduplicate_stream(scenarios_df, REQUEST_KEY)
    ).select(REQUEST_KEY, status.alias("status"), "prediction", "shown", "bad_fields")
    writer = scored_df.writeStream.format("parquet").option("path", f"{output}/answers")
    return start(spark, writer, output, interval, large_state_config(spark))


def read_answers(spark: SparkSession, output: str) -> DataFrame:
    """Read the predictions and errors committed by `start_whatif`."""
    return spark.read.schema(ANSWER_SCHEMA).parquet(f"{output}/answers")


def daily_metrics_table(output: str) -> KeyedTable:
    """Return the daily metrics table. The count ``n`` only grows, so it is the version column."""
    return KeyedTable(f"{output}/daily_metrics", ["run_id", "score_date"], "n")


def start_daily_metrics(
    df: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert ``n, mse, rmse, r2`` per run and UTC day into `daily_metrics_table`.

    Actual/predicted pairs are deduplicated by key. Each batch updates only the affected days,
    however late the data arrives.
    """
    table = daily_metrics_table(output)
    pairs_df = (
        filter_complete_pairs(df)
        .filter("scored_at IS NOT NULL")
        .withColumn("score_date", _utc_date(df, "scored_at"))
        .select(PAIR_KEY, *table.keys, "actual", "predicted")
    )
    metrics_df = regression_metrics(
        deduplicate_stream(pairs_df, PAIR_KEY), table.keys
    ).drop("n_skipped")
    writer = metrics_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
    return start(
        df.sparkSession, writer, output, interval, large_state_config(df.sparkSession)
    )


def _utc_date(df: DataFrame, timestamp_col: str) -> Column:
    """Return the UTC date regardless of session time zone, treating ``timestamp_ntz`` as UTC."""
    if dict(df.dtypes)[timestamp_col] == "timestamp_ntz":
        return to_date(timestamp_col)
    return date_from_unix_date(floor(unix_seconds(timestamp_col) / 86_400).cast("int"))
