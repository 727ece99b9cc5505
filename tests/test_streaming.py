"""Test streaming jobs with incremental, out-of-order input, restarts and micro-batch replay."""

import datetime as dt
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest

from tablefit import cli
from tablefit.jobs.scoring import score_requests
from tablefit.jobs.training import load_model, publish_model
from tablefit.operators.forest import ForestSettings, fit_forest
from tablefit.plans import streams_sql
from tablefit.plans.inputs import fit_profit_model, profit_examples
from tablefit.sources.publishing import read_published, version_count
from tablefit.sources.tables import from_records, stream_parquet
from tablefit.streaming import following
from tablefit.streaming.ingest import order_lines_table, read_ingested
from tablefit.streaming.models import daily_metrics_table, read_answers
from tablefit.streaming.profiles import start_summary
from tests.support import (
    assert_quartiles_within_one_percent,
    assert_same_rows,
    load_frame,
    run_sql,
)


@pytest.fixture
def deliver(spark, data_dir, tmp_path):
    """Provide a runner that feeds a job a table in three randomly ordered batches.

    The runner executes the job after each batch and returns the output directory.
    """

    def run(job, table_name):
        table = pq.read_table(f"{data_dir}/{table_name}.parquet")
        source_dir = tmp_path / "arrivals.parquet"
        output_dir = tmp_path / "output"
        source_dir.mkdir()
        permutation = np.random.default_rng(11).permutation(len(table))
        for batch_id, indices in enumerate(np.array_split(permutation, 3)):
            pq.write_table(table.take(indices), source_dir / f"{batch_id}.parquet")
            job(spark, str(source_dir), str(output_dir)).awaitTermination()
            if batch_id == 1:
                # Simulate a crash after the output is written but before the checkpoint commit.
                for name in ("1", ".1.crc"):
                    (output_dir / "checkpoint" / "commits" / name).unlink()
        return str(output_dir)

    return run


@pytest.fixture
def assert_matches(data_dir):
    return lambda df, statement: assert_same_rows(
        df.collect(), run_sql(statement, data_dir)[1]
    )


def test_ingest_counts_each_line_exactly_once(spark, deliver, assert_matches):
    output_dir = deliver(following.follow_csv_files, "cleaned_csv")
    assert_matches(
        read_ingested(spark, output_dir)["files"], streams_sql.STREAM_CSV_INGEST
    )


def test_ingest_discovers_new_csv_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name, line in [("a b.csv", "1,2,3,4,5,6,7,8,9,NA"), ("c.csv", "1,2,3")]:
        (tmp_path / "in" / name).write_text(f"Row ID,Sales\n{line}\n")
        following.follow_csv_files(
            spark, f"{tmp_path}/in", f"{tmp_path}/out"
        ).awaitTermination()
    ingested = read_ingested(spark, f"{tmp_path}/out")
    assert ingested["records"].collect() == [(*range(1, 10), None)]
    assert ingested["quarantine"].collect() == [("c.csv", "1,2,3")]
    expected_totals = [("a b.csv", 1, 1, 0, 0, 5.0), ("c.csv", 0, 1, 1, 0, None)]
    assert_same_rows(ingested["files"].collect(), expected_totals)


def test_upsert_ignores_stale_and_replayed_versions(spark, deliver, assert_matches):
    output_dir = deliver(following.follow_order_lines, "order_lines")
    assert_matches(
        order_lines_table(output_dir).read(spark), streams_sql.STREAM_PREPARED_UPSERT
    )


def test_summary_is_published_after_each_batch(spark, data_dir, deliver):
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    output_dir = deliver(following.follow_summary, "cleaned_lines")
    lines = load_frame(data_dir, "cleaned_lines")
    assert version_count(spark, output_dir) == 4
    assert spark.conf.get("spark.sql.shuffle.partitions") == shuffle_partitions
    for measure, *stats in read_published(spark, output_dir, "summary").collect():
        values = lines[measure].dropna()
        expected = len(values), values.mean(), values.std(), values.min(), values.max()
        assert_same_rows([stats[:5]], [expected])
        assert_quartiles_within_one_percent(stats[5:], values)


def test_running_query_processes_backlog_in_bounded_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tablefit.sources.tables.STREAM_BYTES_PER_CORE", 1)
    source_dir = f"{tmp_path}/in"
    output_dir = f"{tmp_path}/out"
    spark.range(0, 30, 1, 3).write.parquet(source_dir)
    query = start_summary(
        stream_parquet(spark, source_dir), ["id"], output_dir, "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        spark.range(30, 40, 1, 1).write.parquet(source_dir, mode="append")
        query.processAllAvailable()
    finally:
        query.stop()
    assert version_count(spark, output_dir) == 4
    assert read_published(spark, output_dir, "summary").first().n == 40


def test_correlations_count_each_row_exactly_once(spark, deliver, assert_matches):
    output_dir = deliver(following.follow_correlations, "cleaned_lines")
    matrix_df = read_published(spark, output_dir, "correlations")
    assert_matches(matrix_df, streams_sql.STREAM_CORRELATION_MATRIX)


def test_histogram_counts_each_batch_exactly_once(
    spark, data_dir, deliver, assert_matches
):
    job = partial(
        following.follow_profit_drift, baseline=f"{data_dir}/cleaned_lines.parquet"
    )
    output_dir = deliver(job, "order_lines")
    assert_matches(
        read_published(spark, output_dir, "histogram"),
        streams_sql.STREAM_PROFIT_HISTOGRAM,
    )


def test_incremental_refit_matches_full_batch_fit(spark, deliver, assert_matches):
    output_dir = deliver(following.follow_linear_model, "cleaned_lines")
    fit_df = read_published(spark, output_dir, "fit")
    assert_matches(fit_df, streams_sql.STREAM_LINEAR_REFIT)
    assert load_model(spark, output_dir).intercept == fit_df.first().intercept


def test_each_request_is_scored_exactly_once(
    spark, data_dir, tmp_path, deliver, assert_matches
):
    publish_model(
        spark, fit_profit_model(profit_examples(spark, data_dir)), f"{tmp_path}/model"
    )
    job = partial(following.follow_requests, model=f"{tmp_path}/model")
    output_dir = deliver(job, "scenario_inputs")
    predictions_df = read_answers(spark, output_dir).select(
        "scenario_id", "status", "prediction"
    )
    assert_matches(predictions_df, streams_sql.STREAM_WHATIF_SCORING)


@pytest.mark.parametrize("broadcast_cells", [10**5, 0])
def test_forest_stream_scoring_matches_batch_scoring(
    spark, data_dir, tmp_path, monkeypatch, broadcast_cells
):
    monkeypatch.setattr(
        "tablefit.operators.forest.MAX_BROADCAST_CELLS", broadcast_cells
    )
    examples_df = profit_examples(spark, data_dir)
    requests_path = f"{data_dir}/scenario_inputs.parquet"
    forest = fit_forest(
        examples_df, ["sales"], "profit", "row_id", ForestSettings(trees=3)
    )
    publish_model(spark, forest, f"{tmp_path}/model")
    cli.main(
        [
            "follow-whatif",
            requests_path,
            f"{tmp_path}/out",
            "--model",
            f"{tmp_path}/model",
        ]
    )
    expected_df = score_requests(forest, spark.read.parquet(requests_path))
    actual_df = read_answers(spark, f"{tmp_path}/out").select(*expected_df.columns)
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_late_pairs_update_metrics_for_their_event_date(spark, deliver, assert_matches):
    output_dir = deliver(following.follow_model_runs, "holdout_pairs")
    assert_matches(
        daily_metrics_table(output_dir).read(spark), streams_sql.STREAM_DAILY_METRICS
    )


@pytest.mark.parametrize(
    ("kind", "zone"), [("timestamp", dt.UTC), ("timestamp_ntz", None)]
)
def test_daily_metrics_use_utc_in_any_session_time_zone(
    spark, settings, tmp_path, kind, zone
):
    settings("spark.sql.session.timeZone", "Asia/Tokyo")
    pair = (1, 1, dt.datetime(2026, 1, 1, 23, 30, tzinfo=zone), 1.0, 3.0)
    schema = f"pair_id bigint, run_id bigint, scored_at {kind}, actual double, predicted double"
    from_records(spark, [pair], schema).write.parquet(f"{tmp_path}/in")
    following.follow_model_runs(
        spark, f"{tmp_path}/in", f"{tmp_path}/out"
    ).awaitTermination()
    actual = daily_metrics_table(f"{tmp_path}/out").read(spark).collect()
    assert actual == [(1, dt.date(2026, 1, 1), 1, 4.0, 2.0, None)]
