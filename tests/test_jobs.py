"""End-to-end job tests using real CSV files and the CLI."""

import datetime as dt
import random
from pathlib import Path

import pandas as pd
import pytest

from tablefit import cli
from tablefit.jobs.analysis import run_distribution, run_profit_analysis
from tablefit.jobs.loading import load_table, run_typed_load
from tablefit.jobs.preparation import run_cleaning, run_preparation, run_raw_to_model
from tablefit.jobs.scoring import score_single_request, run_batch_scoring, run_whatif
from tablefit.jobs.training import run_forest_training
from tablefit.plans import end_to_end
from tablefit.plans.end_to_end_sql import PROFIT_ANALYSIS_JOB
from tablefit.plans.files_sql import CSV_TYPED_LOAD
from tablefit.plans.streams_sql import STREAM_CSV_INGEST
from tablefit.retail import (
    ALL_FEATURES,
    CSV_HEADER,
    DERIVED_FEATURES,
    ENCODED_CATEGORIES,
    EXPORT_TYPES,
    MAIN_MEASURES,
    get_csv_headings,
)
from tablefit.sources.publishing import read_published, version_folder
from tablefit.sources.tables import from_records
from tests.support import (
    NAN,
    assert_quartiles_within_one_percent,
    assert_same_rows,
    least_squares,
    linear_evaluation,
    load_frame,
    reference_regression_metrics,
    run_sql,
    trains,
)


@pytest.fixture(scope="module")
def csv_dir(data_dir, tmp_path_factory):
    """Rebuild the original CSV files from the archived lines and return their directory."""
    output_dir = tmp_path_factory.mktemp("csv")
    archive = load_frame(data_dir, "cleaned_csv").sort_values("line_no")
    for name, lines in archive.groupby("file_name"):
        (output_dir / name).write_text("\n".join(lines.line_text) + "\n")
    return str(output_dir)


@pytest.fixture(scope="module")
def records(data_dir):
    columns, rows = run_sql(CSV_TYPED_LOAD, data_dir)
    return pd.DataFrame(rows, columns=columns)


def test_csv_analysis_publishes_all_results(spark, data_dir, csv_dir, tmp_path):
    results = run_profit_analysis(spark, csv_dir, str(tmp_path))
    (overview,) = read_published(spark, str(tmp_path), "overview").collect()
    assert_same_rows([overview], run_sql(PROFIT_ANALYSIS_JOB, data_dir)[1])
    assert [row.column_name for row in results["columns"].collect()] == CSV_HEADER
    assert results["preview"].count() == 5
    statistics = [row.summary for row in results["summary"].collect()]
    assert statistics == ["count", "mean", "stddev", "min", "max", "Q1", "Q2", "Q3"]
    matrix_rows = [row.measure for row in results["heat_map"].collect()]
    assert matrix_rows == ["Profit", "Sales", "Quantity", "Discount"]
    predictions = results["predictions"].toPandas()
    assert len(predictions) == overview.n_test
    metrics = results["metrics"].toPandas()
    assert metrics.metric.tolist() == ["MSE", "RMSE", "R2"]
    assert metrics.metric_value.tolist() == pytest.approx(
        reference_regression_metrics(predictions.actual, predictions.predicted)
    )


def test_analysis_handles_reordered_header_without_key_column(spark, records, tmp_path):
    columns = ["profit", "order_year", "discount", "quantity", "sales"]
    renamed = records[columns].set_axis(get_csv_headings(columns), axis=1)
    renamed.to_csv(tmp_path / "own.csv", index=False, na_rep="NA")
    results = run_profit_analysis(
        spark, f"{tmp_path}/own.csv", f"{tmp_path}/out", "inferred"
    )
    (overview,) = results["overview"].collect()
    assert overview.n_records == len(records) and overview.r2 > 0.5
    assert overview.n_train + overview.n_test == len(
        records.dropna(subset=MAIN_MEASURES)
    )


def test_typed_load_reconciles_line_counts(spark, data_dir, csv_dir, tmp_path):
    results = run_typed_load(spark, csv_dir, str(tmp_path))
    file_stats = results["files"].collect()
    assert_same_rows(file_stats, run_sql(STREAM_CSV_INGEST, data_dir)[1])
    assert (
        results["quarantine"].dropna().count()
        == sum(row.n_rejected for row in file_stats)
        > 0
    )


def test_analysis_is_independent_of_file_and_line_order(
    spark, data_dir, csv_dir, tmp_path
):
    rng = random.Random(1)
    files = sorted(Path(csv_dir).iterdir())
    (tmp_path / "in").mkdir()
    for index, path in enumerate(rng.sample(files, len(files))):
        lines = path.read_text().split("\n")
        (tmp_path / f"in/{index}.csv").write_text(
            "\n".join(rng.sample(lines, len(lines)))
        )
    results = run_profit_analysis(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert_same_rows(
        results["overview"].collect(), run_sql(PROFIT_ANALYSIS_JOB, data_dir)[1]
    )
    assert [row[1:] for row in results["headers"].collect()] == [
        (CSV_HEADER, "ok")
    ] * len(files)


def test_blank_line_before_header_is_ignored(spark, tmp_path):
    # Synthetic data: one amount with a currency symbol and one truncated line.
    lines = ["", ",".join(CSV_HEADER), "1,$12.5" + ",1" * 8, "2,7" + ",1" * 8, "3,9,1"]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    records = load_table(spark, str(tmp_path)).records
    assert records.select("Row ID", "Sales").collect() == [(1, None), (2, 7.0)]


def test_header_mismatch_is_rejected_reported_or_resolved_by_name(spark, tmp_path):
    swapped_header = [
        {"Sales": "Profit", "Profit": "Sales"}.get(name, name) for name in CSV_HEADER
    ]
    (tmp_path / "a.csv").write_text(",".join(CSV_HEADER) + "\n1,100,1,0,5,1,1,1,1,1")
    (tmp_path / "b.csv").write_text(
        ",".join(swapped_header) + "\n2,6,1,0,200,1,1,1,1,1"
    )
    with pytest.raises(ValueError, match="b.csv is reordered"):
        load_table(spark, str(tmp_path))
    inferred_df = load_table(spark, str(tmp_path), "inferred").records
    assert sorted(inferred_df.select("Sales", "Profit").collect()) == [
        (100, 5),
        (200, 6),
    ]
    (tmp_path / "c.csv").write_text("Key,Sales\n3,4")
    (tmp_path / "d.csv").write_text("4,300,1,0,7,1,1,1,1,1")
    records, reports = load_table(spark, str(tmp_path), "positional")
    statuses = [row.status for row in sorted(reports["headers"].collect())]
    assert records.count() == 3 and statuses == [
        "ok",
        "reordered",
        "different",
        "missing",
    ]


def test_describe_fills_nulls_with_zero_only_for_correlations(spark, data_dir, records):
    correlations = records[["profit", "sales", "quantity", "discount"]].fillna(0).corr()
    result = end_to_end.describe_job(spark, data_dir).collect()
    assert len(result) == 4
    for row in result:
        values = records[row.measure.lower()].dropna()
        statistics = (
            len(values),
            values.mean(),
            values.std(),
            values.min(),
            values.max(),
        )
        assert_same_rows(
            [row[1:6] + row[9:]], [(*statistics, *correlations[values.name])]
        )
        assert_quartiles_within_one_percent(row[6:9], values)


def test_forest_training_uses_exact_80_20_split(spark, data_dir, records):
    result = end_to_end.forest_training_job(spark, data_dir).collect()
    n = len(records.dropna())
    metrics = {row.metric: row.metric_value for row in result}
    assert {(row.n_train + row.n_test, row.n_test) for row in result} == {
        (n, -(-n // 5))
    }
    assert (
        metrics["RMSE"] ** 2 == pytest.approx(metrics["MSE"])
        and 0.85 < metrics["R2"] < 1
    )
    assert [row.shown for row in result] == [
        f"{row.metric_value:.3f}" for row in result
    ]


def test_forest_trained_on_custom_csv_scores_new_requests(spark, tmp_path, capsys):
    data_lines = [f'"a, {i}",{i % 2},{i % 2 * 1500}' for i in range(200)]
    lines = ["Name,Unit Price,cost.usd", *data_lines, "b,NA,1"]
    (tmp_path / "own.csv").write_text("\n".join(lines))
    source_path = f"{tmp_path}/own.csv"
    model_dir = f"{tmp_path}/model"
    results = run_forest_training(
        spark, source_path, model_dir, ["Unit Price"], "cost.usd", 5, 3, "inferred"
    )
    assert (
        results["loaded"].collect() == [(201,)] and results["predictions"].count() == 40
    )
    assert results["ideal_line"].collect() == [(0, 1500, 0, 1500)]
    request_rows = [(1, " 1 "), (2, "one")]
    requests_df = from_records(
        spark, request_rows, "scenario_id bigint, `Unit Price_text` string"
    )
    requests_df.write.parquet(f"{tmp_path}/requests")
    predictions_df = run_whatif(
        spark, f"{tmp_path}/requests", f"{tmp_path}/answers", model_dir
    )["answers"]
    expected = [(1, None, 1500.0, "$1,500.00"), (2, "Unit Price", None, None)]
    assert_same_rows(predictions_df.collect(), expected)
    cli.main(["predict", "--model", model_dir, "1e0"])
    assert capsys.readouterr().out == "$1,500.00\n"
    with pytest.raises(ValueError, match="Unit Price"):
        score_single_request(spark, model_dir, ["1,5"])


def test_jobs_reject_invalid_inputs_before_writing_output(
    spark, data_dir, csv_dir, tmp_path
):
    with pytest.raises(ValueError, match="target"):
        run_distribution(spark, csv_dir, str(tmp_path), "")
    with pytest.raises(ValueError, match="feature"):
        run_forest_training(spark, csv_dir, str(tmp_path), [], "Profit")
    with pytest.raises(ValueError, match="order_date should be date but is absent"):
        run_preparation(spark, f"{data_dir}/cleaned_lines.parquet", str(tmp_path))
    assert not any(tmp_path.iterdir())


def latest_lines_with_date_features(export):
    lines = export.sort_values("exported_at").drop_duplicates("row_id", keep="last")
    order_dates = pd.to_datetime(lines.order_date)
    ship_dates = pd.to_datetime(lines.ship_date)
    return lines.assign(
        order_year=order_dates.dt.year, shipping_days=(ship_dates - order_dates).dt.days
    )


def reference_target_encode(lines, train_pdf):
    encoded_columns = {
        encoded_col: lines[name]
        .map(train_pdf.groupby(name).profit.mean())
        .fillna(train_pdf.profit.mean())
        for name, encoded_col in ENCODED_CATEGORIES.items()
    }
    return lines.assign(**encoded_columns)


@pytest.fixture(scope="module")
def prepared(data_dir):
    """Return the deduplicated, complete order lines with all eight features, computed in pandas."""
    lines = latest_lines_with_date_features(load_frame(data_dir, "order_lines"))
    lines = lines.dropna(subset=[*MAIN_MEASURES, "order_date", "ship_date"])
    return reference_target_encode(lines, lines[lines.row_id.map(trains)])


def assert_scores_match_pandas(scores_df, export, prepared):
    train_pdf = prepared[prepared.row_id.map(trains)]
    intercept, slopes = least_squares(train_pdf, ALL_FEATURES, "profit")
    lines = reference_target_encode(latest_lines_with_date_features(export), train_pdf)
    lines["predicted"] = intercept + lines[ALL_FEATURES].to_numpy(float) @ slopes
    result, expected = (
        pdf.set_index("row_id")
        .sort_index()[[*DERIVED_FEATURES, "predicted"]]
        .astype(float)
        for pdf in (scores_df.toPandas(), lines)
    )
    pd.testing.assert_frame_equal(result, expected, rtol=1e-8)


def test_saved_eight_feature_model_scores_raw_export(spark, data_dir, prepared):
    scores_df = end_to_end.derived_feature_scoring_job(spark, data_dir)
    assert_scores_match_pandas(scores_df, load_frame(data_dir, "order_lines"), prepared)


def test_scores_new_csv_rows_with_null_and_unseen_categories(
    spark, data_dir, prepared, tmp_path
):
    new_rows = prepared.head(6)[load_frame(data_dir, "order_lines").columns].assign(
        ship_mode=[None, "Drone", *prepared.ship_mode.dropna()[:4]],
        region="Atlantis",
        segment=None,
        ship_date=[*prepared.ship_date[:5], None],
        quantity=2,
        profit=NAN,
        exported_at=dt.datetime(2026, 1, 2, 3, 4, 5),
    )
    new_rows.to_csv(tmp_path / "later.csv", index=False)
    model_dir = f"{tmp_path}/model"
    output_dir = f"{tmp_path}/scores"
    run_raw_to_model(spark, f"{data_dir}/order_lines.parquet", model_dir)
    results = run_batch_scoring(
        spark, f"{tmp_path}/later.csv", output_dir, model_dir, source_format="csv"
    )
    assert_scores_match_pandas(results["scores"], new_rows, prepared)


def test_forest_trained_on_prepared_files_requires_their_encodings_to_score(
    spark, data_dir, tmp_path
):
    export_path = f"{data_dir}/order_lines.parquet"
    prepared_dir = f"{tmp_path}/files"
    model_dir = f"{tmp_path}/model"
    run_preparation(spark, export_path, prepared_dir)
    run_forest_training(
        spark,
        prepared_dir,
        model_dir,
        get_csv_headings(ALL_FEATURES),
        "Profit",
        trees=10,
    )
    with pytest.raises(ValueError, match="no encodings"):
        run_batch_scoring(spark, export_path, f"{tmp_path}/scores", model_dir)
    scores_df = run_batch_scoring(
        spark, export_path, f"{tmp_path}/scores", model_dir, prepared_dir
    )["scores"]
    predictions = scores_df.dropna().toPandas()
    assert (
        reference_regression_metrics(predictions.actual, predictions.predicted)[2] > 0.9
    )


def test_raw_to_model_matches_pandas_reference(spark, data_dir, prepared):
    intercept, slopes = least_squares(
        prepared[prepared.row_id.map(trains)], ALL_FEATURES, "profit"
    )
    expected_values = [
        *slopes,
        intercept,
        *linear_evaluation(prepared, ALL_FEATURES, "profit")[2:],
    ]
    expected = zip(
        [*ALL_FEATURES, "intercept", "MSE", "RMSE", "R2"], expected_values, strict=True
    )
    assert_same_rows(end_to_end.raw_to_model_job(spark, data_dir).collect(), expected)


def test_cleaning_validates_every_deduplicated_line(spark, data_dir):
    result = end_to_end.raw_cleaning_job(spark, data_dir).toPandas()
    assert sorted(result.row_id) == sorted(
        set(load_frame(data_dir, "order_lines").row_id)
    )
    assert (result.verdict == "clean").equals(result.problems.isna())
    assert result.segment.nunique() == 4 and result.region.nunique() == 5


def test_cleaning_feeds_preparation_and_reruns_are_idempotent(spark, tmp_path):
    start_date = dt.date(2024, 2, 28)
    end_date = dt.date(2024, 3, 1)
    exported_at = dt.datetime(2024, 3, 2, 12)
    export = [
        (1, start_date, end_date, "same DAY", "", None, 10.0, 1, 0.0, NAN, exported_at),
        (
            1,
            start_date,
            end_date,
            "\tsame DAY",
            "",
            None,
            10.0,
            1,
            0.0,
            -4.0,
            exported_at + dt.timedelta(1),
        ),
        (2, end_date, start_date, "same day ", "é", "b", NAN, 0, 1.5, 1.0, exported_at),
        (3, None, start_date, "same day", "É", "b", -1.0, None, 0.5, 1.0, exported_at),
    ]
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in EXPORT_TYPES.items()
    )
    from_records(spark, export * 2, schema).write.parquet(f"{tmp_path}/raw")
    cleaned = run_cleaning(spark, f"{tmp_path}/raw", f"{tmp_path}/clean")
    assert_same_rows(
        cleaned["lines"].select("row_id", "ship_mode", "segment", "problems").collect(),
        [
            (1, "same day", None, None),
            (2, "same day", "É", "sales,ships_before_order"),
            (3, "same day", "É", "order_date,quantity"),
        ],
    )
    assert [row.n_lines for row in cleaned["audit"].collect()] == [1] * 4
    recleaned_df = run_cleaning(spark, f"{tmp_path}/clean", f"{tmp_path}/again")[
        "lines"
    ]
    assert (
        recleaned_df.collect() == cleaned["lines"].where("verdict = 'clean'").collect()
    )
    for _ in range(2):
        run_preparation(spark, f"{tmp_path}/clean", f"{tmp_path}/prepared")
    files = Path(version_folder(spark, f"{tmp_path}/prepared")).glob("cleaned/*.csv")
    expected = [",".join(CSV_HEADER), "1,10.0,1,0.0,-4.0,2024,2,-4.0,-4.0,-4.0"]
    assert [path.read_text().splitlines() for path in files] == [expected]


def test_cli_jobs_can_be_chained(spark, data_dir, tmp_path, capsys):
    export_path = f"{data_dir}/order_lines.parquet"
    cli.main(["prepare", export_path, f"{tmp_path}/prepared"])
    cli.main(["analyse", f"{tmp_path}/prepared", f"{tmp_path}/analysis"])
    assert "RMSE" in capsys.readouterr().out
    cli.main(
        ["score", export_path, f"{tmp_path}/scores", "--model", f"{tmp_path}/analysis"]
    )
    cli.main(["show", f"{tmp_path}/scores", "scores"])
    assert "predicted" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="1"):
        cli.main(
            [
                "distribution",
                f"{tmp_path}/prepared",
                f"{tmp_path}/chart",
                "--target=Margin",
            ]
        )
    assert "choose among" in capsys.readouterr().err
    cli.main(["export", f"{tmp_path}/analysis", "metrics", f"{tmp_path}/csv"])
    (metrics_file,) = (tmp_path / "csv").glob("*.csv")
    assert pd.read_csv(metrics_file).metric.tolist() == ["MSE", "RMSE", "R2"]


def test_cli_lists_and_runs_queries_by_name(spark, data_dir, tmp_path, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main(["query", "--help"])
    assert "The first five cleaned lines" in capsys.readouterr().out
    cli.main(["query", "table_preview", data_dir, "--to", f"{tmp_path}/result"])
    assert len(pd.read_parquet(tmp_path / "result")) == 5
