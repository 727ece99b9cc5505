"""Score the latest order lines or user-entered what-if requests with a published model."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tablefit.functions.columns import quoted
from tablefit.jobs.loading import PARQUET, load_export
from tablefit.jobs.training import load_model
from tablefit.operators.encoding import apply_target_encoding
from tablefit.operators.evaluation import actual_and_predicted
from tablefit.operators.model import Model
from tablefit.operators.orders import latest_order_lines, with_date_features
from tablefit.operators.roles import require_numeric
from tablefit.operators.scenarios import score_scenarios, parse_scenarios
from tablefit.retail import (
    CSV_HEADINGS,
    DATE_FEATURES,
    DERIVED_FEATURES,
    ENCODED_CATEGORIES,
    REQUEST_KEY,
    ROW_KEY,
)
from tablefit.sources import filesystem
from tablefit.sources.publishing import publish, read_published, version_folder
from tablefit.sources.tables import from_records


def load_table_model(spark: SparkSession, model_output: str) -> Model:
    """Load a published model, mapping any CSV headings it was trained on to table column names."""
    model = load_model(spark, model_output)
    rename_map = {heading: name for name, heading in CSV_HEADINGS.items()}
    features = [rename_map.get(name, name) for name in model.features]
    return replace(
        model, features=features, target=rename_map.get(model.target, model.target)
    )


def parse_requests(requests_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Parse and deduplicate requests. Parsing to numbers first avoids shuffling the raw strings."""
    return parse_scenarios(requests_df, features, [REQUEST_KEY]).dropDuplicates(
        [REQUEST_KEY]
    )


def score_requests(model: Model, requests_df: DataFrame) -> DataFrame:
    """Return one row of ``scenario_id, bad_fields, prediction, shown`` per request."""
    scored_df = score_scenarios(model, parse_requests(requests_df, model.features))
    return scored_df.select(REQUEST_KEY, "bad_fields", "prediction", "shown")


def run_batch_scoring(
    spark: SparkSession,
    source: str,
    output: str,
    model: str,
    encodings: str | None = None,
    source_format: str = PARQUET,
) -> dict[str, DataFrame]:
    """Predict profit for the latest order lines in the raw export with a published model.

    Publishes ``scores``: ``row_id``, the derived features that the model uses, ``actual`` and
    ``predicted``, with nulls for missing values. Categories use the encodings from the preparation
    output given in `encodings`, defaulting to those published with the model. Nothing is refitted.
    """
    fitted_model = load_table_model(spark, model)
    export_df, reports = load_export(spark, source, source_format)
    derived_cols = [name for name in fitted_model.features if name in DERIVED_FEATURES]
    date_cols = (
        ["order_date", "ship_date"] if set(derived_cols) & set(DATE_FEATURES) else []
    )
    category_cols = {
        name: encoded
        for name, encoded in ENCODED_CATEGORIES.items()
        if encoded in derived_cols
    }
    raw_cols = [
        name
        for name in [*fitted_model.features, fitted_model.target]
        if name not in derived_cols
    ]
    require_numeric(export_df, raw_cols)
    lines_df = latest_order_lines(export_df, [*raw_cols, *date_cols, *category_cols])
    if date_cols:
        lines_df = with_date_features(lines_df)
    if category_cols:
        lines_df = apply_target_encoding(
            lines_df, _load_encodings(spark, encodings or model), category_cols
        )
    scored_df = actual_and_predicted(fitted_model, lines_df, [ROW_KEY, *derived_cols])
    return publish(output, {"scores": scored_df} | reports)


def run_whatif(
    spark: SparkSession, source: str, output: str, model: str
) -> dict[str, DataFrame]:
    """Score a table of user-entered what-if requests with a published model.

    Publishes ``answers``: each request's predicted dollar amount or its invalid fields.
    """
    scored_df = score_requests(
        load_table_model(spark, model), spark.read.parquet(source)
    )
    return publish(output, {"answers": scored_df})


def score_single_request(
    spark: SparkSession, model: str, raw_values: Sequence[str]
) -> str:
    """Return a published model's prediction in dollars, given one string value per feature."""
    fitted_model = load_model(spark, model)
    if len(raw_values) != len(fitted_model.features):
        raise ValueError(f"Give one value for each of {fitted_model.features}")
    schema = ", ".join(
        f"{quoted(f'{name}_text')} string" for name in fitted_model.features
    )
    scenario_df = parse_scenarios(
        from_records(spark, [raw_values], schema), fitted_model.features, keep=[]
    )
    result = score_scenarios(fitted_model, scenario_df).first()
    if result.bad_fields:
        raise ValueError(f"No finite number for {result.bad_fields}")
    return result.shown


def _load_encodings(spark: SparkSession, output: str) -> DataFrame:
    if not filesystem.last_match(spark, version_folder(spark, output), "encodings"):
        raise ValueError(
            f"{output} holds no encodings; name the preparation that learned them"
        )
    return read_published(spark, output, "encodings")
