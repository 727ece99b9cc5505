"""Common interface and metadata persistence for fitted models."""

import json
from collections.abc import Sequence
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession

from tablefit.sources import filesystem

METADATA_FILE = "layout.json"


class Model(Protocol):
    features: list[str]
    target: str
    n_train: int

    def score(self, df: DataFrame, output: str = "predicted") -> DataFrame:
        """Add a prediction to every row, or null where a feature is missing."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory that its class's `load` method can read."""


def write_model_metadata(
    spark: SparkSession, path: str, model: Model, without: Sequence[str] = ()
) -> None:
    """Write a model's feature order and other small fields as JSON, which round-trips doubles exactly."""
    fields = {name: value for name, value in vars(model).items() if name not in without}
    metadata = {"kind": type(model).__name__, "fields": fields}
    filesystem.create_file(spark, f"{path}/{METADATA_FILE}", json.dumps(metadata))


def read_model_metadata(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read the fields saved by `write_model_metadata`."""
    return json.loads(filesystem.read_file(spark, f"{path}/{METADATA_FILE}"))["fields"]


def read_model_class_name(spark: SparkSession, path: str) -> str:
    """Read the class name of a saved model."""
    return json.loads(filesystem.read_file(spark, f"{path}/{METADATA_FILE}"))["kind"]
