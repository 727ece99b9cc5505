"""Select feature and target columns, validating them against the schema before any job runs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array
from pyspark.sql.types import NumericType

from tablefit.functions.columns import as_double, to_columns
from tablefit.functions.numbers import all_finite


def column_types(df: DataFrame) -> dict[str, str]:
    """Return each column's SQL type in schema order, treating timestamp_ntz as timestamp."""
    return {name: dtype.removesuffix("_ntz") for name, dtype in df.dtypes}


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the names of the numeric columns in schema order."""
    numeric_names = (
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    )
    return [name for name in numeric_names if name not in exclude]


def require_numeric(df: DataFrame, names: Sequence[str]) -> None:
    """Raise `ValueError` unless `names` is non-empty and each exactly matches a numeric column."""
    if not names:
        raise ValueError("Choose at least one column")
    numeric_names = numeric_columns(df)
    if invalid := [name for name in names if name not in numeric_names]:
        raise ValueError(
            f"Unknown or non-numeric columns {invalid}; choose among {numeric_names}"
        )


def require_types(df: DataFrame, expected_types: Mapping[str, str]) -> None:
    """Raise `ValueError` unless each named column exists and has the expected SQL type."""
    actual_types = column_types(df)
    mismatches = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'absent')}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise ValueError("Unexpected columns: " + "; ".join(mismatches))


def validate_model_columns(df: DataFrame, features: Sequence[str], target: str) -> None:
    """Raise `ValueError` unless the feature and target columns are valid for training."""
    if not features:
        raise ValueError("Choose at least one feature")
    if not target:
        raise ValueError("Choose a target column")
    require_numeric(df, [*features, target])
    if target in features:
        raise ValueError(f"The target {target!r} cannot also be a feature")
    if len(set(features)) < len(features):
        raise ValueError(f"A feature is listed twice in {list(features)}")


def complete_rows(
    df: DataFrame, names: Sequence[str], strict: bool = False
) -> DataFrame:
    """Keep rows where every named column is finite. If `strict`, raise on any incomplete row."""
    require_numeric(df, names)
    is_complete = all_finite(names)
    if strict and not df.filter(~is_complete.eqNullSafe(True)).isEmpty():
        raise ValueError(f"Some rows lack a finite value in {list(names)}")
    return df.filter(is_complete)


def model_rows(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Validate the model columns and return the complete rows for training or evaluation."""
    validate_model_columns(df, features, target)
    return complete_rows(df, [*features, target])


def assemble_features(
    df: DataFrame, features: Sequence[str], target: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the `keep` columns, a dense ``features`` array and ``label`` for each complete row."""
    return model_rows(df, features, target).select(
        *to_columns(keep),
        array(*(as_double(name) for name in features)).alias("features"),
        as_double(target).alias("label"),
    )
