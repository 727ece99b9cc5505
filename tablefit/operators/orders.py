"""Deduplicate, clean and validate the raw order export for modelling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    concat_ws,
    datediff,
    lit,
    lower,
    min_by,
    nullif,
    posexplode,
    struct,
    when,
    year,
)

from tablefit.functions.numbers import finite_or_null
from tablefit.operators.grouping import latest_versions
from tablefit.operators.lookup import Lookup
from tablefit.retail import ENCODED_CATEGORIES, MAIN_MEASURES, ROW_KEY, ROW_VERSION
from tablefit.sources.workspace import materialize

AMOUNT_COLUMNS = ["sales", "discount", "profit"]
CLEAN, REJECTED = "clean", "rejected"
ASCII_WHITESPACE = " \t\n\v\f\r"


def latest_order_lines(export_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the latest record for each order line, with its key, version and the named columns."""
    required_cols = dict.fromkeys([ROW_KEY, *names, ROW_VERSION])
    return latest_versions(export_df.select(*required_cols), [ROW_KEY], ROW_VERSION)


def with_date_features(lines_df: DataFrame) -> DataFrame:
    """Add ``order_year`` and ``shipping_days``, which may be negative. Null dates give null."""
    return lines_df.withColumns(
        {
            "order_year": year("order_date"),
            "shipping_days": datediff("ship_date", "order_date"),
        }
    )


def with_finite_amounts(lines_df: DataFrame) -> DataFrame:
    """Replace NaN and infinite amounts with null."""
    return lines_df.withColumns(
        {name: finite_or_null(col(name)) for name in AMOUNT_COLUMNS}
    )


def normalise_categories(lines_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Trim the named columns, replace empty strings with null, and standardise case variants.

    Each value maps to its most frequent spelling in that column, with ties broken by code point order.
    """
    whitespace = lit(ASCII_WHITESPACE)
    lines_df = lines_df.withColumns(
        {name: nullif(btrim(name, whitespace), lit("")) for name in names}
    )
    values_df = lines_df.select(
        posexplode(array(*names)).alias("position", "text")
    ).dropna()
    most_frequent = min_by("text", struct(-col("count"), "text")).alias("_spelling")
    counts_df = values_df.groupBy("position", "text").count()
    canonical_df = counts_df.groupBy("position", lower("text").alias("folded")).agg(
        most_frequent
    )
    spelling_lookup = Lookup.build(canonical_df, ["position", "folded"])
    for position, name in enumerate(names):
        lines_df = spelling_lookup.attach(lines_df, [lit(position), lower(name)])
        lines_df = lines_df.withColumn(name, col("_spelling")).drop("_spelling")
    return lines_df


def line_quality_checks() -> dict[str, Column]:
    """Return the failure condition for each data quality check. Losses and large amounts are valid."""
    null_checks = {
        name: col(name).isNull() for name in ["order_date", "ship_date", *MAIN_MEASURES]
    }
    return null_checks | {"ships_before_order": col("ship_date") < col("order_date")}


def clean_lines(export_df: DataFrame) -> DataFrame:
    """Return the latest lines with normalised categories, comma-separated ``problems`` and a ``verdict``."""
    # Counting and applying spellings both read the lines, so materialize them to avoid a second shuffle.
    lines_df = materialize(
        with_finite_amounts(latest_order_lines(export_df, export_df.columns)),
        "current-lines",
    )
    failed_checks = concat_ws(
        ",",
        *(when(is_invalid, name) for name, is_invalid in line_quality_checks().items())
    )
    validation_cols = {
        "problems": nullif(failed_checks, lit("")),
        "verdict": when(failed_checks == "", CLEAN).otherwise(REJECTED),
    }
    return normalise_categories(lines_df, list(ENCODED_CATEGORIES)).withColumns(
        validation_cols
    )
