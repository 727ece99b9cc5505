"""Summary statistics for numeric columns: count, mean, stddev, min, max, Q1, Q2 and Q3."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, least, posexplode, when

from tablefit.functions.aggregates import DEFAULT_RANK_ERROR, QUARTILES
from tablefit.functions.columns import to_columns, literal_at, quoted
from tablefit.operators.profile import column_statistics, unpivot_values
from tablefit.operators.quantiles import (
    exact_quantiles,
    sorted_quantiles,
    weighted_quantiles,
)
from tablefit.operators.ranges import ROWS_PER_RANGE
from tablefit.sources.tables import from_records
from tablefit.sources.workspace import materialize

# Maps each summary row label to its statistic column.
SUMMARY_ROWS = {
    "count": "n",
    "mean": "mean",
    "stddev": "stddev",
    "min": "minimum",
    "max": "maximum",
    "Q1": "q1",
    "Q2": "q2",
    "Q3": "q3",
}

# Half-width, in normalised rank, of the search bracket around each exact quartile.
BRACKET_ERROR = 0.005
BRACKET_ENDS = {
    f"{name}_{bound}": p + offset
    for name, p in QUARTILES.items()
    for bound, offset in (("lo", -BRACKET_ERROR), ("hi", BRACKET_ERROR))
}


def summary(
    df: DataFrame, names: Sequence[str], rank_error: float = DEFAULT_RANK_ERROR
) -> DataFrame:
    """Summarise each column in one pass, or with exact quartiles in two if `rank_error` is 0."""
    if rank_error:
        return pivot_summary(column_statistics(df, names, rank_error=rank_error), names)
    approx_df = column_statistics(
        df, names, rank_error=BRACKET_ERROR, shares=BRACKET_ENDS
    )
    column_stats = sorted(approx_df.collect(), key=lambda row: names.index(row.measure))
    quartiles = _exact_quartiles(
        unpivot_values(df, names).filter("value IS NOT NULL"), column_stats
    )
    merged_stats = [
        stats.asDict() | quartiles.get(i, {}) for i, stats in enumerate(column_stats)
    ]
    records = [
        (label, *(s.get(name) for s in merged_stats))
        for label, name in SUMMARY_ROWS.items()
    ]
    schema = ", ".join(
        ["summary string", *(f"{quoted(name)} double" for name in names)]
    )
    return from_records(df.sparkSession, records, schema)


def pivot_summary(stats_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Pivot ungrouped `column_statistics` to one row per statistic and one column per measure."""
    stats_array = array(*(col(name).cast("double") for name in SUMMARY_ROWS.values()))
    unpivoted_df = stats_df.select(
        "measure", posexplode(stats_array).alias("_row", "figure")
    )
    pivoted_df = unpivoted_df.groupBy("_row").agg(
        *(
            F.max(when(col("measure") == name, col("figure"))).alias(name)
            for name in names
        )
    )
    label = literal_at(list(SUMMARY_ROWS), col("_row")).alias("summary")
    return pivoted_df.orderBy("_row").select(label, *to_columns(names))


def _exact_quartiles(
    values: DataFrame, column_stats: Sequence[Row]
) -> dict[int, dict[str, float]]:
    """Find exact quartiles within the sketch's brackets for each non-empty column, by position.

    Values outside the brackets are only counted, so about 3% of each column is shuffled.
    """
    grouped = values.groupBy(
        "position", _collapse_outside_brackets(column_stats).alias("value")
    )
    weighted_df = grouped.agg(count("*").alias("weight"))
    if (
        max(s.n for s in column_stats) * len(BRACKET_ENDS) * BRACKET_ERROR
        <= ROWS_PER_RANGE
    ):
        quartile_rows = sorted_quantiles(weighted_df, ["position"], QUARTILES).collect()
    else:
        materialized_df = materialize(weighted_df, "quartile-brackets")
        quartile_rows = weighted_quantiles(
            materialized_df, ["position"], QUARTILES
        ).collect()
    # The sketch is probabilistic. Fall back to a full search if a quartile is outside its bracket.
    if not all(_is_bracketed(row, column_stats[row.position]) for row in quartile_rows):
        quartile_rows = exact_quantiles(
            values, "value", ["position"], QUARTILES
        ).collect()
    return {row.position: row.asDict() for row in quartile_rows}


def _collapse_outside_brackets(column_stats: Sequence[Row]) -> Column:
    """Keep values inside a bracket and map each interval outside them to a single placeholder."""
    value = col("value")
    position = col("position")

    def get_bound(name: str, towards: float | None = None) -> Column:
        bounds = [stats[name] or 0.0 for stats in column_stats]
        return literal_at(
            [b if towards is None else math.nextafter(b, towards) for b in bounds],
            position,
        )

    result = get_bound("minimum")
    for name in QUARTILES:
        capped_value = least(value, get_bound(f"{name}_hi", towards=math.inf))
        result = when(value >= get_bound(f"{name}_lo"), capped_value).otherwise(result)
    return result


def _is_bracketed(quartiles: Row, stats: Row) -> bool:
    return all(stats[f"{q}_lo"] <= quartiles[q] <= stats[f"{q}_hi"] for q in QUARTILES)
