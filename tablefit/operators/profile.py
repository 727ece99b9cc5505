"""Table profiling: schema, row preview, missing value counts and column statistics."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    inline,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    spark_partition_id,
    struct,
    when,
)

from tablefit.functions.aggregates import (
    QUARTILES,
    basic_statistics,
    merge_sketches,
    merge_statistics,
    quantile_sketch,
)
from tablefit.functions.columns import as_double, column, to_columns, literal_at
from tablefit.functions.numbers import finite_or_null
from tablefit.operators.grouping import fill_missing_groups
from tablefit.operators.roles import column_types, require_numeric
from tablefit.sources.tables import from_records

# A wide aggregation over more columns than this would exceed Spark's codegen limits.
NARROW_COLUMNS = 6

# Sketches are merged in two stages, the first combining this many tasks at a time. Even with a
# million tasks, no reducer receives more than a thousand sketches per group.
TASKS_PER_MERGE = 1_000


def schema_table(df: DataFrame) -> DataFrame:
    """Return ``column_no, column_name, column_type`` in schema order, without scanning data."""
    schema = "column_no int, column_name string, column_type string"
    return from_records(df.sparkSession, _schema_records(df), schema)


def preview(df: DataFrame, order_by: Sequence[str] = (), n: int = 5) -> DataFrame:
    """Return the first `n` rows. Without `order_by`, the result depends on read order."""
    if order_by:
        return df.orderBy(*to_columns(order_by)).limit(n)
    # Collecting a limit stops at the first file, whereas writing it opens every file.
    return df.sparkSession.createDataFrame(df.limit(n).toArrow(), df.schema).coalesce(1)


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(count("*").alias("n_rows"))


def profile_completeness(df: DataFrame) -> DataFrame:
    """Return `schema_table` plus ``n_rows, n_null, n_not_finite, n_present`` in a single pass."""

    def profile_column(column_no: int, name: str, dtype: str) -> Column:
        value = column(name)
        n_present = count(
            finite_or_null(value) if dtype in ("double", "float") else value
        )
        return struct(
            lit(column_no).alias("column_no"),
            lit(name).alias("column_name"),
            lit(dtype).alias("column_type"),
            count("*").alias("n_rows"),
            (count("*") - count(value)).alias("n_null"),
            (count(value) - n_present).alias("n_not_finite"),
            n_present.alias("n_present"),
        )

    profiles = (profile_column(*record) for record in _schema_records(df))
    return df.agg(array(*profiles).alias("entries")).select(inline("entries"))


def unpivot_values(
    df: DataFrame, names: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns into ``position`` (index in `names`) and ``value`` (null if missing)."""
    require_numeric(df, names)
    exploded = posexplode(array(*(as_double(name) for name in names)))
    unpivoted_df = df.select(*to_columns(keep), exploded.alias("position", "value"))
    return unpivoted_df.withColumn("value", finite_or_null(col("value")))


def column_statistics(
    df: DataFrame,
    names: Sequence[str],
    by: Sequence[str] = (),
    rank_error: float | None = None,
    shares: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute ``measure, n, n_missing, mean, stddev, minimum, maximum`` per group and column.

    Missing values are skipped per column. Setting `rank_error` adds approximate ``q1, q2, q3``, or
    the quantiles named in `shares`. Runs in a single pass and supports streaming DataFrames.
    """
    require_numeric(df, names)
    if rank_error is None:
        return _aggregate_per_column(df, names, by, basic_statistics)

    def stats_with_sketch(value: Column) -> list[Column]:
        return [
            *basic_statistics(value),
            quantile_sketch(value, rank_error).alias("sketch"),
        ]

    if df.isStreaming:
        # Micro-batches are sized to the cluster, so they have few enough tasks for a single merge.
        stats_df = _aggregate_per_column(df, names, by, stats_with_sketch)
    else:
        salted_df = df.withColumn(
            "_part", floor(spark_partition_id() / TASKS_PER_MERGE)
        )
        partials_df = _aggregate_per_column(
            salted_df, names, [*by, "_part"], stats_with_sketch
        )
        if not by:
            measures_df = from_records(df.sparkSession, zip(names), "measure string")
            partials_df = partials_df.unionByName(measures_df, allowMissingColumns=True)
        sketch = merge_sketches(col("sketch"), rank_error).alias("sketch")
        stats_df = partials_df.groupBy(*to_columns(by), "measure").agg(
            *merge_statistics(), sketch
        )
    quantiles = {
        name: when(col("n") > 0, kll_sketch_get_quantile_double("sketch", lit(p)))
        for name, p in shares.items()
    }
    return stats_df.withColumns(quantiles).drop("sketch")


def _aggregate_per_column(
    df: DataFrame,
    names: Sequence[str],
    by: Sequence[str],
    agg_fn: Callable[[Column], list[Column]],
) -> DataFrame:
    """Aggregate finite values with `agg_fn`, returning one row per `by` group and ``measure``."""
    group_cols = to_columns(by)
    if len(names) <= NARROW_COLUMNS or df.isStreaming:
        aliases = {name: f"_value{i}" for i, name in enumerate(names)}
        cleaned_df = df.select(
            *group_cols,
            *(finite_or_null(column(n)).alias(a) for n, a in aliases.items()),
        )
        stat_structs = (
            struct(lit(name).alias("measure"), *agg_fn(col(alias)))
            for name, alias in aliases.items()
        )
        nested_df = cleaned_df.groupBy(*group_cols).agg(
            array(*stat_structs).alias("_entries")
        )
        return nested_df.select(*group_cols, inline("_entries"))

    unpivoted_df = unpivot_values(df, names, by)
    stats_df = unpivoted_df.groupBy(*group_cols, "position").agg(*agg_fn(col("value")))
    stat_cols = stats_df.columns[len(by) + 1 :]
    if not by:
        positions_df = from_records(
            df.sparkSession, zip(range(len(names))), "position int"
        )
        stats_df = fill_missing_groups(
            positions_df, stats_df, ["position"], ["n", "n_missing"]
        )
    return stats_df.select(
        *group_cols, literal_at(names, col("position")).alias("measure"), *stat_cols
    )


def _schema_records(df: DataFrame) -> list[tuple[int, str, str]]:
    return [
        (column_no, *field)
        for column_no, field in enumerate(column_types(df).items(), 1)
    ]
