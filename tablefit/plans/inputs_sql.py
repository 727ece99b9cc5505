"""DuckDB SQL fragments shared by the reference queries."""

from collections.abc import Sequence

from tablefit.retail import ALL_MEASURES, MAIN_FEATURES, MAIN_MEASURES


def finite_sql(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}::DOUBLE) THEN {expr}::DOUBLE END"


def all_finite_sql(names: Sequence[str]) -> str:
    return " AND ".join(f"isfinite({name}::DOUBLE)" for name in names)


def ticket(key: str) -> str:
    return f"(('0x' || substr(md5('42|' || {key}), 1, 8))::BIGINT % 10000)"


def side(key: str = "row_id") -> str:
    return f"CASE WHEN {ticket(key)} < 8000 THEN 'train' ELSE 'test' END"


def parse_decimal_sql(expr: str, padding: str = " ") -> str:
    number_pattern = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    extracted = (
        f"regexp_extract({expr}, '^[{padding}]*({number_pattern})[{padding}]*$', 1)"
    )
    return finite_sql(f"TRY_CAST({extracted} AS DOUBLE)")


def unpivot_sql(table: str, names: Sequence[str], keep: str = "row_id") -> str:
    """Build SQL that unpivots columns to ``measure, v`` rows, with null for non-finite values."""
    return " UNION ALL ".join(
        f"SELECT {keep}, '{name}' AS measure, {finite_sql(name)} AS v FROM {table}"
        for name in names
    )


def pearson_sql(x: str, y: str) -> str:
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


def correlation_matrix_sql(unpivot_query: str) -> str:
    return f"""
WITH cells AS ({unpivot_query}),
pairs AS (
  SELECT a.measure AS measure_x, b.measure AS measure_y, a.v + 0 * b.v AS x, b.v + 0 * a.v AS y
  FROM cells a JOIN cells b USING (row_id))
SELECT measure_x, measure_y, count(x) AS n, {pearson_sql("x", "y")} AS correlation
FROM pairs GROUP BY ALL
"""


def profit_fit_sql(train_relation: str, group_keys: str = "") -> str:
    """Build SQL that regresses profit on sales, quantity and discount.

    The query solves for ``intercept, b1, b2, b3`` using Cramer's rule.
    """
    return f"""
  SELECT *,
    a * (d * f - e * e) - b * (b * f - e * c) + c * (b * e - d * c) AS det,
    (u * (d * f - e * e) - b * (v * f - e * w) + c * (v * e - d * w)) / det AS b1,
    (a * (v * f - e * w) - u * (b * f - e * c) + c * (b * w - v * c)) / det AS b2,
    (a * (d * w - v * e) - b * (b * w - v * c) + u * (b * e - d * c)) / det AS b3,
    m0 - b1 * m1 - b2 * m2 - b3 * m3 AS intercept
  FROM (
    SELECT {group_keys and f"{group_keys},"} count(*) AS n_train,
      avg(profit) AS m0, avg(sales) AS m1, avg(quantity) AS m2, avg(discount) AS m3,
      var_samp(sales) AS a, covar_samp(sales, quantity) AS b, covar_samp(sales, discount) AS c,
      var_samp(quantity) AS d, covar_samp(quantity, discount) AS e, var_samp(discount) AS f,
      covar_samp(sales, profit) AS u, covar_samp(quantity, profit) AS v,
      covar_samp(discount, profit) AS w
    FROM {train_relation} GROUP BY ALL)"""


STATISTICS = """count(v) AS n, count(*) - count(v) AS n_missing, avg(v) AS mean,
  stddev_samp(v) AS stddev, min(v) AS minimum, max(v) AS maximum"""

METRICS = """avg((actual - predicted) ** 2) AS mse, sqrt(avg((actual - predicted) ** 2)) AS rmse,
  CASE WHEN min(actual) < max(actual)
    THEN 1 - avg((actual - predicted) ** 2) / var_pop(actual) END AS r2"""

PREDICTION = "intercept + b1 * sales + b2 * quantity + b3 * discount"

CURRENT_LINES = f"""current_lines AS (
  SELECT *, year(order_date)::INT AS order_year, (ship_date - order_date)::INT AS shipping_days,
    {side()} AS side
  FROM order_lines QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY exported_at DESC) = 1)"""

EXAMPLES = f"""examples AS (
  SELECT *, {side()} AS side FROM cleaned_lines WHERE {all_finite_sql(MAIN_MEASURES)})"""

TESTED_MODEL = f"""model AS ({profit_fit_sql("examples WHERE side = 'train'")}),
tested AS (
  SELECT *, profit AS actual, {PREDICTION} AS predicted FROM examples, model WHERE side = 'test')"""

CSV_RECORDS = f"""csv_lines AS (
  SELECT *, string_split(line_text, ',') AS fields, trim(fields[1], ' ') AS key_text,
    len(fields) = 10 AND regexp_full_match(key_text, '[+-]?[0-9]+')
      AND TRY_CAST(key_text AS BIGINT) IS NOT NULL AS is_record
  FROM cleaned_csv),
records AS (
  SELECT line_id, key_text, TRY_CAST(key_text AS BIGINT) AS row_id,
    {", ".join(f"{parse_decimal_sql(f'fields[{i}]')} AS {n}" for i, n in enumerate(ALL_MEASURES, 2))}
  FROM csv_lines WHERE is_record)"""

WHITESPACE = r" \t\n\v\f\r"

SCENARIOS = f"""scenarios AS (
  SELECT DISTINCT scenario_id,
    {", ".join(f"{parse_decimal_sql(f'{n}_text', WHITESPACE)} AS {n}" for n in MAIN_FEATURES)},
    nullif(concat_ws(',', if(sales IS NULL, 'sales', NULL), if(quantity IS NULL, 'quantity', NULL),
      if(discount IS NULL, 'discount', NULL)), '') AS bad_fields
  FROM scenario_inputs)"""

# Defines 100 histogram bins per measure from a relation named cells. IN_BIN tests bin membership.
BINS = """spans AS (
  SELECT measure, count(v) AS n, min(v) - if(min(v) = max(v), 0.5, 0) AS lo,
    max(v) + if(min(v) = max(v), 0.5, 0) AS hi
  FROM cells WHERE v IS NOT NULL GROUP BY ALL),
bins AS (
  SELECT *, k::INT AS bin_no, (hi - lo) / 100 AS width, lo + k * width AS bin_lo,
    if(k = 99, hi, lo + (k + 1) * width) AS bin_hi
  FROM spans, range(100) AS numbers(k))"""

IN_BIN = "v >= bin_lo AND (v < bin_hi OR bin_no = 99 AND v = hi)"
