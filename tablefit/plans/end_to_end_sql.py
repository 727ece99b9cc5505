"""DuckDB reference SQL for the jobs in `end_to_end`."""

from tablefit.plans.inputs_sql import (
    BINS,
    CSV_RECORDS,
    CURRENT_LINES,
    IN_BIN,
    METRICS,
    TESTED_MODEL,
    WHITESPACE,
    all_finite_sql,
    finite_sql,
    side,
    unpivot_sql,
)
from tablefit.retail import ENCODED_CATEGORIES, MAIN_MEASURES


def _encoded(name: str) -> str:
    mean = f"avg(profit) FILTER (side = 'train' AND {name} IS NOT NULL) OVER (PARTITION BY {name})"
    return f"coalesce({mean}, avg(profit) FILTER (side = 'train') OVER ()) AS te_{name}"


def _format_per_category(template: str) -> str:
    return ", ".join(template.format(name) for name in ENCODED_CATEGORIES)


_TRIMMED = f"nullif(regexp_replace({{0}}, '^[{WHITESPACE}]+|[{WHITESPACE}]+$', '', 'g'), '') AS {{0}}"
_COMMONEST = "first({0}) OVER (PARTITION BY lower({0}) ORDER BY n_{0} DESC, {0}) AS {0}"
_GAPS = [
    f"if({name} IS NULL, '{name}', NULL)"
    for name in ["order_date", "ship_date", *MAIN_MEASURES]
]

RAW_CLEANING_JOB = f"""
WITH {CURRENT_LINES},
trimmed AS (
  SELECT * EXCLUDE (order_year, shipping_days, side) REPLACE ({_format_per_category(_TRIMMED)},
    {finite_sql("sales")} AS sales, {finite_sql("discount")} AS discount, {finite_sql("profit")} AS profit)
  FROM current_lines),
counted AS (SELECT *, {_format_per_category("count(*) OVER (PARTITION BY {0}) AS n_{0}")} FROM trimmed)
SELECT * EXCLUDE ({_format_per_category("n_{0}")}) REPLACE ({_format_per_category(_COMMONEST)}),
  nullif(concat_ws(',', {", ".join(_GAPS)},
    if(ship_date < order_date, 'ships_before_order', NULL)), '') AS problems,
  if(problems IS NULL, 'clean', 'rejected') AS verdict
FROM counted
"""

PROFIT_ANALYSIS_JOB = f"""
WITH {CSV_RECORDS},
examples AS (
  SELECT *, {side("key_text")} AS side FROM records WHERE {all_finite_sql(MAIN_MEASURES)}),
{TESTED_MODEL}
SELECT (SELECT count(*) FROM records) AS n_records, (SELECT n_train FROM model) AS n_train,
  count(*) AS n_test, {METRICS}, min(actual) AS line_lo, max(actual) AS line_hi
FROM tested
"""

DISTRIBUTION_JOB = f"""
WITH {CSV_RECORDS}, cells AS ({unpivot_sql("records", ["profit"])}), {BINS},
grid AS (
  SELECT k::INT AS idx, lo + k * ((hi - lo) / 499) AS x, if(lo < hi, bandwidth, NULL) AS h
  FROM (SELECT min(v) AS lo, max(v) AS hi, stddev_samp(v) * pow(count(v), -0.2) AS bandwidth
        FROM cells),
    range(500) AS numbers(k)),
curve AS (
  SELECT idx, x, avg(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
  FROM grid JOIN cells ON v IS NOT NULL GROUP BY ALL)
SELECT 'histogram' AS series, bin_no AS idx, bin_lo AS x, count(*) FILTER ({IN_BIN}) AS n_values,
  n_values / min(n * width) AS density
FROM bins JOIN cells USING (measure) GROUP BY 2, 3
UNION ALL
SELECT 'curve', idx, x, NULL, if(density < 1e-30, 0, density) FROM curve
"""

PREPARE_TABLE_JOB = f"""
WITH {CURRENT_LINES}
SELECT row_id, sales, quantity, discount, profit, order_year, shipping_days,
  {_encoded("ship_mode")}, {_encoded("segment")}, {_encoded("region")}
FROM current_lines WHERE {all_finite_sql(MAIN_MEASURES)}
"""
