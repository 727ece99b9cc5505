"""DuckDB SQL equivalents of the queries in `profiles`."""

from tablefit.plans.inputs_sql import (
    BINS,
    CURRENT_LINES,
    IN_BIN,
    STATISTICS,
    all_finite_sql,
    correlation_matrix_sql,
    finite_sql,
    pearson_sql,
    unpivot_sql,
)
from tablefit.retail import ALL_FEATURES, CORRELATION_ORDER, MAIN_MEASURES

STORE_CELLS = f"""
  SELECT row_id, measure, {finite_sql("raw")} AS v
  FROM (SELECT row_id, COLUMNS(* EXCLUDE (row_id, store_id, trade_date, store_format))::DOUBLE
        FROM store_days)
  UNPIVOT INCLUDE NULLS (raw FOR measure IN (COLUMNS(* EXCLUDE (row_id))))"""

SCHEMA_COMPLETENESS = """
WITH listing AS (
  SELECT (row_number() OVER ())::INT AS column_no, column_name,
    CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
      ELSE lower(column_type) END AS column_type
  FROM (DESCRIBE order_lines)),
cells AS (
  SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM order_lines)
  UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*))))
SELECT column_no, column_name, column_type, count(*) AS n_rows, count(*) - count(cell) AS n_null,
  count(*) FILTER (column_type = 'double' AND NOT isfinite(TRY_CAST(cell AS DOUBLE)))
    AS n_not_finite,
  count(cell) - n_not_finite AS n_present
FROM listing JOIN cells USING (column_name) GROUP BY 1, 2, 3
"""

TABLE_PREVIEW = """
SELECT row_id, sales, quantity, discount, profit FROM cleaned_lines ORDER BY row_id LIMIT 5
"""

SUMMARY_TABLE = f"""
WITH statistics AS (
  SELECT measure, {STATISTICS}, quantile_disc(v, [0.25, 0.5, 0.75]) AS q
  FROM ({unpivot_sql("cleaned_lines", MAIN_MEASURES)}) GROUP BY ALL),
figures AS (
  SELECT measure, unnest(['count', 'mean', 'stddev', 'min', 'max', 'Q1', 'Q2', 'Q3']) AS summary,
    unnest([n, mean, stddev, minimum, maximum, q[1], q[2], q[3]]) AS figure
  FROM statistics)
SELECT summary, {", ".join(f"max(figure) FILTER (measure = '{n}') AS {n}" for n in MAIN_MEASURES)}
FROM figures GROUP BY ALL
"""

CORRELATION_HEAT_MAP = f"""
WITH cells AS (
  SELECT row_id, measure, coalesce(v, 0) AS v FROM ({unpivot_sql("cleaned_lines", MAIN_MEASURES)})),
labels AS (
  SELECT a.measure, b.measure AS other, printf('%.2f', {pearson_sql("a.v", "b.v")}) AS label
  FROM cells a JOIN cells b USING (row_id) GROUP BY ALL)
SELECT measure, {", ".join(f"max(label) FILTER (other = '{n}') AS {n}" for n in CORRELATION_ORDER)}
FROM labels GROUP BY ALL
"""

WIDE_COLUMN_STATISTICS = (
    f"SELECT measure, {STATISTICS} FROM ({STORE_CELLS}) GROUP BY ALL"
)

WIDE_CORRELATION_MATRIX = correlation_matrix_sql(STORE_CELLS)

WIDE_HISTOGRAMS = f"""
WITH cells AS ({STORE_CELLS}), {BINS}
SELECT measure, bin_no, bin_lo, bin_hi, count(*) FILTER ({IN_BIN}) AS n_values,
  n_values / min(n * width) AS density
FROM bins JOIN cells USING (measure) GROUP BY 1, 2, 3, 4
"""

TARGET_CORRELATION_RANKING = f"""
WITH pairs AS (
  SELECT measure, v + 0 * {finite_sql("profit")} AS x, {finite_sql("profit")} + 0 * v AS y
  FROM ({unpivot_sql("cleaned_lines", ALL_FEATURES, keep="profit")}))
SELECT *, (row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST, feature))::INT AS place
FROM (SELECT measure AS feature, count(x) AS n, {pearson_sql("x", "y")} AS correlation
      FROM pairs GROUP BY ALL)
"""

CUSTOMER_PROFIT_QUARTILES = f"""
WITH {CURRENT_LINES}
SELECT customer_id, count(*) AS n, min(profit) AS minimum, quantile_disc(profit, 0.25) AS q1,
  quantile_disc(profit, 0.5) AS q2, quantile_disc(profit, 0.75) AS q3, max(profit) AS maximum
FROM current_lines WHERE isfinite(profit) GROUP BY ALL
"""

PRODUCT_PROFIT_CORRELATIONS = f"""
WITH {CURRENT_LINES}
SELECT product_id, count(*) AS n, {pearson_sql("sales", "profit")} AS corr_sales,
  {pearson_sql("quantity", "profit")} AS corr_quantity, {pearson_sql("discount", "profit")} AS corr_discount
FROM current_lines WHERE product_id IS NOT NULL AND {all_finite_sql(MAIN_MEASURES)} GROUP BY ALL
"""
