"""DuckDB batch SQL that computes the final results of the queries in `streams`."""

from tablefit.plans.inputs_sql import (
    BINS,
    CSV_RECORDS,
    CURRENT_LINES,
    EXAMPLES,
    IN_BIN,
    METRICS,
    TESTED_MODEL,
    all_finite_sql,
    correlation_matrix_sql,
    finite_sql,
    unpivot_sql,
)
from tablefit.plans.linear_models_sql import LINEAR_WHATIF
from tablefit.plans.model_runs_sql import USABLE_PAIRS
from tablefit.retail import ALL_MEASURES, MAIN_MEASURES

STREAM_CSV_INGEST = f"""
WITH {CSV_RECORDS}
SELECT file_name, count(row_id) AS n_records,
  count(*) FILTER (line_text = '' OR starts_with(line_text, 'Row ID,')) AS n_skipped,
  count(*) - n_records - n_skipped AS n_rejected,
  count(*) FILTER ({all_finite_sql(ALL_MEASURES)}) AS n_complete, sum(profit) AS profit_total
FROM csv_lines LEFT JOIN records USING (line_id) GROUP BY file_name
"""

STREAM_PREPARED_UPSERT = f"""
WITH {CURRENT_LINES}
SELECT row_id, exported_at, {finite_sql("sales")} AS sales, quantity, {finite_sql("discount")} AS discount,
  {finite_sql("profit")} AS profit, order_year, shipping_days
FROM current_lines
"""

STREAM_CORRELATION_MATRIX = correlation_matrix_sql(
    unpivot_sql("cleaned_lines", MAIN_MEASURES)
)

STREAM_PROFIT_HISTOGRAM = f"""
WITH cells AS ({unpivot_sql("cleaned_lines", ["profit"])}), {BINS},
profits AS (
  SELECT v, false AS streamed FROM cells
  UNION ALL SELECT {finite_sql("profit")}, true FROM order_lines),
placed AS (
  SELECT bin_no, streamed FROM profits JOIN bins ON {IN_BIN}
  UNION ALL SELECT if(v < lo, -1, 100), streamed FROM profits JOIN spans ON v < lo OR v > hi)
SELECT k::INT AS bin_no, count(*) FILTER (NOT streamed) AS n_baseline,
  count(*) FILTER (streamed) AS n_stream
FROM range(-1, 101) AS numbers(k) LEFT JOIN placed ON k = placed.bin_no
WHERE EXISTS (FROM spans) GROUP BY k
"""

STREAM_LINEAR_REFIT = f"""
WITH {EXAMPLES}, {TESTED_MODEL}
SELECT n_train, n_test, intercept, b1 AS coef_sales, b2 AS coef_quantity, b3 AS coef_discount,
  rmse AS test_rmse
FROM model, (SELECT count(*) AS n_test, {METRICS} FROM tested)
"""

STREAM_WHATIF_SCORING = f"""
SELECT scenario_id, if(bad_fields IS NULL, 'ok', 'error') AS status, prediction
FROM ({LINEAR_WHATIF})
"""

STREAM_DAILY_METRICS = f"""
WITH {USABLE_PAIRS}
SELECT run_id, scored_at::DATE AS score_date, count(*) AS n, {METRICS}
FROM usable WHERE scored_at IS NOT NULL GROUP BY ALL
"""
