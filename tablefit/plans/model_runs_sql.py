"""DuckDB reference SQL for the queries in `model_runs`."""

from tablefit.plans.inputs_sql import METRICS

USABLE_PAIRS = """usable AS (
  SELECT DISTINCT * FROM holdout_pairs WHERE isfinite(actual) AND isfinite(predicted))"""

RUN_METRICS = f"""
WITH {USABLE_PAIRS}
SELECT run_id, coalesce(used, 0) AS n, logged - n AS n_skipped, mse, rmse, r2
FROM (SELECT run_id, count(DISTINCT pair_id) AS logged FROM holdout_pairs GROUP BY ALL)
LEFT JOIN (SELECT run_id, count(*) AS used, {METRICS} FROM usable GROUP BY ALL) USING (run_id)
"""

IDEAL_LINE_ENDS = f"""
WITH {USABLE_PAIRS}
SELECT run_id, min(actual) AS actual_lo, max(actual) AS actual_hi,
  least(min(actual), min(predicted)) AS both_lo, greatest(max(actual), max(predicted)) AS both_hi
FROM usable GROUP BY ALL
"""

ACTUAL_PREDICTED_GRID = f"""
WITH {USABLE_PAIRS},
ends AS (SELECT run_id, both_lo AS lo, both_hi AS hi FROM ({IDEAL_LINE_ENDS}))
SELECT run_id,
  if(lo = hi, 0, least(floor((actual - lo) / (hi - lo) * 50), 49))::INT AS actual_cell,
  if(lo = hi, 0, least(floor((predicted - lo) / (hi - lo) * 50), 49))::INT AS predicted_cell,
  count(*) AS n, lo, hi
FROM usable JOIN ends USING (run_id) GROUP BY ALL
"""

SCATTER_SAMPLE = f"""
WITH {USABLE_PAIRS}
SELECT pair_id, run_id, actual, predicted FROM usable
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY md5('42|' || pair_id), pair_id) <= 200
"""

LARGEST_ERRORS = f"""
WITH {USABLE_PAIRS}
SELECT run_id,
  (row_number() OVER (PARTITION BY run_id ORDER BY abs(actual - predicted) DESC, pair_id))::INT
    AS place,
  pair_id, actual, predicted, actual - predicted AS residual
FROM usable QUALIFY place <= 20
"""
