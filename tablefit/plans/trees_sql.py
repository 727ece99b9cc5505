"""DuckDB SQL equivalent of the only query in `trees` that can be expressed in plain SQL."""

from tablefit.plans.inputs_sql import unpivot_sql
from tablefit.retail import ALL_FEATURES

BEST_SPLIT_PER_FEATURE = f"""
WITH steps AS (
  SELECT measure AS feature, v, count(*) AS n, sum(profit) AS total
  FROM ({unpivot_sql("cleaned_lines", ALL_FEATURES, keep="profit")})
  WHERE v IS NOT NULL AND isfinite(profit) GROUP BY ALL),
candidates AS (
  SELECT feature, (v + lead(v) OVER below) / 2 AS threshold,
    (sum(n) OVER below)::BIGINT AS n_left, (sum(n) OVER above)::BIGINT AS n_right,
    sum(total) OVER below / n_left AS mean_left, sum(total) OVER above / n_right AS mean_right
  FROM steps
  WINDOW below AS (PARTITION BY feature ORDER BY v),
    above AS (PARTITION BY feature ORDER BY v ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)),
best AS (
  SELECT feature, threshold,
    n_left * n_right / (n_left + n_right) * pow(mean_left - mean_right, 2) AS sse_reduction,
    n_left, n_right, mean_left, mean_right
  FROM candidates
  QUALIFY sse_reduction >= max(sse_reduction) OVER (PARTITION BY feature) * (1 - 1e-12))
SELECT * FROM best QUALIFY row_number() OVER (PARTITION BY feature ORDER BY threshold) = 1
"""
