"""DuckDB reference SQL for the queries in `features`."""

from tablefit.plans.inputs_sql import (
    CURRENT_LINES,
    EXAMPLES,
    STATISTICS,
    all_finite_sql,
    side,
    unpivot_sql,
)
from tablefit.retail import ALL_MEASURES, MAIN_MEASURES


def _z_score(name: str) -> str:
    over_train = f"({name}) FILTER (side = 'train') OVER ()"
    scaled = f"({name} - avg{over_train}) / stddev_samp{over_train}"
    return f"if(min{over_train} < max{over_train}, {scaled}, 0) AS z_{name}"


def _smoothed_mean(key: str) -> str:
    over_key = f"(taught) FILTER ({key} IS NOT NULL) OVER (PARTITION BY {key})"
    return f"(coalesce(sum{over_key}, 0) + 10 * avg(taught) OVER ()) / (count{over_key} + 10)"


COLUMN_CHOICE_VALIDATION = f"""
WITH checked AS (
  SELECT *, CASE
    WHEN coalesce(len(features), 0) = 0 THEN 'no_features'
    WHEN coalesce(target_name, '') = '' THEN 'no_target'
    WHEN list_count(features) < len(features)
      OR NOT list_has_all({ALL_MEASURES}, list_append(features, target_name)) THEN 'unknown_column'
    WHEN list_contains(features, target_name) THEN 'target_is_feature'
    ELSE 'ok' END AS status
  FROM column_choices),
filled AS (
  SELECT row_id, list(measure) AS present FROM ({unpivot_sql("cleaned_lines", ALL_MEASURES)})
  WHERE v IS NOT NULL GROUP BY ALL)
SELECT choice_id, status, if(status = 'ok', list_unique(features), NULL)::INT AS n_features,
  if(status = 'ok',
    (SELECT count(*) FROM filled WHERE list_has_all(present, list_append(features, target_name))),
    NULL) AS n_complete
FROM checked
"""

WEIGHTED_SPLIT = f"SELECT row_id, {side()} AS side FROM cleaned_lines"

EXACT_SPLIT = """
SELECT row_id,
  if(row_number() OVER (ORDER BY md5('42|' || row_id), row_id) <= (count(*) OVER () + 4) // 5,
    'test', 'train') AS side
FROM cleaned_lines
"""

SPLIT_BALANCE = f"""
SELECT {side()} AS side, measure, {STATISTICS}
FROM ({unpivot_sql("cleaned_lines", ALL_MEASURES)}) GROUP BY ALL
"""

FEATURE_VECTORS = f"""
WITH {EXAMPLES}
SELECT row_id, [sales, quantity::DOUBLE, discount] AS features, profit AS label FROM examples
"""

STANDARDISED_FEATURES = f"""
WITH {EXAMPLES}
SELECT row_id, side, {_z_score("sales")}, {_z_score("quantity")}, {_z_score("discount")}
FROM examples
"""

SHIPPING_DAYS_BY_YEAR = f"""
WITH {CURRENT_LINES}
SELECT order_year, ship_mode, count(*) AS n_lines, count(*) - count(shipping_days) AS n_unknown,
  count(*) FILTER (shipping_days < 0) AS n_negative, avg(shipping_days) AS mean_days,
  min(shipping_days) AS min_days, max(shipping_days) AS max_days
FROM current_lines GROUP BY ALL
"""

TARGET_ENCODING_TABLE = f"""
WITH {CURRENT_LINES},
entries AS (
  SELECT unnest(['ship_mode', 'segment', 'region']) AS column_name,
    unnest([ship_mode, segment, region]) AS category, profit
  FROM current_lines WHERE side = 'train' AND {all_finite_sql(MAIN_MEASURES)})
SELECT column_name, category, count(*) AS n_train, avg(profit) AS mean_profit
FROM entries WHERE category IS NOT NULL GROUP BY ALL
UNION ALL
SELECT column_name, NULL, count(*), avg(profit) FROM entries GROUP BY column_name
"""

SMOOTHED_TARGET_ENCODING = f"""
WITH {CURRENT_LINES}
SELECT row_id, side, {_smoothed_mean("customer_id")} AS te_customer,
  {_smoothed_mean("product_id")} AS te_product
FROM (SELECT *, if(side = 'train' AND isfinite(profit), profit, NULL) AS taught FROM current_lines)
"""
