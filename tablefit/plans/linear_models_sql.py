"""DuckDB reference SQL for the queries in `linear_models`. Assumes a full-rank feature matrix."""

from tablefit.plans.inputs_sql import (
    CURRENT_LINES,
    EXAMPLES,
    METRICS,
    PREDICTION,
    SCENARIOS,
    TESTED_MODEL,
    all_finite_sql,
    profit_fit_sql,
    ticket,
)
from tablefit.retail import MAIN_FEATURES, MAIN_MEASURES

LINEAR_COEFFICIENTS = f"""
WITH {EXAMPLES}, {TESTED_MODEL}
SELECT unnest(['sales', 'quantity', 'discount', 'intercept']) AS term,
  unnest([b1, b2, b3, intercept]) AS raw_coefficient,
  unnest([b1 * sqrt(a), b2 * sqrt(d), b3 * sqrt(f), m0]) AS scaled_coefficient,
  unnest([m1, m2, m3, NULL]) AS train_mean,
  unnest([sqrt(a), sqrt(d), sqrt(f), NULL]) AS train_stddev
FROM model
"""

LINEAR_TEST_PREDICTIONS = f"""
WITH {EXAMPLES}, {TESTED_MODEL} SELECT row_id, actual, predicted FROM tested
"""

LINEAR_ERRORS_BY_DISCOUNT = f"""
WITH {EXAMPLES}, {TESTED_MODEL}
SELECT * EXCLUDE (r2) FROM (
  SELECT discount, count(*) AS n, avg(actual) AS mean_actual, avg(predicted) AS mean_predicted,
    {METRICS}
  FROM tested GROUP BY ALL)
"""

LINEAR_METRICS = f"""
WITH {EXAMPLES}, {TESTED_MODEL}
SELECT *, printf('%.3f', metric_value) AS shown FROM (
  SELECT unnest(['MSE', 'RMSE', 'R2']) AS metric, unnest([mse, rmse, r2]) AS metric_value
  FROM (SELECT {METRICS} FROM tested))
"""

LINEAR_MLLIB_METRICS = LINEAR_METRICS

LINEAR_FIT_PER_PRODUCT = f"""
WITH {CURRENT_LINES},
usable AS (
  SELECT * FROM current_lines WHERE product_id IS NOT NULL AND {all_finite_sql(MAIN_MEASURES)}),
fits AS (
  SELECT *, n_train >= 10 AND a * d * f > 0 AND det / (a * d * f) >= 1e-6 AS trusted
  FROM ({profit_fit_sql("usable", "product_id")}))
SELECT product_id, n_train AS n, if(trusted, intercept, NULL) AS intercept,
  if(trusted, b1, NULL) AS coef_sales, if(trusted, b2, NULL) AS coef_quantity,
  if(trusted, b3, NULL) AS coef_discount
FROM fits
"""

LINEAR_CROSS_VALIDATION = f"""
WITH {EXAMPLES},
folded AS (SELECT *, {ticket("row_id")} // 2000 AS own_fold FROM examples),
fits AS ({profit_fit_sql("folded JOIN range(5) AS folds(fold) ON fold <> own_fold", "fold")})
SELECT fold::INT AS fold, n_train, count(*) AS n_test, {METRICS}
FROM (SELECT *, profit AS actual, {PREDICTION} AS predicted
      FROM folded JOIN fits ON fold = own_fold)
GROUP BY ALL
"""

LINEAR_YEARLY_BACKTEST = f"""
WITH {EXAMPLES},
years AS (SELECT DISTINCT order_year AS tested_year FROM examples),
fits AS ({profit_fit_sql("examples JOIN years ON order_year < tested_year", "tested_year")})
SELECT order_year, n_train, count(*) AS n_test, {METRICS},
  sum(actual) AS actual_total, sum(predicted) AS predicted_total
FROM (SELECT *, profit AS actual, {PREDICTION} AS predicted
      FROM examples JOIN fits ON order_year = tested_year)
GROUP BY ALL
"""

LINEAR_WHATIF = f"""
WITH {EXAMPLES}, {TESTED_MODEL}, {SCENARIOS}
SELECT scenario_id, bad_fields, {PREDICTION} AS prediction,
  format('${{:,.2f}}', prediction) AS shown
FROM scenarios, model
"""

LINEAR_BATCH_SCORING = f"""
WITH {EXAMPLES}, {TESTED_MODEL}, {CURRENT_LINES}
SELECT row_id, if({all_finite_sql(MAIN_FEATURES)}, {PREDICTION}, NULL) AS predicted
FROM current_lines, model
"""
