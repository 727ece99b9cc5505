"""DuckDB reference SQL for the queries in `files`."""

from tablefit.plans.inputs_sql import CSV_RECORDS, SCENARIOS, finite_sql

CSV_TYPED_LOAD = f"WITH {CSV_RECORDS} SELECT * EXCLUDE (line_id, key_text) FROM records"

CSV_EXPORT_ROUND_TRIP = "SELECT * FROM order_lines"

SCENARIO_PARSING = f"WITH {SCENARIOS} SELECT * FROM scenarios"

AMOUNT_FORMATTING = f"""
SELECT row_id, profit, format('${{:,.2f}}', amount) AS dollars,
  printf('%.2f', amount) AS two_places, printf('%.3f', amount) AS three_places
FROM (SELECT *, {finite_sql("profit")} AS amount FROM cleaned_lines)
"""
