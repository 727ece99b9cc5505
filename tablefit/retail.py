"""Schemas of the retailer's tables, and the key, feature and target columns of the profit models."""

ROW_KEY = "row_id"
ROW_VERSION = "exported_at"
REQUEST_KEY = "scenario_id"
PAIR_KEY = "pair_id"

TARGET = "profit"
MAIN_FEATURES = ["sales", "quantity", "discount"]
MAIN_MEASURES = [*MAIN_FEATURES, TARGET]
CORRELATION_ORDER = [TARGET, *MAIN_FEATURES]

# Categorical columns of the raw export, mapped to their target-encoded column names.
ENCODED_CATEGORIES = {
    "ship_mode": "te_ship_mode",
    "segment": "te_segment",
    "region": "te_region",
}
DATE_FEATURES = ["order_year", "shipping_days"]
DERIVED_FEATURES = [*DATE_FEATURES, *ENCODED_CATEGORIES.values()]
ALL_FEATURES = [*MAIN_FEATURES, *DERIVED_FEATURES]
ALL_MEASURES = [*MAIN_MEASURES, *DERIVED_FEATURES]

# Columns of the cleaned table in order, mapped to their CSV header names.
CSV_HEADINGS = {
    "row_id": "Row ID",
    "sales": "Sales",
    "quantity": "Quantity",
    "discount": "Discount",
    "profit": "Profit",
    "order_year": "Year",
    "shipping_days": "Shipping Days",
    "te_ship_mode": "TE_Ship_Mode",
    "te_segment": "TE_Segment",
    "te_region": "TE_Region",
}
CSV_HEADER = list(CSV_HEADINGS.values())

# Full schema of the raw export, in column order.
EXPORT_COLUMNS = {
    "row_id": "bigint",
    "order_id": "bigint",
    "order_date": "date",
    "ship_date": "date",
    "ship_mode": "string",
    "customer_id": "bigint",
    "segment": "string",
    "city": "string",
    "postal_code": "string",
    "region": "string",
    "product_id": "string",
    "category": "string",
    "sub_category": "string",
    "product_name": "string",
    "sales": "double",
    "quantity": "int",
    "discount": "double",
    "profit": "double",
    "remark": "string",
    "exported_at": "timestamp_ntz",
}
EXPORT_REQUIRED = [ROW_KEY, "order_id", ROW_VERSION]

# Schema of the raw export columns read during data preparation.
EXPORT_TYPES = {
    "row_id": "bigint",
    "order_date": "date",
    "ship_date": "date",
    "ship_mode": "string",
    "segment": "string",
    "region": "string",
    "sales": "double",
    "quantity": "int",
    "discount": "double",
    "profit": "double",
    "exported_at": "timestamp",
}


def get_csv_headings(names: list[str]) -> list[str]:
    """Return the CSV header names for the given columns of the cleaned table."""
    return [CSV_HEADINGS[name] for name in names]
