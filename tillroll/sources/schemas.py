"""Explicit schemas of the raw extracts and of the cleaned tables.

Raw tables are read with these schemas rather than inferred ones, so a source
file that drifts is caught by validation instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, TSN = T.StringType(), T.DoubleType(), T.LongType(), T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_CUSTOMERS = _struct(("customer_id", S), ("customer_name", S), ("email", S), ("gender", S), ("age", D),
                        ("store_location", S), ("registration_date", S))
RAW_PRODUCTS = _struct(("product_id", S), ("product_name", S), ("category", S), ("cost_price", S),
                       ("retail_price", S))
RAW_INVENTORY = _struct(("product_id", S), ("current_stock", L), ("reorder_level", L), ("safety_stock", L),
                        ("lead_time_days", L), ("avg_daily_sales", D), ("cost_price", D))
RAW_POS = _struct(("transaction_id", S), ("transaction_date", S), ("customer_id", S), ("product_id", S),
                  ("quantity", D), ("unit_price", D), ("store_location", S), ("is_holiday", S),
                  ("received_at", TSN))

RAW_SCHEMAS = {
    "customers": RAW_CUSTOMERS,
    "products": RAW_PRODUCTS,
    "inventory": RAW_INVENTORY,
    "pos_transactions": RAW_POS,
}

# The eight columns of a sale line as the till sends it (everything but the arrival time).
POS_LINE_COLUMNS = ["transaction_id", "transaction_date", "customer_id", "product_id", "quantity",
                    "unit_price", "store_location", "is_holiday"]

# Expected columns and type families (N numeric, T text) used by schema validation.
EXPECTED_FAMILIES = {
    "customers": [("customer_id", "T"), ("customer_name", "T"), ("email", "T"), ("gender", "T"), ("age", "N"),
                  ("store_location", "T"), ("registration_date", "T")],
    "products": [("product_id", "T"), ("product_name", "T"), ("category", "T"), ("cost_price", "N"),
                 ("retail_price", "N")],
    "inventory": [("product_id", "T"), ("current_stock", "N"), ("reorder_level", "N"), ("safety_stock", "N"),
                  ("lead_time_days", "N"), ("avg_daily_sales", "N")],
    "pos_transactions": [("transaction_id", "T"), ("transaction_date", "T"), ("customer_id", "T"),
                         ("product_id", "T"), ("quantity", "N"), ("unit_price", "N"), ("store_location", "T"),
                         ("is_holiday", "T")],
}
