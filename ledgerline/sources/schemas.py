"""Declared schemas of the input tables.

Readers never infer a schema: batch and stream reads both use these, so a changed export
fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I, _TS, _D = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampNTZType(), T.DateType()
MONEY = T.DecimalType(18, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SHOP_USERS = _struct(
    ("id", _L), ("first_name", _S), ("last_name", _S), ("email", _S), ("age", _I), ("gender", _S),
    ("state", _S), ("street_address", _S), ("postal_code", _S), ("city", _S), ("country", _S),
    ("traffic_source", _S), ("created_at", _TS),
)
SHOP_PRODUCTS = _struct(
    ("id", _L), ("cost", MONEY), ("category", _S), ("name", _S), ("brand", _S), ("retail_price", MONEY),
    ("department", _S), ("sku", _S), ("distribution_center_id", _L),
)
SHOP_ORDERS = _struct(
    ("order_id", _L), ("user_id", _L), ("status", _S), ("gender", _S), ("created_at", _TS),
    ("returned_at", _TS), ("shipped_at", _TS), ("delivered_at", _TS), ("num_of_item", _I),
)
SHOP_ORDER_ITEMS = _struct(
    ("id", _L), ("order_id", _L), ("user_id", _L), ("product_id", _L), ("inventory_item_id", _L),
    ("status", _S), ("created_at", _TS), ("shipped_at", _TS), ("delivered_at", _TS),
    ("returned_at", _TS), ("sale_price", MONEY),
)
SHOP_ORDER_UPDATES = _struct(
    ("update_id", _L), ("order_id", _L), ("status", _S), ("updated_at", _TS), ("received_at", _TS),
    ("source", _S), ("note", _S),
)
# Raw wholesale lines arrive as text: every column is a string until typed.
STORE_SALES_RAW_COLUMNS = (
    "ordernumber", "quantityordered", "priceeach", "orderlinenumber", "sales", "orderdate", "status",
    "productline", "msrp", "productcode", "customername", "phone", "addressline1", "addressline2",
    "city", "state", "postalcode", "country", "territory", "contactfullname", "dealsize",
)
STORE_SALES_RAW = _struct(*[(c, _S) for c in STORE_SALES_RAW_COLUMNS])
STORE_CUSTOMER = _struct(
    ("customer_id", _L), ("customer_name", _S), ("contact_name", _S), ("country", _S), ("city", _S),
    ("signup_date", _D),
)
STORE_ORDER_LINES = _struct(
    ("line_id", _L), ("order_id", _L), ("customer_id", _L), ("order_date", _D), ("sales", MONEY),
)
STORE_LINE_PRODUCTS = _struct(("line_id", _L), ("productcode", _S), ("productline", _S))
SEGMENT_SCORE = _struct(("scores", _S), ("segment", _S))

SCHEMAS: dict[str, T.StructType] = {
    "shop_users": SHOP_USERS,
    "shop_products": SHOP_PRODUCTS,
    "shop_orders": SHOP_ORDERS,
    "shop_order_items": SHOP_ORDER_ITEMS,
    "shop_order_updates": SHOP_ORDER_UPDATES,
    "store_sales_raw": STORE_SALES_RAW,
    "store_customer": STORE_CUSTOMER,
    "store_order_lines": STORE_ORDER_LINES,
    "store_line_products": STORE_LINE_PRODUCTS,
    "segment_score": SEGMENT_SCORE,
}
