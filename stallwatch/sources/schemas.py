"""Fixed schemas for the input tables. All columns are nullable and all timestamps are timezone-naive."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from stallwatch.functions.exact import MONEY

TEXT = StringType()
INTEGER = IntegerType()
TIMESTAMP = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


MARKET_ORDERS = _build_schema(
    order_id=TEXT,
    customer_id=TEXT,
    order_status=TEXT,
    order_purchase_timestamp=TIMESTAMP,
    order_approved_at=TIMESTAMP,
    order_delivered_carrier_date=TIMESTAMP,
    order_delivered_customer_date=TIMESTAMP,
    order_estimated_delivery_date=TIMESTAMP,
)
ORDER_ITEMS = _build_schema(
    order_id=TEXT,
    order_item_id=INTEGER,
    product_id=TEXT,
    seller_id=TEXT,
    shipping_limit_date=TIMESTAMP,
    price=MONEY,
    freight_value=MONEY,
)
ORDER_REVIEWS = _build_schema(
    order_id=TEXT,
    review_score=INTEGER,
    review_comment_message=TEXT,
    review_answer_timestamp=TIMESTAMP,
)
ORDER_PAYMENTS = _build_schema(
    order_id=TEXT, payment_sequential=INTEGER, payment_type=TEXT, payment_value=MONEY
)
PRODUCTS = _build_schema(product_id=TEXT, product_category_name=TEXT)
SELLERS = _build_schema(
    seller_id=TEXT, seller_zip_code_prefix=TEXT, seller_city=TEXT, seller_state=TEXT
)
CUSTOMERS = _build_schema(customer_id=TEXT, customer_state=TEXT)
CATEGORY_TRANSLATIONS = _build_schema(
    product_category_name=TEXT, product_category_name_english=TEXT
)

ORDER_UPDATES = StructType(
    _build_schema(update_id=LongType(), updated_at=TIMESTAMP).fields
    + MARKET_ORDERS.fields
)
LANDING_FILES = _build_schema(file_name=TEXT, target_table=TEXT, file_text=TEXT)

# A rejected CSV record: its location, the reject reason, and its text so that it can be repaired.
REJECTED_RECORDS = _build_schema(
    file_name=TEXT,
    target_table=TEXT,
    record_number=LongType(),
    reject_reason=TEXT,
    record_text=TEXT,
)

CATEGORY_LOOKUP = "product_category_translation"

# The shop's operational tables. RAW_TABLES adds the category lookup; INPUT_TABLES is all a data folder may contain.
SHOP_TABLES = {
    "market_orders": MARKET_ORDERS,
    "order_items": ORDER_ITEMS,
    "order_reviews": ORDER_REVIEWS,
    "order_payments": ORDER_PAYMENTS,
    "products": PRODUCTS,
    "sellers": SELLERS,
    "customers": CUSTOMERS,
}
RAW_TABLES = {**SHOP_TABLES, CATEGORY_LOOKUP: CATEGORY_TRANSLATIONS}
INPUT_TABLES = {
    **RAW_TABLES,
    "order_updates": ORDER_UPDATES,
    "landing_files": LANDING_FILES,
}

# Tables whose first column is the primary key. Order items, reviews and payments can have multiple rows per order id.
KEYED_TABLES = ("market_orders", "products", "sellers", "customers", CATEGORY_LOOKUP)


def get_primary_key(table: str) -> str:
    return RAW_TABLES[table].names[0]
