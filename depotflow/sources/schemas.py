"""Declared schemas of the domain tables and command inputs.

Every table is read with one of these schemas; nothing is inferred. Money is
``decimal(10,2)`` as stored and ``decimal(20,2)`` once summed; times are naive
local timestamps (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DecimalType, IntegerType, LongType, MapType,
    StringType, StructField, StructType, TimestampNTZType,
)

MONEY = DecimalType(10, 2)
MONEY_SUM = DecimalType(20, 2)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


USERS = _schema(
    ("mobile_number", StringType()), ("user_name", StringType()), ("user_type", StringType()),
    ("is_active", BooleanType()), ("created_at", TimestampNTZType()))

GODOWNS = _schema(
    ("godown_id", StringType()), ("godown_name", StringType()), ("godown_type", StringType()),
    ("sort_order", LongType()), ("is_active", BooleanType()))

USER_GODOWNS = _schema(("mobile_number", StringType()), ("godown_id", StringType()))

PRODUCTS = _schema(
    ("product_code", StringType()), ("product_picture", StringType()), ("product_name", StringType()),
    ("product_category", StringType()), ("product_primary_unit", StringType()),
    ("product_secondary_unit", StringType()), ("price_per_unit", MONEY),
    ("unit_relation_pri_sec", StringType()), ("sort_order", LongType()))

CUSTOMERS = _schema(
    ("customer_id", LongType()), ("business_name", StringType()), ("contact_person_name", StringType()),
    ("godown_id", StringType()), ("phone_number", StringType()), ("whatsapp_number", StringType()),
    ("alternate_phone", StringType()), ("email", StringType()), ("address", StringType()),
    ("city", StringType()), ("region_id", LongType()), ("gstin", StringType()), ("pin_code", StringType()),
    ("sales_agent_mobile", StringType()), ("is_active", BooleanType()), ("created_at", TimestampNTZType()))

CUSTOMER_SALES_AGENTS = _schema(
    ("customer_id", LongType()), ("sales_agent_mobile", StringType()), ("assigned_by", StringType()))

ORDER_HEADERS = _schema(
    ("order_id", LongType()), ("order_number", StringType()), ("customer_id", LongType()),
    ("order_status", StringType()), ("invoice_status", StringType()), ("total_items", LongType()),
    ("total_quantity", LongType()), ("total_fulfilled", LongType()), ("total_amount", MONEY),
    ("sales_agent_mobile", StringType()), ("processed_by", StringType()), ("notes", StringType()),
    ("created_at", TimestampNTZType()))

ORDER_ITEMS = _schema(
    ("order_item_id", LongType()), ("order_id", LongType()), ("product_code", StringType()),
    ("quantity", LongType()), ("fulfilled", LongType()), ("price_per_unit", MONEY), ("total_price", MONEY))

ORDER_TIMELINE = _schema(
    ("timeline_id", LongType()), ("order_id", LongType()), ("action_type", StringType()),
    ("message", StringType()), ("note", StringType()), ("action_by_mobile", StringType()),
    ("action_by_name", StringType()), ("created_at", TimestampNTZType()))

COMMAND_ITEM = StructType([
    StructField("product_code", StringType(), True), StructField("quantity", LongType(), True)])

ORDER_COMMANDS = _schema(
    ("seq", LongType()), ("ts", TimestampNTZType()), ("actor_mobile", StringType()), ("kind", StringType()),
    ("order_id", LongType()), ("customer_id", LongType()), ("status", StringType()),
    ("items", ArrayType(COMMAND_ITEM, True)), ("notes", StringType()),
    ("image_names", ArrayType(StringType(), True)))

STOCK_MOVEMENT = _schema(
    ("record_id", LongType()), ("batch_id", StringType()), ("godown_id", StringType()),
    ("product_code", StringType()), ("barcode_id", StringType()), ("movement_type", StringType()),
    ("comments", StringType()), ("datetime_timestamp", TimestampNTZType()))

HTTP_EXCHANGES = _schema(
    ("seq", LongType()), ("captured_at", TimestampNTZType()), ("method", StringType()), ("url", StringType()),
    ("content_type", StringType()), ("body", StringType()), ("form", MapType(StringType(), StringType(), True)),
    ("authorization", StringType()), ("response_status", IntegerType()), ("response_body", StringType()),
    ("ip_address", StringType()))

MASTER_LISTS = _schema(
    ("entry_id", StringType()), ("list_name", StringType()), ("name", StringType()), ("region_id", LongType()),
    ("sort_order", LongType()), ("state", StringType()), ("keyphrase", StringType()), ("is_active", BooleanType()))

REQUESTS = _schema(
    ("request_id", LongType()), ("request_type", StringType()), ("requested_at", TimestampNTZType()),
    ("actor_mobile", StringType()), ("business_name", StringType()), ("contact_person_name", StringType()),
    ("godown_id", StringType()), ("phone_number", StringType()), ("city", StringType()), ("region_id", LongType()),
    ("gstin", StringType()), ("address", StringType()), ("email", StringType()), ("pin_code", StringType()),
    ("whatsapp_number", StringType()), ("alternate_phone", StringType()), ("sales_agents", ArrayType(StringType(), True)),
    ("region_name", StringType()), ("state", StringType()), ("mobile_number", StringType()), ("user_name", StringType()),
    ("user_type", StringType()), ("product_code", StringType()), ("expected_product_count", StringType()),
    ("actual_product_count", StringType()), ("batch_id", LongType()), ("order_id", LongType()), ("log_id", LongType()))

USER_PRODUCTS = _schema(("user_mobile", StringType()), ("product_code", StringType()))

STOCK_UNITS = _schema(
    ("stock_unit_id", LongType()), ("barcode_id", StringType()), ("moulder_id", StringType()), ("lot_code", StringType()),
    ("series_number", LongType()), ("date_of_print", DateType()), ("date_of_manufacture", DateType()))

# Tables derived by the jobs.
API_LOGS = _schema(
    ("log_id", LongType()), ("user_mobile", StringType()), ("user_name", StringType()),
    ("user_type", StringType()), ("endpoint", StringType()), ("method", StringType()),
    ("status_message", StringType()), ("request_body", StringType()), ("response_status", IntegerType()),
    ("ip_address", StringType()), ("latitude", StringType()), ("longitude", StringType()),
    ("created_at", TimestampNTZType()), ("created_date", DateType()))

DOMAIN_TABLES: dict[str, StructType] = {
    "users": USERS,
    "godowns": GODOWNS,
    "user_godowns": USER_GODOWNS,
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "customer_sales_agents": CUSTOMER_SALES_AGENTS,
    "order_headers": ORDER_HEADERS,
    "order_items": ORDER_ITEMS,
    "order_timeline": ORDER_TIMELINE,
    "order_commands": ORDER_COMMANDS,
    "stock_movement": STOCK_MOVEMENT,
    "http_exchanges": HTTP_EXCHANGES,
}

# Tables that single jobs read beside the domain tables.
FURTHER_TABLES: dict[str, StructType] = {
    "master_lists": MASTER_LISTS, "requests": REQUESTS, "user_products": USER_PRODUCTS, "stock_units": STOCK_UNITS}

# Tables whose rows may legitimately repeat (delivery retries, bridge rows).
REPEATABLE_TABLES = frozenset({"order_commands", "http_exchanges", "user_godowns", "customer_sales_agents"})
