"""Stored and incoming table schemas of the delivery warehouse.

Every table is read with an explicit schema, so no job is spent inferring
one and a drifted file fails loudly instead of silently changing types.
Event times are zone-less (``timestamp_ntz``) UTC wall times; columns whose
name ends in ``_ist`` hold India Standard Time (UTC+05:30).
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

MONEY = DecimalType(12, 2)
COST = DecimalType(14, 2)  # sums of a few amounts of money
DISTANCE = DecimalType(8, 3)


def _schema(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


RAW_ORDERS = _schema(
    ("raw_order_id", LongType(), False),
    ("src_system", StringType(), False),
    ("event_type", StringType(), False),
    ("event_ts_utc", TimestampNTZType(), False),
    ("ingest_ts_ist", TimestampNTZType(), False),
    ("order_id", StringType(), False),
    ("customer_id", StringType(), True),
    ("store_id", StringType(), True),
    ("order_value", MONEY, True),
    ("payment_method", StringType(), True),
    ("promised_eta_min", IntegerType(), True),
    ("payload_json", StringType(), False),
    ("is_valid", IntegerType(), False),
    ("validation_notes", StringType(), True),
)

RAW_DELIVERIES = _schema(
    ("raw_delivery_id", LongType(), False),
    ("src_system", StringType(), False),
    ("event_type", StringType(), False),
    ("event_ts_utc", TimestampNTZType(), False),
    ("ingest_ts_ist", TimestampNTZType(), False),
    ("order_id", StringType(), False),
    ("delivery_id", StringType(), False),
    ("courier_id", StringType(), True),
    ("hub_id", StringType(), True),
    ("status", StringType(), True),
    ("promised_drop_utc", TimestampNTZType(), True),
    ("actual_drop_utc", TimestampNTZType(), True),
    ("distance_km", DISTANCE, True),
    ("base_cost", MONEY, True),
    ("fuel_surcharge", MONEY, True),
    ("other_cost", MONEY, True),
    ("currency", StringType(), True),
    ("payload_json", StringType(), False),
    ("is_valid", IntegerType(), False),
    ("validation_notes", StringType(), True),
)

# Incoming feeds: the business columns before landing, with transport
# metadata in front. Money and distance arrive as doubles, times in
# microseconds, and nothing is guaranteed non-NULL except the metadata.
_FEED_HEAD = (
    ("batch_id", LongType(), True),
    ("arrival_ts", TimestampNTZType(), True),
)
_FEED_TYPES = {"order_value": DoubleType(), "distance_km": DoubleType(),
               "base_cost": DoubleType(), "fuel_surcharge": DoubleType(),
               "other_cost": DoubleType()}


def _feed_of(raw: StructType, id_col: str) -> StructType:
    fields = [StructField(n, t, nl) for n, t, nl in _FEED_HEAD]
    for f in raw.fields:
        if f.name == id_col or f.name == "ingest_ts_ist":
            continue
        fields.append(StructField(f.name, _FEED_TYPES.get(f.name, f.dataType), True))
    return StructType(fields)


ORDER_FEED = _feed_of(RAW_ORDERS, "raw_order_id")
DELIVERY_FEED = _feed_of(RAW_DELIVERIES, "raw_delivery_id")

DIM_HUB = _schema(
    ("hub_key", LongType(), False),
    ("hub_id", StringType(), False),
    ("hub_name", StringType(), True),
    ("is_active", IntegerType(), False),
    ("created_at", TimestampType(), False),
)

DIM_COURIER = _schema(
    ("courier_key", LongType(), False),
    ("courier_id", StringType(), False),
    ("courier_name", StringType(), True),
    ("is_active", IntegerType(), False),
    ("created_at", TimestampType(), False),
)

DIM_DATE = _schema(
    ("date_key", IntegerType(), False),
    ("full_date", DateType(), False),
    ("iso_year", IntegerType(), False),
    ("iso_week", IntegerType(), False),
    ("year_num", IntegerType(), False),
    ("quarter_num", IntegerType(), False),
    ("month_num", IntegerType(), False),
    ("month_name", StringType(), False),
    ("day_of_month", IntegerType(), False),
    ("day_of_week", IntegerType(), False),
    ("day_name", StringType(), False),
    ("is_weekend", IntegerType(), False),
)

PROJECT_SETTINGS = _schema(
    ("setting_key", StringType(), False),
    ("setting_value", StringType(), False),
)

FACT_DELIVERY = _schema(
    ("fact_id", LongType(), False),
    ("delivery_id", StringType(), False),
    ("order_id", StringType(), False),
    ("hub_key", LongType(), True),
    ("courier_key", LongType(), True),
    ("date_key", IntegerType(), True),
    ("status", StringType(), True),
    ("delay_minutes", IntegerType(), True),
    ("is_on_time", IntegerType(), True),
    ("total_cost", COST, True),
    ("currency", StringType(), True),
    ("created_at", TimestampType(), False),
)

STG_DELIVERY_COLUMNS = [
    "raw_delivery_id", "delivery_id", "order_id", "courier_id", "hub_id", "status",
    "promised_drop_utc", "actual_drop_utc", "distance_km", "base_cost",
    "fuel_surcharge", "other_cost", "currency",
]

STG_ORDER_COLUMNS = [
    "order_id", "latest_event_ts", "customer_id", "store_id", "order_value",
    "payment_method", "promised_eta_min",
]

# Input tables by name, for reading a folder of landed data.
INPUT_SCHEMAS = {
    "raw_orders": RAW_ORDERS,
    "raw_deliveries": RAW_DELIVERIES,
    "order_feed": ORDER_FEED,
    "delivery_feed": DELIVERY_FEED,
    "dim_hub": DIM_HUB,
    "dim_courier": DIM_COURIER,
    "dim_date": DIM_DATE,
    "project_settings": PROJECT_SETTINGS,
}
