"""Schemas, column orders and the business constants the rules depend on."""

from __future__ import annotations

from pyspark.sql import types as T

# The five valid order statuses; the last two are terminal.
STATUSES = ("pending", "processing", "shipped", "delivered", "cancelled")
LIFECYCLE_ORDER = {s: i for i, s in enumerate(STATUSES)}

# Status spellings mapped after trimming and lowercasing.
STATUS_ALIASES = {"complete": "completed", "done": "completed", "canceled": "cancelled"}

# Rejection reasons, in the order they are tested.
MISSING_ORDER_ID = "missing_order_id"
INVALID_VALUES = "invalid_quantity_or_price"
INVALID_STATUS = "invalid_status"
REJECTION_REASONS = (MISSING_ORDER_ID, INVALID_VALUES, INVALID_STATUS)

INSERT, UPDATE = "INSERT", "UPDATE"

# Product categories by product id range (inclusive bounds); any other id is "Other".
PRODUCT_CATEGORIES = (
    (1, 50, "Electronics"),
    (51, 100, "Clothing"),
    (101, 150, "Home & Garden"),
    (151, 200, "Sports"),
)
OTHER_CATEGORY = "Other"

# Customer segments by count of non-cancelled orders (inclusive lower bound).
CUSTOMER_SEGMENTS = (
    (8, "8+ orders (loyal)"),
    (4, "4-7 orders (regular)"),
    (2, "2-3 orders (occasional)"),
    (1, "1 order (one-time)"),
)

# Start of the capture mark when nothing was landed yet, and of the calendar.
INITIAL_MARK = "2020-01-01 00:00:00"
CALENDAR_START = "2020-01-01"

# Freshness limits of the curated orders, in hours.
FRESHNESS_WARN_HOURS = 25
FRESHNESS_ERROR_HOURS = 49

RAW_FIELDS = ("order_id", "customer_id", "product_id", "quantity", "unit_price",
              "status", "created_at", "updated_at")

# Landed rows read with a fixed, all-nullable schema.
RAW_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

SOURCE_COLUMNS = list(RAW_FIELDS)

CURATED_COLUMNS = [
    "order_id", "customer_id", "product_id", "quantity", "unit_price", "status",
    "created_at", "updated_at", "order_date", "hour_of_day", "total_amount",
    "is_weekend", "record_type", "pipeline_run_id", "_extracted_at",
]

QUARANTINE_COLUMNS = [
    "pipeline_run_id", "order_id", "customer_id", "product_id", "quantity", "unit_price",
    "status", "created_at", "updated_at", "rejection_reason", "order_date",
]

ENRICHED_COLUMNS = CURATED_COLUMNS + ["fulfillment_days", "day_of_week", "order_month", "order_year"]

FLAG_COLUMNS = ["is_valid_quantity", "is_valid_price", "is_duplicate", "is_valid_overall",
                "rejection_reason"]

FACT_COLUMNS = [
    "order_id", "customer_id", "product_id", "quantity", "unit_price", "total_amount",
    "status", "order_date", "hour_of_day", "is_weekend", "day_of_week", "order_month",
    "order_year", "fulfillment_days", "record_type", "pipeline_run_id", "is_insert",
    "is_update", "created_at", "updated_at", "_extracted_at", "first_seen_at",
    "last_updated_at", "is_valid_quantity", "is_valid_price", "is_duplicate",
    "is_valid_overall", "rejection_reason",
]

# The fact without its quality flags, enough for most reports.
SALES_COLUMNS = [c for c in FACT_COLUMNS if c not in FLAG_COLUMNS]

BUSINESS_KEY = ["customer_id", "product_id", "quantity", "unit_price", "status"]

RUN_SUMMARY_COLUMNS = [
    "pipeline_run_id", "batch_id", "input_rows", "missing_order_id_rows", "invalid_value_rows",
    "invalid_status_rows", "quarantine_rows", "accepted_rows", "curated_rows", "insert_rows",
    "update_rows",
]

MART_COLUMNS = [
    "pipeline_run_id", "run_date", "run_timestamp", "curated_rows", "quarantine_rows",
    "total_rows", "insert_rows", "update_rows", "duplicate_rows", "invalid_quantity_count",
    "invalid_status_count", "quarantine_rate_pct", "top_rejection_reason", "dbt_test_status",
]


def _struct(spec: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in spec])


_TYPES = {
    "order_id": T.LongType(), "customer_id": T.LongType(), "product_id": T.LongType(),
    "quantity": T.IntegerType(), "unit_price": T.DecimalType(10, 2), "status": T.StringType(),
    "created_at": T.TimestampType(), "updated_at": T.TimestampType(), "order_date": T.DateType(),
    "hour_of_day": T.IntegerType(), "total_amount": T.DecimalType(18, 2),
    "is_weekend": T.BooleanType(), "record_type": T.StringType(),
    "pipeline_run_id": T.StringType(), "_extracted_at": T.TimestampType(),
    "fulfillment_days": T.IntegerType(), "day_of_week": T.StringType(),
    "order_month": T.DateType(), "order_year": T.IntegerType(), "is_insert": T.BooleanType(),
    "is_update": T.BooleanType(), "first_seen_at": T.TimestampType(),
    "last_updated_at": T.TimestampType(), "is_valid_quantity": T.BooleanType(),
    "is_valid_price": T.BooleanType(), "is_duplicate": T.BooleanType(),
    "is_valid_overall": T.BooleanType(), "rejection_reason": T.StringType(),
}

# Stored schemas of the curated zone and the order fact.
CURATED_SCHEMA = _struct([(c, _TYPES[c]) for c in CURATED_COLUMNS])
FACT_SCHEMA = _struct([(c, _TYPES[c]) for c in FACT_COLUMNS])

QUARANTINE_SCHEMA = _struct([
    ("pipeline_run_id", T.StringType()), ("order_id", T.StringType()),
    ("customer_id", T.StringType()), ("product_id", T.StringType()),
    ("quantity", T.IntegerType()), ("unit_price", T.DoubleType()), ("status", T.StringType()),
    ("created_at", T.TimestampType()), ("updated_at", T.TimestampType()),
    ("rejection_reason", T.StringType()), ("order_date", T.DateType()),
])
