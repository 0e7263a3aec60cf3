"""The event layout: wire fields, derived times, types and their payloads."""

from pyspark.sql import types as T

# The fifteen fields a client sends in one JSON message, in table order.
WIRE_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("ip_address", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("view_duration_seconds", T.IntegerType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
    ]
)
WIRE_FIELDS = [f.name for f in WIRE_SCHEMA.fields]

# The stored event table: the wire fields plus the parsed event time and
# the start of the micro-batch that ingested the row.
EVENT_SCHEMA = T.StructType(
    WIRE_SCHEMA.fields
    + [
        T.StructField("event_timestamp", T.TimestampType()),
        T.StructField("processing_timestamp", T.TimestampType()),
    ]
)
EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]

# The ten fields every event must carry.
REQUIRED_FIELDS = WIRE_FIELDS[:10]

# The known event types, in funnel-friendly order.
EVENT_TYPES = ["product_view", "product_click", "add_to_cart", "checkout_start", "purchase"]

# Type-specific payload fields.
PAYLOAD_FIELDS = ["view_duration_seconds", "quantity", "price", "total_amount", "currency"]

# Which payload fields each known type carries; the others carry none.
TYPE_PAYLOAD = {
    "product_view": ["view_duration_seconds"],
    "product_click": [],
    "add_to_cart": ["quantity", "price"],
    "checkout_start": [],
    "purchase": ["quantity", "total_amount", "currency"],
}

# Currencies accepted by the event contract.
ALLOWED_CURRENCIES = ["USD"]
