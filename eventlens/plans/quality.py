"""Parsing, contract checks, duplicates, schema drift and as-of reads."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import ingest, quality
from eventlens.sources.tables import read_table


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_events")


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "event_messages")


# Ingest time stamped on batch-parsed messages unless the caller gives one.
DEFAULT_PARSE_TIME = _dt.datetime(2026, 4, 15, 0, 0, 0, tzinfo=_dt.timezone.utc)


def parse_event_messages(spark: SparkSession, tables_dir: str,
                         now: _dt.datetime = DEFAULT_PARSE_TIME) -> DataFrame:
    """Raw topic messages parsed to typed event rows, keyed by partition and offset."""
    return ingest.parse_messages(_messages(spark, tables_dir), now=now)


# JSON field extraction with the parser's type rules: text fields take any
# JSON value (non-strings as JSON text), integer fields only 32-bit integers,
# double fields only numbers; anything but one JSON object gives all nulls.
def _text(f: str) -> str:
    return (f"CASE WHEN json_type(j, '$.\"{f}\"') = 'VARCHAR' THEN json_extract_string(j, '$.\"{f}\"') "
            f"WHEN json_type(j, '$.\"{f}\"') IN ('NULL') THEN NULL "
            f"ELSE json_extract(j, '$.\"{f}\"')::VARCHAR END AS {f}")


def _int(f: str) -> str:
    return (f"CASE WHEN json_type(j, '$.\"{f}\"') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract(j, '$.\"{f}\"')::VARCHAR AS INTEGER) END AS {f}")


def _dbl(f: str) -> str:
    return (f"CASE WHEN json_type(j, '$.\"{f}\"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN CAST(json_extract(j, '$.\"{f}\"')::VARCHAR AS DOUBLE) END AS {f}")


_TEXT = ["event_id", "user_id", "session_id", "product_id", "event_type", "timestamp", "user_agent",
         "ip_address", "platform", "country"]
PARSE_EVENT_MESSAGES_SQL = f"""
WITH raw AS (
  SELECT msg_partition, msg_offset, try(decode(value)) AS text FROM event_messages
), obj AS (
  SELECT msg_partition, msg_offset,
         CASE WHEN json_valid(text) AND json_type(text::JSON) = 'OBJECT' THEN text::JSON END AS j
  FROM raw
), fields AS (
  SELECT msg_partition, msg_offset,
         {", ".join(_text(f) for f in _TEXT)},
         {_int("view_duration_seconds")}, {_int("quantity")}, {_dbl("price")}, {_dbl("total_amount")},
         {_text("currency")}
  FROM obj
)
SELECT *,
       CASE WHEN regexp_full_match(timestamp,
                 '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?(Z|[+-]\\d{{2}}:\\d{{2}})?')
            THEN TRY_CAST(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN timestamp
                               ELSE timestamp || 'Z' END AS TIMESTAMPTZ) END AS event_timestamp,
       TIMESTAMPTZ '2026-04-15 00:00:00+00' AS processing_timestamp
FROM fields
"""


def validate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored event with the contract rules it breaks."""
    return quality.validate_events(_events(spark, tables_dir))


# Contract rules as SQL conditions, in violation order.
_RULES_SQL = [
    ("missing_required", "event_id IS NULL OR user_id IS NULL OR session_id IS NULL OR product_id IS NULL "
     "OR event_type IS NULL OR timestamp IS NULL OR user_agent IS NULL OR ip_address IS NULL "
     "OR platform IS NULL OR country IS NULL"),
    ("unknown_event_type", "event_type IS NOT NULL AND event_type NOT IN "
     "('product_view', 'product_click', 'add_to_cart', 'checkout_start', 'purchase')"),
    ("bad_timestamp", "timestamp IS NOT NULL AND (NOT ends_with(timestamp, 'Z') OR event_timestamp IS NULL)"),
    ("missing_payload", "(event_type = 'product_view' AND view_duration_seconds IS NULL) "
     "OR (event_type = 'add_to_cart' AND (quantity IS NULL OR price IS NULL)) "
     "OR (event_type = 'purchase' AND (quantity IS NULL OR total_amount IS NULL OR currency IS NULL))"),
    ("unexpected_payload", "(event_type = 'product_view' AND (quantity IS NOT NULL OR price IS NOT NULL "
     "OR total_amount IS NOT NULL OR currency IS NOT NULL)) "
     "OR (event_type IN ('product_click', 'checkout_start') AND (view_duration_seconds IS NOT NULL "
     "OR quantity IS NOT NULL OR price IS NOT NULL OR total_amount IS NOT NULL OR currency IS NOT NULL)) "
     "OR (event_type = 'add_to_cart' AND (view_duration_seconds IS NOT NULL OR total_amount IS NOT NULL "
     "OR currency IS NOT NULL)) "
     "OR (event_type = 'purchase' AND (view_duration_seconds IS NOT NULL OR price IS NOT NULL))"),
    ("bad_currency", "currency IS NOT NULL AND currency <> 'USD'"),
]
_VIOLATIONS_SQL = "list_filter([" + ", ".join(
    f"CASE WHEN coalesce({cond}, false) THEN '{name}' END" for name, cond in _RULES_SQL
) + "], lambda x: x IS NOT NULL)"

VALIDATE_EVENTS_SQL = f"SELECT *, {_VIOLATIONS_SQL} AS violations FROM product_events"


def violation_counts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking each contract rule per UTC ingest day."""
    return quality.violation_counts_daily(_events(spark, tables_dir))


VIOLATION_COUNTS_DAILY_SQL = f"""
WITH v AS (SELECT CAST(processing_timestamp AS DATE) AS day, {_VIOLATIONS_SQL} AS violations FROM product_events),
d AS (SELECT day, count(*) AS day_rows FROM v GROUP BY day),
r AS (SELECT day, unnest(violations) AS rule FROM v)
SELECT r.day, r.rule, count(*) AS rows, d.day_rows, round(CAST(count(*) AS DOUBLE) / d.day_rows, 6) AS share
FROM r JOIN d USING (day)
GROUP BY r.day, r.rule, d.day_rows
"""


def conform_payload_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events with payload fields cleared on types that do not carry them."""
    return ingest.conform_events(_events(spark, tables_dir))


CONFORM_PAYLOAD_FIELDS_SQL = """
SELECT event_id, user_id, session_id, product_id, event_type, timestamp, user_agent, ip_address, platform,
       country,
       CASE WHEN event_type = 'product_view' THEN view_duration_seconds END AS view_duration_seconds,
       CASE WHEN event_type IN ('add_to_cart', 'purchase') THEN quantity END AS quantity,
       CASE WHEN event_type = 'add_to_cart' THEN price END AS price,
       CASE WHEN event_type = 'purchase' THEN total_amount END AS total_amount,
       CASE WHEN event_type = 'purchase' THEN currency END AS currency,
       event_timestamp, processing_timestamp
FROM product_events
"""


def dedupe_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event id, the copy ingested first."""
    return quality.dedupe_events(_events(spark, tables_dir))


DEDUPE_EVENTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
           PARTITION BY event_id
           ORDER BY processing_timestamp, user_id NULLS FIRST, session_id NULLS FIRST, product_id NULLS FIRST,
                    event_type NULLS FIRST, timestamp NULLS FIRST, user_agent NULLS FIRST, ip_address NULLS FIRST,
                    platform NULLS FIRST, country NULLS FIRST, view_duration_seconds NULLS FIRST,
                    quantity NULLS FIRST, price NULLS FIRST, total_amount NULLS FIRST, currency NULLS FIRST,
                    event_timestamp NULLS FIRST) AS rn
  FROM product_events WHERE event_id IS NOT NULL
) WHERE rn = 1
"""


def duplicate_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event ids stored more than once, with copies, batches and agreement."""
    return quality.duplicate_event_report(_events(spark, tables_dir))


DUPLICATE_EVENT_REPORT_SQL = """
SELECT event_id, count(*) AS copies, count(DISTINCT processing_timestamp) AS batches,
       min(processing_timestamp) AS first_processed, max(processing_timestamp) AS last_processed,
       count(DISTINCT row(event_id, user_id, session_id, product_id, event_type, timestamp, user_agent,
                          ip_address, platform, country, view_duration_seconds, quantity, price,
                          total_amount, currency, event_timestamp)) = 1 AS identical
FROM product_events
WHERE event_id IS NOT NULL
GROUP BY event_id
HAVING count(*) > 1
"""


def duplicate_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message bodies delivered more than once."""
    return quality.duplicate_message_report(_messages(spark, tables_dir))


DUPLICATE_MESSAGE_REPORT_SQL = """
SELECT sha256(value) AS value_sha256,
       CASE WHEN json_valid(try(decode(value))) AND json_type(try(decode(value))::JSON) = 'OBJECT'
            THEN CASE WHEN json_type(try(decode(value))::JSON, '$.event_id') = 'VARCHAR'
                      THEN json_extract_string(try(decode(value))::JSON, '$.event_id')
                      WHEN json_type(try(decode(value))::JSON, '$.event_id') = 'NULL' THEN NULL
                      ELSE json_extract(try(decode(value))::JSON, '$.event_id')::VARCHAR END END AS event_id,
       count(*) AS copies, min(broker_time) AS first_broker_time, max(broker_time) AS last_broker_time,
       count(DISTINCT msg_partition) AS partitions
FROM event_messages
WHERE value IS NOT NULL
GROUP BY value
HAVING count(*) > 1
"""


def unknown_field_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON keys sent outside the wire schema, per day."""
    return quality.unknown_field_report(_messages(spark, tables_dir))


UNKNOWN_FIELD_REPORT_SQL = """
WITH obj AS (
  SELECT broker_time, try(decode(value)) AS text FROM event_messages
), keyed AS (
  SELECT broker_time, unnest(list_distinct(json_keys(text))) AS field
  FROM obj WHERE json_valid(text) AND json_type(text::JSON) = 'OBJECT'
)
SELECT CAST(broker_time AS DATE) AS day, field, count(*) AS messages,
       min(broker_time) AS first_seen, max(broker_time) AS last_seen
FROM keyed
WHERE field NOT IN ('event_id', 'user_id', 'session_id', 'product_id', 'event_type', 'timestamp',
                    'user_agent', 'ip_address', 'platform', 'country', 'view_duration_seconds',
                    'quantity', 'price', 'total_amount', 'currency')
GROUP BY 1, 2
"""


def default_as_of(events: DataFrame) -> _dt.datetime:
    """Midpoint of the table's ingest times: a one-row aggregate."""
    us = F.unix_micros("processing_timestamp")
    mid = events.agg(F.timestamp_micros(F.min(us) + F.floor((F.max(us) - F.min(us)) / 2).cast("long"))).first()[0]
    return mid


def events_as_of(spark: SparkSession, tables_dir: str, as_of: _dt.datetime | None = None) -> DataFrame:
    """The event table as ingested up to ``as_of`` (default: mid-way through its ingest times)."""
    events = _events(spark, tables_dir)
    return quality.events_as_of(events, as_of if as_of is not None else default_as_of(events))


EVENTS_AS_OF_SQL = """
SELECT * FROM product_events
WHERE epoch_us(processing_timestamp) <= (
  SELECT min(epoch_us(processing_timestamp))
         + floor((max(epoch_us(processing_timestamp)) - min(epoch_us(processing_timestamp))) / 2)
  FROM product_events)
"""
