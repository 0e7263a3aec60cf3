"""Data quality: the event contract, duplicates, schema drift and as-of reads."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions.schema import (
    ALLOWED_CURRENCIES, EVENT_TYPES, PAYLOAD_FIELDS, REQUIRED_FIELDS, TYPE_PAYLOAD,
    WIRE_FIELDS,
)
from eventlens.functions.time import utc_day
from eventlens.operators.ingest import decode_messages, is_json_object, RAW_TEXT, read_json_object

# Contract rule names, in the order violations are listed.
RULES = [
    "missing_required",
    "unknown_event_type",
    "bad_timestamp",
    "missing_payload",
    "unexpected_payload",
    "bad_currency",
]


def rule_checks() -> list[tuple[str, Column]]:
    """Each contract rule with the condition under which a row breaks it."""
    et = F.col("event_type")
    missing_required = F.lit(False)
    for c in REQUIRED_FIELDS:
        missing_required = missing_required | F.col(c).isNull()
    missing_payload = F.lit(False)
    unexpected_payload = F.lit(False)
    for event_type, carried in TYPE_PAYLOAD.items():
        lacks = F.lit(False)
        for c in carried:
            lacks = lacks | F.col(c).isNull()
        extra = F.lit(False)
        for c in PAYLOAD_FIELDS:
            if c not in carried:
                extra = extra | F.col(c).isNotNull()
        missing_payload = missing_payload | ((et == event_type) & lacks)
        unexpected_payload = unexpected_payload | ((et == event_type) & extra)
    ts = F.col("timestamp")
    return [
        ("missing_required", missing_required),
        ("unknown_event_type", et.isNotNull() & ~et.isin(*EVENT_TYPES)),
        ("bad_timestamp", ts.isNotNull() & (~ts.endswith("Z") | F.col("event_timestamp").isNull())),
        ("missing_payload", missing_payload),
        ("unexpected_payload", unexpected_payload),
        ("bad_currency", F.col("currency").isNotNull() & ~F.col("currency").isin(*ALLOWED_CURRENCIES)),
    ]


def violations() -> Column:
    """The broken rules of a row, in contract order; empty when none."""
    flagged = [F.when(cond, F.lit(name)) for name, cond in rule_checks()]
    return F.array_compact(F.array(*flagged))


def validate_events(events: DataFrame, out: str = "violations") -> DataFrame:
    """Add the list of broken contract rules to every row."""
    return events.withColumn(out, violations())


def violation_counts_daily(events: DataFrame) -> DataFrame:
    """Rows breaking each rule per UTC ingest day, with the day's row count.

    One aggregate per day counts every rule at once; the per-rule rows come
    from unpivoting that small result.
    """
    per_day = events.groupBy(utc_day("processing_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("day_rows"),
        *[F.count_if(cond).alias(name) for name, cond in rule_checks()],
    )
    long = per_day.unpivot(["day", "day_rows"], RULES, "rule", "rows")
    return long.where(F.col("rows") > 0).select(
        "day", "rule", "rows", "day_rows",
        F.round(F.col("rows") / F.col("day_rows"), 6).alias("share"),
    )


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per non-null event id: the copy ingested first.

    Among copies ingested at the same time the least row wins, so the result
    does not depend on partitioning. Spark keeps the first row of an id in each
    task before the shuffle, so an id delivered many times is reduced there.
    Idempotent.
    """
    others = [c for c in events.columns if c not in ("event_id", "processing_timestamp")]
    copies = Window.partitionBy("event_id").orderBy("processing_timestamp", *others)
    return (
        events.where(F.col("event_id").isNotNull())
        .withColumn("_copy", F.row_number().over(copies))
        .where(F.col("_copy") == 1)
        .drop("_copy")
    )


def duplicate_event_report(events: DataFrame) -> DataFrame:
    """Event ids stored more than once: copies, batches, first and last ingest, agreement.

    Rows are dealt out by id once, each with its ingest time and a 64-bit hash
    of its other fields in place of the fields. Two copies that differ have the
    same hash in one of about 10^19 cases. Ids stored once are dropped before
    the aggregate, which then holds only repeated ones.
    """
    fields = [c for c in WIRE_FIELDS if c != "event_id"] + ["event_timestamp"]
    # The hash skips nulls, so it also covers which fields are null.
    content = F.xxhash64(*fields, *[F.col(c).isNull() for c in fields])
    return (
        events.where(F.col("event_id").isNotNull())
        .select("event_id", "processing_timestamp", content.alias("_content"))
        .withColumn("_copies", F.count(F.lit(1)).over(Window.partitionBy("event_id")))
        .where(F.col("_copies") > 1)
        .groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct("processing_timestamp").alias("batches"),
            F.min("processing_timestamp").alias("first_processed"),
            F.max("processing_timestamp").alias("last_processed"),
            (F.min("_content") == F.max("_content")).alias("identical"),
        )
    )


def duplicate_message_report(messages: DataFrame) -> DataFrame:
    """Message bodies delivered more than once, with copies and time spread.

    Bodies are first counted by their SHA-256 alone, so only repeated bodies
    travel through the grouping on the full bytes.
    """
    hashed = messages.where(F.col("value").isNotNull()).withColumn("value_sha256", F.sha2(F.col("value"), 256))
    repeated = hashed.groupBy("value_sha256").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1) \
        .select("value_sha256")
    grouped = (
        hashed.join(repeated, "value_sha256", "left_semi")
        .groupBy("value_sha256", "value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("broker_time").alias("first_broker_time"),
            F.max("broker_time").alias("last_broker_time"),
            F.countDistinct("msg_partition").alias("partitions"),
        )
    )
    text = decode_messages(grouped)
    event_id = read_json_object(RAW_TEXT, T.StructType([T.StructField("event_id", T.StringType())])).getField("event_id")
    return text.select("value_sha256", event_id.alias("event_id"), "copies", "first_broker_time",
                       "last_broker_time", "partitions")


def unknown_field_report(messages: DataFrame) -> DataFrame:
    """Top-level JSON keys outside the wire schema, per UTC day of broker time."""
    text = decode_messages(messages.select("broker_time", "value"))
    keys = F.array_distinct(F.json_object_keys(F.col(RAW_TEXT)))
    unknown = F.filter(keys, lambda k: ~k.isin(*WIRE_FIELDS))
    return (
        text.where(is_json_object(RAW_TEXT))
        .select("broker_time", F.explode(unknown).alias("field"))
        .groupBy(utc_day("broker_time").alias("day"), "field")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("broker_time").alias("first_seen"),
            F.max("broker_time").alias("last_seen"),
        )
    )


def events_as_of(events: DataFrame, as_of: _dt.datetime | str) -> DataFrame:
    """The append-only table as ingested up to ``as_of`` (inclusive).

    A plain filter on a stored column, so Parquet skips row groups by their
    statistics and a date-partitioned table prunes partitions.
    """
    return events.where(F.col("processing_timestamp") <= F.lit(as_of).cast("timestamp")).select(
        *[c for c in events.columns]
    )


__all__ = [
    "RULES", "rule_checks", "violations", "validate_events", "violation_counts_daily", "dedupe_events",
    "duplicate_event_report", "duplicate_message_report", "unknown_field_report", "events_as_of",
]
