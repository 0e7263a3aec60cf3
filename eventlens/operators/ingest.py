"""From topic messages to typed event rows, and back.

Every function here is stateless, so it works on batch tables and streams
alike. Malformed messages are kept as rows with null fields, never dropped,
so the event table holds one row per message.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions.schema import EVENT_COLUMNS, EVENT_SCHEMA, TYPE_PAYLOAD, WIRE_FIELDS, WIRE_SCHEMA
from eventlens.functions.time import parse_iso_timestamp

RAW_TEXT = "raw_text"


def decode_messages(df: DataFrame, value: str = "value", out: str = RAW_TEXT) -> DataFrame:
    """Message bytes to text; null when the bytes are not valid UTF-8."""
    text = F.col(value).cast("string")
    return df.withColumn(out, F.when(F.is_valid_utf8(text), text))


def readable_text(value: str = "value") -> Column:
    """Message bytes as text with invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.col(value).cast("string"))


# Only standard JSON: no single-quoted text, no NaN or Infinity.
END_MARK = "_end_of_text"
STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_json_object(text, schema: T.StructType) -> Column:
    """The text's one JSON object as a struct; null for anything else.

    The parser stops after the first complete value. So the text is put into an
    array with a mark of its own behind it, which is read only if the text was
    one value to its end.
    """
    t = F.col(text) if isinstance(text, str) else text
    mark = F.xxhash64(t)
    marked = T.StructType([*schema.fields, T.StructField(END_MARK, T.LongType())])
    body = F.concat(F.lit("["), t, F.lit(f',{{"{END_MARK}":'), mark.cast("string"), F.lit("}]"))
    found = F.from_json(body, T.ArrayType(marked), STRICT_JSON)
    one = (F.size(found) == 2) & (F.get(found, F.lit(1))[END_MARK] == mark) & found[0].isNotNull()
    return F.when(one, F.struct(*[found[0][field.name].alias(field.name) for field in schema.fields]))


def is_json_object(text) -> Column:
    """True when the text holds exactly one JSON object (not an array or scalar)."""
    one_field = T.StructType([T.StructField("event_id", T.StringType())])
    t = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.json_object_keys(t).isNotNull() & read_json_object(t, one_field).isNotNull(), F.lit(False))


def parse_events(df: DataFrame, text: str = RAW_TEXT, schema: T.StructType = WIRE_SCHEMA,
                 out: str = "event") -> DataFrame:
    """JSON text to a struct of the wire fields, permissively.

    Key names match case-sensitively and unknown keys are ignored. A field of
    the wrong JSON type is null while the others survive; a number sent for a
    text field keeps its JSON text. Anything that is not one JSON object
    (broken or truncated text, an array, a scalar, ``null``, empty text) gives
    all fields null. Each message is parsed once. Pass a narrower ``schema``
    on branches that need only a few fields, so the parser skips the rest.
    """
    return df.withColumn(out, read_json_object(text, schema))


def computed_once(df: DataFrame) -> DataFrame:
    """The same rows, with columns that later filters read instead of computing them again.

    Spark moves a filter below the columns it reads and puts their expressions
    into it, so rules on many parsed fields would parse a message for each use.
    """
    return df.select(F.inline(F.array(F.struct("*"))))


def flatten_events(df: DataFrame, struct: str = "event") -> DataFrame:
    """Expand the parsed struct into top-level columns and drop it."""
    others = [c for c in df.columns if c != struct]
    return df.select(*others, f"{struct}.*")


def with_event_time(df: DataFrame, text: str = "timestamp", out: str = "event_timestamp") -> DataFrame:
    """Parse the client's ISO-8601 time; null when it does not parse."""
    return df.withColumn(out, parse_iso_timestamp(F.col(text)))


def with_processing_time(df: DataFrame, now: _dt.datetime | None = None,
                         out: str = "processing_timestamp") -> DataFrame:
    """Stamp the ingest time: the micro-batch start in a stream, or a fixed ``now``."""
    stamp = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    return df.withColumn(out, stamp)


def parse_messages(messages: DataFrame, now: _dt.datetime | None = None,
                   keep: tuple[str, ...] = ("msg_partition", "msg_offset"),
                   schema: T.StructType = WIRE_SCHEMA) -> DataFrame:
    """Raw topic messages to the 17-column event layout, keeping ``keep`` in front.

    A narrower ``schema`` (it must hold ``timestamp``) yields only those wire
    fields plus the two times, for branches such as counts that need few.
    """
    keep = [c for c in keep if c in messages.columns]
    df = decode_messages(messages.select(*keep, "value"))
    df = flatten_events(parse_events(df, schema=schema).drop("value", RAW_TEXT))
    df = with_processing_time(with_event_time(df), now)
    fields = EVENT_COLUMNS if schema is WIRE_SCHEMA else [f.name for f in schema.fields] + EVENT_COLUMNS[-2:]
    return df.select(*keep, *fields)


# The fields the per-minute count needs from each message.
COUNT_SCHEMA = T.StructType([WIRE_SCHEMA["event_type"], WIRE_SCHEMA["timestamp"]])


def encode_events(df: DataFrame, out: str = "value") -> DataFrame:
    """Events to UTF-8 JSON bytes of their non-null wire fields.

    ``to_json`` omits null fields, so an all-null row becomes ``{}``. Doubles
    are written with round-trip precision.
    """
    body = F.to_json(F.struct(*[F.col(c) for c in WIRE_FIELDS]))
    return df.select(F.encode(body, "UTF-8").alias(out))


def conform_events(df: DataFrame) -> DataFrame:
    """Keep each payload field only on the event types that carry it.

    Unknown types, case or space variants and null types keep no payload.
    Kept values are unchanged.
    """
    carriers: dict[str, list[str]] = {}
    for event_type, fields in TYPE_PAYLOAD.items():
        for field in fields:
            carriers.setdefault(field, []).append(event_type)
    cols = []
    for name in df.columns:
        if name in carriers:
            cols.append(F.when(F.col("event_type").isin(carriers[name]), F.col(name)).alias(name))
        elif name in ("view_duration_seconds", "quantity", "price", "total_amount", "currency"):
            cols.append(F.lit(None).cast(df.schema[name].dataType).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def map_events(rows: DataFrame, columns: dict[str, str], types: dict[str, str], now: _dt.datetime | None = None) -> DataFrame:
    """Bring another system's interactions into the 17-column event layout.

    ``columns`` gives SQL expressions over ``rows`` for event columns; those
    not named are null. ``types`` translates values of ``event_type``; others
    are copied. Payload fields stay only on the types that carry them. One row
    comes out for each that goes in, all with the same processing time.
    """
    unknown = set(columns) - set(EVENT_COLUMNS)
    if unknown:
        raise ValueError(f"not columns of the event layout: {sorted(unknown)}")
    kinds = {field.name: field.dataType for field in EVENT_SCHEMA.fields}
    mapped = rows.select(*[F.expr(columns.get(name, "NULL")).cast(kinds[name]).alias(name) for name in EVENT_COLUMNS[:-1]])
    names = F.create_map(*[F.lit(text) for pair in types.items() for text in pair]) if types else F.create_map().cast("map<string,string>")
    event_type = F.coalesce(F.try_element_at(names, "event_type"), "event_type")
    return conform_events(with_processing_time(mapped.withColumn("event_type", event_type), now))
