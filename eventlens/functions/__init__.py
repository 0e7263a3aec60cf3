"""Column-level building blocks shared by the operators."""

from eventlens.functions.schema import (
    EVENT_COLUMNS,
    EVENT_SCHEMA,
    EVENT_TYPES,
    PAYLOAD_FIELDS,
    REQUIRED_FIELDS,
    TYPE_PAYLOAD,
    WIRE_FIELDS,
    WIRE_SCHEMA,
)
from eventlens.functions.time import (
    iso_utc_text,
    parse_iso_timestamp,
    seconds_between,
    utc_bucket,
    utc_day,
    utc_hour,
)
from eventlens.functions.net import ipv4_to_long
from eventlens.functions.agg import money_sum, ratio

__all__ = [
    "EVENT_COLUMNS",
    "EVENT_SCHEMA",
    "EVENT_TYPES",
    "PAYLOAD_FIELDS",
    "REQUIRED_FIELDS",
    "TYPE_PAYLOAD",
    "WIRE_FIELDS",
    "WIRE_SCHEMA",
    "iso_utc_text",
    "parse_iso_timestamp",
    "seconds_between",
    "utc_bucket",
    "utc_day",
    "utc_hour",
    "ipv4_to_long",
    "money_sum",
    "ratio",
]
