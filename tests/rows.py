"""Small hand-built event rows for edge-case tests (all made up for the tests)."""

from __future__ import annotations

import datetime as dt

from eventlens.functions.schema import EVENT_SCHEMA

UTC = dt.timezone.utc
BASE = {
    "user_agent": "agent/1", "ip_address": "10.0.0.1", "platform": "web", "country": "US",
}


def ts(hh: int, mm: int, ss: int = 0, day: int = 1) -> dt.datetime:
    return dt.datetime(2024, 1, day, hh, mm, ss, tzinfo=UTC)


def event(event_id, user, session, product, event_type, when, **payload) -> dict:
    row = {c: None for c in EVENT_SCHEMA.fieldNames()}
    row.update(BASE)
    row.update(event_id=event_id, user_id=user, session_id=session, product_id=product, event_type=event_type,
               timestamp=when.strftime("%Y-%m-%dT%H:%M:%SZ") if when else None, event_timestamp=when,
               processing_timestamp=ts(23, 0))
    row.update(payload)
    return row


def frame(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in EVENT_SCHEMA.fieldNames()) for r in rows], EVENT_SCHEMA)


def journeys(spark):
    """Four users: a full funnel, a bounce, steps out of order, and a tie."""
    rows = [
        event("e01", "u1", "s1", "prod_100", "product_view", ts(10, 0), view_duration_seconds=30),
        event("e02", "u1", "s1", "prod_100", "add_to_cart", ts(10, 1), quantity=2, price=20.0),
        event("e03", "u1", "s1", "prod_100", "checkout_start", ts(10, 2)),
        event("e04", "u1", "s1", "prod_100", "purchase", ts(10, 5), quantity=2, total_amount=40.0, currency="USD"),
        event("e05", "u2", "s2", "prod_101", "product_view", ts(10, 0), view_duration_seconds=10),
        event("e06", "u3", "s3", "prod_100", "add_to_cart", ts(10, 0), quantity=1, price=25.5),
        event("e07", "u3", "s3", "prod_100", "product_view", ts(10, 10), view_duration_seconds=12),
        event("e08", "u3", "s3", "prod_101", "purchase", ts(10, 40), quantity=1, total_amount=25.5,
              currency="USD"),
        event("e09", "u3", "s4", "prod_101", "add_to_cart", ts(12, 0), quantity=1, price=25.5),
        event("e10", "u4", "s5", "prod_101", "product_view", ts(10, 0), view_duration_seconds=5),
        event("e11", "u4", "s5", "prod_101", "add_to_cart", ts(10, 0), quantity=1, price=9.0),
    ]
    return frame(spark, rows)
