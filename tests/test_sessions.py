"""Sessions, bounces and funnels on hand-built journeys, and gap sessions by brute force."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eventlens.operators.funnel import conversion_funnel
from eventlens.operators.metrics import purchase_volume, top_products
from eventlens.operators.sessions import bounce_rate, gap_sessions, sessionize, sessionize_by_gap
from eventlens.sources.tables import read_table
from tests.rows import event, frame, journeys, ts


def _reached(df):
    return [r["reached"] for r in df.orderBy("step").collect()]


def test_funnel_by_user_and_session(spark):
    ev = journeys(spark)
    assert _reached(conversion_funnel(ev, key="user_id")) == [4, 2, 1, 1]
    assert _reached(conversion_funnel(ev, key="session_id")) == [4, 1, 1, 1]
    by_user = conversion_funnel(ev, key="user_id").orderBy("step").collect()
    assert by_user[0]["rate_from_previous"] is None
    assert by_user[1]["rate_from_previous"] == 0.5 and by_user[3]["rate_from_first"] == 0.25


def test_funnel_within_limit_and_empty_steps(spark):
    rows = [
        event("a1", "u1", "s1", "p", "product_view", ts(10, 0)),
        event("a2", "u1", "s1", "p", "add_to_cart", ts(10, 0, day=5)),
    ]
    out = conversion_funnel(frame(spark, rows), key="user_id", within="72 hours").orderBy("step").collect()
    assert [r["reached"] for r in out] == [1, 0, 0, 0]
    assert out[2]["rate_from_previous"] is None and out[3]["rate_from_first"] == 0.0


def test_funnel_by_platform_keeps_null_group(spark):
    rows = [event("b1", "u1", "s1", "p", "product_view", ts(10, 0), platform=None),
            event("b2", "u2", "s2", "p", "product_view", ts(10, 0), platform="web")]
    out = conversion_funnel(frame(spark, rows), key="session_id", by="platform").collect()
    assert len(out) == 8
    assert {r["platform"] for r in out} == {None, "web"}


def test_bounces_and_gap_sessions(spark):
    ev = journeys(spark)
    b = bounce_rate(ev).first()
    assert (b["sessions"], b["bounces"], b["bounce_rate"]) == (5, 2, 40.0)
    sessions = gap_sessions(ev).orderBy("user_id", "session_number").collect()
    assert [(r["user_id"], r["session_number"], r["duration_seconds"]) for r in sessions] == [
        ("u1", 1, 300.0), ("u2", 1, 0.0), ("u3", 1, 2400.0), ("u3", 2, 0.0), ("u4", 1, 0.0)]


def test_top_products_and_purchase_volume(spark):
    ev = journeys(spark)
    top = top_products(ev).where(F.col("event_type") == "product_view").orderBy("rank").collect()
    assert [(r["product_id"], r["event_count"]) for r in top] == [("prod_100", 2), ("prod_101", 2)]
    vol = purchase_volume(ev).agg(F.sum("purchases"), F.sum("units"), F.sum("revenue")).first()
    assert (vol[0], vol[1], float(vol[2])) == (2, 3, 65.5)


def _brute_force_sessions(rows, gap_s=1800):
    """Per user, walk rows in time order and number sessions by the gap rule."""
    by_user = {}
    for r in rows:
        by_user.setdefault(r[0], []).append(r)
    out = {}
    for user, items in by_user.items():
        items.sort(key=lambda r: r[1])
        n, prev = 0, None
        for u, t, eid in items:
            if prev is None or (t - prev).total_seconds() > gap_s:
                n += 1
            out[(eid, t)] = n
            prev = t
    return out


def test_slice_stitching_matches_brute_force(spark):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    offsets = [0, 5, 29, 59, 60, 89, 121, 151, 300, 330, 331, 361, 362, 390, 1440, 1470, 1471]
    rows = [event(f"x{i}", "u1", "s", "p", "product_view", base + dt.timedelta(minutes=m))
            for i, m in enumerate(offsets)]
    rows += [event("y0", "u2", "s", "p", "product_view", base),
             event("y1", "u2", "s", "p", "product_view", base + dt.timedelta(minutes=30)),
             event("y2", "u2", "s", "p", "product_view", base + dt.timedelta(minutes=30)),
             event("y3", None, "s", "p", "product_view", base),
             event("y4", "u2", "s", "p", "product_view", None)]
    df = frame(spark, rows)
    got = {(r["event_id"], r["event_timestamp"]): r["session_number"]
           for r in sessionize(df, slice_micros=3_600_000_000).collect()}
    want = _brute_force_sessions([(r["user_id"], r["event_timestamp"].replace(tzinfo=None), r["event_id"])
                                  for r in rows if r["user_id"] and r["event_timestamp"]])
    assert got == want


def test_sessionize_real_table_matches_brute_force(spark, sf0001):
    events = read_table(spark, sf0001, "product_events")
    got = sessionize_by_gap(events).select("event_id", "event_timestamp", "session_number").collect()
    rows = events.where(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull()) \
        .select("user_id", "event_timestamp", "event_id").collect()
    want = _brute_force_sessions([tuple(r) for r in rows])
    assert len(got) == len(rows)
    assert all(want[(r["event_id"], r["event_timestamp"])] == r["session_number"] for r in got)


def test_heavy_keys_are_sliced_in_the_plan(spark):
    """No window gathers all rows of one user or one event type in one task."""
    ev = journeys(spark)
    plan = sessionize_by_gap(ev)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(user_id#" in plan and "_slice" in plan
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert any("_slice" in w for w in windows)
    top_plan = top_products(ev)._jdf.queryExecution().executedPlan().toString()
    assert any("_slice" in line for line in top_plan.splitlines() if "Window [" in line)
