"""Duplicate reports and daily rule counts on hand-built rows (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from eventlens.operators.quality import dedupe_events, duplicate_event_report, violation_counts_daily
from eventlens.sources.tables import read_table
from tests.rows import event, frame, ts


def _batch(row, hour):
    row = dict(row)
    row["processing_timestamp"] = ts(hour, 0)
    return row


def physical_plan(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def test_duplicate_report_agreement_treats_nulls_as_equal(spark):
    a = event("e1", "u1", "s1", "p1", "product_view", ts(10, 0), view_duration_seconds=None)
    b = event("e2", "u1", "s1", "p1", "product_view", ts(10, 0), view_duration_seconds=5)
    c = dict(b, view_duration_seconds=6)
    rows = [_batch(a, 11), _batch(a, 12), _batch(b, 11), _batch(c, 11), _batch(c, 13),
            event("e3", "u1", "s1", "p1", "product_view", ts(10, 0)), dict(a, event_id=None)]
    out = {r["event_id"]: r for r in duplicate_event_report(frame(spark, rows)).collect()}
    assert set(out) == {"e1", "e2"}
    assert (out["e1"]["copies"], out["e1"]["batches"], out["e1"]["identical"]) == (2, 2, True)
    assert (out["e2"]["copies"], out["e2"]["batches"], out["e2"]["identical"]) == (3, 2, False)
    assert out["e2"]["first_processed"] == dt.datetime(2024, 1, 1, 11, 0)
    kept = {r["event_id"]: r for r in dedupe_events(frame(spark, rows)).collect()}
    assert set(kept) == {"e1", "e2", "e3"}
    assert kept["e2"]["processing_timestamp"] == dt.datetime(2024, 1, 1, 11, 0)


def test_duplicate_report_compares_nulls_by_field_and_numbers_by_value(spark):
    moved = event("e1", "x", None, "p1", "purchase", ts(10, 0))
    signed = event("e2", "u1", "s1", "p1", "purchase", ts(10, 0), total_amount=0.0)
    unknown = event("e3", "u1", "s1", "p1", "purchase", ts(10, 0), total_amount=float("nan"))
    rows = [_batch(moved, 11), _batch(dict(moved, user_id=None, session_id="x"), 11), _batch(signed, 11),
            _batch(dict(signed, total_amount=-0.0), 12), _batch(unknown, 11), _batch(unknown, 11)]
    out = {r["event_id"]: (r["copies"], r["batches"], r["identical"]) for r in duplicate_event_report(frame(spark, rows)).collect()}
    assert out == {"e1": (2, 1, False), "e2": (2, 2, True), "e3": (2, 1, True)}


def test_duplicate_report_reads_and_shuffles_events_once(spark, sf0001):
    plan = physical_plan(duplicate_event_report(read_table(spark, sf0001, "product_events")))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_dedupe_keeps_the_least_of_copies_ingested_together(spark):
    full = event("e1", "u1", "s1", "p1", "purchase", ts(10, 0), quantity=2)
    rows = [_batch(dict(full, user_id=None), 12), _batch(full, 11), _batch(dict(full, quantity=None), 11), _batch(full, 11),
            dict(full, event_id=None)]
    (kept,) = dedupe_events(frame(spark, rows)).collect()
    assert (kept["user_id"], kept["quantity"], kept["processing_timestamp"]) == ("u1", None, dt.datetime(2024, 1, 1, 11, 0))


def test_dedupe_drops_copies_before_the_shuffle_and_carries_ids_once(spark, sf0001):
    plan = physical_plan(dedupe_events(read_table(spark, sf0001, "product_events")))
    before_shuffle = plan[plan.index("Exchange"):]
    assert plan.count("Exchange") == 1 and "WindowGroupLimit" in before_shuffle and "struct(" not in plan


def test_daily_rule_counts_count_each_broken_rule(spark):
    bad = event("e1", None, "s1", "p1", "Product_View", ts(10, 0), currency="EUR")
    good = event("e2", "u1", "s1", "p1", "product_view", ts(10, 0), view_duration_seconds=5)
    rows = {(r["rule"], r["rows"], r["day_rows"], r["share"])
            for r in violation_counts_daily(frame(spark, [bad, good, good])).collect()}
    assert rows == {("missing_required", 1, 3, 0.333333), ("unknown_event_type", 1, 3, 0.333333),
                    ("bad_currency", 1, 3, 0.333333)}
