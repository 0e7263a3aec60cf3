"""Approximate metrics stay inside their error bands against exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from eventlens.functions.time import utc_day, utc_hour
from eventlens.operators import approx
from eventlens.sources.tables import read_table


def _within(est, exact):
    return abs(est - exact) <= 2 if exact < 40 else abs(est - exact) <= 0.05 * exact


def test_distinct_users(spark, sf001):
    ev = read_table(spark, sf001, "product_events")
    est = {r[0]: r[1] for r in approx.approx_hourly_active_users(ev).collect()}
    exact = {r[0]: r[1] for r in ev.where(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull())
             .groupBy(utc_hour("event_timestamp")).agg(F.countDistinct("user_id")).collect()}
    assert est.keys() == exact.keys() and all(_within(est[k], exact[k]) for k in exact)
    est = {r[0]: r[1] for r in approx.approx_distinct_users_by_product(ev).collect()}
    exact = {r[0]: r[1] for r in ev.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
             .groupBy("product_id").agg(F.countDistinct("user_id")).collect()}
    assert est.keys() == exact.keys() and all(_within(est[k], exact[k]) for k in exact)


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    target = min(max(math.ceil(q * n), 1), n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= 0.01 * n for r in ranks)


def test_view_quantiles(spark, sf001):
    ev = read_table(spark, sf001, "product_events")
    out = {(r["day"], r["platform"]): r for r in approx.approx_view_duration_quantiles(ev).collect()}
    views = ev.where((F.col("event_type") == "product_view") & F.col("view_duration_seconds").isNotNull()
                     & F.col("event_timestamp").isNotNull())
    groups = {}
    for r in views.select(utc_day("event_timestamp").alias("d"), "platform", "view_duration_seconds").collect():
        groups.setdefault((r[0], r[1]), []).append(r[2])
    assert out.keys() == groups.keys()
    for k, vals in groups.items():
        assert out[k]["views"] == len(vals)
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert _rank_ok(vals, q, out[k][name])


def test_heavy_viewed_products(spark, sf001):
    ev = read_table(spark, sf001, "product_events")
    got = {(r[0], r[1]): r[2] for r in approx.heavy_viewed_products(ev).collect()}
    views = ev.where((F.col("event_type") == "product_view") & F.col("product_id").isNotNull()
                     & F.col("event_timestamp").isNotNull()).groupBy(utc_day("event_timestamp").alias("d"),
                                                                     "product_id").count()
    rows = views.collect()
    totals = {}
    for r in rows:
        totals[r[0]] = totals.get(r[0], 0) + r[2]
    for d, p, c in rows:
        share = c / totals[d]
        if share >= 0.01:
            assert abs(got[(d, p)] - c) <= 0.001 * totals[d]
        if share < 0.009:
            assert (d, p) not in got
