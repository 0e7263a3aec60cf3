"""Rolling z-score and IQR rules on hand-built hourly series."""

from __future__ import annotations

import datetime as dt

import pytest

from eventlens.operators.series import (
    alerts_from_flags, iqr_flags, latest_metric_values, regularize_series, rolling_stats, zscore_flags,
)
from eventlens.streaming.detect import score_point

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = "metric string, segment string, bucket timestamp, value double"


def _series(spark, values, metric="m"):
    rows = [(metric, "all", START + dt.timedelta(hours=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("last,z,z_flag,iqr_flag", [
    (13.0, 2.936835, False, False),
    (14.0, 3.91578, True, False),
    (20.0, 9.78945, True, True),
])
def test_alternating_baseline(spark, last, z, z_flag, iqr_flag):
    values = [9.0, 11.0] * 12 + [last]
    s = _series(spark, values)
    stats = rolling_stats(s, ["metric", "segment"]).orderBy("bucket").collect()[-1]
    assert stats["baseline_n"] == 24
    assert stats["baseline_mean"] == pytest.approx(10.0)
    assert stats["baseline_sd"] == pytest.approx(1.021508, abs=1e-6)
    flags = zscore_flags(rolling_stats(s, ["metric", "segment"])).collect()
    assert (len(flags) == 1) == z_flag
    if z_flag:
        assert flags[0]["z"] == pytest.approx(z, abs=1e-6)
    iqr = iqr_flags(s).collect()
    assert (len(iqr) == 1) == iqr_flag
    scored = score_point(values[:-1], last)
    assert (scored is not None) == z_flag


def test_constant_and_short_series(spark):
    const = _series(spark, [5.0] * 20 + [5.0, 6.0], metric="c")
    flags = zscore_flags(rolling_stats(const, ["metric", "segment"])).collect()
    assert [r["value"] for r in flags] == [6.0] and flags[0]["z"] is None
    short = _series(spark, [1.0] * 11 + [100.0], metric="s")
    assert zscore_flags(rolling_stats(short, ["metric", "segment"])).count() == 0
    assert iqr_flags(short).count() == 0


def test_missing_hours_become_null_points(spark):
    rows = [("m", "all", START, 1.0, START), ("m", "all", START, 2.0, START + dt.timedelta(minutes=5)),
            ("m", "all", START, None, START + dt.timedelta(minutes=5)),
            ("m", "all", START + dt.timedelta(hours=3), 4.0, START)]
    pts = spark.createDataFrame(rows, SCHEMA + ", emitted_at timestamp")
    latest = latest_metric_values(pts).collect()
    assert sorted(r["value"] for r in latest) == [2.0, 4.0]
    reg = regularize_series(latest_metric_values(pts)).orderBy("bucket").collect()
    assert [(r["value"], r["filled"]) for r in reg] == [(2.0, False), (None, True), (None, True), (4.0, False)]


def test_alert_ids_are_stable(spark):
    s = _series(spark, [9.0, 11.0] * 12 + [20.0])
    stats = rolling_stats(s, ["metric", "segment"])
    a = alerts_from_flags(zscore_flags(stats), iqr_flags(s)).collect()
    b = alerts_from_flags(zscore_flags(stats), iqr_flags(s)).collect()
    assert len(a) == 2 and sorted(r["alert_id"] for r in a) == sorted(r["alert_id"] for r in b)
    import hashlib
    z = [r for r in a if r["detector"] == "zscore"][0]
    assert z["alert_id"] == hashlib.sha256(b"zscore|m|all|2024-01-02T00:00:00Z").hexdigest()


def test_report_range_matches_full_run_and_prunes_scan(spark, sf001):
    from eventlens.operators.series import batch_anomaly_report
    from eventlens.sources.tables import read_table

    events = read_table(spark, sf001, "product_events")
    full = batch_anomaly_report(events)
    start = dt.datetime(2026, 3, 20, tzinfo=dt.timezone.utc)
    end = dt.datetime(2026, 3, 27, tzinfo=dt.timezone.utc)
    ranged = batch_anomaly_report(events, start, end)
    in_range = full.where((full.bucket >= start) & (full.bucket < end))
    assert sorted(repr(tuple(r)) for r in ranged.collect()) == sorted(repr(tuple(r)) for r in in_range.collect())
    assert "GreaterThanOrEqual(event_timestamp" in ranged._jdf.queryExecution().executedPlan().toString()
