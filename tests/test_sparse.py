"""Sparse count series against dense ones."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from eventlens.operators.sparse import count_runs, hourly_count_anomalies, with_empty_hours
from tests.rows import event, frame

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
HOURS = 90


@pytest.fixture(scope="module")
def sales():
    """Made-up hourly counts: a busy product that falls silent twice, one with a burst, and rare ones."""
    rng = random.Random(3)
    counts = {
        "busy": [0 if 40 <= h < 75 or h == 20 else 9 + rng.randint(0, 1) for h in range(HOURS)],
        "burst": [30 if h == 50 else rng.randint(0, 1) for h in range(HOURS)],
        "late": [0] * 60 + [5] * 30,
    } | {f"rare{i}": [int(rng.random() < 0.02) for _ in range(HOURS)] for i in range(5)}
    rows = [event(f"{p}{h}-{i}", "u", "s", p, "purchase", START + dt.timedelta(hours=h, minutes=i)) for p, series in counts.items() for h, n in enumerate(series) for i in range(n)]
    return counts, rows + [event("x", "u", "s", None, "purchase", START), event("y", "u", "s", "busy", "purchase", None)]


def test_runs_hold_the_whole_series(spark, sales):
    counts, rows = sales
    runs = count_runs(frame(spark, rows), ["product_id"])
    dense = {p: [0] * HOURS for p, series in counts.items() if any(series)}
    for row in with_empty_hours(runs).collect():
        assert row["hour"].replace(tzinfo=dt.timezone.utc) == START + dt.timedelta(hours=row["at"])
        dense[row["product_id"]][row["at"]] += row["event_count"]
    assert dense == {p: series for p, series in counts.items() if any(series)}
    assert runs.count() == sum(n > 0 for series in counts.values() for n in series)


def test_anomalies_equal_those_of_the_dense_series(spark, sales):
    counts, rows = sales
    expected = {}
    for product, series in counts.items():
        for h in range(12, HOURS):
            base = series[max(0, h - 24) : h]
            mean = sum(base) / len(base)
            deviation = (sum((n - mean) ** 2 for n in base) / (len(base) - 1)) ** 0.5
            z = (series[h] - mean) / max(deviation, 1.0)
            if abs(z) > 3:
                expected[product, h] = (series[h], round(mean, 9), round(z, 6))
    found = hourly_count_anomalies(frame(spark, rows), ["product_id"]).collect()
    assert {("busy", 20), ("busy", 40), ("burst", 50), ("late", 60)} <= set(expected)
    assert {(row["product_id"], int((row["hour"].replace(tzinfo=dt.timezone.utc) - START).total_seconds() // 3600)):
            (row["event_count"], round(row["baseline_mean"], 9), row["z"]) for row in found} == expected
    assert hourly_count_anomalies(frame(spark, rows).limit(0), ["product_id"]).count() == 0
