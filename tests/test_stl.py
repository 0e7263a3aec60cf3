"""STL against the published steps written out point by point."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from eventlens.operators.stl import daily_series, decompose, demand_anomalies, smooth
from tests.rows import event, frame


def fit(values, span, at):
    """One local linear fit, by weighted least squares."""
    places = np.arange(len(values))
    distance = np.abs(places - at)
    reach = np.sort(distance)[min(span, len(values)) - 1] * max(1, span / len(values))
    root = np.sqrt(np.where(distance < reach, (1 - np.minimum(distance / reach, 1) ** 3) ** 3, 0))
    design = np.column_stack([np.ones(len(values)), places - at])
    return np.linalg.lstsq(design * root[:, None], np.array(values) * root, rcond=None)[0][0]


def by_steps(values, period, seasonal, trend, low_pass):
    n = len(values)
    trends = np.zeros(n)
    for _ in range(2):
        rest, cycle = values - trends, np.zeros(n + 2 * period)
        for phase in range(period):
            part = rest[phase::period]
            cycle[phase::period] = [fit(part, seasonal, at) for at in range(-1, len(part) + 1)]
        level = cycle
        for width in (period, period, 3):
            level = np.array([level[i : i + width].mean() for i in range(len(level) - width + 1)])
        season = cycle[period : period + n] - [fit(level, low_pass, at) for at in range(n)]
        trends = np.array([fit(values - season, trend, at) for at in range(n)])
    return trends, season


@pytest.mark.parametrize("n", [14, 15, 23, 45, 120])
def test_parts_equal_the_published_steps(n):
    values = np.random.default_rng(n).poisson(20, (3, n)).astype(float)
    trends, seasons = decompose(values, 7, 7, 15, 7)
    for row in range(3):
        trend, season = by_steps(values[row], 7, 7, 15, 7)
        assert np.allclose(trends[row], trend) and np.allclose(seasons[row], season)


@pytest.mark.parametrize("span", [4, 7])
def test_short_and_long_rows_are_smoothed_alike(span):
    for n in range(2, 20):
        values = np.random.default_rng(n).normal(size=n)
        assert np.allclose(smooth(values[None], span, 1)[0], [fit(values, span, at) for at in range(-1, n + 1)])


def test_a_planted_day_is_found_and_silent_days_count(spark):
    rng = random.Random(1)
    start = dt.datetime(2024, 1, 1, 23, 59, tzinfo=dt.timezone.utc)
    rows = [event(f"{p}{day}-{i}", "u", "s", p, "purchase", start + dt.timedelta(days=day))
            for p in ("steady", "spike") for day in range(40)
            for i in range((10 + 5 * (day % 7 == 5)) * (4 if (p, day) == ("spike", 20) else 1) + rng.randint(0, 1))]
    rows += [event("x", "u", "s", "rare", "purchase", start + dt.timedelta(days=30)), event("y", "u", "s", None, "purchase", start), event("z", "u", "s", "rare", "purchase", None)]
    series = daily_series(frame(spark, rows))
    stored = {row["product_id"]: row["counts"] for row in series.collect()}
    assert stored["rare"] == [0] * 30 + [1] + [0] * 9 and len(stored["steady"]) == 40
    found = demand_anomalies(series).collect()
    assert (dt.date(2024, 1, 21)) in {row["day"] for row in found if row["product_id"] == "spike"}
    assert all(abs(row["trend"] + row["season"] + row["residual"] - row["events"]) < 2e-6 for row in found)
    assert demand_anomalies(daily_series(frame(spark, rows[:100]))).count() == 0
    assert demand_anomalies(daily_series(frame(spark, rows[:1]).limit(0))).count() == 0
