"""Funnels put together from time slices, against a walk through each key's events."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from eventlens.operators.funnel import FUNNEL_STEPS, conversion_funnel, funnel_progress, funnel_slices
from tests.rows import event, frame

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def clicks():
    """Made-up events on few distinct times, so that many tie; one user has most of them."""
    rng = random.Random(6)
    rows = []
    for i in range(3000):
        user = "busy" if i % 3 else f"u{rng.randrange(200)}"
        kind = rng.choices([*FUNNEL_STEPS, "product_click", None], [1, 1, 1, 1, 2, 1])[0]
        when = START + dt.timedelta(minutes=rng.randrange(200 if user == "busy" else 100) * rng.choice([7, 60]))
        rows.append(event(f"e{i}", rng.choice([user] * 9 + [None]), "s", "p", kind, rng.choice([when] * 9 + [None]), platform=rng.choice(["web", "tablet", None])))
    return rows


def walk(rows, within):
    """user -> times of the steps taken."""
    taken = {}
    for step in FUNNEL_STEPS:
        for user in {row["user_id"] for row in rows} - {None}:
            so_far = taken.setdefault(user, [])
            if len(so_far) == FUNNEL_STEPS.index(step):
                times = [row["event_timestamp"] for row in rows if row["user_id"] == user and row["event_type"] == step and row["event_timestamp"]]
                fit = [at for at in times if not so_far or at > so_far[-1] and (within is None or at <= so_far[0] + within)]
                so_far += [min(fit)] if fit else []
    return taken


@pytest.mark.parametrize("within", [None, "12 hours"])
@pytest.mark.parametrize("minutes", [1, 60, 10_000])
def test_steps_equal_a_walk_through_the_events(spark, clicks, within, minutes):
    slices = funnel_slices(frame(spark, clicks), slice_micros=minutes * 60_000_000)
    assert slices.groupBy("user_id", "slice").count().where("count > 1").isEmpty()
    expected = walk(clicks, within and dt.timedelta(hours=12))
    found = {row["user_id"]: row["steps"] for row in funnel_progress(slices, within=within).collect()}
    assert {user: steps for user, steps in found.items() if steps} == {
        user: [int((at - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).total_seconds()) * 1_000_000 for at in times]
        for user, times in expected.items() if times}


def test_every_step_has_a_row(spark, clicks):
    rows = conversion_funnel(frame(spark, [clicks[0]]).limit(0)).collect()
    assert [tuple(row) for row in rows] == [(i, step, 0, None, None) for i, step in enumerate(FUNNEL_STEPS, 1)]
    assert conversion_funnel(frame(spark, [clicks[0]]).limit(0), by="platform").count() == 0
