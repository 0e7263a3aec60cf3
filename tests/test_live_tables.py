"""Tables kept beside a stream: the same rows however late events come and however they are split."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from eventlens.operators.sessions import gap_sessions
from eventlens.sources.versions import VersionedTable
from eventlens.streaming import  session_table
from tests.rows import event, frame

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def stage(spark, folder, batches, first=0):
    """One file per micro-batch, read in the given order."""
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(batches, first):
        part = tempfile.mkdtemp(prefix="batch-") + "/rows"
        frame(spark, rows).coalesce(1).write.parquet(part)
        target = f"{folder}/batch-{i:04d}.parquet"
        os.rename(next(f"{part}/{f}" for f in os.listdir(part) if f.endswith(".parquet")), target)
        os.utime(target, (time.time() + i,) * 2)


def split(rows, cuts):
    edges = [0, *cuts, len(rows)]
    return [rows[a:b] for a, b in zip(edges, edges[1:])]


@pytest.fixture(scope="module")
def visits():
    """Made-up events of a busy and some quiet users; a fifth of them come late, some by days."""
    rng, rows = random.Random(2), []
    for i in range(900):
        user = "busy" if i % 3 == 0 else f"u{rng.randrange(12)}"
        minute = rng.randrange(4 * 24 * 60) if user != "busy" else rng.choice([rng.randrange(3000), 15 * rng.randrange(380)])
        late = rng.choice([0, 0, 0, 0, rng.randrange(3 * 24 * 60)])
        when = START + dt.timedelta(minutes=minute, microseconds=rng.choice([0, 0, 1]))
        rows.append((minute + late, i, event(f"e{i}", user, "s", "p", "product_view", when)))
    rows = [row for *_, row in sorted(rows, key=lambda row: row[:2])]
    return [event("n1", None, "s", "p", "product_view", START), event("n2", "u1", "s", "p", "product_view", None), *rows]


def test_a_late_stretch_joins_the_sessions_around_it(spark):
    def at(minute):
        return START + dt.timedelta(minutes=minute)

    def micros(minute):
        return int(at(minute).timestamp()) * 1_000_000

    known = spark.createDataFrame([("u", at(0), at(20), 3), ("u", at(60), at(70), 2), ("u", at(200), at(210), 5), ("v", at(30), at(30), 1)],
                                  "user_id string, session_start timestamp, session_end timestamp, events long")
    arrived = spark.createDataFrame([("u", micros(40), micros(45), 2), ("u", micros(42), micros(42), 1), ("w", micros(5), micros(5), 1)], session_table.STRETCHES)
    changes = session_table.session_changes(arrived, known, 30 * 60_000_000)
    expected = [("u", at(0), at(70), 8, at(20), False), ("u", at(60), at(70), 2, at(70), True), ("w", at(5), at(5), 1, None, False)]
    found = changes.select("user_id", *(F.unix_micros(c) for c in ("session_start", "session_end")), "events", F.unix_micros("end_before"), "gone")
    as_micros = [tuple(int(v.timestamp()) * 1_000_000 if isinstance(v, dt.datetime) else v for v in row) for row in expected]
    assert sorted(map(tuple, found.collect())) == as_micros


def views(counts, kind="product_view", first=0):
    return [event(f"{kind}{h}-{i}", "u", "s", "p", kind, START + dt.timedelta(hours=h, minutes=i % 60)) for h, n in enumerate(counts, first) for i in range(n)]


def test_a_table_keeps_its_rows_until_the_new_version_is_complete(spark):
    path = tempfile.mkdtemp(prefix="versions-") + "/table"
    table = VersionedTable(spark, path)
    assert table.read() is None
    for n in range(4):
        table.write(spark.range(n))
    os.remove(f"{table.versions()[-1][1]}/_SUCCESS")  # as if the job had stopped while writing
    assert VersionedTable(spark, path).read().count() == 2
    assert len(os.listdir(path)) == 2
