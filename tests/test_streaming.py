"""Real streams on staged files: late data, restarts, and the batch lateness rule."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pandas as pd
from eventlens.operators.lateness import kept_by_watermark
from eventlens.operators.metrics import minute_event_counts
from eventlens.streaming import jobs
from eventlens.streaming.detect import zscore_stream
from tests.rows import event, frame

UTC = dt.timezone.utc


def t(h, m, s=0):
    return dt.datetime(2024, 1, 1, h, m, s, tzinfo=UTC)


# One event type, one file per micro-batch; the third batch holds late rows.
BATCHES = [
    [t(10, 0, 10), t(10, 0, 50), t(10, 1, 0)],
    [t(10, 5, 30)],
    [t(10, 0, 20), t(10, 3, 10), None],
]


def _batch_frame(spark, times, i):
    rows = [event(f"b{i}-{j}", "u", "s", "p", "product_view", when) for j, when in enumerate(times)]
    for r in rows:
        r["processing_timestamp"] = t(12, i)
    return frame(spark, rows)


def _stage(spark, folder, batches, start):
    os.makedirs(folder, exist_ok=True)
    for i, times in enumerate(batches, start=start):
        tmp = tempfile.mkdtemp(prefix="batch-")
        _batch_frame(spark, times, i).coalesce(1).write.mode("overwrite").parquet(tmp + "/d")
        part = [f for f in os.listdir(tmp + "/d") if f.endswith(".parquet")][0]
        target = os.path.join(folder, f"batch-{i:04d}.parquet")
        os.rename(os.path.join(tmp, "d", part), target)
        stamp = time.time() + i
        os.utime(target, (stamp, stamp))


EXPECTED = {0: 2, 1: 1, 3: 1, 5: 1}


def test_batch_lateness_rule_agrees(spark):
    rows = None
    for i, times in enumerate(BATCHES):
        df = _batch_frame(spark, times, i)
        rows = df if rows is None else rows.unionByName(df)
    kept = kept_by_watermark(rows, "processing_timestamp", "1 minute")
    got = {r["window_start"].minute: r["event_count"] for r in minute_event_counts(kept).collect()}
    assert got == EXPECTED


def test_stream_zscore_matches_batch_rule(spark):
    root = tempfile.mkdtemp(prefix="zstream-")
    values = [9.0, 11.0] * 12 + [14.0, None, 20.0]
    base = dt.datetime(2024, 1, 1, tzinfo=UTC)
    pdf = pd.DataFrame({"metric": "m", "segment": "all",
                        "bucket": [base + dt.timedelta(hours=i) for i in range(len(values)) if i != 25],
                        "value": [v for i, v in enumerate(values) if i != 25],
                        "emitted_at": base})
    for i, chunk in enumerate([pdf.iloc[:10], pdf.iloc[10:20], pdf.iloc[20:]]):
        spark.createDataFrame(chunk, "metric string, segment string, bucket timestamp, value double, "
                                     "emitted_at timestamp").coalesce(1).write.parquet(f"{root}/in/part{i}")
    schema = "metric string, segment string, bucket timestamp, value double, emitted_at timestamp"
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true") \
        .parquet(root + "/in")
    jobs.await_all([jobs.append_to_table(zscore_stream(stream), root + "/out", root + "/cp")])
    flagged = {r["bucket"].replace(tzinfo=None) - base.replace(tzinfo=None): r["z"]
               for r in spark.read.parquet(root + "/out").collect()}
    assert set(flagged) == {dt.timedelta(hours=24), dt.timedelta(hours=26)}
    assert abs(flagged[dt.timedelta(hours=24)] - 3.91578) < 1e-6


def test_late_and_corrected_buckets_are_scored(spark):
    root = tempfile.mkdtemp(prefix="zlate-")
    base = dt.datetime(2024, 1, 1, tzinfo=UTC)
    schema = "metric string, segment string, bucket timestamp, value double, emitted_at timestamp"

    def points(values):
        return spark.createDataFrame(
            [("m", "all", base + dt.timedelta(hours=h), v, base) for h, v in values], schema).coalesce(1)

    steady = [(h, 9.0 + 2 * (h % 2)) for h in range(70)]
    # Hour 60 comes last, hour 65 comes again, and hour 1 when its baseline is gone.
    points([p for p in steady if p[0] != 60]).write.parquet(root + "/in/p0")
    time.sleep(1.1)
    points([(60, 50.0), (65, 90.0), (1, 11.0)]).write.parquet(root + "/in/p1")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true") \
        .parquet(root + "/in")
    jobs.await_all([jobs.append_to_table(zscore_stream(stream), root + "/out", root + "/cp")])
    got = {r["value"]: (r["baseline_mean"] is None, r["z"] is None) for r in spark.read.parquet(root + "/out").collect()}
    assert got == {50.0: (False, False), 90.0: (False, False), 11.0: (True, True)}


def test_stream_alerts_emit_each_id_once(spark):
    root = tempfile.mkdtemp(prefix="alerts-")
    base = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = [("m", "all", base, 5.0), ("m", "all", base, 5.0), ("m", "all", base + dt.timedelta(hours=1), 7.0)]
    schema = "metric string, segment string, bucket timestamp, value double"
    for i, chunk in enumerate([rows[:2], rows[1:]]):
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(f"{root}/in/p{i}")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true").parquet(root + "/in")
    jobs.await_all([jobs.append_to_table(jobs.stream_alerts(stream, "zscore"), root + "/out", root + "/cp")])
    out = spark.read.parquet(root + "/out")
    assert out.count() == 2 and out.select("alert_id").distinct().count() == 2


def test_state_is_compacted_only_for_the_query_that_asks_for_it(spark):
    class Writer:
        def start(self, path):
            return spark.conf.get(jobs.COMPACTION, None)

    before = spark.conf.get(jobs.COMPACTION, None)
    assert jobs._start(Writer(), spark, compact=True) == "true"
    assert jobs._start(Writer(), spark) == spark.conf.get(jobs.COMPACTION, None) == before != "true"
