"""Live alerts on hourly event counts that correct themselves.

Beside the stream the job keeps two small tables: how many events of each type
fell into each hour, and the alerts that these counts give. Every micro-batch
adds its events to the counts, however late they are, and judges the hours
anew. So late messages raise and withdraw alerts, an hour without events counts
as 0, and the alerts don't depend on how messages are split into micro-batches.

Both tables grow with the hours that the stream spans, not with its events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.schema import EVENT_TYPES
from eventlens.functions.time import utc_hour
from eventlens.operators.series import LOOKBACK, Z_THRESHOLD, hour_grid, rolling_stats, zscore_flags
from eventlens.sources.sinks import overwrite_partitions
from eventlens.sources.versions import VersionedTable
from eventlens.streaming.jobs import start_batches


def hour_counts(events: DataFrame) -> DataFrame:
    """Rows per event type and UTC hour, with the latest event time of each; other types share a null."""
    known = F.when(F.col("event_type").isin(*EVENT_TYPES), F.col("event_type"))
    return (
        events.where(F.col("event_timestamp").isNotNull())
        .groupBy(known.alias("event_type"), utc_hour("event_timestamp").alias("hour"))
        .agg(F.count(F.lit(1)).alias("event_count"), F.max("event_timestamp").alias("latest"))
    )


def add_counts(*counts: DataFrame) -> DataFrame:
    """Hourly counts of several sets of events as those of all of them."""
    rows = counts[0]
    for more in counts[1:]:
        rows = rows.unionByName(more)
    return rows.groupBy("event_type", "hour").agg(F.sum("event_count").alias("event_count"), F.max("latest").alias("latest"))


def count_alerts(counts: DataFrame, delay: str = "2 minutes", lookback: int = LOOKBACK, threshold: float = Z_THRESHOLD) -> DataFrame:
    """Closed hours whose count is far from that of the ``lookback`` hours before.

    An hour is closed once an event is ``delay`` past its end. Series run from
    the first hour of any event to the last closed one, with 0 for hours
    without events.
    """
    closed = F.max("latest") - F.expr(f"INTERVAL {delay}") - F.expr("INTERVAL 1 HOUR")
    bounds = counts.agg(F.min("hour").alias("_lo"), utc_hour(closed).alias("_hi")).where("_lo <= _hi")
    types = F.explode(F.array(*map(F.lit, EVENT_TYPES))).alias("event_type")
    grid = hour_grid(bounds, []).select(types, "bucket")
    known = counts.select("event_type", F.col("hour").alias("bucket"), "event_count")
    series = grid.join(known, ["event_type", "bucket"], "left").select(
        "event_type", "bucket", F.coalesce("event_count", F.lit(0)).cast("double").alias("value"))
    flags = zscore_flags(rolling_stats(series, ["event_type"], lookback), threshold)
    return flags.select("event_type", F.col("bucket").alias("hour"), F.col("value").cast("long").alias("event_count"), "z")


def alert_changes(before: DataFrame | None, now: DataFrame) -> DataFrame:
    """Alerts that were raised or withdrawn between two states of the alert table."""
    keys = ["event_type", "hour"]
    if before is None:
        return now.withColumn("change", F.lit("raised"))
    raised = now.join(before, keys, "left_anti").withColumn("change", F.lit("raised"))
    return raised.unionByName(before.join(now, keys, "left_anti").withColumn("change", F.lit("withdrawn")))


def keep_count_alerts(events: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, delay: str = "2 minutes") -> StreamingQuery:
    """Watch a stream of events for unusual hourly counts and keep an alert table.

    ``events`` needs ``event_type`` and ``event_timestamp``. Under ``path`` lie
    the counts, the alerts as they stand (read them with :func:`live_alerts`)
    and, by micro-batch, the ``changes`` to tell a team about. A restart on the
    same ``checkpoint`` goes on; a new checkpoint needs a new ``path``.
    """
    spark = events.sparkSession
    counts, alerts = VersionedTable(spark, f"{path}/counts"), VersionedTable(spark, f"{path}/alerts")

    def update(batch: DataFrame, batch_id: int) -> None:
        fresh, known = hour_counts(batch), counts.read(before=batch_id)
        total = counts.write((fresh if known is None else add_counts(known, fresh)).coalesce(1), batch_id)
        before = alerts.read(before=batch_id)
        now = alerts.write(count_alerts(total, delay).coalesce(1), batch_id)
        changes = alert_changes(before, now)
        if not changes.isEmpty():
            overwrite_partitions(changes.coalesce(1).withColumn("batch_id", F.lit(batch_id)), f"{path}/changes", "batch_id")

    return start_batches(events, update, checkpoint, trigger)


def live_alerts(spark, path: str) -> DataFrame:
    """The alerts that stand after the last micro-batch: ``event_type``, ``hour``, ``event_count`` and ``z``."""
    stored = VersionedTable(spark, f"{path}/alerts").read()
    return spark.createDataFrame([], "event_type string, hour timestamp, event_count long, z double") if stored is None else stored
