"""The streaming lateness rule, evaluated on stored rows.

A streaming aggregate with an event-time watermark drops a row when its
window ends at or before the watermark left by earlier micro-batches, where
the watermark is the greatest event time seen so far minus the delay. Given
the micro-batch each row arrived in, these operators say which rows a live
job kept, so its output can be reconciled or backfilled from the stored
table, and so late-data settings can be sized before they are deployed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import MICROS_PER_DAY
from eventlens.operators.enrich import maybe_broadcast
from eventlens.operators.sessions import interval_micros


def batch_watermarks(rows: DataFrame, batch: str, event_time: str = "event_timestamp",
                     delay: str = "2 minutes", chunk_micros: int = MICROS_PER_DAY) -> DataFrame:
    """Per arrival batch, the watermark in force while it was processed (null for none yet).

    ``batch`` must order the batches (a batch timestamp). The running maximum
    over earlier batches is computed in two levels, per chunk of batches and
    across chunks, so no task holds the whole batch history.
    """
    per_batch = rows.groupBy(batch).agg(F.max(event_time).alias("_m"))
    us = F.unix_micros(F.col(batch).cast("timestamp"))
    per_batch = per_batch.withColumn("_chunk", us - F.pmod(us, F.lit(chunk_micros)))
    in_chunk = Window.partitionBy("_chunk").orderBy(batch).rowsBetween(Window.unboundedPreceding, -1)
    per_batch = per_batch.withColumn("_before_in_chunk", F.max("_m").over(in_chunk))
    chunks = per_batch.groupBy("_chunk").agg(F.max("_m").alias("_cm"))
    across = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_before_chunk", F.max("_cm").over(across)).select("_chunk", "_before_chunk")
    seen = F.greatest(F.col("_before_in_chunk"), F.col("_before_chunk"))
    delay_us = interval_micros(delay)
    return per_batch.join(chunks, "_chunk").select(
        batch, F.timestamp_micros(F.unix_micros(seen) - F.lit(delay_us)).alias("watermark")
    )


def window_end(event_time: str, size: str) -> Column:
    """End of the epoch-aligned tumbling window of ``size`` holding the event time."""
    return F.window(event_time, size).end


def kept_by_watermark(rows: DataFrame, batch: str, size: str, event_time: str = "event_timestamp",
                      delay: str = "2 minutes") -> DataFrame:
    """The rows a windowed streaming aggregate keeps: timed, and not late for their batch."""
    marks = maybe_broadcast(batch_watermarks(rows, batch, event_time, delay))
    timed = rows.where(F.col(event_time).isNotNull())
    joined = timed.join(marks, batch, "left")
    late = F.coalesce(window_end(event_time, size) <= F.col("watermark"), F.lit(False))
    return joined.where(~late).drop("watermark")


def final_watermark(event_time: str = "event_timestamp", delay: str = "2 minutes") -> Column:
    """Aggregate: the watermark after the last batch (greatest event time minus the delay)."""
    return F.timestamp_micros(F.unix_micros(F.max(event_time)) - F.lit(interval_micros(delay)))


def watermark_drop_profile(events: DataFrame, size: str = "1 minute", delay: str = "2 minutes",
                           batch: str = "processing_timestamp") -> DataFrame:
    """Per UTC event date: timed rows, rows a live windowed count would drop, and the share.

    Rows arrive in the batches named by ``batch``; a row is dropped when its
    window ends at or before the watermark its batch saw. Use it to size the
    lateness bound before changing a live query.
    """
    from eventlens.functions.time import utc_day

    marks = maybe_broadcast(batch_watermarks(events, batch, delay=delay))
    timed = events.where(F.col("event_timestamp").isNotNull()).select(batch, "event_timestamp").join(
        marks, batch, "left")
    late = F.coalesce(window_end("event_timestamp", size) <= F.col("watermark"), F.lit(False))
    return (
        timed.groupBy(utc_day("event_timestamp").alias("event_date"))
        .agg(F.count(F.lit(1)).alias("events"), F.count_if(late).alias("dropped"))
        .withColumn("drop_share", F.round(F.col("dropped") / F.col("events"), 6))
    )


def late_row_reconciliation(events: DataFrame, size: str = "1 minute", delay: str = "2 minutes",
                            batch: str = "processing_timestamp") -> DataFrame:
    """Windows a live count undercounted: full recount, live count and the rows dropped.

    The live count is what a watermarked streaming count kept given each
    row's arrival batch; the full count is the batch recount of every timed
    row. Only windows that differ are returned.
    """
    from eventlens.operators.metrics import minute_event_counts

    full = minute_event_counts(events, size).withColumnRenamed("event_count", "full_count")
    live = minute_event_counts(kept_by_watermark(events, batch, size, delay=delay), size) \
        .select(F.col("window_start").alias("_ws"), F.col("event_type").alias("_et"),
                F.col("event_count").alias("live_count"))
    cond = (full["window_start"] == live["_ws"]) & full["event_type"].eqNullSafe(live["_et"])
    out = full.join(live, cond, "left").select(
        "window_start", "window_end", "event_type", "full_count",
        F.coalesce(F.col("live_count"), F.lit(0)).cast("long").alias("live_count"),
    )
    return out.withColumn("dropped", F.col("full_count") - F.col("live_count")).where(F.col("dropped") > 0)
