"""Hourly count series of any key, without a row per key and hour.

Most products have no events in most hours. A series keeps a row for each hour
with events, which also says how many empty hours follow it. Rolling figures are
taken over hours, not rows, so they read empty hours as zeros; and empty hours
become rows only where a detector may have something to say about them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.schema import EVENT_TYPES
from eventlens.functions.time import MICROS_PER_HOUR, utc_hour


def count_runs(events: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per key and UTC hour with events, and the run of empty hours behind each.

    All series span the hours from the first to the last with an event of any
    key. ``at`` counts hours from the first one, ``event_count`` the hour's
    rows, ``quiet`` the empty hours up to the next row or the end. Rows with a
    null key or event time don't count.
    """
    known = F.col("event_timestamp").isNotNull()
    for key in keys:
        known &= F.col(key).isNotNull()
    counts = events.where(known).groupBy(*keys, utc_hour("event_timestamp").alias("hour")).agg(F.count(F.lit(1)).alias("event_count"))
    first, last = counts.agg(F.unix_micros(F.min("hour")), F.unix_micros(F.max("hour"))).first()
    hours = ((F.unix_micros("hour") - F.lit(first or 0)) / MICROS_PER_HOUR).cast("long")
    end = ((last or 0) - (first or 0)) // MICROS_PER_HOUR + 1
    following = F.lead("at", 1, end).over(Window.partitionBy(*keys).orderBy("at"))
    return counts.withColumn("at", hours).withColumn("quiet", following - F.col("at") - 1)


def with_empty_hours(runs: DataFrame, most: int | Column | None = None) -> DataFrame:
    """The runs with their empty hours as rows of count 0; of each run only the first ``most``.

    Hours before a series' first event stay left out.
    """
    shown = F.col("quiet") if most is None else F.least("quiet", most if isinstance(most, Column) else F.lit(most))
    step = F.explode(F.sequence(F.lit(0).cast("long"), shown))
    rows = runs.withColumn("_step", step)
    return rows.withColumns({
        "at": F.col("at") + F.col("_step"),
        "hour": F.timestamp_micros(F.unix_micros("hour") + F.col("_step") * MICROS_PER_HOUR),
        "event_count": F.when(F.col("_step") == 0, F.col("event_count")).otherwise(0),
    }).drop("_step", "quiet")


def hourly_count_anomalies(events: DataFrame, keys: list[str], lookback: int = 24, least: int = 12,
                           threshold: float = 3.0) -> DataFrame:
    """Hours in which a key drew unusually many or few events, silent hours included.

    An hour is held against its previous ``lookback`` hours, or as many as there
    are, but not fewer than ``least``. ``z`` is its distance from their mean in
    sample deviations, of which one counts as an event at least.
    """
    before = Window.partitionBy(*keys).orderBy("at").rangeBetween(-lookback, -1)
    within = Window.partitionBy(*keys).orderBy("at").rangeBetween(1 - lookback, 0)
    runs = count_runs(events, keys)
    # Silence stands out only after more than threshold events an hour, and for as long as some of them are in view.
    busy = F.sum("event_count").over(within) > threshold * least
    rows = with_empty_hours(runs.withColumn("_busy", busy), F.when(F.col("_busy"), lookback).otherwise(0))
    n = F.least(F.lit(lookback), F.col("at"))
    total, squares = (F.coalesce(F.sum(c).over(before), F.lit(0)) for c in (F.col("event_count"), F.col("event_count") * F.col("event_count")))
    judged = rows.select(*keys, "hour", "event_count", n.alias("n"), total.alias("total"), squares.alias("squares")).where(F.col("n") >= least)
    mean = F.col("total") / F.col("n")
    deviation = F.sqrt((F.col("n") * F.col("squares") - F.col("total") * F.col("total")) / (F.col("n") * (F.col("n") - 1)))
    z = F.round((F.col("event_count") - mean) / F.greatest(deviation, F.lit(1.0)), 6)
    return judged.select(*keys, "hour", "event_count", mean.alias("baseline_mean"), z.alias("z")).where(F.abs("z") > threshold)


def product_hourly_anomalies(events: DataFrame) -> DataFrame:
    """Unusual hours of every product and known event type."""
    return hourly_count_anomalies(events.where(F.col("event_type").isin(*EVENT_TYPES)), ["product_id", "event_type"])
