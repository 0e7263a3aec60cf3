"""Ordered conversion funnels.

Step 1 is a key's earliest event of the first type; each later step is the
key's earliest event of its type strictly after the previous step, optionally
no later than step 1 plus ``within``.

A key's events are cut into slices of time. Each slice is summed up on its own:
for every number of steps that a key may enter it with, the times of the steps
it then takes there. Such summaries follow on each other, so a key's way through
the funnel is put together from one row per slice, and a key with a large share
of all events is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.agg import ratio
from eventlens.functions.time import MICROS_PER_HOUR
from eventlens.operators.sessions import interval_micros

FUNNEL_STEPS = ("product_view", "add_to_cart", "checkout_start", "purchase")


def funnel_slices(events: DataFrame, key: str = "user_id", steps=FUNNEL_STEPS, by: str | None = None,
                  slice_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """One row per key and time slice: ``ways``, and with ``by`` the slice's first step-1 row.

    ``ways[k]`` has the times of the steps that a key takes in the slice if it
    enters with ``k`` steps behind it.
    """
    at = F.unix_micros("event_timestamp")
    rows = events.where(
        F.col(key).isNotNull() & F.col("event_timestamp").isNotNull() & F.col("event_type").isin(*steps)
    ).select(key, "event_type", at.alias("_at"), (at - F.pmod(at, F.lit(slice_micros))).alias("_slice"),
             *([F.col("event_id").alias("_id"), F.col(by).alias("_by")] if by else []))
    in_slice = Window.partitionBy(key, "_slice")
    # _k_j: when a key that enters with k steps takes step j here. Each step waits for the one before.
    for distance in range(len(steps)):
        times = {}
        for k in range(len(steps) - distance):
            fits = F.col("event_type") == steps[k + distance]
            if distance:
                fits &= F.col("_at") > F.col(f"_{k}_{k + distance - 1}")
            times[f"_{k}_{k + distance}"] = F.min(F.when(fits, F.col("_at"))).over(in_slice)
        rows = rows.withColumns(times)
    ways = [F.array_compact(F.array(*[F.first(f"_{k}_{j}") for j in range(k, len(steps))])) for k in range(len(steps))]
    order = F.struct("_at", F.col("_id").isNull().alias("no_id"), "_id", F.col("_by").isNull().alias("no_by"), "_by") if by else None
    firsts = [F.min(F.when(F.col("event_type") == steps[0], order)).alias("first")] if by else []
    return rows.groupBy(key, "_slice").agg(F.array(*ways).alias("ways"), *firsts).withColumnRenamed("_slice", "slice")


def funnel_progress(slices: DataFrame, key: str = "user_id", within: str | None = None) -> DataFrame:
    """Per key, the times of the steps it reached, in order (``steps``, epoch microseconds).

    A key has at most one row per slice, so what is put together here is
    bounded by the time that its events span, not by their number.
    """
    by = [F.min("first")["_by"].alias("by")] if "first" in slices.columns else []
    in_order = F.array_sort(F.collect_list(F.struct("slice", "ways")))

    def follow(taken, part):
        return F.when(F.size(taken) < F.size(part["ways"]), F.concat(taken, F.get(part["ways"], F.size(taken)))).otherwise(taken)

    steps = F.aggregate("_slices", F.array().cast("array<bigint>"), follow)
    progress = slices.groupBy(key).agg(in_order.alias("_slices"), *by).withColumn("steps", steps).drop("_slices")
    if within:
        last = F.get("steps", F.lit(0)) + interval_micros(within)
        progress = progress.withColumn("steps", F.filter("steps", lambda at: at <= last))
    return progress


def conversion_funnel(events: DataFrame, key: str = "user_id", steps=FUNNEL_STEPS,
                      within: str | None = None, by: str | None = None) -> DataFrame:
    """Keys reaching each step, with rates from the previous and first steps.

    Every step gets a row, even when nobody reached it; with ``by`` there is a
    row per step for each ``by`` value that has step-1 keys.
    """
    progress = funnel_progress(funnel_slices(events, key, steps, by), key, within)
    reached = [F.count_if(F.size("steps") >= n).alias(f"_{n}") for n in range(1, len(steps) + 1)]
    totals = progress.where(F.size("steps") > 0).groupBy(*["by"] if by else []).agg(*reached)
    rows = F.array(*[
        F.struct(
            F.lit(n).alias("step"), F.lit(step).alias("event_type"), F.col(f"_{n}").alias("reached"),
            (ratio(f"_{n}", f"_{n - 1}") if n > 1 else F.lit(None).cast("double")).alias("rate_from_previous"),
            ratio(f"_{n}", "_1").alias("rate_from_first"),
        )
        for n, step in enumerate(steps, 1)
    ])
    return totals.select(*[F.col("by").alias(by)] if by else [], F.inline(rows))
