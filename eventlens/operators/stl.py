"""Seasonal-trend decomposition by Loess (STL; Cleveland et al., 1990) of many series at once.

On an even grid a Loess fit is a weighted sum of the nearest values, with
weights that depend on their places alone. They are worked out once, and a whole
block of series is smoothed with them at a time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import utc_day
from eventlens.session import ship_package

DAILY_SERIES = "product_id string, first_day date, counts array<bigint>"
DEMAND_ANOMALIES = "product_id string, day date, events bigint, trend double, season double, residual double"


@lru_cache(maxsize=64)
def loess_matrix(n: int, span: int, beyond: int = 0) -> np.ndarray:
    """Weights of ``n`` values in local linear fits at each of their places, and ``beyond`` more on both sides.

    A fit weighs the ``span`` nearest points by the tricube of their distance
    over that of the farthest. With fewer points than that, the farthest
    distance counts as longer in proportion.
    """
    places = np.arange(n, dtype=float)
    at = np.arange(-beyond, n + beyond, dtype=float)[:, None]
    distance = np.abs(places - at)
    reach = np.sort(distance, axis=1)[:, [min(span, n) - 1]] * max(1.0, span / n)
    weights = np.clip(1 - (distance / np.maximum(reach, 1e-9)) ** 3, 0, None) ** 3
    weights /= weights.sum(axis=1, keepdims=True)
    mean = weights @ places[:, None]
    spread = (weights * (places - mean) ** 2).sum(axis=1, keepdims=True)
    slope = np.divide(at - mean, spread, out=np.zeros_like(spread), where=spread > 1e-12)
    return weights * (1 + slope * (places - mean))


def smooth(rows: np.ndarray, span: int, beyond: int = 0) -> np.ndarray:
    """Local linear fits of every row at all its places, and ``beyond`` more on both sides."""
    n, half = rows.shape[1], span // 2
    if n <= span:
        return rows @ loess_matrix(n, span, beyond).T
    weights = loess_matrix(span, span, beyond)  # also those of the ends of longer rows; between them all are alike
    inner = np.zeros((len(rows), n - 2 * half))
    for k, weight in enumerate(weights[beyond + half]):
        inner += weight * rows[:, k : k + inner.shape[1]]
    ends = half + beyond
    return np.hstack([rows[:, :span] @ weights[:ends].T, inner, rows[:, -span:] @ weights[-ends:].T])


def _moving_mean(rows: np.ndarray, width: int) -> np.ndarray:
    total = np.cumsum(np.pad(rows, ((0, 0), (1, 0))), axis=1)
    return (total[:, width:] - total[:, :-width]) / width


def decompose(series: np.ndarray, period: int, seasonal: int, trend: int, low_pass: int, passes: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Trend and season of every row of ``series``, an even series without gaps.

    ``seasonal``, ``trend`` and ``low_pass`` are the spans of the three fits.
    There are no robustness passes. A row needs two full periods.
    """
    n = series.shape[1]
    trends = np.zeros_like(series, dtype=float)
    cycles = np.empty((len(series), n + 2 * period))
    for _ in range(passes):
        rest = series - trends
        for phase in range(period):
            part = rest[:, phase::period]  # smoothed, with one more value on both sides
            cycles[:, phase::period] = smooth(part, seasonal, 1)
        level = _moving_mean(_moving_mean(_moving_mean(cycles, period), period), 3)
        seasons = cycles[:, period:-period] - smooth(level, low_pass)
        trends = smooth(series - seasons, trend)
    return trends, seasons


def daily_series(events: DataFrame) -> DataFrame:
    """Each product's events per UTC day, 0 when none, from the first day of any product to the last.

    One row per product; its length is bounded by the days that the table spans.
    """
    ship_package(events.sparkSession)
    days = events.where(F.col("product_id").isNotNull() & F.col("event_timestamp").isNotNull()).groupBy(
        "product_id", utc_day("event_timestamp").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    first, last = days.agg(F.min("day"), F.max("day")).first()
    length = (last - first).days + 1 if first else 0
    seen = days.select("product_id", F.struct(F.datediff("day", F.lit(first).cast("date")).alias("day"), "n").alias("seen"))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = batch.column(1)
            day, n = seen.flatten().flatten()
            counts = np.zeros((len(batch), length), np.int64)
            counts[np.repeat(np.arange(len(batch)), seen.value_lengths()), day] = n
            offsets = pa.array(np.arange(len(batch) + 1) * length, pa.int32())
            columns = [batch.column(0), pa.array([first] * len(batch), pa.date32()), pa.ListArray.from_arrays(offsets, pa.array(counts.ravel()))]
            yield pa.RecordBatch.from_arrays(columns, ["product_id", "first_day", "counts"])

    return seen.groupBy("product_id").agg(F.collect_list("seen").alias("seen")).mapInArrow(fill, DAILY_SERIES)


def demand_anomalies(series: DataFrame, period: int = 7, seasonal: int = 7, trend: int = 15, low_pass: int = 7, threshold: float = 3.0) -> DataFrame:
    """Days on which a product's count is far from its trend and season.

    ``series`` is a table of :func:`daily_series`. A day is reported if its
    residual exceeds ``threshold`` sample deviations of its series' residuals.
    Series under two periods give no rows.
    """
    ship_package(series.sparkSession)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = batch.column(2)
            n = counts[0].values if len(batch) else []
            if len(n) < 2 * period:
                continue
            values = counts.flatten().to_numpy().reshape(len(batch), len(n))
            trends, seasons = decompose(values, period, seasonal, trend, low_pass)
            rest = values - trends - seasons
            rest[np.abs(rest) < 1e-9 * values.max()] = 0.0  # a perfect fit leaves rounding alone
            row, at = (np.abs(rest) > threshold * rest.std(axis=1, ddof=1, keepdims=True)).nonzero()
            first = batch.column(1)[0].as_py()
            columns = [
                batch.column(0).take(pa.array(row)), pa.array([first + dt.timedelta(days=int(i)) for i in at], pa.date32()),
                pa.array(values[row, at]), *[pa.array(part[row, at]) for part in (trends, seasons, rest)],
            ]
            yield pa.RecordBatch.from_arrays(columns, ["product_id", "day", "events", "trend", "season", "residual"])

    rows = series.mapInArrow(judge, DEMAND_ANOMALIES)
    return rows.withColumns({part: F.round(part, 6) for part in ("trend", "season", "residual")})
