"""Near-real-time scoring of closed metric buckets.

Spark rejects ``OVER`` windows on streams, so the rolling baseline is kept as
per-series state: the last hourly points (null for hours with no data). Each
arriving bucket is scored against the ``lookback`` points before it, exactly as
the batch z-score detector scores it, and then joins the state. Twice
``lookback`` points are kept, so that late and corrected buckets find their
baseline too; state stays bounded however long the stream runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventlens.operators.series import LOOKBACK, MIN_BASELINE, Z_THRESHOLD
from eventlens.session import ship_package

HOUR_US = 3_600_000_000

OUTPUT_SCHEMA = (
    "metric string, segment string, bucket timestamp, value double, baseline_mean double, "
    "baseline_sd double, z double"
)
STATE_SCHEMA = "last_us long, history array<double>"


def _round6(x: float) -> float:
    """Round half up at 6 places on the shortest decimal text, as Spark's ``round`` does."""
    return float(Decimal(repr(float(x))).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP))


def score_point(history: list, value, lookback: int = LOOKBACK, min_baseline: int = MIN_BASELINE,
                threshold: float = Z_THRESHOLD):
    """Score one point against the previous points; ``None`` when it is not flagged."""
    base = [v for v in history[-lookback:] if v is not None and not np.isnan(v)]
    if value is None or np.isnan(value) or len(base) < min_baseline:
        return None
    if min(base) == max(base):  # rounding would give a constant baseline a small deviation
        return (base[0], 0.0, None) if value != base[0] else None
    mean = float(np.mean(base))
    sd = float(np.std(base, ddof=1))
    z = _round6((value - mean) / sd)
    return (mean, sd, z) if abs(z) > threshold else None


def _score_series(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState,
                  lookback: int = LOOKBACK) -> Iterator[pd.DataFrame]:
    last_us, history = (state.get[0], list(state.get[1])) if state.exists else (None, [])
    rows = pd.concat(list(batches)).sort_values("bucket")
    kept = 2 * lookback
    out = []
    for bucket, value in zip(rows["bucket"], rows["value"]):
        us = int(pd.Timestamp(bucket).value // 1000)
        v = None if pd.isna(value) else float(value)
        if last_us is None or us > last_us:
            missing = 0 if last_us is None else min((us - last_us) // HOUR_US - 1, kept)
            history = (history + [None] * int(missing))[-kept:] + [v]
            last_us, at = us, len(history) - 1
        else:  # late or corrected
            at = len(history) - 1 - (last_us - us) // HOUR_US
            if at < 0 and len(history) - at <= kept:
                history, at = [None] * -at + history, 0
            if at >= 0:
                history[at] = v
            if at < lookback and len(history) >= kept:
                out.append((key[0], key[1], bucket, v, None, None, None))
                continue
        scored = score_point(history[:at], v, lookback)
        if scored is not None:
            out.append((key[0], key[1], bucket, v, *scored))
        history = history[-kept:]
    state.update((last_us, history))
    yield pd.DataFrame(out, columns=["metric", "segment", "bucket", "value", "baseline_mean", "baseline_sd", "z"])


def zscore_stream(closed_buckets: DataFrame) -> DataFrame:
    """Flag closed buckets more than three deviations from their previous 24 hours.

    Input: one row per closed (metric, segment, bucket) with its final value.
    Output: the flagged points (append). A bucket that comes late, or again
    with another value, is scored against the points before it. One so late
    that these are no longer kept comes out unscored, with a null baseline,
    for the batch detector to judge; points after it aren't scored again.
    """
    ship_package(closed_buckets.sparkSession)
    return closed_buckets.groupBy("metric", "segment").applyInPandasWithState(
        _score_series, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
