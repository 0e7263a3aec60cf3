"""Aggregate helpers with the shop's money and ratio conventions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def money_sum(c, zero_when_empty: bool = True) -> Column:
    """Exact sum of a money column to cents, as ``decimal(18,2)``.

    Summing decimals instead of doubles keeps totals exact and independent of
    the order rows arrive in, so reruns and partitionings agree. An amount too
    large for the type counts as missing and doesn't stop the job.
    """
    col = F.col(c) if isinstance(c, str) else c
    total = F.sum(col.try_cast(MONEY)).try_cast(MONEY)
    return F.coalesce(total, F.lit(0).cast(MONEY)) if zero_when_empty else total


def ratio(numerator, denominator, scale: int = 6) -> Column:
    """``numerator / denominator`` rounded; null on a zero or null denominator."""
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.round(F.try_divide(n.cast("double"), d.cast("double")), scale)
