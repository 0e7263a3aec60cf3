"""Time parsing and UTC bucketing that does not depend on the session zone.

Buckets are computed on epoch microseconds, so an hour or a day is a UTC hour
or day whatever ``spark.sql.session.timeZone`` says.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# ISO-8601 date and time: T or space, optional fraction, Z or +hh:mm or none.
ISO_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?\z"
)
_ZONE_PATTERN = r"(Z|[+-]\d{2}:\d{2})\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_timestamp(text) -> Column:
    """ISO-8601 text to a timestamp; null when the text is not of that form.

    A time with no zone is read as UTC. ``try_cast`` keeps impossible dates
    (month 13, hour 99) null instead of failing under ANSI mode.
    """
    t = _col(text)
    zoned = F.when(t.rlike(_ZONE_PATTERN), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_TIMESTAMP_PATTERN), zoned.try_cast("timestamp"))


def utc_bucket(ts, micros: int) -> Column:
    """Start of the fixed-size UTC bucket holding ``ts`` (aligned to the epoch)."""
    m = F.unix_micros(_col(ts))
    return F.timestamp_micros(m - F.pmod(m, F.lit(micros)))


def utc_hour(ts) -> Column:
    """The UTC hour holding ``ts``."""
    return utc_bucket(ts, MICROS_PER_HOUR)


def utc_day(ts) -> Column:
    """The UTC calendar date of ``ts``."""
    m = F.unix_micros(_col(ts))
    days = ((m - F.pmod(m, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def seconds_between(start, end) -> Column:
    """``end - start`` in seconds, with microsecond precision, as a double."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(float(MICROS_PER_SECOND))


def iso_utc_text(ts, fraction: bool = True) -> Column:
    """A timestamp as UTC ISO text ending in ``Z``, independent of the session zone."""
    pattern = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS" if fraction else "yyyy-MM-dd'T'HH:mm:ss"
    return F.concat(F.date_format(F.to_utc_timestamp(_col(ts), F.current_timezone()), pattern), F.lit("Z"))
