"""Time columns: epoch milliseconds, UTC wall-clock times and tumbling windows.

Event times arrive as epoch milliseconds (``BIGINT``) or as ``TIMESTAMP_NTZ``
wall-clock times in UTC.  The helpers below convert between the two with
``timestampadd`` / ``timestampdiff`` on ``TIMESTAMP_NTZ`` so that results do
not depend on the session time zone, and they stay JVM-side expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def epoch() -> Column:
    """The epoch as a ``TIMESTAMP_NTZ`` literal."""
    return F.expr(_EPOCH)


def utc_from_epoch_ms(ms: Column | str) -> Column:
    """Epoch milliseconds to a UTC wall-clock ``TIMESTAMP_NTZ`` (NULL stays NULL)."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    return F.timestamp_add("MILLISECOND", ms, F.expr(_EPOCH))


def epoch_ms_of(ts: Column | str) -> Column:
    """A ``TIMESTAMP_NTZ`` in UTC as epoch milliseconds (floor)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), ts) / 1000).cast("bigint")


def epoch_us_of(ts: Column | str) -> Column:
    """A ``TIMESTAMP_NTZ`` in UTC as epoch microseconds."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), ts)


def tumble_start_ms(ms: Column | str, size_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``size_ms`` holding ``ms``."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    return ms - F.pmod(ms, F.lit(size_ms))


def tumble_bounds(ms: Column | str, size_ms: int) -> tuple[Column, Column]:
    """(start, end) of the tumbling window holding ``ms`` as UTC wall-clock times."""
    start = tumble_start_ms(ms, size_ms)
    return utc_from_epoch_ms(start), utc_from_epoch_ms(start + F.lit(size_ms))


def truncate_hour(ts: Column | str) -> Column:
    """Round a ``TIMESTAMP_NTZ`` down to the hour, keeping ``TIMESTAMP_NTZ``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_trunc("hour", ts).cast("timestamp_ntz")


def day_string(ts: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """Format a wall-clock timestamp as a day string."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(ts, fmt)


def utc_now() -> Column:
    """The processing time as a UTC wall-clock ``TIMESTAMP_NTZ``.

    ``current_timestamp`` is fixed per query (per micro-batch on a stream);
    it is shifted from the session zone to UTC so the value is a UTC wall clock.
    """
    return F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
