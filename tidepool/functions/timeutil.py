"""Time helpers that give the same answer whatever the session time zone is.

All truncation is done on epoch numbers, never through the session's local
wall clock, so an hour is always a UTC hour.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_wallclock_to_instant(ntz: Column) -> Column:
    """A ``TIMESTAMP_NTZ`` holding UTC wall-clock time, as a ``TIMESTAMP`` instant."""
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), ntz).cast("timestamp")


def instant_to_utc_wallclock(ts: Column) -> Column:
    """A ``TIMESTAMP`` instant as UTC wall-clock ``TIMESTAMP_NTZ``."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))


def floor_instant(ts: Column, seconds: int) -> Column:
    """Instant truncated to a multiple of ``seconds`` since the epoch (an UTC hour for 3600)."""
    micros = F.unix_micros(ts)
    step = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, step))


def hour_of(ts: Column) -> Column:
    return floor_instant(ts, 3600)


def hour_of_ms(ms: Column) -> Column:
    """Epoch milliseconds truncated to the UTC hour, as TIMESTAMP."""
    return F.timestamp_seconds(F.floor(ms / F.lit(3_600_000)) * F.lit(3600))


def epoch_ms(ts: Column) -> Column:
    return F.unix_millis(ts)
