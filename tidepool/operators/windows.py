"""Event-time windows: tumbling, sliding and session windows.

Tumbling and sliding windows use Spark's ``window`` (aligned to the epoch,
start inclusive, end exclusive) under a ``groupBy``, so counting is a partial
plus final hash aggregate in batch and a state-store aggregate in streaming.
With ``delay`` the frame gets an event-time watermark, which append mode needs
to close windows and which bounds the state kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _flatten(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *[c for c in df.columns if c != "window"],
    )


def tumbling_count(
    df: DataFrame, ts: str, size: str, keys, delay: str | None = None, out: str = "n"
) -> DataFrame:
    """Rows per (tumbling window of ``size``, keys): window_start, window_end, keys..., n."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    if delay is not None:
        df = df.withWatermark(ts, delay)
    agg = df.groupBy(F.window(ts, size), *keys).agg(F.count(F.lit(1)).alias(out))
    return _flatten(agg)


def sliding_count(df: DataFrame, ts: str, size: str, slide: str, keys, out: str = "n") -> DataFrame:
    """Rows per (sliding window, keys); each row counts in size / slide windows."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    agg = df.groupBy(F.window(ts, size, slide), *keys).agg(F.count(F.lit(1)).alias(out))
    return _flatten(agg)
