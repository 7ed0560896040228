"""Per-row running sums over a stream: per-key totals carried from batch to batch.

``running_sum_by_batch`` (the default form) keeps the totals as a versioned
table: each micro-batch gets one carry row per key with the totals of the
previous version, ahead of its own rows, and one blocked ordered scan
(``tidepool.operators.ordered``) adds the running sums -- JVM-side, with a
hot key spread over many tasks.  The new totals (a partial aggregate per key)
are written as the next version, so a batch replayed after a failure reads
the same previous version and rewrites the same output.

``running_sum_stream`` is the form with idle expiry in event time.  Spark refuses ordered window functions on streams, and a streaming ``groupBy``
emits one row per key per batch.  A running sum that emits one row per input
row therefore keeps per-key state: ``applyInPandasWithState`` hands each key's
rows of a micro-batch to a Python function as Arrow batches together with the
key's state (total so far, count of non-null values, last event time); the
function sorts the rows by the order column, adds the carried total and
returns every row.  State lives in the state store under the checkpoint, so a
restart resumes where the last committed batch ended and re-emits nothing.

Batch size bounds the rows one key holds in a task at a time; set
``maxFilesPerTrigger`` / ``maxOffsetsPerTrigger`` on the source accordingly.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidepool.operators.ordered import ordered_scan, range_block
from tidepool.streaming.sinks import run_until_done

STATE_SCHEMA = "total long, n long, last_ms long"


def running_sum_by_batch(
    source: DataFrame,
    key: str,
    value: str,
    order: str,
    out_cols: list[str],
    out: str,
    state: str,
    checkpoint: str,
    peers: bool = True,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Write ``out_cols`` plus ``running_sum`` for every row of the stream to ``out/batch_id=N``.

    Rows of a micro-batch must come after those of earlier batches in
    ``order`` (a non-null column); within a batch they are ordered by it,
    with peers sharing one result when ``peers``.  ``value`` is an integer
    column; ``running_sum`` is NULL while a key has seen no non-null value.
    Totals per key live in ``state/batch_id=N``, one row per key.
    """
    data_cols = list(dict.fromkeys([key, order, *out_cols]))

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(
            *data_cols, F.lit(1).alias("_c"), F.col(value).cast("bigint").alias("_s"),
            F.col(value).isNotNull().cast("bigint").alias("_n"),
        )
        prev = None
        if batch_id > 0:
            prev = spark.read.parquet(f"{state}/batch_id={batch_id - 1}")  # fails if a version is missing
        if prev is not None:
            # Carry rows sort before every row of their key (_c = 0, block -2) and hold
            # the key's total so far, NULL while it has seen no non-null value.
            carry = prev.select(
                key, F.lit(0).alias("_c"), F.when(F.col("n") > 0, F.col("total")).alias("_s"), F.col("n").alias("_n"),
            )
            rows = rows.unionByName(carry, allowMissingColumns=True)
        rows = rows.persist()
        try:
            block = F.when(F.col("_c") == 0, F.lit(-2).cast("bigint")).otherwise(range_block(rows, F.col(order)))
            scanned = ordered_scan(
                rows.withColumn("_o", F.coalesce(F.col(order), F.lit(0))), key, ["_c", "_o"], block,
                sums={"running_sum": "_s"}, peers=peers,
            )
            scanned.where(F.col("_c") == 1).select(*out_cols, "running_sum").write.mode("overwrite").parquet(
                f"{out}/batch_id={batch_id}"
            )
            totals = rows.groupBy(key).agg(
                F.coalesce(F.sum("_s"), F.lit(0)).cast("bigint").alias("total"), F.sum("_n").cast("bigint").alias("n")
            )
            totals.write.mode("overwrite").parquet(f"{state}/batch_id={batch_id}")
        finally:
            rows.unpersist()

    writer = source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(step)
    return run_until_done(writer, trigger_interval)


def running_sum_stream(
    df: DataFrame,
    key: str,
    value: str,
    order: str,
    out_schema: str,
    out_cols: list[str],
    peers: bool = True,
    expire_after_ms: int | None = None,
    event_time: str | None = None,
) -> DataFrame:
    """Stream of ``out_cols`` (which include ``running_sum``), one row per input row.

    ``value`` must be an integer column.  With ``expire_after_ms`` and an
    ``event_time`` column (epoch milliseconds) a key whose previous update is
    older than that, in event time, starts again from zero; idle keys are also
    dropped from the state store once the watermark passes their expiry.
    """

    # Defined here so the per-key function ships to Python workers by value.
    def _running(pdf: pd.DataFrame, start_total: int, start_n: int, segment: pd.Series | None):
        """Add running_sum to rows sorted by order; a new segment restarts from zero."""
        v = pdf[value]
        filled = v.fillna(0).astype("int64")
        seen = v.notna().astype("int64")
        if segment is None:
            step_sum = filled.cumsum() + start_total
            step_n = seen.cumsum() + start_n
        else:
            first = (segment == 0).astype("int64")
            step_sum = filled.groupby(segment).cumsum() + first * start_total
            step_n = seen.groupby(segment).cumsum() + first * start_n
        if peers:
            last_of_peer = ~pdf[order].duplicated(keep="last")
            step_sum = step_sum.where(last_of_peer).bfill()
            step_n = step_n.where(last_of_peer).bfill()
        running = step_sum.where(step_n > 0).astype("Int64")
        return pdf.assign(running_sum=running), int(step_sum.iloc[-1]), int(step_n.iloc[-1])

    def step(keys, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        total, n, last_ms = state.get if state.exists else (0, 0, None)
        frames = [b for b in batches if len(b)]
        if not frames:
            return
        pdf = pd.concat(frames, ignore_index=True).sort_values(order, kind="stable", ignore_index=True)
        if expire_after_ms is not None and event_time is not None:
            t = pdf[event_time].astype("int64")
            prev = t.shift(1)
            if last_ms is not None:
                prev.iloc[0] = last_ms
            segment = ((t - prev) > expire_after_ms).cumsum()
            out, total, n = _running(pdf, total, n, segment)
            last_ms = int(t.max())
            state.update((total, n, last_ms))
            state.setTimeoutTimestamp(last_ms + expire_after_ms)
        else:
            out, total, n = _running(pdf, total, n, None)
            state.update((total, n, None))
        yield out[out_cols]

    timeout = GroupStateTimeout.EventTimeTimeout if expire_after_ms is not None else GroupStateTimeout.NoTimeout
    return df.groupBy(key).applyInPandasWithState(step, out_schema, STATE_SCHEMA, "append", timeout)
