"""Operators over raw change-event topic records (Kafka record columns + JSON value).

``decoded`` / ``parsed`` add the derived columns every analysis shares; the
value is decoded and parsed once per record and the parse result is reused by
every later expression.  The rest are analyses expressed as DataFrame plans:
hash aggregates with map-side combining for per-key results, and the blocked
ordered operators of ``tidepool.operators.ordered`` wherever an order within a
key matters, so the hot key of a topic never lands in one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions import envelope as E
from tidepool.functions.timeutil import hour_of, hour_of_ms
from tidepool.operators.ordered import (
    integer_block,
    neighbours,
    ordered_scan,
    range_block,
    running_count,
    running_max_before,
    time_block,
)
from tidepool.runtime import cut_lineage

POSITION = ["topic", "partition", "offset"]
CHANGE_OPS = ("r", "c", "u", "d")
VERSION_OPS = ("r", "c", "u")
LAST_MS = 253_402_300_799_999  # the end of the year 9999


def decoded(df: DataFrame) -> DataFrame:
    """Add ``value_text``: the value as UTF-8 text with invalid bytes replaced."""
    return df.withColumn("value_text", E.decode_utf8("value"))


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Spread a batch frame over all cores before CPU-heavy work when most of them would stay idle.

    Parsing costs far more than moving the values once, but only where it at least doubles the
    tasks at work; other inputs pass through unchanged, streaming ones too.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() <= cores else df


def _once(value: Column) -> Column:
    """``value`` as a generator output: worked out once per row, however often later filters and columns use it."""
    return F.explode(F.array(value))


def parsed(df: DataFrame, exact: bool = True) -> DataFrame:
    """Add ``value_text``, ``env`` (parsed envelope), ``outcome`` and ``op``.

    Analyses that read only strings and integers need no ``exact`` numbers (see ``parse_envelope``).

    The parse is produced by a one-element ``explode``: a generator output is
    never inlined into later filters, so each value is parsed exactly once even
    when the plan filters on members of the envelope.  So is ``op``, which most
    analyses need several times.
    """
    # An object that names a nested member twice is still one JSON object.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    d = decoded(spread_for_cpu(df)).withColumn("env", _once(E.parse_envelope("value_text", exact)))
    d = d.withColumn("op", _once(E.op_of("env")))
    return d.withColumn("outcome", E.outcome("value", "env", "op")).select(*df.columns, "value_text", "env", "outcome", "op")


def once_per_position(df: DataFrame) -> DataFrame:
    """One row per topic position; repeated deliveries of a position are copies."""
    return df.dropDuplicates(POSITION)


def classify(df: DataFrame) -> DataFrame:
    p = parsed(df)
    return p.select("partition", "offset", "outcome", F.when(F.col("outcome") == E.OK, F.col("op")).alias("op"))


def quarantine(df: DataFrame) -> DataFrame:
    """Records that cannot be relayed, with the reason: ``malformed`` or ``no_op``."""
    p = parsed(df)
    return p.where(F.col("outcome").isin(E.MALFORMED, E.NO_OP)).select(
        "partition", "offset", F.col("outcome").alias("reason"), "value"
    )


def validation_counts(df: DataFrame) -> DataFrame:
    return (
        parsed(df)
        .groupBy("partition", "outcome")
        .agg(F.count(F.lit(1)).alias("n"), F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"))
    )


def keep_ops(df: DataFrame, ops: Iterable[str] = ("r",)) -> DataFrame:
    """Records whose value is one JSON object whose first ``op`` is a string in ``ops``."""
    p = parsed(df.where(F.col("value").isNotNull()))
    return p.where((F.col("outcome") == E.OK) & F.col("op").isin(list(ops)))


def strip_source(df: DataFrame) -> DataFrame:
    p = parsed(df)
    return p.select(
        "partition",
        "offset",
        E.strip_members("env", ("source",)).alias("stripped"),
        F.when(F.col("env").isNotNull(), F.array_contains(F.map_keys("env"), "source")).alias("had_source"),
    )


def extract_field(df: DataFrame, path: str = "after.sex") -> DataFrame:
    p = parsed(df).where(F.col("env").isNotNull())
    return p.select("partition", "offset", E.path_text("env", path).alias("field"))


def sex_of(env: str = "env") -> Column:
    return E.path_text(env, "after.sex")


def count_by_field(df: DataFrame, ops: Iterable[str] = ("r",), path: str = "after.sex", name: str = "sex") -> DataFrame:
    kept = keep_ops(df, ops).withColumn(name, E.path_text("env", path))
    return kept.groupBy(name).agg(F.count(F.lit(1)).alias("n"))


def op_counts_by_hour(df: DataFrame) -> DataFrame:
    ok = parsed(df).where(F.col("outcome") == E.OK)
    ok = ok.select(
        E.table_name("env").alias("table_name"), "op", hour_of_ms(E.ts_ms("env")).alias("hour"), "partition", "offset"
    )
    return ok.groupBy("table_name", "op", "hour").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("partition", "offset").alias("n_positions")
    )


def envelope_shapes(df: DataFrame) -> DataFrame:
    p = parsed(df).where(F.col("env").isNotNull())
    p = p.select(E.member_names("env").alias("members"), E.has_repeated_member("env").alias("_dup"))
    return p.groupBy("members").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("_dup").cast("bigint")).alias("has_duplicate_member")
    )


def duplicate_deliveries(df: DataFrame) -> DataFrame:
    """Groups of equal (partition, key, value) bytes found at two or more offsets."""
    g = df.where(F.col("value").isNotNull()).groupBy("partition", "key", "value").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count_distinct("offset").alias("n_offsets"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return g.where(F.col("n_offsets") >= 2).select(
        "partition", "key", "first_offset", "last_offset", "n_offsets", "n_rows"
    )


def _offset_block(df: DataFrame) -> Column:
    return integer_block(df, "offset")


def late_records(df: DataFrame, delay_seconds: float = 3.0) -> DataFrame:
    """Records behind the largest timestamp of earlier offsets in their partition by more than ``delay``."""
    d = once_per_position(df).select("partition", "offset", "timestamp")
    d = running_max_before(d, "partition", "offset", _offset_block(d), "timestamp", "prior_max")
    late = d.where(F.col("timestamp") < F.col("prior_max") - F.expr(f"make_dt_interval(0, 0, 0, {delay_seconds})"))
    lateness = F.floor((F.unix_micros("prior_max") - F.unix_micros("timestamp")) / F.lit(1000)).cast("bigint")
    return late.select("partition", "offset", "timestamp", lateness.alias("lateness_ms"))


def offset_gaps(df: DataFrame) -> DataFrame:
    """Per topic partition, the offsets missing between its first and last record, and the runs they form."""
    keys = ["topic", "partition"]
    d = once_per_position(df.select(*POSITION))
    d = neighbours(d, keys, "offset", _offset_block(df), ["offset"], prev="_prev")
    missing = F.col("offset") - F.col("_prev.offset") - 1
    gap = F.when(missing > 0, missing)
    return d.groupBy(*keys).agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.count(F.lit(1)).alias("n_positions"),
        F.coalesce(F.sum(gap), F.lit(0)).alias("n_missing"), F.count(gap).alias("n_gaps"),
        F.min(F.when(missing > 0, F.col("_prev.offset") + 1)).alias("first_missing"),
        F.coalesce(F.max(gap), F.lit(0)).alias("largest_gap"),
    )


def tombstone_pairs(df: DataFrame) -> DataFrame:
    """For each tombstone, the previous record of its key in the partition and whether it is a delete."""
    p = parsed(df).select(
        *POSITION, "key", F.col("value").isNull().alias("_tombstone"), E.as_text(E.member("env", "op")).alias("_op_any")
    )
    p = cut_lineage(once_per_position(p), "record-ops")  # the block ranges and the ordered scan read them again
    p = neighbours(p, ["partition", "key"], "offset", _offset_block(p), ["offset", "_op_any"], prev="_prev")
    t = p.where(F.col("_tombstone"))
    prev_op = F.col("_prev._op_any")
    return t.select(
        "partition",
        "offset",
        "key",
        F.col("_prev.offset").alias("prev_offset"),
        prev_op.alias("prev_op"),
        (~prev_op.eqNullSafe(F.lit("d"))).alias("orphan"),
    )


def compacted_view(df: DataFrame) -> DataFrame:
    """Last record per (partition, key); keys whose last record is a tombstone are gone."""
    last = df.groupBy("partition", "key").agg(F.max(F.struct("offset", "value", "timestamp")).alias("w"))
    return last.where(F.col("w.value").isNotNull()).select(
        "partition", "key", F.col("w.offset").alias("offset"), F.col("w.value").alias("value"),
        F.col("w.timestamp").alias("timestamp"),
    )


def dedup(df: DataFrame) -> DataFrame:
    g = df.groupBy(*POSITION).agg(
        F.min(F.struct("key", "value", "timestamp", "timestampType")).alias("c"), F.count(F.lit(1)).alias("n_copies")
    )
    return g.select(
        F.col("c.key").alias("key"), F.col("c.value").alias("value"), "topic", "partition", "offset",
        F.col("c.timestamp").alias("timestamp"), F.col("c.timestampType").alias("timestampType"), "n_copies",
    )


def running_count_by_key(df: DataFrame) -> DataFrame:
    d = once_per_position(df).where(F.col("key").isNotNull()).select("partition", "offset", "key", "timestamp")
    # Block ranges come from the raw rows: one column scan, no second deduplication.
    out = running_count(d, "key", ["timestamp", "partition", "offset"], time_block(df, "timestamp"))
    return out.select("partition", "offset", "key", "running_n")


def top_keys_by_hour(df: DataFrame, k: int = 10, salts: int = 64) -> DataFrame:
    """The ``k`` keys with most records per hour (ties by key bytes), exact.

    Ranking is done in two steps so no hour's keys meet in one task: first the
    top ``k`` within each (hour, hash-salt) group, then the top ``k`` of those
    per hour, at most ``salts * k`` rows.  The global top ``k`` of an hour is
    always among the union of the per-salt tops.
    """
    d = once_per_position(df).where(F.col("key").isNotNull()).withColumn("hour", hour_of(F.col("timestamp")))
    counts = d.groupBy("hour", "key").agg(F.count(F.lit(1)).alias("n"))
    ranking = [F.col("n").desc(), F.col("key").asc()]
    salted = counts.withColumn("_salt", F.pmod(F.xxhash64("key"), F.lit(salts)))
    local = salted.withColumn("_r", F.row_number().over(Window.partitionBy("hour", "_salt").orderBy(*ranking)))
    local = local.where(F.col("_r") <= k)
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("hour").orderBy(*ranking)))
    return ranked.where(F.col("rank") <= k).select("hour", F.col("rank").cast("int"), "key", "n")


def distinct_keys_by_hour(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    d = df.withColumn("hour", hour_of(F.col("timestamp")))
    return d.groupBy("hour").agg(
        F.count(F.lit(1)).alias("n_records"), F.approx_count_distinct("key", rsd).alias("approx_keys")
    )


def heavy_keys(df: DataFrame, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of all non-null-key records, with their counts.

    Counts are exact (a hash aggregate with map-side combining); the total is
    one scalar aggregate.
    """
    d = df.where(F.col("key").isNotNull())
    total = d.agg(F.count(F.lit(1))).first()[0]
    counts = d.groupBy("key").agg(F.count(F.lit(1)).alias("approx_n"))
    return counts.where(F.col("approx_n") >= F.lit(share * total)).select(
        "key", "approx_n", (F.col("approx_n") / F.lit(float(max(total, 1)))).alias("share_est")
    )


def value_size_quantiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    d = df.where(F.col("value").isNotNull()).withColumn("size", F.octet_length("value").cast("bigint"))
    q = d.groupBy("partition").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy).alias("q"),
        F.max("size").alias("max_size"),
    )
    return q.select("partition", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"), "max_size")


def key_sessions(df: DataFrame, gap_seconds: int = 600) -> DataFrame:
    """Sessions per key: a new one starts at a record ``gap`` or more after the previous record.

    Equal to ``session_window`` semantics over the whole input in time order,
    computed with blocked ordered operators so a hot key is spread out.
    """
    order = ["timestamp", "partition", "offset"]
    d = once_per_position(df).where(F.col("key").isNotNull()).select("key", "partition", "offset", "timestamp")
    blk = time_block(df, "timestamp")
    d = neighbours(d, "key", order, blk, ["timestamp"], prev="_prev")
    gap = F.expr(f"make_dt_interval(0, 0, 0, {gap_seconds})")
    starts = F.col("_prev").isNull() | (F.col("timestamp") >= F.col("_prev.timestamp") + gap)
    d = d.withColumn("_start_ts", F.when(starts, F.col("timestamp"))).drop("_prev")
    d = cut_lineage(d, "session-starts")
    d = running_max_before(d, "key", order, blk, "_start_ts", "_prior_start")
    d = d.withColumn("session_start", F.coalesce(F.col("_start_ts"), F.col("_prior_start")))
    return d.groupBy("key", "session_start").agg(
        (F.max("timestamp") + gap).alias("session_end"), F.count(F.lit(1)).alias("n")
    )


def event_lag_stats(df: DataFrame) -> DataFrame:
    p = parsed(df.where(F.col("value").isNotNull())).where(F.col("outcome") == E.OK)
    p = p.select(*POSITION, "timestamp", "env", E.ts_ms("env").alias("_ts_ms")).where(F.col("_ts_ms").isNotNull())
    p = once_per_position(p.select(*POSITION, "timestamp", "_ts_ms", E.table_name("env").alias("_table")))
    p = p.select(
        F.col("_table").alias("table_name"),
        hour_of_ms(F.col("_ts_ms")).alias("hour"),
        (F.unix_millis("timestamp") - F.col("_ts_ms")).alias("delay_ms"),
    )
    return p.groupBy("table_name", "hour").agg(
        F.count(F.lit(1)).alias("n"), F.min("delay_ms").alias("min_delay_ms"), F.max("delay_ms").alias("max_delay_ms"),
        F.avg("delay_ms").alias("avg_delay_ms"),
    )


def key_value_mismatch(df: DataFrame) -> DataFrame:
    p = parsed(df.where(F.col("value").isNotNull()))
    key_env = E.parse_envelope(E.decode_utf8("key"))
    key_id = E.as_bigint(E.member(key_env, "id"))
    value_id = F.when(
        F.col("outcome") == E.OK,
        F.coalesce(E.as_bigint(E.path_variant("env", "after.id")), E.as_bigint(E.path_variant("env", "before.id"))),
    )
    p = once_per_position(p.select(*POSITION, key_id.alias("key_id"), value_id.alias("value_id"))).drop("topic")
    reason = (
        F.when(F.col("key_id").isNull(), F.lit("bad_key"))
        .when(F.col("value_id").isNull(), F.lit("bad_value"))
        .when(F.col("key_id") != F.col("value_id"), F.lit("mismatch"))
    )
    return p.withColumn("reason", reason).where(F.col("reason").isNotNull())


def change_events(df: DataFrame, once: bool = True, images: bool = True, texts: bool = False) -> DataFrame:
    """Row change events: op r/c/u/d, a string source.table and an integer row id.

    Columns: table_name, id, op, ts_ms, timestamp, partition, offset, after
    (VARIANT).  With ``once`` repeated deliveries of a position count once;
    callers whose result a repeat cannot change skip that shuffle.  Without
    ``images`` there is no ``after``, and values are parsed in less time.
    With ``texts`` the whole ``value_text`` is kept.
    """
    text = ["value_text"] if texts else []
    p = parsed(df.where(F.col("value").isNotNull()), exact=images).where(F.col("op").isin(*CHANGE_OPS))
    row = F.when(F.col("op") == "d", E.member("env", "before")).otherwise(E.member("env", "after"))
    after = [E.member("env", "after").alias("after")] if images else []
    # The members first, then what they hold, so that a test of their kind does not look them up again.
    members = F.struct(
        E.path_variant("env", "source.table").alias("table"), F.try_variant_get(row, "$['id']", "variant").alias("id"),
        E.ts_ms("env").alias("ts_ms"), *after)
    p = p.select(*POSITION, "timestamp", "op", *text, _once(members).alias("m"))
    event = F.struct(E.as_string(F.col("m.table")).alias("table_name"), E.as_bigint(F.col("m.id")).alias("id"))
    p = p.select(*POSITION, "timestamp", "op", *text, "m", _once(event).alias("e"))
    p = p.where(F.col("e.table_name").isNotNull() & F.col("e.id").isNotNull()).select(
        "topic", "e.table_name", "e.id", "op", "m.ts_ms", "timestamp", "partition", "offset", *text, *(["m.after"] if images else []))
    return (once_per_position(p) if once else p).drop("topic")


def staged_change_events(df: DataFrame, images: bool = True) -> DataFrame:
    """``change_events`` parsed once and written to the shared folder, for analyses that scan them twice."""
    return cut_lineage(change_events(df, images=images), "change-events")


EVENT_ORDER = ["ts_ms", "timestamp", "partition", "offset"]


def event_place() -> Column:
    """The place of a change event in the order of events; those without ``ts_ms`` come first."""
    return F.struct(F.coalesce("ts_ms", F.lit(-(2**63))).alias("ts_ms"), "timestamp", "partition", "offset")


def current_state(events: DataFrame) -> DataFrame:
    """Latest event per (table_name, id) by ts_ms, Kafka time, partition, offset; deletes drop the row."""
    # Only the rows that are left are written as JSON text.
    last = events.groupBy("table_name", "id").agg(F.max_by(F.struct("op", "after", "ts_ms"), event_place()).alias("w"))
    return last.where(F.col("w.op") != "d").select(
        "table_name", "id", E.json_text("w.after").alias("row_json"), F.col("w.op").alias("last_op"),
        F.col("w.ts_ms").alias("last_ts_ms"),
    )


def current_rows(df: DataFrame) -> DataFrame:
    """``table_name, id, row`` of all records: the rows of ``current_state``, each as a VARIANT.

    All values are read for their place and row id, but only the last one of each row is parsed with exact numbers.
    """
    events = change_events(df, once=False, images=False, texts=True)
    last = events.groupBy("table_name", "id").agg(F.max_by(F.struct("op", "value_text"), event_place()).alias("w"))
    return last.where(F.col("w.op") != "d").select(
        "table_name", "id", E.member(E.parse_envelope("w.value_text"), "after").alias("row"))


def _event_block(events: DataFrame) -> Column:
    return range_block(events, F.col("ts_ms"))


def numbered_events(events: DataFrame, once: list[str] | None = None) -> DataFrame:
    """``events`` with ``version`` (versions opened up to the event) and ``next_ms`` (time of the row's next event).

    Events that are equal in the columns ``once`` are copies and count once.
    """
    e = events.withColumn("_opens", (F.col("op") != "d").cast("bigint"))
    e = ordered_scan(
        e, ["table_name", "id"], EVENT_ORDER, _event_block(e),
        sums={"version": "_opens"}, nxt=("_next", ["ts_ms"]), once=once,
    )
    return e.withColumn("next_ms", F.col("_next.ts_ms")).drop("_opens", "_next")


def versions(numbered: DataFrame) -> DataFrame:
    """Row versions from numbered events (with ``row_json``); deletes only close the version before them."""
    return numbered.where(F.col("op") != "d").select(
        "table_name", "id", F.col("version").cast("int").alias("version"), "op",
        F.col("ts_ms").alias("valid_from_ms"), F.col("next_ms").alias("valid_to_ms"),
        "row_json", F.col("next_ms").isNull().alias("is_current"),
    )


def row_history(events: DataFrame) -> DataFrame:
    """Every row version with its validity interval; deletes close the version before them."""
    return versions(numbered_events(events).withColumn("row_json", E.json_text("after")))


def table_growth_by_day(events: DataFrame) -> DataFrame:
    """Per source table and UTC day: events, rows added, rows removed, and rows live at the day's end.

    Events are first reduced to the last one per row and day, so a row with very many events
    reaches the windows as one entry a day.  Events without a usable ``ts_ms`` have no day and
    are left out.
    """
    e = events.where(F.col("ts_ms").between(0, LAST_MS)).withColumn("day", F.timestamp_millis("ts_ms").cast("date"))
    daily = e.groupBy("table_name", "id", "day").agg(
        F.count(F.lit(1)).alias("n"), (F.max_by("op", F.struct(*EVENT_ORDER)) != "d").cast("bigint").alias("live"))
    before = F.lag("live", 1, 0).over(Window.partitionBy("table_name", "id").orderBy("day"))
    change = F.col("live") - F.col("before")
    days = daily.withColumn("before", before).groupBy("table_name", "day").agg(
        F.sum("n").alias("n_events"), F.count_if(change == 1).alias("n_added"), F.count_if(change == -1).alias("n_removed"))
    so_far = Window.partitionBy("table_name").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("n_live", F.sum(F.col("n_added") - F.col("n_removed")).over(so_far))


def daily_net_changes(events: DataFrame) -> DataFrame:
    """One net ``change`` (insert, update or delete) per source row and UTC day, with the row before and after that day.

    As in ``table_growth_by_day``, a row reaches the window as one entry a day.  Days that leave a
    row as it was, compared as parsed JSON, give nothing.
    """
    e = events.where(F.col("ts_ms").between(0, LAST_MS)).withColumn("day", F.timestamp_millis("ts_ms").cast("date"))
    image = F.when(F.col("op") != "d", E.json_text("after"))
    daily = e.withColumn("image", F.struct(image.alias("row"))).groupBy("table_name", "id", "day").agg(
        F.max_by("image", F.struct(*EVENT_ORDER)).alias("image")).select("table_name", "id", "day", F.col("image.row").alias("new_row"))
    days = daily.withColumn("old_row", F.lag("new_row").over(Window.partitionBy("table_name", "id").orderBy("day")))
    days = days.where(~F.col("old_row").eqNullSafe(F.col("new_row")))
    # One element to explode, so that each row is parsed once; only an update needs it.
    both = F.when(F.col("old_row").isNotNull() & F.col("new_row").isNotNull(), F.struct(
        E.parse_envelope("old_row").alias("old"), E.parse_envelope("new_row").alias("new")))
    days = days.withColumn("both", F.explode(F.array(both)))
    change = F.when(F.col("old_row").isNull(), "insert").when(F.col("new_row").isNull(), "delete").when(
        F.size(changed_names(F.col("both.old"), F.col("both.new"))) > 0, "update")
    return days.withColumn("change", change).where("change is not null").select(
        "table_name", "day", "id", "change", "old_row", "new_row")


def invalid_transitions(events: DataFrame) -> DataFrame:
    """Events that contradict the row's state before them (live after r/c/u, missing after d or at start)."""
    keys = ["table_name", "id"]
    e = neighbours(events, keys, EVENT_ORDER, _event_block(events), ["op"], prev="_prev")
    live = F.col("_prev").isNotNull() & (F.col("_prev.op") != "d")
    reason = (
        F.when(F.col("op").isin("r", "c") & live, F.lit("create_live"))
        .when((F.col("op") == "u") & ~live, F.lit("update_missing"))
        .when((F.col("op") == "d") & ~live, F.lit("delete_missing"))
    )
    e = e.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return e.select("table_name", "id", "partition", "offset", "op", "ts_ms", "reason")


def _same_json(x: Column, y: Column) -> Column:
    """Whether two JSON values are equal, numbers by value.

    Plain numbers are written without trailing zeros, so equal ones have equal texts; others are
    compared as decimals where those hold them.
    """
    number = lambda v: F.coalesce(E.marked_number(v), F.when(
        E.variant_kind(v).startswith("DECIMAL") | E.variant_kind(v).isin("TINYINT", "SMALLINT", "INT", "BIGINT", "DOUBLE"), F.to_json(v)))
    unusual = F.coalesce(E.marked_number(x), E.marked_number(y)).isNotNull() | (E.variant_kind(x) == "DOUBLE") | (E.variant_kind(y) == "DOUBLE")
    as_decimal = number(x).try_cast("decimal(38,10)") == number(y).try_cast("decimal(38,10)")
    return F.when(unusual, F.coalesce(as_decimal, number(x) == number(y), F.lit(False))).otherwise(F.to_json(x) == F.to_json(y))


def changed_names(before: Column, after: Column) -> Column:
    """Sorted names of the members that differ between two ``map<string,variant>`` objects."""

    def changed(k):
        in_b, in_a = (F.array_contains(F.map_keys(side), k) for side in (before, after))
        return (in_b != in_a) | ~_same_json(before[k], after[k])

    return F.array_sort(F.filter(F.array_distinct(F.concat(F.map_keys(before), F.map_keys(after))), changed))


def update_changed_fields(df: DataFrame) -> DataFrame:
    p = parsed(df.where(F.col("value").isNotNull())).where((F.col("outcome") == E.OK) & (F.col("op") == "u"))
    before, after = E.member("env", "before"), E.member("env", "after")
    p = p.where(E.is_object(before) & E.is_object(after))
    p = p.select(
        "topic", "partition", "offset",
        E.table_name("env").alias("table_name"),
        E.as_bigint(E.path_variant("env", "after.id")).alias("id"),
        F.variant_get(before, "$", "map<string,variant>").alias("b"),
        F.variant_get(after, "$", "map<string,variant>").alias("a"),
    )
    p = once_per_position(p)
    p = p.withColumn("changed", changed_names(F.col("b"), F.col("a")))
    return p.select("partition", "offset", "table_name", "id", "changed", F.size("changed").alias("n_changed"))


def device_readings(df: DataFrame) -> DataFrame:
    """Readings of ``device_flowdata`` rows: ``id, device_id, up_bytes, down_bytes, collected_at`` (epoch ms), all valid."""
    p = parsed(df.where(F.col("value").isNotNull())).where((F.col("outcome") == E.OK) & F.col("op").isin(*VERSION_OPS))
    number = lambda name: E.as_bigint(E.path_variant("env", f"after.{name}")).alias(name)
    p = p.where(E.table_name("env") == "device_flowdata").select(
        number("id"), E.as_string(E.path_variant("env", "after.device_id")).alias("device_id"),
        number("up_bytes"), number("down_bytes"), number("collected_at"))
    return p.dropna().where(F.col("collected_at").between(0, LAST_MS))


def flow_readings(df: DataFrame) -> DataFrame:
    """``device_id, up, down, at`` (epoch ms) of every device reading, with its position; repeats included."""
    p = parsed(df.where(F.col("value").isNotNull()), exact=False).where(F.col("op").isin(*VERSION_OPS))
    reading = F.struct(
        E.as_string(E.path_variant("env", "after.device_id")).alias("device_id"),
        E.as_bigint(E.path_variant("env", "after.up_bytes")).alias("up"),
        E.as_bigint(E.path_variant("env", "after.down_bytes")).alias("down"),
        E.as_bigint(E.path_variant("env", "after.collected_at")).alias("at"))
    p = p.where(E.table_name("env") == "device_flowdata").select(*POSITION, _once(reading).alias("r"))
    return p.select(*POSITION, "r.*").dropna(subset=["device_id", "up", "down", "at"])


def device_flow_hourly(df: DataFrame) -> DataFrame:
    p = once_per_position(flow_readings(df))
    return p.groupBy("device_id", hour_of_ms(F.col("at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_readings"), F.sum("up").alias("up_bytes"), F.sum("down").alias("down_bytes")
    )


INT_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _int32(v: Column) -> Column:
    """A JSON integer, or a string holding only an optionally signed integer, if it fits 32 bits."""
    kind = E.variant_kind(v)
    as_num = F.when(kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.try_variant_get(v, "$", "bigint"))
    text = E.as_string(v)
    as_txt = F.when(text.rlike(INT_PATTERN), text.try_cast("bigint"))
    wide = F.coalesce(as_num, as_txt)
    return F.when(wide.between(-(2**31), 2**31 - 1), wide.cast("int"))


def _decimal_38_9(v: Column) -> Column:
    """A JSON number or numeric string, exactly, as DECIMAL(38,9); NULL past 9 decimals or 29 integer digits."""
    kind = E.variant_kind(v)
    number_text = F.when(
        kind.startswith("DECIMAL") | kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.to_json(v)
    )
    with_exponent = F.when(E.marked_number(v).rlike("[eE]"), E.marked_number(v))
    text = F.coalesce(number_text, E.marked_number(v), E.as_string(v))
    shaped = text.rlike(DECIMAL_PATTERN)
    frac = F.regexp_extract(text, r"\.([0-9]*?)0*$", 1)
    whole = F.regexp_replace(F.regexp_extract(text, r"^[+-]?([0-9]+)", 1), r"^0+(?=.)", "")
    fits = shaped & (F.length(frac) <= 9) & (F.length(whole) <= 29)
    # A number with an exponent counts when nine decimals hold its whole value.
    nine, more = with_exponent.try_cast("decimal(38,9)"), with_exponent.try_cast("decimal(38,20)")
    return F.when(fits, text.try_cast("decimal(38,9)")).when(more.isNull() | (nine.try_cast("decimal(38,20)") == more), nine)


def user_rows(state: DataFrame) -> DataFrame:
    """Typed ``user_info`` rows from current-state rows (``row_json`` holds the after image)."""
    u = state.where(F.col("table_name") == "user_info").select(
        "id", F.parse_json(E.mark_numbers("row_json")).alias("r")
    )
    get = lambda name: F.try_variant_get(F.col("r"), f"$['{name}']", "variant")
    return u.select(
        "id",
        E.as_string(get("name")).alias("name"),
        E.as_text(get("sex")).alias("sex"),
        _int32(get("age")).alias("age"),
        E.as_string(get("city")).alias("city"),
        _decimal_38_9(get("balance")).alias("balance"),
        E.as_string(get("remark")).alias("remark"),
        E.as_bigint(get("updated_at")).alias("updated_at_ms"),
    )


def deleted_users(events: DataFrame) -> DataFrame:
    """``id`` of the users whose latest change event is a delete."""
    return events.where(F.col("table_name") == "user_info").groupBy("id").agg(
        F.max_by(F.col("op") == "d", event_place()).alias("deleted")).where("deleted").select("id")


def latest_users(events: DataFrame) -> DataFrame:
    """Per user id the latest change event: ``seen``, its place in the order of events, and ``new``, the row's ``live, city, balance``."""
    last = events.where(F.col("table_name") == "user_info").groupBy("id").agg(
        F.max_by(F.struct(event_place().alias("seen"), "op", "after"), event_place()).alias("w"))
    live = F.col("op") != "d"
    get = lambda name: F.try_variant_get("w.after", f"$['{name}']", "variant")
    typed = last.select("id", "w.seen", "w.op", get("city").alias("city"), get("balance").alias("balance"))
    return typed.select("id", "seen", F.struct(
        live.alias("live"), F.when(live, E.as_string(F.col("city"))).alias("city"),
        F.when(live, _decimal_38_9(F.col("balance"))).alias("balance")).alias("new"))
