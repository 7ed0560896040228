"""A plain-Python statement of the change-event envelope rules, used as an independent check.

A value is UTF-8 (invalid bytes replaced); it is an envelope when it starts
with one JSON object, text after that object ignored.  Objects are kept as
lists of (name, value) pairs so repeated names stay visible; lookups take the
first occurrence.
"""

import json

import duckdb


class Obj(list):
    """A JSON object as its (name, value) pairs, in order."""

    def get(self, name, default=None):
        for k, v in self:
            if k == name:
                return v
        return default

    def has(self, name):
        return any(k == name for k, _ in self)


def parse(value):
    if value is None:
        return None
    text = bytes(value).decode("utf-8", errors="replace")
    try:
        obj, _ = json.JSONDecoder(object_pairs_hook=Obj).raw_decode(text.lstrip())
    except ValueError:
        return None
    return obj if isinstance(obj, Obj) else None


def is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def op_of(env):
    op = env.get("op") if env is not None else None
    return op if isinstance(op, str) else None


def outcome(value, env):
    if value is None:
        return "tombstone"
    if env is None:
        return "malformed"
    return "ok" if op_of(env) is not None else "no_op"


def path(env, dotted):
    cur = env
    for step in dotted.split("."):
        if not isinstance(cur, Obj):
            return None
        cur = cur.get(step)
    return cur


def records(folder, where="true"):
    sql = f"""select "partition", "offset", key, value, "timestamp" from '{folder}/cdc_records.parquet' where {where}"""
    return duckdb.sql(sql).fetchall()


def positions_once(rows):
    seen, out = set(), []
    for r in rows:
        if (r[0], r[1]) not in seen:
            seen.add((r[0], r[1]))
            out.append(r)
    return out
