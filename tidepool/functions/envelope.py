"""Column expressions over change-event JSON envelopes.

A record value is UTF-8 JSON such as
``{"before":…, "after":…, "source":…, "op":"u", "ts_ms":…, "transaction":…}``.
The value is parsed once into ``MAP<STRING, VARIANT>``:

* a map keeps every top-level member, unknown ones and JSON nulls included, in
  input order; a repeated member name is kept twice and a lookup returns the
  first one, so "first op wins";
* a ``VARIANT`` keeps nested objects whole and most numbers exactly.  Those it
  would change (``1.10``, ``1e3``, over 38 digits) are held as marked strings
  with their own text, which ``json_text`` writes back as numbers, so writing
  the map back changes no value;
* anything that is not one JSON object (empty, truncated, an array, a trailing
  comma) parses to NULL; text after one complete object is ignored.

All functions here return ``Column`` objects, so they run inside whole-stage
code generation and work the same on batch and streaming frames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ENVELOPE_TYPE = "map<string,variant>"

# Outcome labels of record validation.
OK = "ok"
TOMBSTONE = "tombstone"
MALFORMED = "malformed"
NO_OP = "no_op"


# Encloses the text of a number that a VARIANT would change: a code point that Unicode sets aside for internal use.
MARK = "\ufdd0"
# A number with an exponent, with a zero at the end of its decimals, or with more than 38 digits.
UNUSUAL_NUMBER = r"[:,\[]\s*-?[0-9]+(?:\.[0-9]*0(?![0-9])|(?:\.[0-9]+)?[eE])|[0-9][0-9.]{38}"
# Matches whole texts, and none with such a number.  It takes runs of other characters and numbers in one step each
# and never goes back, which is far quicker than to look for an unusual number from every digit on.
NONE_UNUSUAL = r"^(?:[^0123456789]++|[0-9]{1,19}+(?:\.[0-9]{1,18}+(?<!0)|(?!\.[0-9]))(?![0-9eE]))*+\z"
PLAIN_NUMBER = r"-?(?![0-9.]{39})[0-9]++(?:\.[0-9]++(?<!0))?+(?![0-9.eE])"
# From the end of the last match: whatever is not an unusual number, whole strings included, then one such number.
NEXT_UNUSUAL = (
    r"\G((?:[^\"0-9-]++|\"(?:[^\"\\]++|\\.)*+\"|" + PLAIN_NUMBER + r")*+)(-?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)"
)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def decode_utf8(value: Column | str) -> Column:
    """Bytes to text; every invalid UTF-8 sequence becomes U+FFFD, NULL stays NULL."""
    return F.make_valid_utf8(_c(value).cast("string"))


def mark_numbers(text: Column | str) -> Column:
    """JSON text with every number that a VARIANT would change enclosed as a marked string; most texts stay as they are."""
    text = _c(text)
    marked = F.regexp_replace(text, F.lit(NEXT_UNUSUAL), F.lit(f'$1"{MARK}$2{MARK}"'))
    return F.when(text.rlike(NONE_UNUSUAL), text).when(text.rlike(UNUSUAL_NUMBER), marked).otherwise(text)


def json_text(value: Column | str) -> Column:
    """A VARIANT, or a map of them, as JSON text, with marked numbers written as they came."""
    return F.replace(F.replace(F.to_json(_c(value)), F.lit(f'"{MARK}'), F.lit("")), F.lit(f'{MARK}"'), F.lit(""))


def parse_envelope(text: Column | str, exact: bool = True) -> Column:
    """Text to ``MAP<STRING,VARIANT>``; NULL unless the text starts with one JSON object.

    Single-quoted names and bare ``NaN`` or ``Infinity`` are not JSON.  Unless ``exact``, numbers are not
    searched for those that a VARIANT changes: strings and integers come out alike, in less time.
    """
    return F.from_json(mark_numbers(text) if exact else _c(text), ENVELOPE_TYPE, {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def member(env: Column | str, name: str) -> Column:
    """First top-level member ``name`` as a VARIANT (NULL when absent)."""
    return _c(env).getItem(name)


def variant_kind(v: Column) -> Column:
    """Type name of a VARIANT value: STRING, BIGINT, DECIMAL(..), OBJECT<..>, VOID for JSON null."""
    return F.schema_of_variant(v)


def as_string(v: Column) -> Column:
    """A VARIANT holding a JSON string, as text; NULL for every other kind."""
    text = F.try_variant_get(v, "$", "string")
    return F.when((variant_kind(v) == "STRING") & ~text.startswith(MARK), text)


def marked_number(v: Column) -> Column:
    """The text of a number held as a marked string; NULL for everything else."""
    text = F.when(variant_kind(v) == "STRING", F.try_variant_get(v, "$", "string"))
    return F.when(text.startswith(MARK), F.replace(text, F.lit(MARK), F.lit("")))


def as_bigint(v: Column) -> Column:
    """A VARIANT holding a JSON integer, as BIGINT; NULL for strings, decimals and the rest."""
    kind = variant_kind(v)
    return F.when(kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.try_variant_get(v, "$", "bigint"))


def is_object(v: Column) -> Column:
    return variant_kind(v).startswith("OBJECT")


def as_text(v: Column) -> Column:
    """A VARIANT as text: a string as is, JSON null as NULL, anything else as its JSON text."""
    kind = variant_kind(v)
    return (
        F.when(v.isNull() | (kind == "VOID"), F.lit(None).cast("string"))
        .when(kind == "STRING", F.replace(F.try_variant_get(v, "$", "string"), F.lit(MARK), F.lit("")))
        .otherwise(json_text(v))
    )


def path_variant(env: Column | str, path: str) -> Column:
    """Nested member at a dotted path such as ``after.sex``, as a VARIANT.

    The first step is a top-level member (first occurrence); the rest walk into
    objects.  A missing step or a non-object parent gives NULL, as ``try_variant_get`` does.
    """
    head, *rest = path.split(".")
    top = member(env, head)
    if not rest:
        return top
    sub = "$" + "".join(f"['{p}']" for p in rest)
    return F.try_variant_get(top, sub, "variant")


def path_text(env: Column | str, path: str) -> Column:
    """Nested member at ``path`` as text (see ``as_text``)."""
    return as_text(path_variant(env, path))


def op_of(env: Column | str) -> Column:
    """The first top-level ``op`` member when it is a JSON string, else NULL."""
    return as_string(member(env, "op"))


def outcome(value: Column | str, env: Column | str, op: Column | str) -> Column:
    """Validation outcome of a raw record with the envelope ``env`` and its ``op_of``: tombstone, malformed, no_op or ok."""
    return (
        F.when(_c(value).isNull(), F.lit(TOMBSTONE))
        .when(_c(env).isNull(), F.lit(MALFORMED))
        .when(_c(op).isNull(), F.lit(NO_OP))
        .otherwise(F.lit(OK))
    )


def strip_members(env: Column | str, names: tuple[str, ...] = ("source",)) -> Column:
    """The envelope without the given top-level members, written back as JSON text.

    Nulls, unknown members and exact numbers survive; nested members with the
    same names stay.
    """
    drop = F.array(*[F.lit(n) for n in names])
    return json_text(F.map_filter(_c(env), lambda k, v: ~F.array_contains(drop, k)))


def member_names(env: Column | str) -> Column:
    """Sorted distinct top-level member names."""
    return F.array_sort(F.array_distinct(F.map_keys(_c(env))))


def has_repeated_member(env: Column | str) -> Column:
    keys = F.map_keys(_c(env))
    return F.size(keys) != F.size(F.array_distinct(keys))


def row_id(env: Column | str, op: Column) -> Column:
    """Integer row id: ``after.id`` for r/c/u, ``before.id`` for d."""
    return F.when(op == "d", as_bigint(path_variant(env, "before.id"))).otherwise(
        as_bigint(path_variant(env, "after.id"))
    )


def table_name(env: Column | str) -> Column:
    """``source.table`` when it is a JSON string, else NULL."""
    return as_string(path_variant(env, "source.table"))


def ts_ms(env: Column | str) -> Column:
    """Top-level ``ts_ms`` when it is a JSON integer, else NULL."""
    return as_bigint(member(env, "ts_ms"))
