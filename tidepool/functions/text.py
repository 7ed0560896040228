"""Text forms of rows: the person text and the labelled pair printed by the running-totals job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_as_word(col: Column) -> Column:
    """Text of a value, with NULL written as the word ``null``."""
    return F.coalesce(col.cast("string"), F.lit("null"))


def person_text(name: Column, age: Column) -> Column:
    """``<name>: age <age>``, e.g. ``Fred: age 35``."""
    return F.concat(null_as_word(name), F.lit(": age "), null_as_word(age))


def labelled_pair(label: str, first: Column, second: Column) -> Column:
    """``<label>> (<first>,<second>)``, the printed form of a keyed pair."""
    return F.concat(F.lit(f"{label}> ("), null_as_word(first), F.lit(","), null_as_word(second), F.lit(")"))
