"""Row-at-a-time operators: filters, projections and 1:N expansion.

All are Column expressions, so Catalyst pushes filters into the scan, prunes
unused columns and fuses consecutive projections into one codegen stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def keep_in(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Rows whose ``col`` equals one of ``values`` exactly; NULL never matches."""
    return df.where(F.col(col).isin(list(values)))


def int_product_checked(col: str, factor: int) -> tuple[Column, Column]:
    """``col * factor`` as INT, and a flag telling whether it leaves the 32-bit range.

    The product is computed in 64 bits, so it never wraps; a NULL input gives a
    NULL product and is never flagged.
    """
    wide = F.col(col).cast("bigint") * F.lit(factor)
    overflow = F.coalesce(~wide.between(INT_MIN, INT_MAX), F.lit(False))
    return F.when(~overflow, wide.cast("int")), overflow


def scale_with_rejects(
    df: DataFrame, col: str, factor: int, out: str, reason: str = "age10_overflow"
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with ``out = col * factor`` (INT) and rejected overflow rows.

    Returns ``(kept, rejects)``: kept rows carry ``out``; rejected rows keep
    their input columns and a ``reason``.  Both read the same input; together
    they hold every input row once.
    """
    product, overflow = int_product_checked(col, factor)
    flagged = df.withColumn("_overflow", overflow)
    kept = flagged.where(~F.col("_overflow")).withColumn(out, product).drop("_overflow")
    rejects = flagged.where(F.col("_overflow")).drop("_overflow").withColumn("reason", F.lit(reason))
    return kept, rejects


def add_constant(df: DataFrame, name: str, value, dtype: str) -> DataFrame:
    """Append a constant column (a 1:1 expansion of each row)."""
    return df.withColumn(name, F.lit(value).cast(dtype))


def expand(df: DataFrame, variants: Column, name: str) -> DataFrame:
    """General 1:N expansion: one output row per element of the array ``variants``."""
    return df.withColumn(name, F.explode(variants))
