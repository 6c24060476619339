"""Size-checked use of small lookup tables.

A lookup table is turned into literal expressions or broadcast only after its
row count has been checked against a bound; above the bound callers take a path
that keeps the table distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

# Lookup tables up to this many rows are inlined into expressions.
INLINE_ROWS = 2_000
# Tables up to this many rows are broadcast to every task.
BROADCAST_ROWS = 2_000_000


def collect_bounded(df: DataFrame, limit: int) -> list[Row] | None:
    """Return the rows of ``df`` if it has at most ``limit`` rows, else None."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    return rows


def fits(df: DataFrame, limit: int) -> bool:
    return df.limit(limit + 1).count() <= limit


def lookup_join(
    df: DataFrame,
    column: str,
    table: DataFrame,
    key: str,
    value: str,
    out: str,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Add ``out`` = ``table.value`` where ``table.key`` equals ``df[column]``.

    The table must hold each key once. It is broadcast when its size is within
    the bound, otherwise both sides are shuffled on the key (adaptive execution
    splits a hot key). Unmatched rows get NULL, or their own value when
    ``keep_unmatched`` is set.
    """
    right = table.select(F.col(key).alias("__lk_key"), F.col(value).alias("__lk_val"))
    if fits(table, BROADCAST_ROWS):
        right = F.broadcast(right)
    joined = df.join(right, df[column] == right["__lk_key"], "left")
    result = F.col("__lk_val")
    if keep_unmatched:
        result = F.coalesce(result, F.col(column))
    cols = [c for c in df.columns if c != out]
    return joined.select(*cols, result.alias(out))


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating NULL keys as equal; the key columns appear once.

    A broadcast hint on ``right`` is kept.
    """
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    return joined.drop(*[f"__r_{k}" for k in keys])
