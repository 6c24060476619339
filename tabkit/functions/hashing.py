"""Seeded, partition-independent pseudo-random draws.

``rand(seed)`` depends on how rows fall into partitions. Instead each draw hashes
the text ``"<seed>:<purpose>:<key>"`` with MD5 and reads the first 13 hex digits
as a non-negative 52-bit integer. The same seed, purpose and key always give the
same number, on any cluster layout; a different purpose (a column name, a bag
number) gives an independent draw.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 52


def seeded_hash(seed: int | str, purpose: str | Column, key: Column | str) -> Column:
    """52-bit integer hash of ``seed:purpose:key`` (the key is cast to text)."""
    key_col = F.col(key) if isinstance(key, str) else key
    purpose_col = purpose if isinstance(purpose, Column) else F.lit(purpose)
    text = F.concat_ws(":", F.lit(str(seed)), purpose_col, key_col.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("bigint")


def seeded_hash_sql(seed: int | str, purpose_sql: str, key_sql: str) -> str:
    """The same hash as DuckDB SQL text, for checking results."""
    return (
        f"CAST(('0x' || substr(md5('{seed}' || ':' || {purpose_sql} || ':' || CAST({key_sql} AS VARCHAR)), 1, 13)) AS BIGINT)"
    )
