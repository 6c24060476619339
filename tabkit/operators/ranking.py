"""Exact positions within groups, for groups of any size.

A plain ``row_number`` window sorts each group inside one task. That is kept for
inputs of bounded size. Larger inputs are range-partitioned on (group, order)
across all tasks, every row is tagged with its position inside its Spark
partition, and per-partition counts (one small row per partition and group)
give each partition's offset within its group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabkit.functions.lookup import BROADCAST_ROWS, fits, join_null_safe
from tabkit.session import scratch_dir

# Inputs up to this many rows are ranked with one window task per group.
SINGLE_TASK_ROWS = 2_000_000
_LOCAL_BITS = 33


def rank_within(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    out: str = "rank",
    base: int = 1,
    single_task_rows: int = SINGLE_TASK_ROWS,
) -> DataFrame:
    """Add ``out``: the row's position (from ``base``) within its group in ``order_by`` order.

    Ties in ``order_by`` are broken arbitrarily, so pass a total order.
    """
    partition_by = list(partition_by)
    df = df.cache()
    if fits(df, single_task_rows):
        w = Window.partitionBy(*partition_by).orderBy(*order_by)
        return df.withColumn(out, (F.row_number().over(w) + F.lit(base - 1)).cast("int"))
    return _rank_distributed(df, partition_by, list(order_by), out, base)


def _rank_distributed(df: DataFrame, partition_by: list[str], order_by: list[Column], out: str, base: int) -> DataFrame:
    scratch_dir(df.sparkSession)
    keys = [F.col(c) for c in partition_by] + order_by
    n_parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n_parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("__mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumn("__pid", F.shiftright("__mid", _LOCAL_BITS))
        .withColumn("__loc", F.col("__mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    )
    counts = tagged.groupBy("__pid", *partition_by).agg(
        F.count(F.lit(1)).alias("__c"), F.min("__loc").alias("__first")
    )
    w = Window.partitionBy(*partition_by).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__before", F.coalesce(F.sum("__c").over(w), F.lit(0))).drop("__c")
    if fits(offsets, BROADCAST_ROWS):
        offsets = F.broadcast(offsets)
    joined = join_null_safe(tagged, offsets, ["__pid", *partition_by])
    pos = F.col("__before") + F.col("__loc") - F.col("__first") + F.lit(base)
    return joined.withColumn(out, pos.cast("int")).drop("__mid", "__pid", "__loc", "__first", "__before")
