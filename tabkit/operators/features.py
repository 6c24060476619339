"""Feature preparation: seeded frequency imputation, label encoding and z-scores.

Stateful steps are split into a fit, which returns a small state table, and an
apply, which is a narrow projection (inlined literals) or a size-checked
broadcast join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabkit.functions.hashing import seeded_hash
from tabkit.functions.lookup import BROADCAST_ROWS, INLINE_ROWS, collect_bounded, fits, lookup_join
from tabkit.operators.ranking import rank_within
from tabkit.sources.tables import write_result

# Draw buckets per column for dictionaries too large to inline.
DRAW_BUCKETS = 65_536


def running_counts(counts: DataFrame) -> DataFrame:
    """Add ``start``, ``end`` and ``total`` to counts per ``column`` and ``value``: running sums in value order.

    The rows are dealt out by column and value, so a column with very many values is spread
    over all tasks. Only one sum per column and partition takes part in the running sum over
    partitions.
    """
    dealt = counts.repartitionByRange("column", "value").withColumn("__part", F.spark_partition_id())
    dealt = write_result(dealt, "value_counts")
    own = Window.partitionBy("column", "__part").orderBy("value")
    earlier = Window.partitionBy("column").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    sums = dealt.groupBy("column", "__part").agg(F.sum("count").alias("__sum"))
    before = sums.select(
        "column",
        "__part",
        F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__before"),
        F.sum("__sum").over(Window.partitionBy("column")).alias("total"),
    )
    ended = dealt.withColumn("__end", F.sum("count").over(own)).join(before, ["column", "__part"])
    end = F.col("__before") + F.col("__end")
    return ended.select("column", "value", "count", (end - F.col("count")).alias("start"), end.alias("end"), "total")


def fit_frequency_imputer(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per (column, present value): its count and cumulative interval [start, end) in value order."""
    long = df.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], list(columns), "column", "value"
    )
    counts = long.where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))
    return running_counts(counts)


def _draw(seed: int, column: str, key: str, total: int) -> Column:
    return F.pmod(seeded_hash(seed, column, key), F.lit(total))


def apply_frequency_imputer(
    df: DataFrame, state: DataFrame, key: str, columns: Sequence[str], seed: int
) -> DataFrame:
    """Fill NULL cells of ``columns`` with draws from the fitted distribution.

    The cell's draw is ``hash(seed:column:key) mod total``; it picks the value
    whose cumulative interval holds it, so a value is drawn with probability
    equal to its share. Present cells never change; a column without present
    values stays NULL. Columns keep their types.
    """
    sizes = {r["column"]: r["count"] for r in state.where(F.col("column").isin(*columns)).groupBy("column").count().collect()}
    small = [c for c in columns if 0 < sizes.get(c, 0) <= INLINE_ROWS // len(columns)]
    by_col: dict[str, list] = {}
    for r in state.where(F.col("column").isin(*small)).orderBy("start").collect() if small else []:
        by_col.setdefault(r["column"], []).append(r)
    out = df
    for c, entries in by_col.items():
        u = _draw(seed, c, key, entries[0]["total"])
        pick = None
        for r in entries:
            cond = u < F.lit(r["end"])
            pick = F.when(cond, F.lit(r["value"])) if pick is None else pick.when(cond, F.lit(r["value"]))
        out = out.withColumn(c, F.coalesce(F.col(c), pick.cast(df.schema[c].dataType)))
    return _impute_by_bucket_join(out, state, key, [c for c in columns if sizes.get(c, 0) and c not in small], seed)


def _impute_by_bucket_join(df: DataFrame, state: DataFrame, key: str, columns: Sequence[str], seed: int) -> DataFrame:
    """Draws for large dictionaries: equi-join on a draw bucket, then the interval test."""
    width = F.greatest(F.ceil(F.col("total") / F.lit(DRAW_BUCKETS)), F.lit(1))
    spans = state.withColumn("__w", width).select(
        "column",
        "value",
        "start",
        "end",
        "total",
        "__w",
        F.explode(F.sequence(F.floor(F.col("start") / F.col("__w")), F.floor((F.col("end") - 1) / F.col("__w")))).alias("__b"),
    )
    out = df
    for c in columns:
        sc = spans.where(F.col("column") == c).select(
            F.col("value").alias("__val"), F.col("start").alias("__s"), F.col("end").alias("__e"),
            F.col("total").alias("__t"), F.col("__w").alias("__ww"), F.col("__b").alias("__bb"),
        )
        meta = sc.select("__t", "__ww").limit(1).collect()
        if not meta:
            continue
        total, w = meta[0]["__t"], meta[0]["__ww"]
        if fits(sc, BROADCAST_ROWS):
            sc = F.broadcast(sc)
        u = _draw(seed, c, key, total)
        # Present cells get buckets below zero, which match nothing and spread over all partitions.
        spread = -1 - F.pmod(F.hash(key), F.lit(DRAW_BUCKETS))
        tagged = out.withColumn("__u", F.when(F.col(c).isNull(), u)).withColumn(
            "__ub", F.coalesce(F.floor(F.col("__u") / F.lit(w)), spread)
        )
        cond = (tagged["__ub"] == sc["__bb"]) & (tagged["__u"] >= sc["__s"]) & (tagged["__u"] < sc["__e"])
        joined = tagged.join(sc, cond, "left")
        out = joined.select(
            *[
                F.coalesce(F.col(c), F.col("__val").cast(df.schema[c].dataType)).alias(c) if x == c else F.col(x)
                for x in df.columns
            ]
        )
    return out


def frequency_impute(df: DataFrame, key: str, columns: Sequence[str], seed: int) -> DataFrame:
    state = fit_frequency_imputer(df, columns)
    return apply_frequency_imputer(df, state, key, columns, seed)


def fit_label_encoder(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Code dictionary: per column, each distinct present value and its 0-based position in binary order."""
    long = df.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], list(columns), "column", "value"
    )
    distinct = long.where(F.col("value").isNotNull()).distinct()
    return rank_within(distinct, ["column"], [F.col("value").asc()], out="code", base=0)


def apply_label_encoder(df: DataFrame, dictionary: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each value by its code; NULL and values absent from the dictionary give NULL."""
    rows = collect_bounded(dictionary.select("column", "value", "code"), INLINE_ROWS)
    out = df
    if rows is not None:
        by_col: dict[str, dict[str, int]] = {}
        for r in rows:
            by_col.setdefault(r["column"], {})[r["value"]] = int(r["code"])
        for c in columns:
            mapping = by_col.get(c, {})
            if mapping:
                lit_map = F.create_map(*[x for kv in sorted(mapping.items()) for x in (F.lit(kv[0]), F.lit(kv[1]))])
                out = out.withColumn(c, F.try_element_at(lit_map, F.col(c).cast("string")).cast("int"))
            else:
                out = out.withColumn(c, F.lit(None).cast("int"))
        return out
    for c in columns:
        table = dictionary.where(F.col("column") == c).select("value", "code")
        out = lookup_join(out.withColumn(c, F.col(c).cast("string")), c, table, "value", "code", c)
        out = out.withColumn(c, F.col(c).cast("int"))
    return out.select(*df.columns)


def apply_label_decoder(df: DataFrame, dictionary: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """For each (code column, output name): the value whose code equals the cell; NULL stays NULL."""
    out = df
    for column, name in pairs:
        table = dictionary.where(F.col("column") == column).select("code", "value")
        out = lookup_join(out, column, table, "code", "value", name)
    return out


def fit_standard_scaler(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population std per column (scale 1 for a constant or empty column)."""
    aggs = []
    for c in columns:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"), F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}")]
    row = df.agg(*aggs).collect()[0]
    out = {}
    for c in columns:
        mean = row[f"m_{c}"]
        std = row[f"s_{c}"]
        scale = std if std is not None and std > 0 else 1.0
        out[c] = (mean if mean is not None else 0.0, scale)
    return out


def scaled(column: Column, mean: float, scale: float) -> Column:
    return (column.cast("double") - F.lit(mean)) / F.lit(scale)
