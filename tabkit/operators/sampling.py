"""Exact, seeded, partition-independent sampling: stratified splits and balanced bags.

Rows are ordered by a seeded 52-bit hash of their key (ties by key). Taking the
first ``k`` rows of a class in that order is a comparison with the class's
``k``-th smallest (hash, key) pair, which is found without sorting the class:

1. count rows per (class, hash bucket), where the bucket is the top bits of the
   hash, giving a table of at most classes x buckets rows;
2. the running counts name the bucket holding rank ``k``;
3. only that bucket's rows are ranked to read off the threshold pair.

No pass shuffles whole rows, and a class holding most of the rows is spread
over all buckets.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabkit.functions.hashing import HASH_BITS, seeded_hash
from tabkit.sources.tables import write_result

# Aim for about this many rows per hash bucket.
ROWS_PER_BUCKET = 50_000
MAX_BUCKET_BITS = 20


def largest_remainder(counts: dict, total: int) -> dict:
    """Split ``total`` over classes in proportion to ``counts``; leftovers go to the largest remainders.

    Remainder ties go to the smaller class label.
    """
    n = sum(counts.values())
    if n == 0:
        return {k: 0 for k in counts}
    exact = {k: Fraction(v * total, n) for k, v in counts.items()}
    out = {k: math.floor(x) for k, x in exact.items()}
    left = total - sum(out.values())
    order = sorted(counts, key=lambda k: (-(exact[k] - out[k]), k))
    for k in order[:left]:
        out[k] += 1
    return out


def kth_thresholds(
    df: DataFrame, group: str, hash_col: str, key: str, wanted: dict, group_sizes: dict
) -> dict:
    """For each group g and k in ``wanted[g]`` (1 <= k <= size): the k-th smallest (hash, key) pair."""
    spark = df.sparkSession
    largest = max(group_sizes.values()) if group_sizes else 1
    bits = max(1, min(MAX_BUCKET_BITS, math.ceil(math.log2(max(2, largest / ROWS_PER_BUCKET)))))
    shift = HASH_BITS - bits
    bucketed = df.select(group, hash_col, key).withColumn("__b", F.shiftright(F.col(hash_col), shift))
    counts = bucketed.groupBy(group, "__b").agg(F.count(F.lit(1)).alias("__c"))
    w = Window.partitionBy(group).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    cum = counts.withColumn("__start", F.coalesce(F.sum("__c").over(w), F.lit(0)))
    asks = [(g, int(k)) for g, ks in wanted.items() for k in ks if 1 <= k <= group_sizes.get(g, 0)]
    if not asks:
        return {}
    ask_df = spark.createDataFrame(asks, f"{group} {df.schema[group].dataType.simpleString()}, __k long")
    located = (
        cum.join(F.broadcast(ask_df), group)
        .where((F.col("__start") < F.col("__k")) & (F.col("__k") <= F.col("__start") + F.col("__c")))
        .select(group, "__b", "__k", (F.col("__k") - F.col("__start")).alias("__kin"))
        .collect()
    )
    cond = None
    for r in located:
        c = (F.col(group) == F.lit(r[group])) & (F.col("__b") == F.lit(r["__b"]))
        cond = c if cond is None else cond | c
    boundary = bucketed.where(cond)
    rw = Window.partitionBy(group, "__b").orderBy(hash_col, key)
    ranked = boundary.withColumn("__rn", F.row_number().over(rw))
    picks = spark.createDataFrame(
        [(r[group], int(r["__b"]), int(r["__kin"]), int(r["__k"])) for r in located],
        f"{group} {df.schema[group].dataType.simpleString()}, __b long, __rn int, __k long",
    )
    found = ranked.join(F.broadcast(picks), [group, "__b", "__rn"]).select(group, "__k", hash_col, key).collect()
    return {(r[group], int(r["__k"])): (r[hash_col], r[key]) for r in found}


def within_first(hash_col: str, key: str, threshold) -> F.Column:
    """True for rows whose (hash, key) is at most the threshold pair; False when there is none."""
    if threshold is None:
        return F.lit(False)
    h, k = threshold
    return (F.col(hash_col) < F.lit(h)) | ((F.col(hash_col) == F.lit(h)) & (F.col(key) <= F.lit(k)))


def stratified_split(
    df: DataFrame,
    key: str,
    label: str,
    seed: int,
    held_fraction: float = 0.25,
    test_fraction_of_held: float = 0.5,
) -> DataFrame:
    """Assign each row to train, validation or test with exact per-class quotas.

    ``held = ceil(held_fraction * n)`` rows are held out, ``ceil(test_fraction * held)``
    of them form the test split; per-class shares follow the largest remainder.
    Within a class the first rows in seeded hash order are test, then validation.
    """
    class_counts = {r[0]: int(r[1]) for r in df.groupBy(label).count().collect()}
    n = sum(class_counts.values())
    held = math.ceil(Fraction(held_fraction).limit_denominator(10**9) * n)
    test = math.ceil(Fraction(test_fraction_of_held).limit_denominator(10**9) * held)
    held_q = largest_remainder(class_counts, held)
    test_q = largest_remainder(held_q, test)
    hashed = df.withColumn("__h", seeded_hash(seed, "split", key))
    wanted = {g: [test_q[g], held_q[g]] for g in class_counts}
    thr = kth_thresholds(hashed, label, "__h", key, wanted, class_counts)
    split = None
    for g in class_counts:
        is_g = F.col(label) == F.lit(g)
        in_test = within_first("__h", key, thr.get((g, test_q[g])))
        in_held = within_first("__h", key, thr.get((g, held_q[g])))
        expr = F.when(is_g & in_test, F.lit("test")).when(is_g & in_held, F.lit("validation"))
        split = expr if split is None else F.coalesce(split, expr)
    split = F.coalesce(split, F.lit("train")) if split is not None else F.lit("train")
    return hashed.withColumn("split", split).drop("__h")


def _lowest_hashes(rows: DataFrame, key: str, seed: int, bags: int, m: int, size: int) -> tuple[DataFrame, dict]:
    """Stored rows (``bag``, ``__h``, columns of ``rows``) with at least the ``m`` lowest hashes of each bag, and their number per bag.

    Hashes are spread evenly, so ``m`` of ``size`` rows lie below about that share of their range. The
    bound leaves room for chance, and is doubled should a bag still fall short.
    """
    share = (m + 6 * math.sqrt(m) + 6) / max(1, size)
    hashes = F.transform(
        F.sequence(F.lit(0), F.lit(bags - 1)),
        lambda b: F.struct(b.alias("bag"), seeded_hash(seed, F.concat(F.lit("bag:"), b.cast("string")), key).alias("__h")),
    )
    while True:
        bound = F.lit(int(min(1.0, share) * (1 << HASH_BITS)))
        low = rows.select("*", F.explode(F.filter(hashes, lambda x: x["__h"] <= bound)).alias("__bag")).select("__bag.*", *rows.columns)
        low = write_result(low, "bag_candidates")
        sizes = {r[0]: int(r[1]) for r in low.groupBy("bag").count().collect()}
        if share >= 1 or all(sizes.get(b, 0) >= m for b in range(bags)):
            return low, sizes
        share *= 2


def balanced_bags(
    df: DataFrame, key: str, label: str, seed: int, bags: int = 10
) -> DataFrame:
    """Class-balanced bags: every minority row and exactly that many majority rows per bag.

    Majority rows are chosen without replacement by a seeded order that differs
    per bag; only those near the front of a bag's order are copied for it. Returns one row per (bag, chosen row) with ``bag``, the key and the label.
    """
    class_counts = {r[0]: int(r[1]) for r in df.groupBy(label).count().collect()}
    if len(class_counts) < 2:
        raise ValueError("balanced bags need two classes")
    minority = min(class_counts, key=lambda g: (class_counts[g], g))
    m = class_counts[minority]
    majority_size = sum(v for g, v in class_counts.items() if g != minority)
    candidates, sizes = _lowest_hashes(df.where(F.col(label) != F.lit(minority)).select(key, label), key, seed, bags, m, majority_size)
    thr = kth_thresholds(candidates, "bag", "__h", key, {b: [m] for b in range(bags)}, sizes)
    cond = F.lit(False)
    for b in range(bags):
        cond = cond | ((F.col("bag") == F.lit(b)) & within_first("__h", key, thr.get((b, m))))
    chosen = candidates.where(cond).select("bag", key, label)
    minority_rows = df.where(F.col(label) == F.lit(minority)).select(
        F.explode(F.sequence(F.lit(0), F.lit(bags - 1))).alias("bag"), key, label
    )
    return minority_rows.unionByName(chosen).withColumn("bag", F.col("bag").cast("int"))


def imbalance_ratio(df: DataFrame, label: str, negative=0, positive=1) -> DataFrame:
    """Negatives, positives and negatives / positives (NULL without positives)."""
    return df.agg(
        F.count_if(F.col(label) == F.lit(negative)).cast("bigint").alias("negatives"),
        F.count_if(F.col(label) == F.lit(positive)).cast("bigint").alias("positives"),
    ).withColumn("ratio", F.try_divide(F.col("negatives").cast("double"), F.col("positives").cast("double")))


def split_sizes(df: DataFrame, split: str, label: str, features: int) -> DataFrame:
    return df.groupBy(split, label).agg(F.count(F.lit(1)).alias("rows")).withColumn("features", F.lit(features))

