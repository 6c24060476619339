"""Quality selection by importance resampling.

Two generative models over hashed byte n-grams are counted: one on texts labelled as
wanted, one on all texts. The log weight of a document is the sum of its n-grams' log
ratios, and documents are drawn without replacement by Gumbel top-k.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabkit.llm.buffers import ASCII_LOWER, slabs, unused_name
from tabkit.sources.tables import write_result

GRAM_BYTES = 5
BUCKET_BITS = 20
#: Labelled documents used at most, wanted and unwanted together.
MAX_LABELLED = 20_000
#: Count added to both models.
SMOOTHING = 1.0
#: Only n-grams count whose number among the wanted texts is this many standard deviations
#: from the expected one. Chance differences of common n-grams would otherwise add up in long texts.
MIN_DEVIATIONS = 6.0
#: The most that one n-gram adds in favour of a text, so that a repeated passage doesn't outweigh
#: what speaks against it.
MAX_RATIO = 0.1
#: Weights are kept as whole numbers, so that sums do not depend on their order.
UNIT = 1 << 20


@dataclass
class ImportanceModel:
    """Log ratios per bucket, and the score from which on documents are accepted."""

    weights: np.ndarray
    threshold: float


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the n-gram at each byte, and which of them lie within one text."""
    n = max(0, len(data) - GRAM_BYTES + 1)
    low = ASCII_LOWER[data].astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for k in range(GRAM_BYTES):
        key = (key << np.uint64(8)) | low[k : n + k]
    ends = np.repeat(offsets[1:], np.diff(offsets))[:n]
    bucket = (key * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)
    return bucket.astype(np.int64), np.arange(n) + GRAM_BYTES <= ends


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per used bucket: n-grams in all texts and in wanted texts."""
    total = np.zeros((2, 1 << BUCKET_BITS), np.int64)
    for batch in batches:
        wanted = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
        for first, end, data, offsets in slabs(batch.column(0)):
            bucket, whole = _grams(data, offsets)
            total[0] += np.bincount(bucket[whole], minlength=1 << BUCKET_BITS)
            if wanted[first:end].any():
                whole &= np.repeat(wanted[first:end], np.diff(offsets))[: len(whole)]
                total[1] += np.bincount(bucket[whole], minlength=1 << BUCKET_BITS)
    used = np.flatnonzero(total[0])
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[0][used]), pa.array(total[1][used])], ["bucket", "n", "wanted"])


def log_ratios(everything: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Log ratio of the two models for each bucket, from their counts; 0 where they differ by chance."""
    expected = everything * (wanted.sum() / max(1.0, everything.sum()))
    telling = np.abs(wanted - expected) > MIN_DEVIATIONS * np.sqrt(expected + 1)
    ratio = np.log((wanted + SMOOTHING) / (expected + SMOOTHING))
    return np.where(telling, np.minimum(MAX_RATIO, ratio), 0.0)


def _scores(texts: pa.Array, weights: np.ndarray) -> pa.Array:
    """Sum of the log ratios of each text's n-grams."""
    out = np.zeros(len(texts))
    for first, end, data, offsets in slabs(texts):
        bucket, whole = _grams(data, offsets)
        sums = np.append(0, np.cumsum(np.where(whole, weights[bucket], 0)))
        out[first:end] = np.diff(sums[np.minimum(offsets, len(bucket))]) / UNIT
    return pa.array(out)


def score(docs: DataFrame, model: ImportanceModel, text_col: str = "text"):
    """Column with the log weight of each text; an empty or NULL text has 0."""
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return _scores(texts, weights.value)

    return scored(F.col(text_col))


def fit_importance(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> ImportanceModel:
    """Count both models and set the threshold.

    ``labels`` has the id and a boolean ``wanted``; an id is wanted if all its labels say
    so. ``MAX_LABELLED`` of them are used, picked by hash: two thirds of the wanted ones
    for their model, the others to set the threshold where the shares of misjudged
    wanted and unwanted texts sum to the least. The model of all texts counts every
    document. Without both kinds of labels every document is accepted.
    """
    spark = docs.sparkSession
    marked, part = unused_name(docs, "wanted"), unused_name(docs, "part")
    sample = (
        labels.where(F.col(id_col).isNotNull())
        .groupBy(id_col)
        .agg(F.min("wanted").alias(marked))
        .where(F.col(marked).isNotNull())
        .withColumn(part, F.pmod(F.xxhash64(id_col), F.lit(3)))
        .orderBy(F.xxhash64(F.col(id_col), F.lit(1)), id_col)
        .limit(MAX_LABELLED)
    )
    labelled = docs.join(F.broadcast(sample), id_col, "left")
    learnt = F.coalesce(F.col(marked) & (F.col(part) > 0), F.lit(False))
    # Each task sends up to 2**20 counts, so the number of tasks follows the cores, not the files.
    counts = (
        labelled.select(F.col(text_col), learnt.alias(marked))
        .coalesce(2 * spark.sparkContext.defaultParallelism)
        .mapInArrow(_count, "bucket long, n long, wanted long")
        .groupBy("bucket")
        .agg(F.sum("n").alias("n"), F.sum("wanted").alias("wanted"))
        .toPandas()
    )
    everything, wanted = np.zeros((2, 1 << BUCKET_BITS))
    everything[counts["bucket"]], wanted[counts["bucket"]] = counts["n"], counts["wanted"]
    model = ImportanceModel(np.rint(log_ratios(everything, wanted) * UNIT).astype(np.int64), -np.inf)

    held_out = docs.join(F.broadcast(sample.where((F.col(part) == 0) | ~F.col(marked))), id_col)
    judged = held_out.select(score(docs, model, text_col).alias("score"), F.col(marked).alias("wanted")).toPandas()
    good, bad = (np.sort(judged["score"][judged["wanted"] == x].to_numpy()) for x in (True, False))
    if len(good) and len(bad):
        cuts = np.unique(judged["score"])
        loss = np.searchsorted(good, cuts) / len(good) + 1 - np.searchsorted(bad, cuts) / len(bad)
        model.threshold = float(cuts[np.argmin(loss)])
    return model


def kth_largest(values: DataFrame, k: int, exact_rows: int = 10_000) -> float:
    """The ``k``-th largest of the finite doubles in column ``key``, without sorting them."""
    low, high = values.agg(F.min("key"), F.max("key")).first()
    while low < high:
        inside = values.where(F.col("key").between(low, high))
        step = (high - low) / 1000
        if inside.count() <= exact_rows or low + step == low:
            return inside.orderBy(F.desc("key")).limit(k).agg(F.min("key")).first()[0]
        bins = inside.groupBy(F.floor((F.col("key") - low) / step).alias("bin")).agg(
            F.count(F.lit(1)).alias("n"), F.min("key").alias("low"), F.max("key").alias("high")
        )
        for row in sorted(bins.collect(), key=lambda r: -r["bin"]):
            if row["n"] >= k:
                low, high = row["low"], row["high"]
                break
            k -= row["n"]
    return low


def select_probable(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42
) -> DataFrame:
    """Fit the models on ``docs`` and add ``score``, ``draw_key`` and ``selected`` to every row.

    ``score`` is the log weight, and ``draw_key`` adds Gumbel noise from the hashed id. The k largest are
    selected, where k is the number of documents whose score reaches the threshold.
    Rows with equal keys, as repeated rows have, are selected together. Existing columns
    with the names of the new ones are replaced.
    """
    model = fit_importance(docs, labels, id_col, text_col)
    uniform = (F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit(seed)), 12) + 0.5) / float(1 << 52)
    rows = docs.drop(*({"score", "draw_key", "selected"} - {id_col, text_col}))
    scored = rows.withColumn("score", score(docs, model, text_col))
    scored = scored.withColumn("draw_key", F.col("score") - F.log(-F.log(uniform)))
    keys = scored.select(F.col("draw_key").alias("key"), (F.col("score") >= model.threshold).alias("accepted"))
    keys = write_result(keys, "draw_keys")
    k = keys.where("accepted").count()
    cut = kth_largest(keys, k) if k else float("inf")
    return scored.withColumn("selected", F.col("draw_key") >= F.lit(cut))
