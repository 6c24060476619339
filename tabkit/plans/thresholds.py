"""Probability thresholds that make two models comparable at the same recall."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.operators.features import running_counts
from tabkit.plans.prepared import SEED
from tabkit.plans.training import predictions
from tabkit.sources.tables import write_result

TARGET_RECALL = 0.9


def recall_thresholds(scored: DataFrame, target: float) -> DataFrame:
    """Per ``model`` and ``split``: flagged rows, recall and precision at one threshold per model, and the AUC.

    ``scored`` has ``model``, ``split``, ``label`` (0 or 1) and ``probability``. The threshold is the greatest
    probability at which the flagged validation rows hold at least the ``target`` share of those with label 1; it is
    NULL, and flags nothing, where there are none. Rows are counted per probability first; the running counts
    behind threshold and AUC are spread over all tasks, so it doesn't matter how many probabilities there are.
    """
    counts = scored.groupBy("model", "split", "probability").agg(F.count("*").alias("count"), F.sum("label").alias("positives"))
    counts = write_result(counts, "rows_per_probability")
    found = counts.where("split = 'validation' AND positives > 0")
    found = running_counts(found.select(F.col("model").alias("column"), F.col("probability").alias("value"), F.col("positives").alias("count")))
    reached = found.where((F.col("total") - F.col("start")) / F.col("total") >= target)
    thresholds = reached.groupBy(F.col("column").alias("model")).agg(F.max("value").alias("threshold"))

    group, value = F.struct("model", "split").alias("column"), F.struct("probability", "positives").alias("value")
    places = running_counts(counts.select(group, value, "count")).select("column.*", "value.*", "count", "start")
    flagged = F.coalesce(F.col("probability") >= F.col("threshold"), F.lit(False))
    # The AUC follows from the sum of the positive rows' ranks, equal probabilities sharing their mean rank.
    ranks = F.col("positives") * (F.col("start") + (F.col("count") + 1) / 2)
    sums = places.join(F.broadcast(thresholds), "model", "left").groupBy("model", "split", "threshold").agg(
        F.sum(F.when(flagged, F.col("count")).otherwise(0)).alias("flagged"),
        F.sum(F.when(flagged, F.col("positives")).otherwise(0)).alias("hits"),
        F.sum("positives").alias("p"),
        F.sum(F.col("count") - F.col("positives")).cast("double").alias("n"),
        F.sum(ranks).alias("ranks"),
    )

    def share(part: F.Column, whole: F.Column) -> F.Column:
        return F.coalesce(F.try_divide(part, whole), F.lit(0.0))

    better = F.col("ranks") - F.col("p") * (F.col("p") + 1) / 2
    return sums.select(
        "model", "split", "threshold", "flagged",
        share(F.col("hits"), F.col("p")).alias("recall"),
        share(F.col("hits"), F.col("flagged")).alias("precision"),
        share(better, F.col("p") * F.col("n")).alias("auc"),
    )


def premium_threshold(spark: SparkSession, root: str, seed: int = SEED, target: float = TARGET_RECALL) -> DataFrame:
    """How precise is each model if it has to find 90% of the premium cars?"""
    return recall_thresholds(predictions(spark, root, seed).where(F.col("split").isin("validation", "test")), target)
