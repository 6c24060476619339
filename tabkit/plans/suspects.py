"""Adverts whose class label is probably wrong, judged by models that never saw them."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.functions.hashing import seeded_hash
from tabkit.models import trees
from tabkit.operators.ranking import rank_within
from tabkit.operators.sampling import imbalance_ratio
from tabkit.plans import training
from tabkit.plans.prepared import SEED, features_and_label
from tabkit.plans.raw import KEY
from tabkit.sources.tables import write_result

FOLDS = 5


def deal_folds(rows: DataFrame, seed: int, folds: int = FOLDS) -> DataFrame:
    """Add ``fold``: within each label all folds have the same size, but for one row."""
    drawn = rows.withColumn("draw", seeded_hash(seed, "fold", KEY))
    ranked = rank_within(drawn, ["label"], [F.col("draw"), F.col(KEY)], out="fold")
    return ranked.withColumn("fold", F.col("fold") % folds).drop("draw")


def _fold_model(rows: DataFrame, fold: int, seed: int):
    """Boosted trees that learned from all folds but ``fold``; the one after it only decides when to stop."""
    check = F.col("fold") == (fold + 1) % FOLDS
    others = rows.where(F.col("fold") != fold)
    train = others.where(~check)
    weight = imbalance_ratio(train, "label").first()["ratio"]
    if weight is None:
        raise ValueError("no premium adverts to learn from")
    model, path = trees.fit_boosted(
        train, weight, training.BOOST_DEPTH, max(training.BOOST_ROUNDS), training.BOOST_STEP, seed,
        data_key=trees.files_key(rows, "without fold", fold), check=others.where(check), patience=training.PATIENCE,
    )
    errors = trees.saved_errors(rows.sparkSession, path).where(F.col("split") == "validation").collect()
    best, _, _ = trees.early_stop([(r["round"], r["error"]) for r in errors], training.PATIENCE)
    return trees.saved_first_rounds(rows.sparkSession, model, path, best + 1)[0]


def suspect_labels(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Which adverts look more like the other class than that class does on average?

    An advert is suspect if its probability of being premium is at least the premium adverts' mean although it is
    labelled otherwise, or at most the others' mean although it is labelled premium.
    """
    rows = write_result(deal_folds(features_and_label(spark, root, seed), seed), "label_folds")
    with ThreadPoolExecutor(max_workers=training.PARALLEL_SETTINGS) as pool:
        models = list(pool.map(lambda fold: _fold_model(rows, fold, seed), range(FOLDS)))
    parts = [trees.boosted_probability(rows.where(F.col("fold") == fold), model) for fold, model in enumerate(models)]
    scored = parts[0]
    for part in parts[1:]:
        scored = scored.unionByName(part)
    scored = write_result(scored.drop("features"), "scores_of_unseen_adverts")
    means = {r["label"]: r["mean"] for r in scored.groupBy("label").agg(F.avg("probability").alias("mean")).collect()}
    like_premium, like_other = F.col("probability") >= F.lit(means.get(1)), F.col("probability") <= F.lit(means.get(0))
    suspect = F.coalesce(F.when(F.col("label") == 1, like_other).otherwise(like_premium), F.lit(False))
    return scored.select(KEY, F.col("fold").cast("int"), "label", "probability", suspect.alias("suspect"))
