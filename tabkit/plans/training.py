"""Training and evaluating the two premium-brand classifiers.

Boosting runs on z-scored features with positives weighted by the training
split's negative / positive ratio; the kept model is the prefix of rounds up to
the best validation error under a 15-round patience. The forest is trained on
unscaled features, some of its trees on each class-balanced bag.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.models import trees
from tabkit.operators import sampling
from tabkit.operators.metrics import confusion_matrix, per_class_metrics
from tabkit.operators.ranking import rank_within
from tabkit.plans.cleaned import OTHER, PREMIUM
from tabkit.plans.prepared import BAGS, FEATURES, PREPARED_INPUTS, SEED, balanced_sample, prepared_tables, split_rows, standardize_rows
from tabkit.plans.raw import KEY, check_unique_keys
from tabkit.operators.profile import duplicate_keys
from tabkit.sources.tables import stored_stage, write_result

# Boosting: depth, most rounds, learning rate and early stopping patience on validation error.
BOOST_DEPTH = 8
BOOST_ROUNDS = (300,)
BOOST_STEP = 0.3
PATIENCE = 15
# Settings tried when tuning, and how many of them are fitted at the same time.
TRIED_DEPTHS = (4, 8)
TRIED_STEPS = (0.1, 0.3)
PARALLEL_SETTINGS = 4
# Forest: total trees over all bags and tree depth.
FOREST_TREES = 100
FOREST_DEPTH = 18
CLASS_NAMES = {0: OTHER, 1: PREMIUM}


def model_rows(spark: SparkSession, root: str, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """(unscaled rows, z-scored rows), both stored, with index, split, features and label."""
    rows = split_rows(spark, root, seed)
    scaled = stored_stage(spark, "scaled_features", root, PREPARED_INPUTS, {"seed": seed}, lambda: standardize_rows(rows))
    return rows, scaled


def _positive_weight(scaled: DataFrame) -> float:
    row = sampling.imbalance_ratio(scaled.where(F.col("split") == "train"), "label").collect()[0]
    if row["ratio"] is None:
        raise ValueError("training split has no positive rows")
    return float(row["ratio"])


def _curve(spark: SparkSession, root: str, seed: int, depth: int | None = None, step: float | None = None):
    """Boost until the patience is over, or load that model; depth and step size are those of the reports unless given."""
    _, scaled = model_rows(spark, root, seed)
    rows = scaled.select(KEY, "features", "label")
    train, check = (rows.where(scaled["split"] == x) for x in ("train", "validation"))
    model, path = trees.fit_boosted(
        train, _positive_weight(scaled), depth or BOOST_DEPTH, max(BOOST_ROUNDS), step or BOOST_STEP, seed,
        data_key=trees.files_key(scaled, "train"), check=check, patience=PATIENCE,
    )
    curve = trees.saved_errors(spark, path)
    errors = curve.where(F.col("split") == "validation").collect()
    return model, path, scaled, curve, trees.early_stop([(r["round"], r["error"]) for r in errors], PATIENCE)


def learning_curve(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    return _curve(spark, root, seed)[3].select("split", F.col("round").cast("int"), "error")


def early_stopping(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    best, stop, err = _curve(spark, root, seed)[4]
    return spark.createDataFrame([(best, stop, err)], "best_round int, stop_round int, best_error double")


def kept_model(spark: SparkSession, root: str, seed: int = SEED):
    """The boosted model up to its best round; returns (saved model, its path, scaled rows)."""
    model, path, scaled, _, (best, _, _) = _curve(spark, root, seed)
    return *trees.saved_first_rounds(spark, model, path, best + 1), scaled


def boosted_trees(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """The rounds of the kept boosted model: round, tree weight and node count."""
    model = kept_model(spark, root, seed)[0]
    rows = [(r, float(w), int(tree.numNodes)) for r, (w, tree) in enumerate(zip(model.treeWeights, model.trees))]
    return spark.createDataFrame(rows, "round int, tree_weight double, nodes int")


def tuned_model(
    spark: SparkSession, root: str, seed: int = SEED, depths: Sequence[int] = TRIED_DEPTHS, steps: Sequence[float] = TRIED_STEPS
):
    """Boost with every pair of a depth and a step size and keep the one with the lowest validation error.

    Ties go to the smaller depth, then to the smaller step size. The settings are fitted side by side, and
    fits that are saved already are loaded. Returns the saved model, its path, its setting, and for each
    setting its best round and validation error.
    """
    settings = sorted(product(depths, steps))
    model_rows(spark, root, seed)  # stored before the fits read it at the same time
    with ThreadPoolExecutor(max_workers=min(PARALLEL_SETTINGS, len(settings))) as pool:
        curves = dict(zip(settings, pool.map(lambda x: _curve(spark, root, seed, *x), settings)))
    results = {x: (best, error) for x, (*_, (best, _, error)) in curves.items()}
    chosen = min(settings, key=lambda x: (results[x][1], x))
    model, path = curves[chosen][:2]
    return *trees.saved_first_rounds(spark, model, path, results[chosen][0] + 1), chosen, results


def tune_boosted_trees(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Which depth and step size suit the boosted trees best, and how does that setting do on the test rows?"""
    model, _, chosen, results = tuned_model(spark, root, seed)
    test = model_rows(spark, root, seed)[1].where(F.col("split") == "test")
    wrong = (F.col("probability") > 0.5).cast("int") != F.col("label")
    error = trees.boosted_probability(test, model).agg(F.avg(wrong.cast("double"))).first()[0]
    rows = [(*x, best, val, x == chosen, error if x == chosen else None) for x, (best, val) in results.items()]
    names = "depth int, step_size double, best_round int, validation_error double, chosen boolean, test_error double"
    return spark.createDataFrame(rows, names)


def _forest(spark: SparkSession, root: str, seed: int):
    rows, _ = model_rows(spark, root, seed)
    key = trees.files_key(rows, "train", "bags", seed, BAGS)
    models = trees.saved_forest(spark, FOREST_TREES, FOREST_DEPTH, seed, key)
    if models is None:
        bags = balanced_sample(spark, root, seed, BAGS)
        train = rows.where(F.col("split") == "train")
        models = trees.fit_forest_bags(train, bags, FOREST_TREES, FOREST_DEPTH, seed, data_key=key)
    return models, rows


def balanced_forest(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """One row per tree of the forest: its number, bag and node count."""
    models, _ = _forest(spark, root, seed)
    out = []
    for b, model, _ in models:
        for t, tree in enumerate(model.trees):
            out.append((b * len(model.trees) + t, b, int(tree.numNodes)))
    return spark.createDataFrame(out, "tree int, bag int, nodes int")


def predictions(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Both models' class-1 probability and prediction for every labelled advert; stored.

    The stored table is keyed by the saved models, so the reports that share the
    predictions score the rows once.
    """
    model, path, scaled = kept_model(spark, root, seed)
    models, rows = _forest(spark, root, seed)

    def build() -> DataFrame:
        boosted_p = trees.boosted_probability(scaled.select(KEY, "split", "label", "features"), model).select(F.lit("boosted").alias("model"), KEY, "split", "label", "probability")
        forest_p = trees.forest_probability(rows.select(KEY, "split", "label", "features"), models).select(
            F.lit("forest").alias("model"), KEY, "split", "label", "probability"
        )
        both = boosted_p.unionByName(forest_p).withColumn(
            "prediction", (F.col("probability") > F.lit(0.5)).cast("int")
        )
        return both.select("model", KEY, "split", F.col("label").cast("int"), "probability", "prediction")

    params = {"seed": seed, "boosted": path, "forest": [p for _, _, p in models]}
    return stored_stage(spark, "predictions", root, PREPARED_INPUTS, params, build)


def batch_predict(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    return predictions(spark, root, seed)


def _ranked_importance(spark: SparkSession, values) -> DataFrame:
    total = float(sum(values)) or 1.0
    rows = [(f, float(v) / total) for f, v in zip(FEATURES, values)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    return rank_within(df, [], [F.col("importance").desc(), F.col("feature").asc()], out="rank")


def boosted_importance(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    model = kept_model(spark, root, seed)[0]
    return _ranked_importance(spark, model.featureImportances.toArray().tolist())


def forest_importance(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    models, _ = _forest(spark, root, seed)
    mean = [0.0] * len(FEATURES)
    for _, model, _ in models:
        for i, v in enumerate(model.featureImportances.toArray().tolist()):
            mean[i] += v / len(models)
    return _ranked_importance(spark, mean)


def compare_models(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Both models on the same test rows: confusion counts with the metrics of the row's true class."""
    test = predictions(spark, root, seed).where(F.col("split") == "test")
    confusion = confusion_matrix(test, by=["model"])
    metrics = per_class_metrics(confusion, by=["model"]).select(
        "model", F.col("cls").alias("label"), "precision", "recall", "f1"
    )
    return confusion.join(metrics, ["model", "label"]).select(
        "model", "label", "prediction", "count", "precision", "recall", "f1"
    )


def set_aside_counts(encoded: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Rows per ``brand`` that belong to neither class and so take no part in training."""
    names = dictionary.where((F.col("column") == "brand") & ~F.col("value").isin(OTHER, PREMIUM))
    names = names.select(F.col("code").alias("brand_code"), F.col("value").alias("name"))
    counts = encoded.groupBy("brand").agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(names, F.col("brand") == F.col("brand_code")).select(F.col("name").alias("brand"), "rows")


def train_and_evaluate(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Per model, split and class: precision, recall, F1, support and the split's accuracy.

    Rejects duplicate keys first. Predictions, importances and the number of rows set
    aside per brand are written as tables.
    """
    rows, _ = model_rows(spark, root, seed)
    check_unique_keys(duplicate_keys(rows.select(KEY, "split"), KEY, "split"))
    _, dictionary, encoded = prepared_tables(spark, root, seed)
    write_result(set_aside_counts(encoded, dictionary), "set_aside_brands")
    preds = predictions(spark, root, seed)
    write_result(boosted_importance(spark, root, seed).withColumn("model", F.lit("boosted")), "boosted_importance")
    write_result(forest_importance(spark, root, seed).withColumn("model", F.lit("forest")), "forest_importance")
    metrics = per_class_metrics(confusion_matrix(preds, by=["model", "split"]), by=["model", "split"])
    names = F.create_map(*[x for k, v in CLASS_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return metrics.select(
        "model",
        "split",
        names[F.col("cls")].alias("class"),
        "precision",
        "recall",
        "f1",
        "support",
        "accuracy",
    )
