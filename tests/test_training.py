"""The model reports, with few and small trees on a small table."""

import math

import pytest

from pyspark.sql import functions as F
from tabkit.plans import prepared, scoring, suspects, training
from tabkit.sources.tables import read_adverts


@pytest.fixture(scope="module")
def small_models():
    with pytest.MonkeyPatch.context() as patch:
        for name, value in {"BOOST_ROUNDS": (3,), "BOOST_DEPTH": 3, "BAGS": 2, "FOREST_TREES": 4, "FOREST_DEPTH": 3}.items():
            patch.setattr(training, name, value)
        yield patch


def test_reports_cover_every_advert_once(spark, root_small, small_models):
    rows = training.model_rows(spark, root_small)[0].select("index", "split", "label").toPandas()
    predicted = training.batch_predict(spark, root_small).toPandas()
    assert set(predicted["model"]) == {"boosted", "forest"}
    for _, own in predicted.groupby("model"):
        assert sorted(own["index"]) == sorted(rows["index"])
        assert ((own["probability"] > 0.5) == (own["prediction"] == 1)).all() and own["probability"].between(0, 1).all()

    # The models are saved by now, so nothing may draw the forest's bags again.
    def no_bags(*_):
        raise AssertionError("bags were drawn again")

    small_models.setattr(training, "balanced_sample", no_bags)
    for report in (training.boosted_importance, training.forest_importance):
        found = report(spark, root_small).toPandas()
        assert math.isclose(found["importance"].sum(), 1.0, abs_tol=1e-9)
        assert sorted(found["rank"]) == list(range(1, len(training.FEATURES) + 1))

    compared = training.compare_models(spark, root_small).toPandas()
    assert (compared.groupby("model")["count"].sum() == (rows["split"] == "test").sum()).all()

    metrics = training.train_and_evaluate(spark, root_small).toPandas()
    names = rows["label"].map(training.CLASS_NAMES)
    for (_, split, name), own in metrics.groupby(["model", "split", "class"]):
        assert own["support"].tolist() == [((rows["split"] == split) & (names == name)).sum()]


def test_new_adverts_are_scored_one_by_one(spark, root_small, small_models):
    scores = scoring.score_new_adverts(spark, root_small).toPandas()
    assert scores["index"].is_unique and scores["probability"].between(0, 1).all()
    labelled = scores.dropna(subset="label")
    recalls = (labelled["prediction"] == labelled["label"]).groupby(labelled["label"]).mean()
    assert len(recalls) == 2 and recalls.sum() > 1.2

    # Gaps, and a category that no stored advert has.
    odd = read_adverts(spark, root_small).where("price BETWEEN 500 AND 9000 AND powerPS BETWEEN 60 AND 200").limit(40)
    odd = odd.withColumn("gearbox", F.when(F.col("index") % 2 == 0, "halbautomatik")).checkpoint()
    together = {r["index"]: r["probability"] for r in scoring.score_adverts(spark, root_small, odd).collect()}
    assert together and None not in together.values()
    for index in sorted(together)[:2]:
        alone = scoring.score_adverts(spark, root_small, odd.where(F.col("index") == index)).collect()
        assert [r["probability"] for r in alone] == [together[index]]


def test_stored_adverts_score_as_in_the_evaluation(spark, root_small, small_models):
    """Prepared from the learned state, stored adverts get the features that the model was trained on."""
    scored = scoring.score_adverts(spark, root_small, read_adverts(spark, root_small))
    known = training.predictions(spark, root_small).where("model = 'boosted'").select("index", F.col("probability").alias("p"))
    both = known.join(scored, "index", "left").toPandas()
    assert len(both) == prepared.split_rows(spark, root_small).count()
    assert (both["probability"] - both["p"]).abs().max() < 1e-12


def test_suspects_are_judged_by_models_that_never_saw_them(spark, root_small, small_models):
    rows = prepared.features_and_label(spark, root_small).toPandas()
    found = suspects.suspect_labels(spark, root_small).toPandas()
    assert sorted(found["index"]) == sorted(rows["index"]) and found["probability"].between(0, 1).all()
    sizes = found.groupby(["label", "fold"]).size().unstack()
    assert sizes.shape == (2, 5) and (sizes.max(axis=1) - sizes.min(axis=1) <= 1).all()
    means = found.groupby("label")["probability"].mean()
    assert means[1] > means[0] + 0.1 and (found.groupby("label")["suspect"].mean() < 0.5).all()
    other, premium = found[found["label"] == 0], found[found["label"] == 1]
    assert (other["suspect"] == (other["probability"] >= means[1])).mean() > 0.99
    assert (premium["suspect"] == (premium["probability"] <= means[0])).mean() > 0.99
