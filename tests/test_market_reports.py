"""Thresholds and drift against plain computations, time online and title words against SQL. Rows built here are made up."""

import random

import pytest

from tabkit.plans.drift import NUMBERS, TEXTS, feature_drift
from tabkit.plans.lifetimes import SHARE_ONLINE_SQL, time_online
from tabkit.plans.thresholds import recall_thresholds
from tabkit.plans.titles import UNFILED_WORDS_SQL, hidden_makers
from tabkit.sources.tables import ADVERT_SCHEMA, read_adverts
from tests.compare import assert_same_rows, data_root, duck


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_time_online_matches_sql(spark, sf):
    assert_same_rows(time_online(spark, data_root(sf)), duck(data_root(sf)), SHARE_ONLINE_SQL)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_title_words_match_sql(spark, sf):
    assert_same_rows(hidden_makers(spark, data_root(sf)), duck(data_root(sf)), UNFILED_WORDS_SQL)


def test_thresholds_reach_the_recall(spark):
    rng = random.Random(3)
    rows = [(m, s, y, round(min(1.0, max(0.0, rng.gauss(0.4 + 0.2 * y, 0.2))), 2))
            for m in ("a", "b") for s in ("validation", "test") for y in [0] * 120 + [1] * 50]
    rows += [("none", "validation", 0, 0.5)]
    found = recall_thresholds(spark.createDataFrame(rows, "model string, split string, label int, probability double"), 0.9)
    got = {(r["model"], r["split"]): r for r in found.collect()}
    assert len(got) == 5 and got["none", "validation"]["threshold"] is None and got["none", "validation"]["flagged"] == 0
    for model in ("a", "b"):
        known = [(y, p) for m, s, y, p in rows if (m, s) == (model, "validation")]
        best = max(t for _, t in known if sum(y for y, p in known if p >= t) / 50 >= 0.9)
        for split in ("validation", "test"):
            own = [(y, p) for m, s, y, p in rows if (m, s) == (model, split)]
            flagged = [y for y, p in own if p >= best]
            pairs = [(p > q) + (p == q) / 2 for y, p in own if y for z, q in own if not z]
            want = (best, len(flagged), sum(flagged) / 50, sum(flagged) / len(flagged), sum(pairs) / len(pairs))
            assert tuple(got[model, split])[2:] == pytest.approx(want)


def plain_distance(a, b, number):
    if not a or not b:
        return None
    if number:
        return max(abs(sum(x <= v for x in a) / len(a) - sum(x <= v for x in b) / len(b)) for v in {*a, *b})
    return sum(abs(a.count(v) / len(a) - b.count(v) / len(b)) for v in {*a, *b}) / 2


def test_drift_matches_a_plain_computation(spark, root_small):
    adverts = read_adverts(spark, root_small)
    sides = [adverts.where("index % 5 = 0"), adverts.where("index % 5 = 1 AND powerPS > 90")]
    found = {r["feature"]: r for r in feature_drift(*sides).collect()}
    plain = []
    for side in sides:
        rows = [r.asDict() for r in side.collect()]
        rows = [r | {"priceOf1PS": r["price"] / r["powerPS"]} for r in rows
                if 2001 <= r["yearOfRegistration"] <= 2016 and 200 <= r["price"] <= 60000 and 39 <= r["powerPS"] <= 550]
        plain.append([r for r in rows if r["priceOf1PS"] <= 300])
    assert sorted(found) == sorted(NUMBERS + TEXTS)
    for feature, row in found.items():
        cells = [[r[feature] for r in side if r[feature] not in (None, "andere")] for side in plain]
        want = [len(cells[0]), len(cells[1]), *[1 - len(c) / len(s) for c, s in zip(cells, plain)], plain_distance(*cells, feature in NUMBERS)]
        assert list(row)[1:] == pytest.approx(want)


def test_drift_without_new_adverts(spark, root_small):
    found = feature_drift(read_adverts(spark, root_small), spark.createDataFrame([], ADVERT_SCHEMA)).collect()
    assert len(found) == 9 and all(r["new_cells"] == 0 and r["new_missing"] is None and r["distance"] is None for r in found)
