"""Operators on small rows built here, with hand-derived answers."""

import math

import pytest
from pyspark.sql import functions as F

from tabkit.functions.hashing import seeded_hash
from tabkit.operators import cleaning, features, profile, ranking, sampling
from tabkit.plans import raw


def test_range_filter_bounds_inclusive_and_null_fails(spark):
    df = spark.createDataFrame([(y, 1000, 100) for y in (2000, 2001, 2016, 2017)] + [(None, 1000, 100)],
                               "yearOfRegistration long, price long, powerPS long")
    kept = sorted(r[0] for r in df.where(raw.plausible()).collect())
    assert kept == [2001, 2016]


def test_ratio_and_threshold(spark):
    df = spark.createDataFrame([(30000, 100), (30001, 100), (500, 0)], "price long, powerPS long")
    out = cleaning.ratio_feature(df, "price", "powerPS", "r").collect()
    assert [r["r"] for r in out] == [300.0, 300.01, None]
    assert cleaning.ratio_feature(df, "price", "powerPS", "r").where("r <= 300").count() == 1


def _labels(spark, rows):
    from tabkit.plans.cleaned import label_brands

    df = spark.createDataFrame(rows, "name string, brand string")
    keywords = spark.createDataFrame([("mustang", "Premium brand"), ("aston", "Premium brand")], "keyword string, label string")
    groups = spark.createDataFrame(
        [("ford", "Other brand"), ("opel", "Other brand"), ("volkswagen", "Other brand"), ("bmw", "Premium brand")],
        "brand string, brand_group string",
    )
    return [r["brand"] for r in label_brands(df, keywords, groups).collect()]


LABEL_ROWS = [("Ford_MUSTANG", "ford"), ("Gaston", "opel"), ("golf", "volkswagen"), (None, "bmw"), ("x", "unknown")]
LABEL_WANT = ["Premium brand", "Premium brand", "Other brand", "Premium brand", "unknown"]


def test_keyword_then_group_labels(spark):
    assert _labels(spark, LABEL_ROWS) == LABEL_WANT


def test_keyword_join_path_matches_inline(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "INLINE_ROWS", 1)
    assert _labels(spark, LABEL_ROWS) == LABEL_WANT


def test_sentinel_matches_whole_cells_only(spark):
    df = spark.createDataFrame([("andere",), ("Andere",), ("anderes",)], "v string")
    assert [r[0] for r in cleaning.sentinel_to_null(df).collect()] == [None, "Andere", "anderes"]


def test_right_closed_bands(spark):
    postal = [(0 if i == 0 else 9999 + 10000 * (i - 1), 9999 + 10000 * i, f"Leitzone {i}") for i in range(10)]
    df = spark.createDataFrame([(v,) for v in (0, 1, 9999, 10000, 99999, 100000)], "p long")
    got = [r[0] for r in cleaning.bin_values(df, "p", postal).collect()]
    assert got == [None, "Leitzone 0", "Leitzone 0", "Leitzone 1", "Leitzone 9", None]
    km = [(0, 29999, "0-29999"), (29999, 59999, "30000-59999"), (59999, 99999, "60000-99999"),
          (99999, 149999, "100000-149999"), (149999, 150001, "Over 150000 km")]
    df = spark.createDataFrame([(v,) for v in (0, 29999, 30000, 150000, 150002)], "k long")
    got = [r[0] for r in cleaning.bin_values(df, "k", km).collect()]
    assert got == [None, "0-29999", "30000-59999", "Over 150000 km", None]


def test_two_decimal_text(spark):
    df = spark.createDataFrame([(0.125,), (2.675,), (1234.5,), (-0.125,)], "v double")
    got = [r[0] for r in df.select(F.call_function("format_number", F.col("v"), F.lit("0.00"))).collect()]
    assert got == ["0.12", "2.67", "1234.50", "-0.12"]


def test_frequency_impute_shares_and_partitioning(spark):
    rows = [(i, "a") for i in range(6)] + [(6 + i, "b") for i in range(3)] + [(9, "c")] + [(100 + i, None) for i in range(10000)]
    df = spark.createDataFrame(rows, "k long, v string")
    one = features.frequency_impute(df.repartition(1), "k", ["v"], seed=5)
    many = features.frequency_impute(df.repartition(13), "k", ["v"], seed=5)
    a = dict(one.select("k", "v").collect())
    b = dict(many.select("k", "v").collect())
    assert a == b
    assert all(a[k] == v for k, v in rows if v is not None)
    fills = [a[100 + i] for i in range(10000)]
    for value, share in (("a", 0.6), ("b", 0.3), ("c", 0.1)):
        assert abs(fills.count(value) / 10000 - share) < 0.02


def test_label_codes_sort_as_text(spark):
    labels = ["0-29999", "30000-59999", "60000-99999", "100000-149999", "Over 150000 km"]
    df = spark.createDataFrame([(v,) for v in labels], "kilometer string")
    d = features.fit_label_encoder(df, ["kilometer"])
    codes = [r[0] for r in features.apply_label_encoder(df, d, ["kilometer"]).collect()]
    assert codes == [0, 2, 3, 1, 4]


def test_distributed_rank_matches_window(spark):
    df = spark.createDataFrame([(i % 3, (i * 7919) % 1000, i) for i in range(3000)], "g int, v int, k int")
    order = [F.col("v").desc(), F.col("k").asc()]
    window = {(r["g"], r["k"]): r["rank"] for r in ranking.rank_within(df, ["g"], order).collect()}
    spread = {(r["g"], r["k"]): r["rank"] for r in ranking.rank_within(df, ["g"], order, single_task_rows=0).collect()}
    assert window == spread


def test_stratified_split_quotas_and_partitioning(spark):
    rows = [(i, 0) for i in range(70)] + [(100 + i, 1) for i in range(31)]
    df = spark.createDataFrame(rows, "index long, label int")
    a = sampling.stratified_split(df.repartition(1), "index", "label", seed=42)
    b = sampling.stratified_split(df.repartition(7), "index", "label", seed=42)
    assert dict(a.select("index", "split").collect()) == dict(b.select("index", "split").collect())
    counts = {(r["split"], r["label"]): r["count"] for r in a.groupBy("split", "label").count().collect()}
    assert counts == {("train", 0): 52, ("train", 1): 23, ("validation", 0): 9, ("validation", 1): 4, ("test", 0): 9, ("test", 1): 4}


def test_balanced_bags_and_ratio(spark):
    rows = [(i, 0) for i in range(70)] + [(100 + i, 1) for i in range(31)]
    df = spark.createDataFrame(rows, "index long, label int")
    r = sampling.imbalance_ratio(df, "label").collect()[0]
    assert math.isclose(r["ratio"], 2.258065, rel_tol=1e-6)
    bags = sampling.balanced_bags(df, "index", "label", seed=1, bags=4)
    per = {(x["bag"], x["label"]): x["count"] for x in bags.groupBy("bag", "label").count().collect()}
    assert all(per[(b, 0)] == 31 and per[(b, 1)] == 31 for b in range(4))
    picks = [frozenset(x[0] for x in bags.where(f"bag = {b} and label = 0").select("index").collect()) for b in range(4)]
    assert len(set(picks)) == 4


def test_balanced_bags_hold_the_lowest_hashes(spark):
    df = spark.range(5000).selectExpr("id AS index", "int(id % 50 = 0) AS label")
    order = df.where("label = 0").select("index", *[seeded_hash(9, f"bag:{b}", "index").alias(f"h{b}") for b in range(3)]).toPandas()
    bags = sampling.balanced_bags(df, "index", "label", seed=9, bags=3).where("label = 0").toPandas()
    for b in range(3):
        assert sorted(bags.loc[bags["bag"] == b, "index"]) == sorted(order.nsmallest(100, f"h{b}")["index"])


def test_standard_scaler(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "x double")
    state = features.fit_standard_scaler(df, ["x"])
    mean, scale = state["x"]
    assert mean == 2.5 and math.isclose(scale, 1.118034, rel_tol=1e-6)
    test = spark.createDataFrame([(5.0,)], "x double").select(features.scaled(F.col("x"), mean, scale)).collect()[0][0]
    assert math.isclose(test, 2.236068, rel_tol=1e-6)


def test_drop_columns_rejects_unknown(spark):
    df = spark.createDataFrame([(1, 2)], "a long, b long")
    assert profile.drop_columns(df, ["a"]).columns == ["b"]
    with pytest.raises(ValueError):
        profile.drop_columns(df, ["zzz"])
