"""Long and malformed CSV lines, duplicate keys that stop a run, and rows that are set aside."""

import pytest

from tabkit.operators.cleaning import bin_values, keyword_relabel, read_band_edges
from tabkit.operators.features import frequency_impute
from tabkit.plans.raw import reject_duplicate_keys
from tabkit.plans.training import set_aside_counts


def schema(spark):
    return spark.createDataFrame([], "id long, name string").schema


def test_duplicates_are_listed_before_the_job_fails(spark, root_small):
    with pytest.raises(ValueError) as error:
        reject_duplicate_keys(spark, root_small, fail=True)
    listed = spark.read.parquet(str(error.value).rsplit(" ", 1)[1])
    assert listed.count() == reject_duplicate_keys(spark, root_small).count() > 0


def test_empty_keywords_match_nothing(spark):
    adverts = spark.createDataFrame([("a royce", "x"), ("b", "x")], "name string, brand string")
    few = spark.createDataFrame([("", "Premium"), ("royce", "Premium")], "keyword string, label string")
    many = few.union(spark.range(2_100).selectExpr("concat('none', id)", "'Premium'"))
    for keywords in (few, many):
        rows = keyword_relabel(adverts, keywords, "name", "brand").collect()
        assert {r["name"]: r.new_brand for r in rows} == {"a royce": "Premium", "b": "x"}


def test_rows_of_other_brands_are_counted(spark):
    encoded = spark.createDataFrame([(0,), (1,), (2,), (2,), (3,)], "brand int")
    names = [("brand", "Other brand", 0), ("brand", "Premium brand", 1), ("brand", "tesla", 2), ("model", "x", 3), ("brand", "zzz", 3)]
    rows = set_aside_counts(encoded, spark.createDataFrame(names, "column string, value string, code int")).collect()
    assert {r.brand: r.rows for r in rows} == {"tesla": 2, "zzz": 1}


def test_bands_of_any_number_label_alike(spark):
    values = spark.createDataFrame([(x,) for x in (None, -5, 0, 1, 10, 11, 25, 20_000, 29_990, 29_991)], "v long")
    for n in (2, 3_000):
        edges = spark.range(n).where("id <> 1").selectExpr(
            "'v' AS variable", "10 * id - 10 AS lower_exclusive", "10 * id AS upper_inclusive", "concat('b', id) AS label", "int(id) AS level"
        )
        found = {r.v: r.band for r in bin_values(values, "v", read_band_edges(edges, "v"), "band").collect()}
        expected = {v: None if v is None or not -10 < v <= 10 * n - 10 or 0 < v <= 10 else f"b{-(-v // 10)}" for v in found}
        assert found == expected


@pytest.mark.parametrize("distinct", [3, 2_500])
def test_imputed_numbers_stay_numbers(spark, distinct):
    rows = spark.range(6_000).selectExpr("id", f"IF(id % 2 = 0, NULL, id % {distinct} + 0.5D) AS x", "date'2020-01-01' AS day")
    filled = frequency_impute(rows, "id", ["x"], seed=1)
    assert filled.schema["x"].dataType == rows.schema["x"].dataType and filled.columns == rows.columns
    before, after = ({r.id: r.x for r in t.collect()} for t in (rows, filled))
    present = {x for x in before.values() if x is not None}
    assert len(after) == 6_000 and all(after[k] == x for k, x in before.items() if x is not None)
    assert set(after.values()) == present
