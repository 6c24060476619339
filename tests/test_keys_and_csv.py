"""The row key, CSV files of any columns, and imputation of any column. All rows are made up for the tests."""

import tempfile

from pyspark.sql import functions as F

from tabkit.operators import features
from tabkit.plans.any_csv import profile_csv_files
from tabkit.plans.prepared import MISSING_TOKENS, impute_every_column
from tabkit.sources.tables import read_adverts


def test_types_and_key_follow_from_the_whole_file(spark):
    folder = tempfile.mkdtemp(prefix="any-csv-")
    files = {
        "typed": ["id,whole,part,flag,day,none,big", "1,5,1.5,true,2020-01-01,,9223372036854775807", "2,NA,-2,FALSE,2020-01-02,NA,9223372036854775808", "3,-7,1e3,,x y,,1"],
        "repeated": ["a b,word", '1,"say ""hi"", you"', "1,NA"],
        "gap": ["k", "", "NA", "4"],
    }
    for name, lines in files.items():
        with open(f"{folder}/{name}.csv", "w") as file:
            file.write("\n".join(lines) + "\n")
    found = profile_csv_files(spark, {name: f"{folder}/{name}.csv" for name in files}).collect()
    assert {tuple(r) for r in found} == {
        ("typed", 1, "id", "bigint", True, 3, None, None, None),
        ("typed", 2, "whole", "bigint", False, 2, -1.0, -7.0, 5.0),
        ("typed", 3, "part", "double", False, 3, 999.5 / 3, -2.0, 1000.0),
        ("typed", 4, "flag", "boolean", False, 2, None, None, None),
        ("typed", 5, "day", "string", False, 3, None, None, None),
        ("typed", 6, "none", "double", False, 0, None, None, None),
        ("typed", 7, "big", "double", False, 3, (2 * 2.0**63 + 1) / 3, 1.0, 2.0**63),
        ("repeated", 1, "a b", "bigint", False, 2, 1.0, 1.0, 1.0),
        ("repeated", 2, "word", "string", False, 1, None, None, None),
        ("gap", 1, "k", "bigint", False, 1, 4.0, 4.0, 4.0),
    }


def test_running_counts_do_not_depend_on_partitions(spark):
    counts = spark.range(500).selectExpr("if(id % 3 = 0, 'a', 'b') AS column", "lpad(id, 3, '0') AS value", "id % 7 + 1 AS count")
    want, sums = {}, {"a": 0, "b": 0}
    for r in counts.orderBy("value").collect():
        want[r["column"], r["value"]] = sums[r["column"]], sums[r["column"]] + r["count"]
        sums[r["column"]] += r["count"]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = features.running_counts(counts).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert {(r["column"], r["value"]): (r["start"], r["end"]) for r in found} == want
    assert {(r["column"], r["total"]) for r in found} == set(sums.items())


def test_cells_are_drawn_by_share_and_keep_their_type(spark, monkeypatch):
    rows = spark.range(10_000).selectExpr("id", "CASE WHEN id < 6 THEN 100 WHEN id < 9 THEN 150 WHEN id < 10 THEN 200 END AS power", "CAST(NULL AS double) AS none")
    drawn = features.frequency_impute(rows, "id", ["power", "none"], 1)
    shares = {r["power"]: r["count"] / 10_000 for r in drawn.groupBy("power").count().collect()}
    assert drawn.schema == rows.schema and drawn.where("none IS NOT NULL").count() == 0
    assert all(abs(shares[value] - share) < 0.03 for value, share in ((100, 0.6), (150, 0.3), (200, 0.1)))
    monkeypatch.setattr(features, "INLINE_ROWS", 0)
    joined = features.frequency_impute(rows.repartition(5), "id", ["power", "none"], 1)
    assert joined.exceptAll(drawn).isEmpty() and joined.count() == 10_000


def test_every_column_of_the_adverts_is_filled(spark, root_odd):
    adverts = read_adverts(spark, root_odd)
    filled = impute_every_column(spark, root_odd)
    assert filled.count() == adverts.count()
    assert [f.dataType for f in filled.schema.fields[1:-1]] == [adverts.schema[c].dataType for c in MISSING_TOKENS]
    gaps = sum(F.count_if(F.col(c).isNull() | (F.col(c) == F.lit(token))) for c, token in MISSING_TOKENS.items())
    assert filled.agg(F.sum("filled")).first()[0] == adverts.agg(gaps).first()[0] > 0
    assert filled.agg(gaps).first()[0] == 0
