import random

import duckdb
import pytest
from pyspark.sql import functions as F
from tests.compare import assert_same_rows

from tabkit.llm import exact_copies, sharding
from tabkit.llm.exact_copies import EXACT_COPIES_SQL, drop_copies, mark_copies
from tabkit.llm.sharding import assign_shards


def test_marked_copies_equal_the_sql(spark, odd_docs):
    rng = random.Random(1)
    rows = [(k, rng.choice(["a", "b", "", None, f"text {k}", "hot", "hot"])) for k in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    con = duckdb.connect()
    con.register("documents", docs.toPandas())
    marked = mark_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert_same_rows(marked, con, EXACT_COPIES_SQL)


def test_dropping_keeps_one_row_of_each_text(odd_docs, no_docs):
    kept = drop_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    rows = kept.collect()
    assert len(rows) == len({r.text or "" for r in odd_docs.collect()}) == len({r.text or "" for r in rows})
    assert {r.doc_id for r in rows if r.text == "One two THREE four five"} == {5}
    assert drop_copies(no_docs).count() == 0


def test_shards_keep_the_limit_and_every_row(spark, odd_docs, no_docs):
    docs = spark.range(3000).selectExpr("id AS doc_id", "repeat('x', int(id % 97)) AS text", "'mine' AS shard")
    limit = 2_000
    shards = assign_shards(docs, limit).toPandas()
    assert sorted(shards["doc_id"]) == list(range(3000))
    sizes = shards.groupby("shard")["n_bytes"].sum()
    assert sizes.max() <= limit
    names = sorted(sizes.index)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    # A shard was only made by splitting a prefix that was over the limit.
    for name in names:
        assert shards.loc[shards["shard"].str.startswith(name[:-1]), "n_bytes"].sum() > limit
    assert assign_shards(odd_docs, limit).count() == odd_docs.count()
    assert assign_shards(no_docs, limit).count() == 0


def test_equal_rows_over_the_limit_are_cut_by_count(spark):
    docs = spark.range(1000).selectExpr("7L AS doc_id", "'0123456789' AS text")
    sizes = assign_shards(docs, 105).groupBy("shard").sum("n_bytes").toPandas()
    assert len(sizes) == 100 and sizes["sum(n_bytes)"].max() == 100


def test_passes_and_joins_do_not_change_the_shards(spark, monkeypatch):
    docs = spark.range(2000).selectExpr("id AS doc_id", "repeat('x', int(id % 97)) AS text")
    expected = sorted(assign_shards(docs, 2_000).select("doc_id", "shard").collect())
    monkeypatch.setattr(sharding, "FIRST_BITS", 3)
    monkeypatch.setattr(sharding, "MORE_BITS", 2)
    monkeypatch.setattr(sharding, "BROADCAST_ENTRIES", 16)
    assert sorted(assign_shards(docs, 2_000).select("doc_id", "shard").collect()) == expected


@pytest.mark.parametrize("mark", [exact_copies.mark_copies, exact_copies.copy_groups])
def test_copies_found_in_parts(spark, mark):
    """Rows for three of the smallest filters; a third of them share one text."""
    rows = [(i, None if i % 3 == 0 else f"text {i % 5000}") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    groups = {}
    for number, text in rows:
        groups.setdefault(text, []).append(number)
    found = mark(docs, filter_bits=exact_copies.BITMAP_BITS).select("doc_id", "keep_id", "group_size", "kept").collect()
    want = [(i, max(groups[x]), len(groups[x]), i == max(groups[x])) for i, x in rows]
    assert sorted(map(tuple, found)) == want


def test_most_unique_rows_pass_the_filter(spark):
    docs = spark.range(2000).select(F.col("id").cast("string").alias("text")).union(spark.createDataFrame([("7",)], "text string"))
    tested = exact_copies.find_suspects(docs, F.col("text"), exact_copies.BITMAP_BITS, "suspect").where("suspect").collect()
    assert [r["text"] for r in tested].count("7") == 2 and len(tested) < 200
