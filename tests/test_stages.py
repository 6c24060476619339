"""Stored stages: reused while their inputs are unchanged, rebuilt when an input changes."""

import os
import tempfile

from tabkit.sources.tables import source_signature, stored_stage


def _write(spark, root, rows):
    spark.createDataFrame(rows, "k long, v string").write.mode("overwrite").parquet(os.path.join(root, "t.parquet"))


def test_stage_is_built_once_per_input(spark):
    root = tempfile.mkdtemp(prefix="stage-input-")
    _write(spark, root, [(1, "a"), (2, None), (2, "b")])
    calls = []

    def build():
        calls.append(1)
        return spark.read.parquet(os.path.join(root, "t.parquet")).groupBy("k").count()

    first = stored_stage(spark, "counts", root, ["t"], {"seed": 1}, build)
    again = stored_stage(spark, "counts", root, ["t"], {"seed": 1}, build)
    assert len(calls) == 1
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect())) == [(1, 1), (2, 2)]

    stored_stage(spark, "counts", root, ["t"], {"seed": 2}, build)
    assert len(calls) == 2

    before = source_signature(spark, [os.path.join(root, "t.parquet")])
    _write(spark, root, [(3, "c")])
    assert source_signature(spark, [os.path.join(root, "t.parquet")]) != before
    changed = stored_stage(spark, "counts", root, ["t"], {"seed": 1}, build)
    assert len(calls) == 3
    assert [tuple(r) for r in changed.collect()] == [(3, 1)]


def test_missing_input_has_a_signature(spark):
    root = tempfile.mkdtemp(prefix="stage-empty-")
    assert source_signature(spark, [os.path.join(root, "absent.parquet")]) == [(os.path.join(root, "absent.parquet"), -1, -1)]


def test_unfinished_stage_is_not_reused(spark):
    root = tempfile.mkdtemp(prefix="stage-unfinished-")
    _write(spark, root, [(1, "a"), (1, "b")])
    calls = []

    def build():
        calls.append(1)
        return spark.read.parquet(os.path.join(root, "t.parquet")).groupBy("k").count()

    first = stored_stage(spark, "unfinished", root, ["t"], {}, build)
    stored = first.inputFiles()[0].rsplit("/", 1)[0].replace("file:", "")
    # Drop the commit marker this test's own write left, as if the write had stopped midway.
    os.remove(os.path.join(stored, "_SUCCESS"))
    again = stored_stage(spark, "unfinished", root, ["t"], {}, build)
    assert len(calls) == 2
    assert [tuple(r) for r in again.collect()] == [(1, 2)]
    assert all(stored not in f for f in again.inputFiles())
