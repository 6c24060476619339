"""The whole pipeline on odd and on empty tables."""

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from tabkit.session import new_output_path
from tabkit.sources.tables import read_table


def with_clashing_names(spark, root, rows):
    """The tables with columns that stages use themselves, and at most ``rows`` rows each."""
    path = new_output_path(spark, "corpus")
    for name in ("documents", "labels", "benchmark"):
        table = read_table(spark, root, name).limit(rows)
        if name == "documents":
            table = table.select("*", *[F.lit(7).alias(x) for x in ("score", "selected", "draw_key", "kept", "row")])
        table.write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.mark.parametrize("rows", [0, 10_000])
def test_pipeline_keeps_columns_and_packs_what_is_left(spark, root_odd, rows):
    root = with_clashing_names(spark, root_odd, rows)
    docs = read_table(spark, root, "documents")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:2]:
        kept = stage(spark, kept, root)
        assert kept.schema == docs.schema
    texts = [r.text or "" for r in kept.select("text").collect()]
    assert len(texts) == len(set(texts)) and bool(texts) == bool(rows)
    if rows:
        assert {r.score for r in kept.select("score").distinct().collect()} == {7}
    packed = corpus_pipeline.run(spark, root)
    sequences = packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).collect()
    assert bool(sequences) == bool(rows) and all(r.n <= 2048 for r in sequences)
