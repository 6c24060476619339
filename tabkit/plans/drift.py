"""How far new exports have moved away from the adverts that the model learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.operators.cleaning import ratio_feature
from tabkit.operators.features import running_counts
from tabkit.plans.ingest import ingest_lines
from tabkit.plans.raw import PLACEHOLDER, RATIO_MAX, plausible
from tabkit.sources.tables import read_adverts, read_table, write_result

NUMBERS = ["price", "yearOfRegistration", "powerPS", "priceOf1PS", "kilometer", "postalCode"]
TEXTS = ["vehicleType", "gearbox", "fuelType"]


def _values(adverts: DataFrame, side: str) -> DataFrame:
    """How many plausible adverts of one side have each value: ``feature``, ``number`` or ``word``, and the count."""
    kept = ratio_feature(adverts.where(plausible()), "price", "powerPS", "priceOf1PS").where(F.col("priceOf1PS") <= RATIO_MAX)

    def cell(feature: str, number: F.Column | None = None, word: F.Column | None = None) -> F.Column:
        number, word = (F.lit(None) if x is None else x for x in (number, word))
        return F.struct(F.lit(feature).alias("feature"), number.cast("double").alias("number"), word.cast("string").alias("word"))

    cells = [cell(x, number=F.col(x)) for x in NUMBERS]
    cells += [cell(x, word=F.when(F.col(x) != PLACEHOLDER, F.col(x))) for x in TEXTS]
    return kept.select(F.inline(F.array(*cells))).groupBy("feature", "number", "word").agg(F.count("*").alias(side))


def feature_drift(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Per feature of two sets of raw adverts: present cells, missing shares and the distance of their distributions.

    Only adverts within the cleaning bounds count, repeated ones each time. NULL and the placeholder are missing.
    For numbers the distance is the greatest gap between both cumulative distributions, for text half the sum of the
    differences of the shares. It is NULL if a side has no present cell, a missing share if it has no rows. A feature
    always has a row, also without any advert.
    """
    names = ["feature", "number", "word"]
    sides = _values(stored, "stored").withColumn("new", F.lit(0)).unionByName(_values(new, "new").withColumn("stored", F.lit(0)))
    counts = write_result(sides.groupBy(*names).agg(F.sum("stored").alias("stored"), F.sum("new").alias("new")), "compared_values")
    present = F.col("number").isNotNull() | F.col("word").isNotNull()
    sums = [F.sum(F.when(present, F.col(x)).otherwise(0)).alias(f"{x}_cells") for x in ("stored", "new")]
    totals = counts.groupBy("feature").agg(*sums, F.sum("stored").alias("stored_rows"), F.sum("new").alias("new_rows"))

    def gap(stored_count: str, new_count: str) -> F.Column:
        return F.abs(F.try_divide(F.col(stored_count), F.col("stored_cells")) - F.try_divide(F.col(new_count), F.col("new_cells")))

    # Both sides get running counts over the same values, so that they can be set against each other.
    both = F.explode(F.create_map(F.lit("stored"), F.col("stored"), F.lit("new"), F.col("new"))).alias("side", "count")
    numbers = counts.where("number IS NOT NULL").select("feature", F.col("number").alias("value"), both)
    run = running_counts(numbers.select(F.struct("feature", "side").alias("column"), "value", "count")).select("column.*", "value", "end")
    ends = run.groupBy("feature", "value").agg(*[F.sum(F.when(F.col("side") == x, F.col("end"))).alias(x) for x in ("stored", "new")])
    small = F.broadcast(totals)  # one row for each of nine features
    steps = ends.join(small, "feature").groupBy("feature").agg(F.max(gap("stored", "new")).alias("distance"))
    words = counts.where("word IS NOT NULL").join(small, "feature").groupBy("feature").agg((F.sum(gap("stored", "new")) / 2).alias("distance"))

    features = stored.sparkSession.createDataFrame([(x,) for x in NUMBERS + TEXTS], "feature string")
    found = features.join(totals, "feature", "left").join(steps.unionByName(words), "feature", "left")

    def missing(side: str) -> F.Column:
        return (1 - F.try_divide(F.col(f"{side}_cells"), F.col(f"{side}_rows"))).alias(f"{side}_missing")

    cells = [F.coalesce(f"{x}_cells", F.lit(0)).cast("long").alias(f"{x}_cells") for x in ("stored", "new")]
    return found.select("feature", *cells, missing("stored"), missing("new"), "distance")


def export_drift(spark: SparkSession, root: str) -> DataFrame:
    """Do new exports still look like the adverts that the model was trained on?"""
    exported, _ = ingest_lines(read_table(spark, root, "advert_lines"))
    return feature_drift(read_adverts(spark, root), exported)
