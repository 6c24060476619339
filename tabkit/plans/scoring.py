"""Scoring newly exported adverts with what was learned from the stored ones.

Value shares, category codes, scaling and the boosted model all come from the stored
adverts. Each new advert is prepared from that state and its own cells alone, so its score
does not depend on which other adverts are scored with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.functions.lookup import lookup_join
from tabkit.models import trees
from tabkit.operators import cleaning, features
from tabkit.plans.cleaned import OTHER, PREMIUM, clean, clean_adverts
from tabkit.plans.ingest import ingest_lines
from tabkit.plans.prepared import (
    BANDED_COLUMNS,
    ENCODED_COLUMNS,
    FEATURES,
    IMPUTED_COLUMNS,
    PREPARED_INPUTS,
    SEED,
    feature_scaling,
    prepared_tables,
    scale_features,
    split_rows,
)
from tabkit.plans.raw import KEY
from tabkit.plans.training import kept_model
from tabkit.sources.tables import read_table, stored_stage, write_result

FILLED_FEATURES = [c for c in IMPUTED_COLUMNS if c in FEATURES]


def saved_scaling(spark: SparkSession, root: str, seed: int = SEED) -> dict[str, tuple[float, float]]:
    """The train split's mean and scale of each feature, kept as a table."""

    def fit() -> DataFrame:
        rows = [(name, *state) for name, state in feature_scaling(split_rows(spark, root, seed)).items()]
        return spark.createDataFrame(rows, "feature string, mean double, scale double")

    stored = stored_stage(spark, "feature_scaling", root, PREPARED_INPUTS, {"seed": seed}, fit)
    return {r["feature"]: (r["mean"], r["scale"]) for r in stored.collect()}


def prepare_new(adverts: DataFrame, edges: DataFrame, shares: DataFrame, dictionary: DataFrame, scaling: dict, seed: int) -> DataFrame:
    """Scaled ``features`` and ``label`` of cleaned adverts, from the learned state.

    A category that the state lacks counts as missing and is drawn from the learned value
    shares. Adverts of neither brand class have a NULL label.
    """
    label = F.when(F.col("brand") == PREMIUM, 1).when(F.col("brand") == OTHER, 0).alias("label")
    known = adverts
    for column in FILLED_FEATURES:
        levels = dictionary.where(F.col("column") == column).select("value")
        known = lookup_join(known, column, levels, "value", "value", column)
    filled = features.apply_frequency_imputer(known, shares, KEY, FILLED_FEATURES, seed)
    for column in BANDED_COLUMNS:
        filled = cleaning.bin_values(filled, column, cleaning.read_band_edges(edges, column))
    coded = features.apply_label_encoder(filled.select("*", label), dictionary, [c for c in ENCODED_COLUMNS if c != "brand"])
    rows = coded.select(KEY, "label", F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("features"))
    return scale_features(rows, scaling)


def score_adverts(spark: SparkSession, root: str, adverts: DataFrame, seed: int = SEED) -> DataFrame:
    """Score raw adverts, one row per plausible advert, with the state learned from the tables below ``root``."""
    cleaned = clean(adverts, read_table(spark, root, "name_keywords"), read_table(spark, root, "brand_groups"))
    shares = stored_stage(
        spark, "value_shares", root, PREPARED_INPUTS, {},
        lambda: features.fit_frequency_imputer(clean_adverts(spark, root), IMPUTED_COLUMNS),
    )
    dictionary = prepared_tables(spark, root, seed)[1]
    rows = prepare_new(cleaned, read_table(spark, root, "band_edges"), shares, dictionary, saved_scaling(spark, root, seed), seed)
    scored = trees.boosted_probability(rows, kept_model(spark, root, seed)[0])
    return scored.select(KEY, "label", "probability", (F.col("probability") > 0.5).cast("int").alias("prediction"))


def score_new_adverts(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """How likely is each newly exported advert a premium car? The scores are written as a table."""
    exported, _ = ingest_lines(read_table(spark, root, "advert_lines"))
    return write_result(score_adverts(spark, root, exported, seed), "advert_scores")
