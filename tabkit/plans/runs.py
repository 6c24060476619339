"""Whole-analysis entry points: the raw-advert profile pass and the premium-brand run.

Both write every report as a table below one run folder and return an index of
what they wrote (report name, row count, path).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.operators.keys import is_unique, set_key, value_columns
from tabkit.plans import cleaned, ingest, prepared, raw, training
from tabkit.plans.prepared import FEATURES
from tabkit.session import new_output_path
from tabkit.sources.tables import ADVERT_COLUMNS, read_adverts, read_table

LOOKUP_TABLES = ("name_keywords", "brand_groups", "band_edges")

PROFILE_REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "head": raw.head,
    "tail": raw.tail,
    "column_extent": raw.column_extent,
    "key_uniqueness": raw.key_uniqueness,
    "table_profile": raw.table_profile,
    "describe": raw.format_decimals,
    "frequency_tables": raw.frequency_tables,
    "missing_share": raw.missing_share,
}

ANALYSIS_REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "label_adverts": cleaned.label_adverts,
    "plausibility_funnel": raw.plausibility_funnel,
    "describe_cleaned": cleaned.describe_cleaned,
    "missing_share_cleaned": cleaned.missing_share_cleaned,
    "frequency_tables_cleaned": prepared.frequency_tables_cleaned,
    "class_distribution": prepared.class_distribution,
    "class_density": cleaned.class_density_binned,
    "group_summary": prepared.group_summary,
    "distinct_levels": prepared.distinct_levels,
    "encoded_correlation": prepared.encoded_correlation,
    "split_shapes": prepared.split_shapes,
    "learning_curve": training.learning_curve,
    "early_stopping": training.early_stopping,
    "boosted_importance": training.boosted_importance,
    "forest_importance": training.forest_importance,
    "compare_models": training.compare_models,
    "train_and_evaluate": training.train_and_evaluate,
}


def _write_reports(spark: SparkSession, root: str, reports: dict, folder: str) -> list[tuple[str, int, str]]:
    out = []
    for name, job in reports.items():
        path = f"{folder}/{name}"
        df = job(spark, root)
        df.write.mode("errorifexists").parquet(path)
        rows = spark.read.parquet(path).count()
        out.append((name, int(rows), path))
    return out


def _index(spark: SparkSession, written: list[tuple[str, int, str]]) -> DataFrame:
    return spark.createDataFrame(written, "report string, rows bigint, path string")


def profile_raw_adverts(spark: SparkSession, root: str) -> DataFrame:
    """Preview, crawl extent, key counts, column profile, numeric summary, frequencies, missing shares."""
    folder = new_output_path(spark, "profile_raw_adverts")
    return _index(spark, _write_reports(spark, root, PROFILE_REPORTS, folder))


def premium_run(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the CSV exports, add them to the adverts, and run the whole analysis on the union.

    The union and the lookup tables are written as one table folder, so every
    step reads the same stored input.
    """
    folder = new_output_path(spark, "premium_run")
    tables = f"{folder}/tables"
    ingested, quarantine = ingest.ingest_lines(read_table(spark, root, "advert_lines"))
    union = read_adverts(spark, root).select(*ADVERT_COLUMNS).unionByName(ingested.select(*ADVERT_COLUMNS))
    union.write.parquet(f"{tables}/adverts.parquet")
    for name in LOOKUP_TABLES:
        read_table(spark, root, name).write.parquet(f"{tables}/{name}.parquet")
    written = [("quarantined_lines", int(quarantine.count()), "")]
    written += _write_reports(spark, tables, PROFILE_REPORTS, f"{folder}/profile")
    written += _write_reports(spark, tables, ANALYSIS_REPORTS, f"{folder}/analysis")
    return _index(spark, written)


def row_key(spark: SparkSession, root: str) -> DataFrame:
    """Make ``index`` the key of the adverts: which columns are left for statistics and features?"""
    adverts = set_key(read_adverts(spark, root), raw.KEY)
    values = value_columns(adverts)
    rows = [(c, "value" if c in values else "key", c in values, c in values and c in FEATURES) for c in adverts.columns]
    out = spark.createDataFrame(rows, "column string, role string, in_statistics boolean, in_features boolean")
    return out.withColumn("unique", F.lit(is_unique(adverts, raw.KEY)))
