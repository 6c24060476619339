"""Loading CSV files of unknown columns as typed tables with a row key.

The text is parsed once and stored as columns of text. Types, the key and the typed table
are then worked out from the stored columns.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.operators.keys import is_unique, key_of, set_key
from tabkit.operators.profile import column_statistics
from tabkit.sources.tables import write_result

#: Field texts that mean a missing value.
MISSING = ["", "NA"]


def _is_type(text: Column, kind: str) -> Column:
    if kind == "bigint":
        return text.rlike(r"^[+-]?[0-9]+$") & text.try_cast("bigint").isNotNull()
    if kind == "double":
        return text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    return F.lower(text).isin("true", "false")


def infer_types(texts: DataFrame) -> dict[str, str]:
    """Each text column's type: the first of bigint, double and boolean that all its values fit, else string.

    Dates stay text; a column without values is double.
    """
    kinds = ["bigint", "double", "boolean"]

    def all_fit(text: Column, kind: str) -> Column:
        return F.bool_and(F.when(text.isNotNull(), _is_type(text, kind)))

    fits = [all_fit(F.col(f"`{c}`"), kind).alias(f"{i}_{kind}") for i, c in enumerate(texts.columns) for kind in kinds]
    found = texts.agg(*fits).first()

    def choose(i: int) -> str:
        if found[f"{i}_double"] is None:
            return "double"
        return next((kind for kind in kinds if found[f"{i}_{kind}"]), "string")

    return {c: choose(i) for i, c in enumerate(texts.columns)}


def load_csv(spark: SparkSession, path: str) -> DataFrame:
    """The CSV files at ``path`` as one stored table with inferred types.

    Files begin with a header. Empty fields and ``NA`` are missing. The first column becomes the row key
    if it has a value in every row and none twice. Fields may be quoted but not hold line ends,
    so that large files can be read in parallel.
    """
    raw = spark.read.csv(path, header=True, escape='"')
    present = [F.when(~F.col(f"`{c}`").isin(MISSING), F.col(f"`{c}`")).alias(c) for c in raw.columns]
    texts = write_result(raw.select(*present), "csv_texts")
    typed = texts.select(*[F.col(f"`{c}`").cast(kind).alias(c) for c, kind in infer_types(texts).items()])
    first = typed.columns[0]
    return write_result(set_key(typed, first) if is_unique(texts, first) else typed, "csv_table")


def profile_csv_files(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Load the CSV files at each path and describe every column of every table."""

    def described(name: str, path: str) -> DataFrame:
        table = load_csv(spark, path)
        return column_statistics(table).select(
            F.lit(name).alias("file"), "position", "column", "type", (F.col("column").eqNullSafe(F.lit(key_of(table)))).alias("is_key"),
            "present", "mean", "min", "max",
        )

    return reduce(DataFrame.union, [described(*x) for x in paths.items()])
