"""Table profiling: extents, key checks, column summaries, frequencies and missing shares.

Each profile is one shared scan: wide aggregates over all columns at once, or an
``unpivot`` into (column, value) followed by one aggregation with map-side
combining, never one pass per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabkit.operators.keys import key_of, value_columns
from tabkit.operators.quantiles import approx_quantiles, exact_quantiles
from tabkit.operators.ranking import rank_within

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def kind_of(dtype: T.DataType) -> str:
    if isinstance(dtype, T.StringType):
        return "text"
    if isinstance(dtype, NUMERIC_TYPES):
        return "numeric"
    return "other"


def columns_of_kind(df: DataFrame, kind: str, exclude: Sequence[str] = ()) -> list[str]:
    """Columns of this kind, without the row key."""
    return [c for c in value_columns(df) if kind_of(df.schema[c].dataType) == kind and c not in exclude]


def select_by_type(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """One row per column but the row key: its Spark type name and kind (text, numeric or other)."""
    fields = [df.schema[c] for c in value_columns(df) if c not in exclude]
    rows = [(f.name, f.dataType.simpleString(), kind_of(f.dataType)) for f in fields]
    return df.sparkSession.createDataFrame(rows, "column string, type string, kind string")


def column_statistics(df: DataFrame) -> DataFrame:
    """Per column: position, type and present values, with mean, min and max of numbers other than the row key."""
    numeric = columns_of_kind(df, "numeric")

    def described(i: int, c: str) -> Column:
        value = F.col(f"`{c}`")
        number = value.cast("double") if c in numeric else F.lit(None).cast("double")
        return F.struct(
            F.lit(i).alias("position"),
            F.lit(c).alias("column"),
            F.lit(df.schema[c].dataType.simpleString()).alias("type"),
            F.count(value).alias("present"),
            F.avg(number).alias("mean"),
            F.min(number).alias("min"),
            F.max(number).alias("max"),
        )

    return df.agg(F.array(*[described(i, c) for i, c in enumerate(df.columns, 1)]).alias("found")).select(F.inline("found"))


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop named columns; fails when a name is not a column of ``df``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"cannot drop unknown columns: {missing}")
    return df.drop(*columns)


def column_extent(df: DataFrame, column: str) -> DataFrame:
    """Least and greatest present value (binary order for text) and the present count."""
    return df.agg(
        F.min(column).alias("earliest"), F.max(column).alias("latest"), F.count(column).alias("rows")
    )


def key_uniqueness(df: DataFrame, key: str) -> DataFrame:
    """How many key values occur once, twice, and so on."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
    return per_key.groupBy("occurrences").agg(F.count(F.lit(1)).alias("keys"))


def duplicate_keys(df: DataFrame, key: str, time_column: str) -> DataFrame:
    """Key values held by two or more rows, with their distinct-row count and time extent.

    Rows are compared through a SHA-256 fingerprint of their JSON form, so the
    shuffles carry the key, the fingerprint and the time column, not whole rows.
    """
    fingerprint = F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns])), 256)
    per_row = df.groupBy(key, fingerprint.alias("__fp")).agg(
        F.count(F.lit(1)).alias("__n"), F.min(time_column).alias("__first"), F.max(time_column).alias("__last")
    )
    per_key = per_row.groupBy(key).agg(
        F.sum("__n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.min("__first").alias("first_crawled"),
        F.max("__last").alias("last_crawled"),
    )
    return per_key.where(F.col("rows") >= 2)


def table_profile(df: DataFrame, key: str | None = None) -> DataFrame:
    """Per column (the key left out): 1-based position, type, non-NULL count and table row count."""
    key = key or key_of(df)
    cols = [f for f in df.schema.fields if f.name != key]
    counts = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(f.name)).alias(f.name) for f in cols])
    long = counts.unpivot("__rows", [f.name for f in cols], "column", "non_null")
    meta = df.sparkSession.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(cols)],
        "position int, column string, type string",
    )
    return (
        F.broadcast(meta)
        .join(long, "column")
        .select("position", "column", "type", F.col("non_null").cast("bigint"), F.col("__rows").alias("rows"))
    )


def _as_double_long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [], list(columns), "column", "value"
    )


DESCRIBE_PROBS = (0.25, 0.5, 0.75)


def describe(df: DataFrame, columns: Sequence[str] | None = None, approx: bool = False) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per numeric column, by default all but the row key.

    Quartiles interpolate linearly at ``p * (count - 1)``. They are exact by
    default; ``approx`` gives one-pass approximate quartiles for very large inputs.
    """
    columns = columns_of_kind(df, "numeric") if columns is None else columns
    long = _as_double_long(df, columns)
    extra = {
        "mean": F.avg("__v"),
        "std": F.stddev_samp("__v"),
        "min": F.min("__v"),
        "max": F.max("__v"),
    }
    fn = approx_quantiles if approx else exact_quantiles
    stats = fn(long, ["column"], "value", DESCRIBE_PROBS, extra=extra)
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column string, __ord int")
    return (
        F.broadcast(names)
        .join(stats, "column", "left")
        .orderBy("__ord")
        .select(
            "column",
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("count"),
            "mean",
            "std",
            "min",
            F.col("q0").alias("q25"),
            F.col("q1").alias("q50"),
            F.col("q2").alias("q75"),
            "max",
        )
    )


def frequency_tables(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count of every present value of each column, by default all text but the row key.

    Rank 1 is the most frequent, ties by value.
    """
    columns = columns_of_kind(df, "text") if columns is None else columns
    if not columns:
        return df.sparkSession.createDataFrame([], "column string, value string, count long, rank int")
    long = df.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], list(columns), "column", "value"
    )
    counts = long.where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))
    return rank_within(counts, ["column"], [F.col("count").desc(), F.col("value").asc()], out="rank")


def value_counts(df: DataFrame, column: str) -> DataFrame:
    return frequency_tables(df, [column]).select("value", "count", "rank")


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: rows where it is missing (NULL or floating NaN) and rows where it is present."""
    def missing(c: str):
        dtype = df.schema[c].dataType
        cond = F.col(c).isNull()
        if isinstance(dtype, (T.FloatType, T.DoubleType)):
            cond = cond | F.isnan(c)
        return F.count_if(cond)

    wide = df.agg(F.count(F.lit(1)).alias("__rows"), *[missing(c).alias(c) for c in columns])
    long = wide.unpivot("__rows", list(columns), "column", "missing")
    return long.select(
        "column",
        F.col("missing").cast("bigint").alias("missing"),
        (F.col("__rows") - F.col("missing")).cast("bigint").alias("present"),
        F.col("__rows").alias("rows"),
    )


def missing_share(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: missing count, missing share of all rows and present share; NULL shares without rows."""
    counts = null_counts(df, columns)
    share = F.try_divide(F.col("missing").cast("double"), F.col("rows").cast("double"))
    return counts.select("column", "missing", share.alias("missing_share"), (F.lit(1.0) - share).alias("present_share"))


def missing_flags(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """One row per (row, column): the key, the column name and whether the cell is NULL."""
    flags = df.select(key, *[F.col(c).isNull().alias(c) for c in columns])
    return flags.unpivot(key, list(columns), "variable", "missing")


def low_variation_columns(df: DataFrame, columns: Sequence[str], threshold: float = 0.999) -> DataFrame:
    """Columns whose most frequent value holds at least ``threshold`` of present cells, or with one value."""
    long = df.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], list(columns), "column", "value"
    )
    counts = long.where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("c"))
    per_col = counts.groupBy("column").agg(
        F.min(F.struct((-F.col("c")).alias("neg"), F.col("value").alias("v"))).alias("top"),
        F.sum("c").alias("present"),
        F.count(F.lit(1)).alias("distinct"),
    )
    out = per_col.select(
        "column",
        F.col("top.v").alias("top_value"),
        (-F.col("top.neg") / F.col("present")).alias("top_share"),
        F.col("distinct").cast("bigint").alias("distinct"),
    )
    return out.where((F.col("top_share") >= F.lit(threshold)) | (F.col("distinct") == 1))
