"""Row-wise cleaning and labelling operators.

All of them are narrow (no shuffle) except the duplicate collapse, which
aggregates on the key with map-side combining, and the large-keyword fallback.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabkit.functions.lookup import BROADCAST_ROWS, INLINE_ROWS, collect_bounded, fits, lookup_join
from tabkit.functions.text import first_keyword, keyword_label, null_if_token

# Band tables up to this many rows are collected; each task then holds them in memory.
MAX_BANDS = 200_000


def lowercase(df: DataFrame, column: str, out: str | None = None) -> DataFrame:
    """Unicode lower case of ``column`` (no trimming); NULL stays NULL."""
    return df.withColumn(out or column, F.lower(F.col(column)))


def _keyword_match_by_join(
    df: DataFrame, text: str, keywords: DataFrame, keyword_col: str, label_col: str, matched: str, label_out: str
) -> DataFrame:
    """Exact keyword search for keyword tables too large to inline.

    Every substring of the text whose length equals some keyword length is
    equi-joined against the keywords; the smallest matching keyword per row wins.
    Rows are tagged with a stored id so the matches can be joined back.
    """
    lengths = [
        r[0]
        for r in keywords.select(F.length(keyword_col).alias("n")).where("n > 0").distinct().collect()
    ]
    tagged = df.withColumn("__row", F.monotonically_increasing_id()).checkpoint(eager=True)
    pieces = (
        tagged.select("__row", F.col(text).alias("__t"))
        .where(F.col("__t").isNotNull())
        .select("__row", "__t", F.explode(F.array(*[F.lit(int(n)) for n in lengths])).alias("__len"))
        .where(F.length("__t") >= F.col("__len"))
        .select("__row", F.explode(F.sequence(F.lit(1), F.length("__t") - F.col("__len") + 1)).alias("__p"), "__t", "__len")
        .select("__row", F.substring(F.col("__t"), F.col("__p"), F.col("__len")).alias("__sub"))
    )
    kw = keywords.select(F.col(keyword_col).alias("__sub"), F.col(label_col).alias("__lab"))
    if fits(kw, BROADCAST_ROWS):
        kw = F.broadcast(kw)
    hits = (
        pieces.join(kw, "__sub")
        .groupBy("__row")
        .agg(F.min(F.struct(F.col("__sub"), F.col("__lab"))).alias("__m"))
        .select("__row", F.col("__m.__sub").alias(matched), F.col("__m.__lab").alias(label_out))
    )
    return tagged.join(hits, "__row", "left").drop("__row")


def keyword_relabel(
    df: DataFrame,
    keywords: DataFrame,
    text: str,
    target: str,
    matched: str = "matched",
    out: str = "new_brand",
    keyword_col: str = "keyword",
    label_col: str = "label",
) -> DataFrame:
    """Overwrite ``target`` with a keyword's label where ``text`` contains the keyword.

    ``text`` is lower-cased (Unicode) before the search; keywords are matched as
    stored, and empty ones match nothing. ``matched`` holds the first matching keyword in binary order (NULL if
    none) and ``out`` its label, or ``target`` unchanged. Small keyword tables are
    inlined as one CASE expression; larger ones use an exact substring join.
    """
    lowered = F.lower(F.col(text))
    rows = collect_bounded(keywords.select(keyword_col, label_col), INLINE_ROWS)
    if rows is not None:
        labels = {r[0]: r[1] for r in rows if r[0]}
        hit = first_keyword(lowered, list(labels))
        with_match = df.withColumn(matched, hit).withColumn("__lab", keyword_label(F.col(matched), labels))
    else:
        lowered_df = df.withColumn("__lower", lowered)
        with_match = _keyword_match_by_join(
            lowered_df, "__lower", keywords, keyword_col, label_col, matched, "__lab"
        ).drop("__lower")
    return with_match.withColumn(out, F.coalesce(F.col("__lab"), F.col(target))).drop("__lab")


def recode_groups(
    df: DataFrame, mapping: DataFrame, column: str, key: str, value: str, out: str | None = None
) -> DataFrame:
    """Replace values of ``column`` listed in ``mapping`` by their group; others stay."""
    return lookup_join(df, column, mapping, key, value, out or column, keep_unmatched=True)


def sentinel_to_null(df: DataFrame, token: str = "andere", columns: Sequence[str] | None = None) -> DataFrame:
    """Every string cell exactly equal to ``token`` becomes NULL."""
    targets = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)
    }
    return df.select(
        *[null_if_token(F.col(c), token).alias(c) if c in targets else F.col(c) for c in df.columns]
    )


def ratio(numerator: str, denominator: str):
    """``numerator / denominator`` as double; NULL for a NULL operand or a zero divisor."""
    return F.try_divide(F.col(numerator).cast("double"), F.col(denominator).cast("double"))


def ratio_feature(df: DataFrame, numerator: str, denominator: str, out: str) -> DataFrame:
    return df.withColumn(out, ratio(numerator, denominator))


def band_expression(value: str, edges: Sequence[tuple[float, float, str]]):
    """Label of the band with ``lower < value <= upper``; NULL outside every band."""
    expr = None
    col = F.col(value)
    for lower, upper, label in sorted(edges):
        cond = (col > F.lit(lower)) & (col <= F.lit(upper))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr if expr is not None else F.lit(None).cast("string")


def band_search(value: str, edges: Sequence[tuple[float, float, str]]):
    """The same as ``band_expression`` by binary search, for more bands than an expression can hold."""
    lower, upper, labels = zip(*sorted(edges))
    lower, upper = np.array(lower), np.array(upper)

    @F.arrow_udf("string")
    def band(values: pa.Array) -> pa.Array:
        numbers = values.fill_null(0).to_numpy(zero_copy_only=False)
        at = np.searchsorted(lower, numbers) - 1
        outside = (at < 0) | ~(numbers <= upper[at]) | values.is_null().to_numpy(zero_copy_only=False)
        return pa.array(labels, pa.string()).take(pa.array(at, mask=outside))

    return band(F.col(value))


def read_band_edges(edges: DataFrame, variable: str) -> list[tuple[float, float, str, int]]:
    """The (lower, upper, label, level) bands of one variable, by level."""
    rows = collect_bounded(
        edges.where(F.col("variable") == variable)
        .select("lower_exclusive", "upper_inclusive", "label", "level")
        .distinct(),
        MAX_BANDS,
    )
    if rows is None:
        raise ValueError(f"band table for {variable} has more than {MAX_BANDS} bands")
    return sorted(((r[0], r[1], r[2], r[3]) for r in rows), key=lambda r: r[3])


def bin_values(df: DataFrame, column: str, edges: Sequence[tuple], out: str | None = None) -> DataFrame:
    """Cut ``column`` into labelled right-closed bands ``(lower, upper]``, which must not overlap."""
    bands = [(e[0], e[1], e[2]) for e in edges]
    label = band_expression if len(bands) <= INLINE_ROWS else band_search
    return df.withColumn(out or column, label(column, bands))


def collapse_duplicates(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Keep one row per ``key``: the one greatest in ``order`` (then in all other columns).

    One aggregation with map-side combining: a hot key is reduced inside
    each map task before the shuffle, so no task ever holds all of its rows.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    best = df.groupBy(key).agg(F.max(packed).alias("__best"))
    return best.select(*[F.col(key) if c == key else F.col(f"__best.{c}").alias(c) for c in df.columns])

