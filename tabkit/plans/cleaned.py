"""Labelling and cleaning adverts, and the class comparisons on cleaned adverts.

Cleaning order: label every crawl (title keywords, then brand groups), collapse
repeated adverts to their latest crawl, keep plausible year, price and power,
turn the placeholder into NULL, add price per horsepower and keep ratios up to
300. Only the modelling columns are carried, so the one shuffle (the duplicate
collapse on ``index``) moves narrow rows. The class comparisons read the stored
cleaned table, so a run cleans once however many reports it makes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.operators import cleaning, profile
from tabkit.operators.classes import class_density, class_summary, correlation_matrix
from tabkit.operators.metrics import classification_report, confusion_matrix
from tabkit.plans.raw import KEY, PLACEHOLDER, RATIO_MAX, plausible
from tabkit.sources.tables import read_adverts, read_table, stored_stage

# Columns kept by cleaning, in output order.
CLEAN_COLUMNS = [
    "index",
    "price",
    "vehicleType",
    "yearOfRegistration",
    "gearbox",
    "powerPS",
    "kilometer",
    "fuelType",
    "brand",
    "notRepairedDamage",
    "postalCode",
    "priceOf1PS",
]
# A repeated advert keeps its latest crawl: greatest crawl time, then last seen, then price.
LATEST_CRAWL = ["dateCrawled", "lastSeen", "price"]
CLEAN_TEXT_COLUMNS = ["vehicleType", "gearbox", "fuelType", "brand", "notRepairedDamage"]
CLEAN_NUMERIC_COLUMNS = ["price", "yearOfRegistration", "powerPS", "kilometer", "postalCode", "priceOf1PS"]
# The four continuous columns compared between brand classes.
CLASS_NUMERIC_COLUMNS = ["price", "powerPS", "yearOfRegistration", "priceOf1PS"]
PREMIUM = "Premium brand"
OTHER = "Other brand"


def label_brands(adverts: DataFrame, keywords: DataFrame, groups: DataFrame, out: str = "brand") -> DataFrame:
    """Replace ``brand`` by its class label; ``by_keyword`` tells whether a title keyword decided it."""
    tagged = cleaning.keyword_relabel(adverts, keywords, "name", "brand", matched="__kw", out="__kwbrand")
    grouped = cleaning.recode_groups(tagged, groups, "brand", "brand", "brand_group", out="__grouped")
    label = F.when(F.col("__kw").isNotNull(), F.col("__kwbrand")).otherwise(F.col("__grouped"))
    return (
        grouped.withColumn("by_keyword", F.col("__kw").isNotNull())
        .withColumn(out, label)
        .drop("__kw", "__kwbrand", "__grouped")
    )


def clean(adverts: DataFrame, keywords: DataFrame, groups: DataFrame) -> DataFrame:
    """Plausible, labelled adverts with ``priceOf1PS``, one row per index (lazy)."""
    needed = [c for c in CLEAN_COLUMNS if c != "priceOf1PS"] + ["name", "dateCrawled", "lastSeen"]
    labelled = label_brands(adverts.select(*needed), keywords, groups).drop("name", "by_keyword")
    latest = cleaning.collapse_duplicates(labelled, KEY, LATEST_CRAWL)
    kept = latest.where(plausible())
    kept = cleaning.sentinel_to_null(kept, PLACEHOLDER, CLEAN_TEXT_COLUMNS)
    kept = cleaning.ratio_feature(kept, "price", "powerPS", "priceOf1PS")
    return kept.where(F.col("priceOf1PS") <= F.lit(RATIO_MAX)).select(*CLEAN_COLUMNS)


def cleaned_adverts(spark: SparkSession, root: str) -> DataFrame:
    adverts = read_adverts(spark, root)
    return clean(adverts, read_table(spark, root, "name_keywords"), read_table(spark, root, "brand_groups"))


# Tables cleaning reads; a stored cleaned table is reused while they are unchanged.
CLEAN_INPUTS = ("adverts", "name_keywords", "brand_groups")


def clean_adverts(spark: SparkSession, root: str) -> DataFrame:
    """Clean the adverts and write the cleaned table; returns the stored table."""
    return stored_stage(spark, "cleaned_adverts", root, CLEAN_INPUTS, {}, lambda: cleaned_adverts(spark, root))


def label_adverts(spark: SparkSession, root: str) -> DataFrame:
    """Adverts per class label, and how many got their label from a title keyword."""
    adverts = read_adverts(spark, root).select("name", "brand")
    labelled = label_brands(
        adverts, read_table(spark, root, "name_keywords"), read_table(spark, root, "brand_groups"), out="label"
    )
    return labelled.groupBy("label").agg(
        F.count(F.lit(1)).alias("adverts"), F.count_if(F.col("by_keyword")).alias("by_keyword")
    )


def brand_class_summary(spark: SparkSession, root: str) -> DataFrame:
    """Premium against other brands: count, mean, median, std, min and max of four columns."""
    return class_summary(clean_adverts(spark, root), "brand", CLASS_NUMERIC_COLUMNS)


def group_summary_approx(spark: SparkSession, root: str) -> DataFrame:
    return class_summary(clean_adverts(spark, root), "brand", CLASS_NUMERIC_COLUMNS, approx=True)


def describe_cleaned(spark: SparkSession, root: str) -> DataFrame:
    return profile.describe(clean_adverts(spark, root), CLEAN_NUMERIC_COLUMNS)


def missing_share_cleaned(spark: SparkSession, root: str) -> DataFrame:
    return profile.missing_share(clean_adverts(spark, root), [c for c in CLEAN_COLUMNS if c != KEY])


def select_by_type(spark: SparkSession, root: str) -> DataFrame:
    return profile.select_by_type(cleaned_adverts(spark, root), exclude=[KEY])


def correlation_matrix_cleaned(spark: SparkSession, root: str) -> DataFrame:
    return correlation_matrix(clean_adverts(spark, root), CLEAN_NUMERIC_COLUMNS)


def class_density_cleaned(spark: SparkSession, root: str) -> DataFrame:
    return class_density(clean_adverts(spark, root), "brand", CLASS_NUMERIC_COLUMNS)


def class_density_binned(spark: SparkSession, root: str) -> DataFrame:
    return class_density(clean_adverts(spark, root), "brand", CLASS_NUMERIC_COLUMNS, binned=True)


def rule_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Stand-in predictions for checking the metrics: strong or automatic cars are called premium."""
    rows = clean_adverts(spark, root).where(F.col("brand").isin(OTHER, PREMIUM))
    return rows.select(
        KEY,
        (F.col("brand") == PREMIUM).cast("int").alias("label"),
        ((F.col("powerPS") >= 140) | F.coalesce(F.col("gearbox") == "automatik", F.lit(False)))
        .cast("int")
        .alias("prediction"),
    )


def rule_classification_report(spark: SparkSession, root: str) -> DataFrame:
    return classification_report(rule_predictions(spark, root))


def rule_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return confusion_matrix(rule_predictions(spark, root))


# ---------------------------------------------------------------------------
# The same results as DuckDB SQL.

_LATEST_ORDER = ", ".join(
    ["dateCrawled DESC", "lastSeen DESC", "price DESC"]
    + [f'"{c}" DESC NULLS LAST' for c in CLEAN_COLUMNS if c not in ("index", "price", "priceOf1PS")]
)

CLEANED_ADVERTS_SQL = f"""
WITH labelled AS (
  SELECT a."index", a.price, a.vehicleType, a.yearOfRegistration, a.gearbox, a.powerPS, a.kilometer,
         a.fuelType,
         CASE WHEN m.keyword IS NOT NULL THEN m.label ELSE coalesce(g.brand_group, a.brand) END AS brand,
         a.notRepairedDamage, a.postalCode, a.dateCrawled, a.lastSeen
  FROM adverts a
  LEFT JOIN brand_groups g ON g.brand = a.brand
  LEFT JOIN LATERAL (
    SELECT k.keyword, k.label FROM name_keywords k
    WHERE contains(lower(a.name), k.keyword) ORDER BY k.keyword LIMIT 1
  ) m ON TRUE
),
latest AS (
  SELECT * FROM labelled
  QUALIFY row_number() OVER (PARTITION BY "index" ORDER BY {_LATEST_ORDER}) = 1
),
kept AS (
  SELECT "index", price, nullif(vehicleType, 'andere') AS vehicleType, yearOfRegistration,
         nullif(gearbox, 'andere') AS gearbox, powerPS, kilometer, nullif(fuelType, 'andere') AS fuelType,
         nullif(brand, 'andere') AS brand, nullif(notRepairedDamage, 'andere') AS notRepairedDamage,
         postalCode, CAST(price AS DOUBLE) / CAST(powerPS AS DOUBLE) AS priceOf1PS
  FROM latest
  WHERE yearOfRegistration BETWEEN 2001 AND 2016 AND price BETWEEN 200 AND 60000
    AND powerPS BETWEEN 39 AND 550
)
SELECT * FROM kept WHERE priceOf1PS <= 300
"""

ADVERTS_PER_LABEL_SQL = """
WITH l AS (
  SELECT m.keyword IS NOT NULL AS by_kw,
         CASE WHEN m.keyword IS NOT NULL THEN m.label ELSE coalesce(g.brand_group, a.brand) END AS label
  FROM adverts a
  LEFT JOIN brand_groups g ON g.brand = a.brand
  LEFT JOIN LATERAL (
    SELECT k.keyword, k.label FROM name_keywords k
    WHERE contains(lower(a.name), k.keyword) ORDER BY k.keyword LIMIT 1
  ) m ON TRUE
)
SELECT label, count(*) AS adverts, count(*) FILTER (WHERE by_kw) AS by_keyword FROM l GROUP BY label
"""


def _unpivot_sql(source: str, columns: list[str], ids: list[str]) -> str:
    parts = [
        f"""SELECT {", ".join(f'"{i}"' for i in ids)}{", " if ids else ""}'{c}' AS "column", CAST("{c}" AS DOUBLE) AS value FROM {source}"""
        for c in columns
    ]
    return " UNION ALL ".join(parts)


BRAND_CLASS_SUMMARY_SQL = f"""
WITH clean AS ({CLEANED_ADVERTS_SQL}),
long AS ({_unpivot_sql("clean", CLASS_NUMERIC_COLUMNS, ["brand"])})
SELECT brand, "column", count(value) AS "rows", avg(value) AS mean, quantile_cont(value, 0.5) AS median,
       stddev_samp(value) AS std, min(value) AS min, max(value) AS max
FROM long WHERE value IS NOT NULL GROUP BY brand, "column"
"""

_CLEAN_DESCRIBE_ROWS = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count("{c}") AS count, avg("{c}") AS mean, stddev_samp("{c}") AS std,
       CAST(min("{c}") AS DOUBLE) AS min, quantile_cont("{c}", 0.25) AS q25,
       quantile_cont("{c}", 0.5) AS q50, quantile_cont("{c}", 0.75) AS q75,
       CAST(max("{c}") AS DOUBLE) AS max FROM clean"""
    for c in CLEAN_NUMERIC_COLUMNS
)
CLEANED_NUMERIC_SUMMARY_SQL = f"WITH clean AS ({CLEANED_ADVERTS_SQL}) SELECT * FROM ({_CLEAN_DESCRIBE_ROWS})"

_CLEAN_MISSING_ROWS = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count(*) - count("{c}") AS missing, count(*) AS n FROM clean"""
    for c in CLEAN_COLUMNS
    if c != KEY
)
CLEANED_MISSING_SHARE_SQL = f"""
WITH clean AS ({CLEANED_ADVERTS_SQL})
SELECT "column", missing, missing / n AS missing_share, 1 - missing / n AS present_share
FROM ({_CLEAN_MISSING_ROWS})
"""

_PAIRS = [(a, b) for a in CLEAN_NUMERIC_COLUMNS for b in CLEAN_NUMERIC_COLUMNS]
CLEANED_CORRELATIONS_SQL = f"""
WITH clean AS ({CLEANED_ADVERTS_SQL})
""" + " UNION ALL ".join(
    f"""SELECT '{a}' AS "left", '{b}' AS "right",
       CASE WHEN var_samp(CAST("{a}" AS DOUBLE)) FILTER (WHERE "{b}" IS NOT NULL) > 0
             AND var_samp(CAST("{b}" AS DOUBLE)) FILTER (WHERE "{a}" IS NOT NULL) > 0
            THEN corr(CAST("{a}" AS DOUBLE), CAST("{b}" AS DOUBLE)) END AS r,
       count(*) FILTER (WHERE "{a}" IS NOT NULL AND "{b}" IS NOT NULL) AS "rows"
       FROM clean"""
    for a, b in _PAIRS
)

RULE_PREDICTIONS_SQL = f"""
SELECT "index", CAST(brand = 'Premium brand' AS INTEGER) AS label,
       CAST(powerPS >= 140 OR coalesce(gearbox = 'automatik', FALSE) AS INTEGER) AS prediction
FROM ({CLEANED_ADVERTS_SQL}) WHERE brand IN ('Other brand', 'Premium brand')
"""

RULE_CONFUSION_SQL = f"""
WITH p AS ({RULE_PREDICTIONS_SQL}),
grid AS (SELECT l AS label, q AS prediction FROM (VALUES (0), (1)) a(l), (VALUES (0), (1)) b(q))
SELECT g.label, g.prediction, count(p."index") AS count
FROM grid g LEFT JOIN p ON p.label = g.label AND p.prediction = g.prediction
GROUP BY g.label, g.prediction
"""

RULE_REPORT_SQL = f"""
WITH p AS ({RULE_PREDICTIONS_SQL}),
c AS (
  SELECT count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn
  FROM p
),
k AS (
  SELECT 'class 0' AS "row", tn AS t, fn AS f_pred, fp AS f_act, tn + fp AS support, tp, tn, fp, fn FROM c
  UNION ALL
  SELECT 'class 1', tp, fp, fn, tp + fn, tp, tn, fp, fn FROM c
),
m AS (
  SELECT "row", support, (tp + tn) / (tp + tn + fp + fn) AS accuracy,
         CASE WHEN t + f_pred = 0 THEN 0 ELSE t / (t + f_pred) END AS precision,
         CASE WHEN t + f_act = 0 THEN 0 ELSE t / (t + f_act) END AS recall
  FROM k
),
f AS (
  SELECT *, CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1
  FROM m
)
SELECT "row", precision, recall, f1, support, accuracy FROM f
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support), max(accuracy) FROM f
UNION ALL
SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), sum(support), max(accuracy) FROM f
"""

KERNEL_DENSITY_SQL = f"""
WITH clean AS ({CLEANED_ADVERTS_SQL}),
long AS ({_unpivot_sql("clean", CLASS_NUMERIC_COLUMNS, ["brand"])}),
st AS (
  SELECT "column", brand, count(value) AS n, stddev_samp(value) AS sd, min(value) AS mn, max(value) AS mx
  FROM long WHERE value IS NOT NULL GROUP BY "column", brand HAVING stddev_samp(value) > 0
),
bw AS (SELECT *, sd * pow(n, -0.2) AS h FROM st),
grid AS (
  SELECT "column", brand, n, h, p AS point,
         (mn - 3 * h) + p * ((mx + 3 * h) - (mn - 3 * h)) / 199 AS x
  FROM bw, range(200) t(p)
)
SELECT g."column", g.brand, CAST(g.point AS INTEGER) AS point, g.x,
       sum(exp(-0.5 * pow((g.x - l.value) / g.h, 2))) / (g.n * g.h * sqrt(2 * pi())) AS density,
       g.h AS bandwidth
FROM grid g JOIN long l ON l."column" = g."column" AND l.brand = g.brand AND l.value IS NOT NULL
GROUP BY g."column", g.brand, g.point, g.x, g.n, g.h
"""
