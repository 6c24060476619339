"""From cleaned adverts to the encoded feature table, its dictionary, the labelled
features, the exact split, z-scores and balanced bags.

Intermediate tables that several passes read (cleaned, imputed and banded
adverts, the code dictionary, the encoded rows, the labelled split) are written
below the scratch folder and read back, which cuts the lineage and keeps
executor loss from recomputing the duplicate collapse. Each is keyed by its
inputs' signature and the seed, so the jobs that share a stage build it once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.functions.hashing import seeded_hash_sql
from tabkit.functions.lookup import join_null_safe
from tabkit.operators import cleaning, features, profile, sampling
from tabkit.operators.classes import class_distribution as category_shares
from tabkit.operators.classes import class_summary, correlation_matrix
from tabkit.operators.ranking import rank_within
from tabkit.plans.cleaned import CLEAN_INPUTS, CLEAN_TEXT_COLUMNS, CLEANED_ADVERTS_SQL, OTHER, PREMIUM, clean_adverts
from tabkit.plans.raw import KEY, PLACEHOLDER
from tabkit.sources.tables import read_table, stored_stage

SEED = 42
BAGS = 10
# Every table the prepared stages are derived from.
PREPARED_INPUTS = (*CLEAN_INPUTS, "band_edges")
IMPUTED_COLUMNS = ["vehicleType", "gearbox", "fuelType", "notRepairedDamage"]
BANDED_COLUMNS = ["postalCode", "kilometer"]
# Every advert column with missing cells, and the value that stands for a missing one besides NULL.
MISSING_TOKENS = {
    "vehicleType": PLACEHOLDER,
    "gearbox": PLACEHOLDER,
    "powerPS": 0,
    "model": PLACEHOLDER,
    "monthOfRegistration": 0,
    "fuelType": PLACEHOLDER,
    "notRepairedDamage": PLACEHOLDER,
}
ENCODED_COLUMNS = ["vehicleType", "gearbox", "fuelType", "kilometer", "postalCode", "brand"]
# Model features in their fixed order; category codes count as numbers.
FEATURES = [
    "price",
    "vehicleType",
    "yearOfRegistration",
    "gearbox",
    "powerPS",
    "kilometer",
    "fuelType",
    "postalCode",
    "priceOf1PS",
]
ENCODED_OUTPUT = [
    "index",
    "price",
    "vehicleType",
    "yearOfRegistration",
    "gearbox",
    "powerPS",
    "kilometer",
    "fuelType",
    "brand",
    "postalCode",
    "priceOf1PS",
]
IMPUTED_NUMERIC = ["price", "yearOfRegistration", "powerPS", "priceOf1PS"]
SUMMARY_COLUMNS = FEATURES
DISTRIBUTION_COLUMNS = ["vehicleType", "gearbox", "fuelType", "kilometer", "postalCode"]


def impute_and_band(clean: DataFrame, edges: DataFrame, seed: int = SEED) -> DataFrame:
    """Seeded frequency imputation of the four category columns, then postal and mileage bands."""
    imputed = features.frequency_impute(clean, KEY, IMPUTED_COLUMNS, seed)
    for column in BANDED_COLUMNS:
        imputed = cleaning.bin_values(imputed, column, cleaning.read_band_edges(edges, column))
    return imputed


def stored_clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_adverts(spark, root)


def _stage(spark: SparkSession, name: str, root: str, seed: int, build) -> DataFrame:
    return stored_stage(spark, name, root, PREPARED_INPUTS, {"seed": seed}, build)


def imputed_listings(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Cleaned adverts after imputation and banding (labels as text), stored."""
    return _stage(
        spark,
        "imputed_listings",
        root,
        seed,
        lambda: impute_and_band(stored_clean(spark, root), read_table(spark, root, "band_edges"), seed),
    )


def encode_listings(imputed: DataFrame, dictionary: DataFrame) -> DataFrame:
    encoded = features.apply_label_encoder(imputed.drop("notRepairedDamage"), dictionary, ENCODED_COLUMNS)
    return encoded.select(*ENCODED_OUTPUT)


def prepared_tables(spark: SparkSession, root: str, seed: int = SEED) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(imputed rows, stored code dictionary, stored encoded rows)."""
    imputed = imputed_listings(spark, root, seed)
    dictionary = _stage(spark, "code_dictionary", root, seed, lambda: features.fit_label_encoder(imputed, ENCODED_COLUMNS))
    encoded = _stage(spark, "encoded_listings", root, seed, lambda: encode_listings(imputed, dictionary))
    return imputed, dictionary, encoded


def frequency_impute(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    clean = stored_clean(spark, root)
    return features.frequency_impute(clean, KEY, IMPUTED_COLUMNS, seed).select(KEY, *IMPUTED_COLUMNS)


def impute_every_column(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """All adverts with the missing cells of every column drawn from that column's own values.

    ``filled`` counts the cells filled in a row. Rows with equal ``index`` get equal draws.
    """
    tokens = {c: F.lit(token) for c, token in MISSING_TOKENS.items()}
    present = read_table(spark, root, "adverts").select(KEY, *[F.nullif(F.col(c), token).alias(c) for c, token in tokens.items()])
    missing = F.array(*[F.col(c).isNull() for c in tokens]).alias("missing")
    imputed = features.frequency_impute(present.select("*", missing), KEY, list(tokens), seed)
    filled = sum((F.col("missing")[i] & F.col(c).isNotNull()).cast("int") for i, c in enumerate(tokens))
    return imputed.select(KEY, *tokens, filled.alias("filled"))


def prepare_listings(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """The encoded feature table; the dictionary is written beside it."""
    return prepared_tables(spark, root, seed)[2]


def distinct_levels(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    return prepared_tables(spark, root, seed)[1].select("column", "value", F.col("code").cast("int"))


def label_encode(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    return prepare_listings(spark, root, seed).select(KEY, *ENCODED_COLUMNS)


def label_decode(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    _, dictionary, encoded = prepared_tables(spark, root, seed)
    decoded = features.apply_label_decoder(
        encoded.select(KEY, "brand", "kilometer", "postalCode"),
        dictionary,
        [("brand", "brand_name"), ("kilometer", "kilometer_name"), ("postalCode", "postal_name")],
    )
    return decoded.select(KEY, "brand_name", "kilometer_name", "postal_name")


def class_distribution(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    return category_shares(imputed_listings(spark, root, seed), "brand", DISTRIBUTION_COLUMNS)


def _band_levels(edges: DataFrame, column: str) -> dict[str, int]:
    return {e[2]: int(e[3]) for e in cleaning.read_band_edges(edges, column)}


def group_summary(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Per brand class: mean, median, std of the numeric columns; min and max of all nine as text.

    Numbers compare as numbers, text in binary order and bands in band order.
    """
    imputed = imputed_listings(spark, root, seed)
    numeric = class_summary(imputed, "brand", IMPUTED_NUMERIC).select("brand", "column", "mean", "median", "std")
    edges = read_table(spark, root, "band_edges")
    extent_aggs = []
    for c in SUMMARY_COLUMNS:
        if c in BANDED_COLUMNS:
            levels = _band_levels(edges, c)
            level_map = F.create_map(*[x for k, v in sorted(levels.items()) for x in (F.lit(k), F.lit(v))])
            packed = F.struct(F.try_element_at(level_map, F.col(c)).alias("o"), F.col(c).alias("v"))
            packed = F.when(F.col(c).isNotNull(), packed)
            extent_aggs += [F.min(packed)["v"].alias(f"min_{c}"), F.max(packed)["v"].alias(f"max_{c}")]
        elif c in IMPUTED_NUMERIC:
            extent_aggs += [F.min(c).cast("string").alias(f"min_{c}"), F.max(c).cast("string").alias(f"max_{c}")]
        else:
            extent_aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    wide = imputed.groupBy("brand").agg(*extent_aggs)
    long = wide.select(
        "brand",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column"), F.col(f"min_{c}").alias("min"), F.col(f"max_{c}").alias("max"))
                    for c in SUMMARY_COLUMNS
                ]
            )
        ).alias("__e"),
    ).select("brand", "__e.column", "__e.min", "__e.max")
    return join_null_safe(long, numeric, ["brand", "column"], "left").select(
        "brand", "column", "mean", "median", "std", "min", "max"
    )


def describe_imputed(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    return profile.describe(imputed_listings(spark, root, seed), IMPUTED_NUMERIC)


def missing_share_imputed(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    imputed = imputed_listings(spark, root, seed)
    return profile.missing_share(imputed, [c for c in imputed.columns if c != KEY]).select(
        "column", "missing", "missing_share"
    )


def _text_shares(df: DataFrame, stage: str) -> DataFrame:
    long = df.select(*CLEAN_TEXT_COLUMNS).unpivot([], CLEAN_TEXT_COLUMNS, "column", "value").where(
        F.col("value").isNotNull()
    )
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))
    totals = counts.groupBy("column").agg(F.sum("count").alias("__t"))
    return counts.join(F.broadcast(totals), "column").select(
        F.lit(stage).alias("stage"), "column", "value", "count", (F.col("count") / F.col("__t")).alias("share")
    )


def frequency_tables_cleaned(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Text-column frequencies after cleaning and after imputation, to compare the shares."""
    clean = stored_clean(spark, root)
    imputed = features.frequency_impute(clean, KEY, IMPUTED_COLUMNS, seed)
    return _text_shares(clean, "cleaned").unionByName(_text_shares(imputed, "imputed"))


def encoded_correlation(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    encoded = prepare_listings(spark, root, seed)
    return correlation_matrix(encoded, [c for c in ENCODED_OUTPUT if c != KEY])


def rank_scores(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Each column's correlation with the brand code, highest first (NULL scores last)."""
    corr = encoded_correlation(spark, root, seed)
    scores = corr.where((F.col("right") == "brand") & (F.col("left") != "brand")).select(
        F.col("left").alias("name"), F.col("r").alias("score")
    )
    return rank_within(scores, [], [F.col("score").desc_nulls_last(), F.col("name").asc()], out="rank")


def labelled_features(encoded: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Rows of the two brand classes: key, the nine features as doubles, and label 1 for premium."""
    codes = {
        r["value"]: int(r["code"])
        for r in dictionary.where(F.col("column") == "brand").where(F.col("value").isin(OTHER, PREMIUM)).collect()
    }
    kept = encoded.where(F.col("brand").isin([codes[v] for v in (OTHER, PREMIUM) if v in codes]))
    return kept.select(
        KEY,
        F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("features"),
        (F.col("brand") == F.lit(codes.get(PREMIUM, -1))).cast("int").alias("label"),
    )


def features_and_label(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    _, dictionary, encoded = prepared_tables(spark, root, seed)
    return labelled_features(encoded, dictionary)


def split_rows(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Labelled features with their split, stored."""
    labelled = _stage(spark, "labelled_features", root, seed, lambda: features_and_label(spark, root, seed))
    return _stage(spark, "split_features", root, seed, lambda: sampling.stratified_split(labelled, KEY, "label", seed))


def stratified_split(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    return split_rows(spark, root, seed).select(KEY, "label", "split")


def split_shapes(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    rows = split_rows(spark, root, seed)
    return sampling.split_sizes(rows, "split", "label", len(FEATURES)).select(
        "split", "label", F.col("rows").cast("bigint"), F.col("features").cast("int")
    )


def class_imbalance(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    train = split_rows(spark, root, seed).where(F.col("split") == "train")
    return sampling.imbalance_ratio(train, "label")


def feature_scaling(rows: DataFrame) -> dict[str, tuple[float, float]]:
    """Mean and population std of each feature over the train split."""
    train = rows.where(F.col("split") == "train")
    return features.fit_standard_scaler(train.select(*[F.col("features")[i].alias(f) for i, f in enumerate(FEATURES)]), FEATURES)


def scale_features(rows: DataFrame, scaling: dict[str, tuple[float, float]]) -> DataFrame:
    scaled = F.array(*[features.scaled(F.col("features")[i], *scaling[f]) for i, f in enumerate(FEATURES)])
    return rows.withColumn("features", scaled)


def standardize_rows(rows: DataFrame) -> DataFrame:
    """Z-scores with the train split's mean and population std, applied to every split."""
    return scale_features(rows, feature_scaling(rows)).select(KEY, "split", "features", "label")


def standardize(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    return standardize_rows(split_rows(spark, root, seed))


def balanced_sample(spark: SparkSession, root: str, seed: int = SEED, bags: int = BAGS) -> DataFrame:
    train = split_rows(spark, root, seed).where(F.col("split") == "train")
    return sampling.balanced_bags(train, KEY, "label", seed, bags).select("bag", KEY, "label")


# ---------------------------------------------------------------------------
# The same results as DuckDB SQL.


def _impute_sql(seed: int) -> str:
    states = ",\n".join(
        f"""st_{c} AS (
  SELECT value, coalesce(sum(cnt) OVER (ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS s,
         coalesce(sum(cnt) OVER (ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + cnt AS e,
         sum(cnt) OVER () AS t
  FROM (SELECT "{c}" AS value, count(*) AS cnt FROM clean WHERE "{c}" IS NOT NULL GROUP BY 1)
)"""
        for c in IMPUTED_COLUMNS
    )
    joins = "\n".join(
        f"""LEFT JOIN st_{c} ON clean."{c}" IS NULL
  AND {seeded_hash_sql(seed, f"'{c}'", 'clean."index"')} % st_{c}.t >= st_{c}.s
  AND {seeded_hash_sql(seed, f"'{c}'", 'clean."index"')} % st_{c}.t < st_{c}.e"""
        for c in IMPUTED_COLUMNS
    )
    cols = ", ".join(
        f'coalesce(clean."{c}", st_{c}.value) AS "{c}"' if c in IMPUTED_COLUMNS else f'clean."{c}"'
        for c in ["index", "price", "vehicleType", "yearOfRegistration", "gearbox", "powerPS", "kilometer",
                  "fuelType", "brand", "notRepairedDamage", "postalCode", "priceOf1PS"]
    )
    return f"""WITH clean AS ({CLEANED_ADVERTS_SQL}),
{states}
SELECT {cols} FROM clean
{joins}"""


IMPUTED_ADVERTS_SQL = _impute_sql(SEED)

IMPUTED_CELLS_SQL = f"""SELECT "index", {", ".join(f'"{c}"' for c in IMPUTED_COLUMNS)} FROM ({IMPUTED_ADVERTS_SQL})"""

BANDED_ADVERTS_SQL = f"""
SELECT i."index", i.price, i.vehicleType, i.yearOfRegistration, i.gearbox, i.powerPS, k.label AS kilometer,
       i.fuelType, i.brand, i.notRepairedDamage, p.label AS postalCode, i.priceOf1PS
FROM ({IMPUTED_ADVERTS_SQL}) i
LEFT JOIN band_edges p ON p.variable = 'postalCode' AND i.postalCode > p.lower_exclusive AND i.postalCode <= p.upper_inclusive
LEFT JOIN band_edges k ON k.variable = 'kilometer' AND i.kilometer > k.lower_exclusive AND i.kilometer <= k.upper_inclusive
"""

_LEVEL_ROWS = " UNION ALL ".join(
    f"""SELECT DISTINCT '{c}' AS "column", CAST("{c}" AS VARCHAR) AS value FROM banded WHERE "{c}" IS NOT NULL"""
    for c in ENCODED_COLUMNS
)
CODE_DICTIONARY_SQL = f"""
WITH banded AS ({BANDED_ADVERTS_SQL})
SELECT "column", value, CAST(row_number() OVER (PARTITION BY "column" ORDER BY value) - 1 AS INTEGER) AS code
FROM ({_LEVEL_ROWS})
"""

ENCODED_LISTINGS_SQL = f"""
WITH banded AS ({BANDED_ADVERTS_SQL}),
dict AS (
  SELECT "column", value, CAST(row_number() OVER (PARTITION BY "column" ORDER BY value) - 1 AS INTEGER) AS code
  FROM ({_LEVEL_ROWS})
)
SELECT b."index", b.price, dv.code AS vehicleType, b.yearOfRegistration, dg.code AS gearbox, b.powerPS,
       dk.code AS kilometer, df.code AS fuelType, db.code AS brand, dp.code AS postalCode, b.priceOf1PS
FROM banded b
LEFT JOIN dict dv ON dv."column" = 'vehicleType' AND dv.value = b.vehicleType
LEFT JOIN dict dg ON dg."column" = 'gearbox' AND dg.value = b.gearbox
LEFT JOIN dict dk ON dk."column" = 'kilometer' AND dk.value = b.kilometer
LEFT JOIN dict df ON df."column" = 'fuelType' AND df.value = b.fuelType
LEFT JOIN dict db ON db."column" = 'brand' AND db.value = b.brand
LEFT JOIN dict dp ON dp."column" = 'postalCode' AND dp.value = b.postalCode
"""

ENCODED_CODES_SQL = f"""SELECT "index", vehicleType, gearbox, fuelType, kilometer, postalCode, brand FROM ({ENCODED_LISTINGS_SQL})"""

CATEGORY_SHARES_SQL = f"""
WITH banded AS ({BANDED_ADVERTS_SQL}),
long AS ({" UNION ALL ".join(f"SELECT '{c}' AS \"column\", brand, CAST(\"{c}\" AS VARCHAR) AS value FROM banded" for c in DISTRIBUTION_COLUMNS)}),
counts AS (SELECT "column", brand, value, count(*) AS count FROM long WHERE value IS NOT NULL GROUP BY ALL)
SELECT "column", brand, value, count, count / sum(count) OVER (PARTITION BY "column", brand) AS share FROM counts
"""

_IMPUTED_DESCRIBE_ROWS = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count("{c}") AS count, avg("{c}") AS mean, stddev_samp("{c}") AS std,
       CAST(min("{c}") AS DOUBLE) AS min, quantile_cont("{c}", 0.25) AS q25,
       quantile_cont("{c}", 0.5) AS q50, quantile_cont("{c}", 0.75) AS q75,
       CAST(max("{c}") AS DOUBLE) AS max FROM banded"""
    for c in IMPUTED_NUMERIC
)
IMPUTED_NUMERIC_SUMMARY_SQL = f"WITH banded AS ({BANDED_ADVERTS_SQL}) SELECT * FROM ({_IMPUTED_DESCRIBE_ROWS})"

_IMPUTED_MISSING_ROWS = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count(*) - count("{c}") AS missing, count(*) AS n FROM banded"""
    for c in ["price", "vehicleType", "yearOfRegistration", "gearbox", "powerPS", "kilometer", "fuelType", "brand",
              "notRepairedDamage", "postalCode", "priceOf1PS"]
)
IMPUTED_MISSING_SHARE_SQL = f"""
WITH banded AS ({BANDED_ADVERTS_SQL})
SELECT "column", missing, missing / n AS missing_share FROM ({_IMPUTED_MISSING_ROWS})
"""

_ENC_COLS = [c for c in ENCODED_OUTPUT if c != KEY]
ENCODED_CORRELATIONS_SQL = f"WITH enc AS ({ENCODED_LISTINGS_SQL})\n" + " UNION ALL ".join(
    f"""SELECT '{a}' AS "left", '{b}' AS "right",
       CASE WHEN var_samp(CAST("{a}" AS DOUBLE)) FILTER (WHERE "{b}" IS NOT NULL) > 0
             AND var_samp(CAST("{b}" AS DOUBLE)) FILTER (WHERE "{a}" IS NOT NULL) > 0
            THEN corr(CAST("{a}" AS DOUBLE), CAST("{b}" AS DOUBLE)) END AS r,
       count(*) FILTER (WHERE "{a}" IS NOT NULL AND "{b}" IS NOT NULL) AS "rows"
       FROM enc"""
    for a in _ENC_COLS
    for b in _ENC_COLS
)

BRAND_CORRELATION_RANKS_SQL = f"""
SELECT "left" AS name, r AS score,
       CAST(row_number() OVER (ORDER BY r DESC NULLS LAST, "left") AS INTEGER) AS rank
FROM ({ENCODED_CORRELATIONS_SQL}) WHERE "right" = 'brand' AND "left" <> 'brand'
"""

LABELLED_ROWS_SQL = f"""
SELECT "index", CAST(brand = 'Premium brand' AS INTEGER) AS label
FROM ({BANDED_ADVERTS_SQL}) WHERE brand IN ('Other brand', 'Premium brand')
"""


def _split_sql(seed: int) -> str:
    h = seeded_hash_sql(seed, "'split'", '"index"')
    return f"""
WITH lab AS ({LABELLED_ROWS_SQL}),
tot AS (SELECT count(*) AS n, CAST(ceil(count(*) * 0.25) AS BIGINT) AS held FROM lab),
tot2 AS (SELECT n, held, CAST(ceil(held * 0.5) AS BIGINT) AS test FROM tot),
cc AS (SELECT label, count(*) AS c FROM lab GROUP BY label),
hb AS (
  SELECT cc.label, cc.c, (cc.c * t.held) // t.n AS base, (cc.c * t.held) % t.n AS rem, t.held, t.test, t.n
  FROM cc, tot2 t
),
hq AS (
  SELECT label, c, test, held,
         base + CASE WHEN row_number() OVER (ORDER BY rem DESC, label) <= held - sum(base) OVER () THEN 1 ELSE 0 END AS hq
  FROM hb
),
tb AS (SELECT label, hq, test, held, (hq * test) // held AS base, (hq * test) % held AS rem FROM hq),
q AS (
  SELECT label, hq,
         base + CASE WHEN row_number() OVER (ORDER BY rem DESC, label) <= test - sum(base) OVER () THEN 1 ELSE 0 END AS tq
  FROM tb
),
ranked AS (
  SELECT "index", label, row_number() OVER (PARTITION BY label ORDER BY {h}, "index") AS rn FROM lab
)
SELECT r."index", r.label,
       CASE WHEN r.rn <= q.tq THEN 'test' WHEN r.rn <= q.hq THEN 'validation' ELSE 'train' END AS split
FROM ranked r JOIN q USING (label)
"""


STRATIFIED_SPLIT_SQL = _split_sql(SEED)

SPLIT_SHAPES_SQL = f"""
SELECT split, label, count(*) AS "rows", 9 AS features FROM ({STRATIFIED_SPLIT_SQL}) GROUP BY split, label
"""

TRAIN_IMBALANCE_SQL = f"""
SELECT count(*) FILTER (WHERE label = 0) AS negatives, count(*) FILTER (WHERE label = 1) AS positives,
       CASE WHEN count(*) FILTER (WHERE label = 1) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE label = 0) / count(*) FILTER (WHERE label = 1) END AS ratio
FROM ({STRATIFIED_SPLIT_SQL}) WHERE split = 'train'
"""


def _bags_sql(seed: int, bags: int) -> str:
    h = seeded_hash_sql(seed, "'bag:' || CAST(b.bag AS VARCHAR)", 't."index"')
    return f"""
WITH t AS (SELECT "index", label FROM ({STRATIFIED_SPLIT_SQL}) WHERE split = 'train'),
cc AS (SELECT label, count(*) AS c FROM t GROUP BY label),
mino AS (SELECT label AS ml, c AS m FROM cc ORDER BY c, label LIMIT 1),
b AS (SELECT CAST(range AS INTEGER) AS bag FROM range({bags})),
maj AS (
  SELECT b.bag, t."index", t.label,
         row_number() OVER (PARTITION BY b.bag ORDER BY {h}, t."index") AS rn
  FROM t, b, mino WHERE t.label <> mino.ml
)
SELECT maj.bag, maj."index", maj.label FROM maj, mino WHERE maj.rn <= mino.m
UNION ALL
SELECT b.bag, t."index", t.label FROM t, b, mino WHERE t.label = mino.ml
"""


BALANCED_BAGS_SQL = _bags_sql(SEED, BAGS)

DECODED_NAMES_SQL = f"""
SELECT "index", brand AS brand_name, kilometer AS kilometer_name, postalCode AS postal_name
FROM ({BANDED_ADVERTS_SQL})
"""

LABELLED_FEATURES_SQL = f"""
WITH enc AS ({ENCODED_LISTINGS_SQL}), banded AS ({BANDED_ADVERTS_SQL})
SELECT e."index",
       [{", ".join(f'CAST(e."{c}" AS DOUBLE)' for c in FEATURES)}] AS features,
       CAST(b.brand = 'Premium brand' AS INTEGER) AS label
FROM enc e JOIN banded b ON b."index" = e."index"
WHERE b.brand IN ('Other brand', 'Premium brand')
"""

STANDARDIZED_FEATURES_SQL = f"""
WITH f AS ({LABELLED_FEATURES_SQL}), s AS ({STRATIFIED_SPLIT_SQL}),
j AS (SELECT f."index", s.split, f.label, {", ".join(f"f.features[{i + 1}] AS x{i}" for i in range(len(FEATURES)))}
      FROM f JOIN s ON s."index" = f."index"),
m AS (SELECT {", ".join(f"avg(x{i}) AS m{i}, CASE WHEN coalesce(stddev_pop(x{i}), 0) > 0 THEN stddev_pop(x{i}) ELSE 1 END AS s{i}" for i in range(len(FEATURES)))}
      FROM j WHERE split = 'train')
SELECT j."index", j.split, [{", ".join(f"(x{i} - m{i}) / s{i}" for i in range(len(FEATURES)))}] AS features, j.label
FROM j, m
"""

_CLEAN_TEXT_ROWS = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", "{c}" AS value FROM src"""
    for c in CLEAN_TEXT_COLUMNS
)


def _shares_sql(stage: str, source: str) -> str:
    return f"""SELECT '{stage}' AS stage, "column", value, count(*) AS count,
       count(*) / sum(count(*)) OVER (PARTITION BY "column") AS share
FROM (WITH src AS ({source}) {_CLEAN_TEXT_ROWS}) WHERE value IS NOT NULL GROUP BY "column", value"""


TEXT_SHARES_BY_STAGE_SQL = (
    _shares_sql("cleaned", CLEANED_ADVERTS_SQL) + "\nUNION ALL\n" + _shares_sql("imputed", IMPUTED_ADVERTS_SQL)
)

_EXTENT_ROWS = " UNION ALL ".join(
    (
        f"""SELECT brand, '{c}' AS "column",
       arg_min("{c}", lv_{c}.level) AS min, arg_max("{c}", lv_{c}.level) AS max
       FROM banded b LEFT JOIN band_edges lv_{c} ON lv_{c}.variable = '{c}' AND lv_{c}.label = b."{c}"
       WHERE "{c}" IS NOT NULL GROUP BY brand"""
        if c in BANDED_COLUMNS
        else f"""SELECT brand, '{c}' AS "column", CAST(min("{c}") AS VARCHAR) AS min, CAST(max("{c}") AS VARCHAR) AS max
       FROM banded WHERE "{c}" IS NOT NULL GROUP BY brand"""
    )
    for c in SUMMARY_COLUMNS
)
_NUMERIC_ROWS = " UNION ALL ".join(
    f"""SELECT brand, '{c}' AS "column", avg(CAST("{c}" AS DOUBLE)) AS mean,
       quantile_cont(CAST("{c}" AS DOUBLE), 0.5) AS median, stddev_samp(CAST("{c}" AS DOUBLE)) AS std
       FROM banded WHERE "{c}" IS NOT NULL GROUP BY brand"""
    for c in IMPUTED_NUMERIC
)
CLASS_SUMMARY_TEXT_SQL = f"""
WITH banded AS ({BANDED_ADVERTS_SQL}),
ext AS ({_EXTENT_ROWS}),
num AS ({_NUMERIC_ROWS})
SELECT e.brand, e."column", n.mean, n.median, n.std, e.min, e.max
FROM ext e LEFT JOIN num n ON n.brand IS NOT DISTINCT FROM e.brand AND n."column" = e."column"
"""
