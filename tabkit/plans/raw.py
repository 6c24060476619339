"""Jobs over the raw advert table: previews, profiles, row-wise cleaning steps.

Each job takes the folder holding the tables and returns a lazy DataFrame. The
SQL constants state the same results for DuckDB over the same tables and are
used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.operators import cleaning, profile
from tabkit.session import new_output_path
from tabkit.sources.tables import (
    ADVERT_COLUMNS,
    ADVERT_INTEGER_COLUMNS,
    ADVERT_TEXT_COLUMNS,
    read_adverts,
    read_table,
    write_table,
)

KEY = "index"
PLACEHOLDER = "andere"
# Inclusive plausibility bounds: registration year, price in euros, power in PS.
YEAR_BOUNDS = (2001, 2016)
PRICE_BOUNDS = (200, 60000)
POWER_BOUNDS = (39, 550)
# Largest plausible price per horsepower.
RATIO_MAX = 300
# Columns dropped before modelling: crawl metadata, free text, label leaks and constants.
DROPPED_COLUMNS = [
    "dateCrawled",
    "name",
    "monthOfRegistration",
    "seller",
    "model",
    "dateCreated",
    "lastSeen",
    "nrOfPictures",
    "offerType",
    "abtest",
]
NON_KEY_COLUMNS = [c for c in ADVERT_COLUMNS if c != KEY]
NUMERIC_NON_KEY = [c for c in ADVERT_INTEGER_COLUMNS if c != KEY]
PREVIEW_ROWS = 5


def _order_all(desc: bool = False):
    rest = [c for c in ADVERT_COLUMNS if c not in (KEY, "dateCrawled", "lastSeen")]
    cols = [KEY, "dateCrawled", "lastSeen", *rest]
    return [F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_first() for c in cols]


def head(spark: SparkSession, root: str) -> DataFrame:
    """The five adverts with the smallest index (ties by crawl time, then last seen)."""
    return read_adverts(spark, root).orderBy(*_order_all()).limit(PREVIEW_ROWS)


def tail(spark: SparkSession, root: str) -> DataFrame:
    """The five adverts with the largest index, shown in ascending order."""
    last = read_adverts(spark, root).orderBy(*_order_all(desc=True)).limit(PREVIEW_ROWS)
    return last.orderBy(*_order_all())


def column_extent(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest crawl time, compared as text."""
    return profile.column_extent(read_adverts(spark, root), "dateCrawled")


def key_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    return profile.key_uniqueness(read_adverts(spark, root), KEY)


def reject_duplicate_keys(spark: SparkSession, root: str, fail: bool = False) -> DataFrame:
    """Index values held by several rows. With ``fail`` set, writes them as a table and raises if there are any."""
    dups = profile.duplicate_keys(read_adverts(spark, root), KEY, "dateCrawled")
    if fail:
        check_unique_keys(dups)
    return dups


def check_unique_keys(dups: DataFrame) -> None:
    """Write the list of duplicate keys; raise, naming its path, unless it is empty."""
    path = new_output_path(dups.sparkSession, "duplicate_keys")
    found = write_table(dups, path).first()
    if found:
        raise ValueError(f"advert key is not unique, e.g. index {found[KEY]}; all duplicates are listed in {path}")


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.table_profile(read_adverts(spark, root), key=KEY)


def describe(spark: SparkSession, root: str) -> DataFrame:
    return profile.describe(read_adverts(spark, root), NUMERIC_NON_KEY)


def describe_approx(spark: SparkSession, root: str) -> DataFrame:
    return profile.describe(read_adverts(spark, root), NUMERIC_NON_KEY, approx=True)


def format_decimals(spark: SparkSession, root: str) -> DataFrame:
    """The numeric summary as text with two decimals (exact binary value, half to even)."""
    summary = describe(spark, root)
    stats = ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]
    return summary.select(
        "column", *[F.call_function("format_number", F.col(c).cast("double"), F.lit("0.00")).alias(c) for c in stats]
    )


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    return profile.value_counts(read_adverts(spark, root), "brand")


def frequency_tables(spark: SparkSession, root: str) -> DataFrame:
    return profile.frequency_tables(read_adverts(spark, root), ADVERT_TEXT_COLUMNS)


def missing_share(spark: SparkSession, root: str) -> DataFrame:
    return profile.missing_share(read_adverts(spark, root), NON_KEY_COLUMNS)


def null_mask(spark: SparkSession, root: str) -> DataFrame:
    return profile.null_counts(read_adverts(spark, root), NON_KEY_COLUMNS).drop("rows")


def unpivot(spark: SparkSession, root: str) -> DataFrame:
    return profile.missing_flags(read_adverts(spark, root), KEY, NON_KEY_COLUMNS)


def low_variation_columns(spark: SparkSession, root: str, threshold: float = 0.999) -> DataFrame:
    return profile.low_variation_columns(read_adverts(spark, root), NON_KEY_COLUMNS, threshold)


def drop_columns(spark: SparkSession, root: str) -> DataFrame:
    return profile.drop_columns(read_adverts(spark, root), DROPPED_COLUMNS)


def lowercase(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.lowercase(read_adverts(spark, root).select(KEY, "name"), "name", "name_lower").select(
        KEY, "name_lower"
    )


def keyword_relabel(spark: SparkSession, root: str) -> DataFrame:
    adverts = read_adverts(spark, root).select(KEY, "name", "brand")
    keywords = read_table(spark, root, "name_keywords")
    out = cleaning.keyword_relabel(adverts, keywords, "name", "brand", matched="matched", out="new_brand")
    return out.select(KEY, "brand", "matched", "new_brand")


def recode_groups(spark: SparkSession, root: str) -> DataFrame:
    adverts = read_adverts(spark, root).select(KEY, "brand")
    groups = read_table(spark, root, "brand_groups")
    return cleaning.recode_groups(adverts, groups, "brand", "brand", "brand_group", out="grouped").select(
        KEY, "brand", "grouped"
    )


def sentinel_to_null(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.sentinel_to_null(read_adverts(spark, root), PLACEHOLDER)


def ratio_feature(spark: SparkSession, root: str) -> DataFrame:
    adverts = read_adverts(spark, root).select(KEY, "price", "powerPS")
    return cleaning.ratio_feature(adverts, "price", "powerPS", "priceOf1PS")


def threshold_filter(spark: SparkSession, root: str) -> DataFrame:
    return ratio_feature(spark, root).where(F.col("priceOf1PS") <= F.lit(RATIO_MAX))


def plausible(year: str = "yearOfRegistration", price: str = "price", power: str = "powerPS"):
    """The inclusive year, price and power bounds; NULL fails."""
    return (
        F.col(year).between(*YEAR_BOUNDS)
        & F.col(price).between(*PRICE_BOUNDS)
        & F.col(power).between(*POWER_BOUNDS)
    )


def range_filter(spark: SparkSession, root: str) -> DataFrame:
    return read_adverts(spark, root).where(plausible())


def bin_values(spark: SparkSession, root: str) -> DataFrame:
    adverts = read_adverts(spark, root).select(KEY, "postalCode", "kilometer")
    edges = read_table(spark, root, "band_edges")
    postal = cleaning.read_band_edges(edges, "postalCode")
    km = cleaning.read_band_edges(edges, "kilometer")
    out = cleaning.bin_values(adverts, "postalCode", postal, "postal_band")
    out = cleaning.bin_values(out, "kilometer", km, "km_band")
    return out.select(KEY, "postal_band", "km_band")


def plausibility_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Rows left after each cumulative cleaning filter, counted in one pass."""
    a = read_adverts(spark, root)
    year = F.col("yearOfRegistration").between(*YEAR_BOUNDS)
    price = year & F.col("price").between(*PRICE_BOUNDS)
    power = price & F.col("powerPS").between(*POWER_BOUNDS)
    ratio = power & (cleaning.ratio("price", "powerPS") <= F.lit(RATIO_MAX))
    counts = a.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(year).alias("year"),
        F.count_if(price).alias("price"),
        F.count_if(power).alias("power"),
        F.count_if(ratio).alias("ratio"),
    )
    steps = ["raw", "year", "price", "power", "ratio"]
    long = counts.unpivot([], steps, "name", "rows_left")
    order = spark.createDataFrame([(i, s) for i, s in enumerate(steps)], "step int, name string")
    return F.broadcast(order).join(long, "name").select(
        "step", "name", F.col("rows_left").cast("bigint").alias("rows_left")
    )


# ---------------------------------------------------------------------------
# The same results as DuckDB SQL over tables registered under their names.

ALL_COLUMNS_SQL = ", ".join(f'"{c}"' for c in ADVERT_COLUMNS)

FIRST_FIVE_ADVERTS_SQL = f"""
SELECT {ALL_COLUMNS_SQL} FROM adverts
ORDER BY "index", dateCrawled, lastSeen
LIMIT 5
"""

LAST_FIVE_ADVERTS_SQL = f"""
SELECT * FROM (
  SELECT {ALL_COLUMNS_SQL} FROM adverts
  ORDER BY "index" DESC, dateCrawled DESC, lastSeen DESC
  LIMIT 5
) ORDER BY "index", dateCrawled, lastSeen
"""

CRAWL_EXTENT_SQL = """
SELECT min(dateCrawled) AS earliest, max(dateCrawled) AS latest, count(dateCrawled) AS "rows"
FROM adverts
"""

KEY_OCCURRENCES_SQL = """
SELECT occurrences, count(*) AS keys
FROM (SELECT "index", count(*) AS occurrences FROM adverts GROUP BY "index")
GROUP BY occurrences
"""

DUPLICATE_KEYS_SQL = f"""
SELECT "index", count(*) AS "rows",
       count(DISTINCT ({ALL_COLUMNS_SQL})) AS distinct_rows,
       min(dateCrawled) AS first_crawled, max(dateCrawled) AS last_crawled
FROM adverts GROUP BY "index" HAVING count(*) >= 2
"""

_PROFILE_ROWS = " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{c}' AS \"column\", '{'bigint' if c in ADVERT_INTEGER_COLUMNS else 'string'}' AS type, "
    f'count("{c}") AS non_null, count(*) AS "rows" FROM adverts'
    for i, c in enumerate(NON_KEY_COLUMNS)
)
TABLE_PROFILE_SQL = f"SELECT * FROM ({_PROFILE_ROWS})"

_DESCRIBE_ROWS = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count("{c}") AS count, avg("{c}") AS mean, stddev_samp("{c}") AS std,
       CAST(min("{c}") AS DOUBLE) AS min, quantile_cont("{c}", 0.25) AS q25,
       quantile_cont("{c}", 0.5) AS q50, quantile_cont("{c}", 0.75) AS q75,
       CAST(max("{c}") AS DOUBLE) AS max FROM adverts"""
    for c in NUMERIC_NON_KEY
)
NUMERIC_SUMMARY_SQL = f"SELECT * FROM ({_DESCRIBE_ROWS})"

NUMERIC_SUMMARY_TEXT_SQL = f"""
SELECT "column", {", ".join(f"printf('%.2f', CAST({s} AS DOUBLE)) AS {s}" for s in ["count", "mean", "std", "min", "q25", "q50", "q75", "max"])}
FROM ({NUMERIC_SUMMARY_SQL})
"""

_FREQ_ROWS = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", "{c}" AS value, count(*) AS count FROM adverts WHERE "{c}" IS NOT NULL GROUP BY "{c}" """
    for c in ADVERT_TEXT_COLUMNS
)
TEXT_FREQUENCIES_SQL = f"""
SELECT "column", value, count,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY count DESC, value) AS INTEGER) AS rank
FROM ({_FREQ_ROWS})
"""

BRAND_FREQUENCIES_SQL = """
SELECT brand AS value, count(*) AS count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, brand) AS INTEGER) AS rank
FROM adverts WHERE brand IS NOT NULL GROUP BY brand
"""

_MISSING_ROWS = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count(*) - count("{c}") AS missing, count(*) AS n FROM adverts"""
    for c in NON_KEY_COLUMNS
)
MISSING_SHARE_SQL = f"""
SELECT "column", missing, missing / n AS missing_share, 1 - missing / n AS present_share
FROM ({_MISSING_ROWS})
"""

MISSING_PRESENT_COUNTS_SQL = f"""
SELECT "column", missing, n - missing AS present FROM ({_MISSING_ROWS})
"""

MISSING_FLAGS_SQL = " UNION ALL ".join(
    f"""SELECT "index", '{c}' AS variable, "{c}" IS NULL AS missing FROM adverts"""
    for c in NON_KEY_COLUMNS
)

_LOWVAR_ROWS = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", CAST("{c}" AS VARCHAR) AS value, count(*) AS c FROM adverts WHERE "{c}" IS NOT NULL GROUP BY "{c}" """
    for c in NON_KEY_COLUMNS
)
LOW_VARIATION_SQL = f"""
SELECT "column", arg_min(value, struct_pack(a := -c, b := value)) AS top_value,
       max(c) / sum(c) AS top_share, count(*) AS "distinct"
FROM ({_LOWVAR_ROWS})
GROUP BY "column"
HAVING max(c) / sum(c) >= 0.999 OR count(*) = 1
"""

KEPT_COLUMNS_SQL = "SELECT " + ", ".join(f'"{c}"' for c in ADVERT_COLUMNS if c not in DROPPED_COLUMNS) + " FROM adverts"

LOWER_TITLES_SQL = 'SELECT "index", lower(name) AS name_lower FROM adverts'

KEYWORD_MATCHES_SQL = """
SELECT a."index", a.brand, m.keyword AS matched, coalesce(m.label, a.brand) AS new_brand
FROM adverts a
LEFT JOIN LATERAL (
  SELECT k.keyword, k.label FROM name_keywords k
  WHERE contains(lower(a.name), k.keyword)
  ORDER BY k.keyword LIMIT 1
) m ON TRUE
"""

BRAND_GROUPS_SQL = """
SELECT a."index", a.brand, coalesce(g.brand_group, a.brand) AS grouped
FROM adverts a LEFT JOIN brand_groups g ON g.brand = a.brand
"""

PLACEHOLDER_TO_NULL_SQL = "SELECT " + ", ".join(
    f"""nullif("{c}", 'andere') AS "{c}" """ if c in ADVERT_TEXT_COLUMNS else f'"{c}"' for c in ADVERT_COLUMNS
) + " FROM adverts"

PRICE_PER_PS_SQL = """
SELECT "index", price, powerPS,
       CASE WHEN powerPS = 0 THEN NULL ELSE CAST(price AS DOUBLE) / CAST(powerPS AS DOUBLE) END AS priceOf1PS
FROM adverts
"""

PRICE_PER_PS_AT_MOST_300_SQL = f"SELECT * FROM ({PRICE_PER_PS_SQL}) WHERE priceOf1PS <= 300"

PLAUSIBLE_ADVERTS_SQL = f"""
SELECT {ALL_COLUMNS_SQL} FROM adverts
WHERE yearOfRegistration BETWEEN 2001 AND 2016
  AND price BETWEEN 200 AND 60000
  AND powerPS BETWEEN 39 AND 550
"""

BANDS_SQL = """
SELECT a."index", p.label AS postal_band, k.label AS km_band
FROM adverts a
LEFT JOIN band_edges p ON p.variable = 'postalCode'
     AND a.postalCode > p.lower_exclusive AND a.postalCode <= p.upper_inclusive
LEFT JOIN band_edges k ON k.variable = 'kilometer'
     AND a.kilometer > k.lower_exclusive AND a.kilometer <= k.upper_inclusive
"""

FILTER_FUNNEL_SQL = """
WITH f AS (
  SELECT yearOfRegistration BETWEEN 2001 AND 2016 AS y,
         price BETWEEN 200 AND 60000 AS p,
         powerPS BETWEEN 39 AND 550 AS w,
         CASE WHEN powerPS = 0 THEN NULL ELSE CAST(price AS DOUBLE) / powerPS END <= 300 AS r
  FROM adverts
)
SELECT 0 AS step, 'raw' AS name, count(*) AS rows_left FROM f
UNION ALL SELECT 1, 'year', count(*) FILTER (WHERE y) FROM f
UNION ALL SELECT 2, 'price', count(*) FILTER (WHERE y AND p) FROM f
UNION ALL SELECT 3, 'power', count(*) FILTER (WHERE y AND p AND w) FROM f
UNION ALL SELECT 4, 'ratio', count(*) FILTER (WHERE y AND p AND w AND r) FROM f
"""
