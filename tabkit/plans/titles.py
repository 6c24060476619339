"""Title words that give away the maker of adverts filed under other makers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.operators.cleaning import keyword_relabel
from tabkit.plans.raw import KEY
from tabkit.sources.tables import read_adverts, read_table

UNFILED_BRAND = "sonstige_autos"
#: Unbroken runs of letters, combining marks and digits.
WORD = r"[\p{L}\p{M}\p{N}]+"


def unfiled_words(adverts: DataFrame, keywords: DataFrame) -> DataFrame:
    """Every word in titles of adverts without a maker: how many such adverts and how many of all have it.

    ``lift`` compares both shares, above 1 for words typical of unfiled adverts. ``known`` tells whether the word
    contains a keyword. Adverts count once however often a row or a word repeats. Rows first meet by word and
    advert, so a word that most titles have is spread over all tasks.
    """
    rows = adverts.select(KEY, "name", F.coalesce(F.col("brand") == UNFILED_BRAND, F.lit(False)).alias("unfiled"))
    sizes = rows.groupBy(KEY).agg(F.max("unfiled").alias("unfiled")).agg(F.count("*"), F.count_if("unfiled")).first()
    words = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("name"), F.lit(WORD), F.lit(0)))).alias("word")
    held = rows.select(KEY, "unfiled", words).groupBy("word", KEY).agg(F.max("unfiled").alias("unfiled"))
    counts = held.groupBy("word").agg(F.count_if("unfiled").alias("unfiled"), F.count("*").alias("adverts")).where("unfiled > 0")
    found = keyword_relabel(counts, keywords, "word", "word", matched="keyword", out="label")
    lift = (F.col("unfiled") / F.lit(sizes[1])) / (F.col("adverts") / F.lit(sizes[0]))
    return found.select("word", "unfiled", "adverts", lift.alias("lift"), F.col("keyword").isNotNull().alias("known"))


def hidden_makers(spark: SparkSession, root: str) -> DataFrame:
    """Which title words could be new keywords for makers that have no brand of their own?"""
    return unfiled_words(read_adverts(spark, root), read_table(spark, root, "name_keywords"))


UNFILED_WORDS_SQL = r"""
WITH words AS (
  SELECT DISTINCT "index", brand = 'sonstige_autos' AS unfiled, unnest(regexp_extract_all(lower(name), '[\p{L}\p{M}\p{N}]+')) AS word
  FROM adverts
), counts AS (
  SELECT word, count(DISTINCT "index") FILTER (WHERE unfiled) AS unfiled, count(DISTINCT "index") AS adverts FROM words GROUP BY word
), sizes AS (
  SELECT count(DISTINCT "index") FILTER (WHERE brand = 'sonstige_autos') AS unfiled, count(DISTINCT "index") AS adverts FROM adverts
)
SELECT word, c.unfiled, c.adverts, (c.unfiled / s.unfiled) / (c.adverts / s.adverts) AS lift,
  EXISTS (FROM name_keywords k WHERE k.keyword <> '' AND contains(word, k.keyword)) AS known
FROM counts c, sizes s WHERE c.unfiled > 0
"""
