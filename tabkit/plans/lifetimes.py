"""How long adverts stay online."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabkit.operators.cleaning import collapse_duplicates
from tabkit.plans.cleaned import LATEST_CRAWL, label_brands
from tabkit.plans.raw import KEY
from tabkit.sources.tables import ADVERT_COLUMNS, read_adverts, read_table


def _day(column: str) -> F.Column:
    """The day of a time written as text, NULL unless it is a valid one."""
    return F.try_to_timestamp(F.col(column), F.lit("yyyy-MM-dd HH:mm:ss")).cast("date")


def share_online(adverts: DataFrame, keywords: DataFrame, groups: DataFrame) -> DataFrame:
    """Per class ``label`` and number of ``days`` after which adverts went: the share that stays online for longer.

    The latest crawl of each advert counts. Adverts seen on or after the last crawl day may stay longer than is known,
    so they count as at risk for as long as they were seen, but never as gone (a Kaplan-Meier estimate). Adverts with an invalid
    or negative time online are left out. Adverts are counted per day first, so the windows only see days.
    """
    end = adverts.agg(F.max(_day("dateCrawled"))).first()[0]
    latest = label_brands(collapse_duplicates(adverts, KEY, LATEST_CRAWL), keywords, groups, out="label")
    timed = latest.select("label", F.datediff(_day("lastSeen"), _day("dateCreated")).alias("days"), (_day("lastSeen") < F.lit(end)).alias("went"))
    counts = timed.where("days >= 0").groupBy("label", "days").agg(F.count("*").alias("n"), F.count_if("went").alias("gone"))
    at_risk = F.sum("n").over(Window.partitionBy("label").orderBy(F.desc("days")))
    steps = counts.withColumn("at_risk", at_risk).where("gone > 0")
    stays = F.product(1 - F.col("gone") / F.col("at_risk")).over(Window.partitionBy("label").orderBy("days"))
    return steps.select("label", "days", "at_risk", "gone", stays.alias("share_online"))


def time_online(spark: SparkSession, root: str) -> DataFrame:
    """Do premium cars stay online longer than others?"""
    return share_online(read_adverts(spark, root), read_table(spark, root, "name_keywords"), read_table(spark, root, "brand_groups"))


_LATEST_FIRST = ", ".join(f'"{c}" DESC NULLS LAST' for c in [*LATEST_CRAWL, *(c for c in ADVERT_COLUMNS if c not in LATEST_CRAWL)])

SHARE_ONLINE_SQL = f"""
WITH latest AS (
  SELECT * FROM adverts
  QUALIFY row_number() OVER (PARTITION BY "index" ORDER BY {_LATEST_FIRST}) = 1
), timed AS (
  SELECT coalesce((SELECT arg_min(k.label, k.keyword) FROM name_keywords k WHERE contains(lower(a.name), k.keyword)), g.brand_group, a.brand) AS label,
    date_diff('day', try_cast("dateCreated" AS DATE), try_cast("lastSeen" AS DATE)) AS days,
    try_cast("lastSeen" AS DATE) < (SELECT max(try_cast("dateCrawled" AS DATE)) FROM adverts) AS went
  FROM latest a LEFT JOIN brand_groups g ON g.brand = a.brand
), counts AS (
  SELECT label, days, count(*) AS n, count(*) FILTER (WHERE went) AS gone FROM timed WHERE days >= 0 GROUP BY ALL
), steps AS (
  SELECT *, sum(n) OVER (PARTITION BY label ORDER BY days DESC) AS at_risk FROM counts
)
SELECT label, days, at_risk::BIGINT AS at_risk, gone,
  product(1 - gone / at_risk) OVER (PARTITION BY label ORDER BY days) AS share_online
FROM steps WHERE gone > 0
"""
