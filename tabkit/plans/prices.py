"""Asking prices: how they change over repeated crawls, and how they compare with similar cars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabkit.operators.cleaning import collapse_duplicates, ratio
from tabkit.plans.ingest import ingest_lines
from tabkit.plans.raw import KEY, PLACEHOLDER, RATIO_MAX, plausible
from tabkit.sources.tables import read_adverts, read_table, write_result

COMPARABLE = ["brand", "model", "yearOfRegistration"]


def price_periods(crawls: DataFrame) -> DataFrame:
    """Periods of equal ``price`` per ``index`` over crawls with ``dateCrawled`` and ``lastSeen``.

    Crawls without index, time or price are left out. Crawls of one advert at the same time count
    as one, with the price last seen, or the higher one. ``valid_to`` is when the next period
    begins, ``change`` the difference to the price before, ``crawls`` the number of crawls.
    Exact copies and the order of the rows change nothing. An advert has at most one crawl
    per second after the first step, so what one task holds of it is bounded.
    """
    present = crawls.where(F.col(KEY).isNotNull() & F.col("dateCrawled").isNotNull() & F.col("price").isNotNull())
    last = F.max(F.struct("lastSeen", "price"))["price"].alias("price")
    at_once = present.groupBy(KEY, "dateCrawled").agg(last)
    in_time = Window.partitionBy(KEY).orderBy("dateCrawled")
    begins = ~F.col("price").eqNullSafe(F.lag("price").over(in_time))
    numbered = at_once.withColumn("begins", begins.cast("int")).withColumn("period", F.sum("begins").over(in_time))
    periods = numbered.groupBy(KEY, "period").agg(
        F.min("dateCrawled").alias("valid_from"), F.first("price").alias("price"), F.count("*").alias("crawls")
    )
    by_period = Window.partitionBy(KEY).orderBy("period")
    return periods.select(
        KEY,
        "valid_from",
        F.lead("valid_from").over(by_period).alias("valid_to"),
        "price",
        (F.col("price") - F.lag("price").over(by_period)).alias("change"),
        "crawls",
    )


def price_history(spark: SparkSession, root: str) -> DataFrame:
    """When and by how much did sellers change their prices? The history is written as a table."""
    exported, _ = ingest_lines(read_table(spark, root, "advert_lines"))
    columns = [KEY, "dateCrawled", "lastSeen", "price"]
    crawls = read_adverts(spark, root).select(*columns).union(exported.select(*columns))
    return write_result(price_periods(crawls), "price_history")


def compare_prices(adverts: DataFrame) -> DataFrame:
    """Each plausible advert's price against the median of cars of its brand, model and year.

    Of repeated adverts the latest crawl counts. Adverts without a known model are left out.
    Prices are counted per group before medians are taken, and the medians are joined back, so a group
    that holds most adverts is never gathered in one task.
    """
    order = ["dateCrawled", "lastSeen", "price", "brand", "model", "yearOfRegistration", "powerPS"]
    latest = collapse_duplicates(adverts.select(KEY, *order), KEY, order)
    known = F.col("model").isNotNull() & (F.col("model") != PLACEHOLDER) & F.col("brand").isNotNull()
    kept = latest.where(plausible() & known & (ratio("price", "powerPS") <= RATIO_MAX)).select(KEY, *COMPARABLE, "price")
    prices = kept.groupBy(*COMPARABLE, "price").agg(F.count("*").alias("adverts"))
    medians = prices.groupBy(*COMPARABLE).agg(
        F.sum("adverts").alias("comparables"), F.percentile("price", 0.5, F.col("adverts")).alias("median_price")
    )
    compared = kept.join(medians, COMPARABLE)
    return compared.select(KEY, *COMPARABLE, "price", "comparables", "median_price", (F.col("price") / F.col("median_price")).alias("ratio"))


def market_price(spark: SparkSession, root: str) -> DataFrame:
    """Which adverts are bargains, and which are overpriced?"""
    return compare_prices(read_adverts(spark, root))


MARKET_PRICES_SQL = """
WITH latest AS (
  SELECT * FROM adverts
  QUALIFY row_number() OVER (PARTITION BY "index" ORDER BY "dateCrawled" DESC NULLS LAST, "lastSeen" DESC NULLS LAST,
    price DESC NULLS LAST, brand DESC NULLS LAST, model DESC NULLS LAST, "yearOfRegistration" DESC NULLS LAST,
    "powerPS" DESC NULLS LAST) = 1
), kept AS (
  SELECT "index", brand, model, "yearOfRegistration", price FROM latest
  WHERE "yearOfRegistration" BETWEEN 2001 AND 2016 AND price BETWEEN 200 AND 60000 AND "powerPS" BETWEEN 39 AND 550
    AND price / "powerPS" <= 300 AND model <> 'andere' AND brand IS NOT NULL
)
SELECT *, count(*) OVER same AS comparables, median(price) OVER same AS median_price,
  price / median(price) OVER same AS ratio
FROM kept WINDOW same AS (PARTITION BY brand, model, "yearOfRegistration")
"""
