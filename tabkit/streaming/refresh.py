"""A current table of adverts, kept up to date while crawls and export files arrive.

Every micro-batch is written below a folder named by its epoch with overwrite, so a replayed batch replaces
its own output. Crawls are compared once, when all that have arrived are brought together. As only the greatest
crawl counts, neither the order of arrival nor crawls that arrive twice change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.plans.cleaned import LATEST_CRAWL
from tabkit.plans.raw import KEY
from tabkit.session import new_output_path
from tabkit.sources.tables import ADVERT_COLUMNS, ADVERT_SCHEMA, write_result
from tabkit.streaming.ingest import ingested_adverts, start_line_ingest

SINCE = "2016-04-01 00:00:00"
#: What decides between two crawls of an advert, most important first; NULL is lowest.
CRAWL_ORDER = LATEST_CRAWL + [x for x in ADVERT_COLUMNS if x not in (KEY, *LATEST_CRAWL)]


def take_in(spark: SparkSession, source: str, folder: str) -> None:
    """Take in the crawls that have arrived in ``source`` since the last call; those without a key or time are left out."""

    def keep(batch: DataFrame, epoch: int) -> None:
        known = batch.where(F.col(KEY).isNotNull() & F.col("dateCrawled").isNotNull())
        known.write.mode("overwrite").parquet(f"{folder}/crawls/epoch={epoch}")

    writer = spark.readStream.schema(ADVERT_SCHEMA).parquet(source).writeStream.foreachBatch(keep)
    writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start().awaitTermination()


def greatest_crawls(crawls: DataFrame, since: str) -> DataFrame:
    """Each advert's greatest crawl (``latest``) and its greatest one ``before`` the given time.

    A crawl takes part in one of two maxima only, as any crawl since that time is greater than all before it.
    """
    crawl, early = F.struct(*CRAWL_ORDER), F.col("dateCrawled") < since
    both = crawls.groupBy(KEY).agg(F.max(F.when(early, crawl)).alias("before"), F.max(F.when(~early, crawl)).alias("after"))
    return both.select(KEY, "before", F.coalesce("after", "before").alias("latest"))


def refresh(spark: SparkSession, adverts: str, lines: str, folder: str, since: str = SINCE) -> DataFrame:
    """Take in new files of crawled ``adverts`` and of CSV export ``lines``; return the current adverts.

    ``folder`` holds what has been taken in. Called again with the same folder and time, also after an interruption,
    it goes on where it stopped. Export lines that don't parse are in ``folder/exports/quarantine``.

    There is one row per advert with its latest crawl. Its ``status`` is ``new`` without a crawl before ``since``, ``unchanged``
    if that crawl differs in its times only, else ``changed``. Crawls without a key or time are left out.
    """
    start_line_ingest(spark, lines, f"{folder}/exports", f"{folder}/exports_checkpoint").awaitTermination()
    take_in(spark, adverts, f"{folder}/stored")
    stored = spark.read.schema(ADVERT_SCHEMA).parquet(f"{folder}/stored/crawls").select(*ADVERT_COLUMNS)
    exported = ingested_adverts(spark, f"{folder}/exports").where(F.col(KEY).isNotNull() & F.col("dateCrawled").isNotNull())
    both = greatest_crawls(stored.unionByName(exported), since)
    compared = [x for x in CRAWL_ORDER if x not in ("dateCrawled", "lastSeen")]
    same = F.struct(*[F.col(f"latest.{x}") for x in compared]).eqNullSafe(F.struct(*[F.col(f"before.{x}") for x in compared]))
    status = F.when(F.col("before").isNull(), "new").when(same, "unchanged").otherwise("changed")
    return both.select(*[KEY if x == KEY else f"latest.{x}" for x in ADVERT_COLUMNS], status.alias("status"))


def refresh_adverts(spark: SparkSession, root: str, since: str = SINCE) -> DataFrame:
    """What is known of each advert now, and which are new or changed? The current adverts are written as a table."""
    folder = new_output_path(spark, "advert_stream")
    # Patterns, as a stream can read a folder or a pattern, but not a single file by its name.
    adverts, lines = (f"{root.rstrip('/')}/{{{name}}}.parquet" for name in ("adverts", "advert_lines"))
    return write_result(refresh(spark, adverts, lines, folder, since), "current_adverts")
