"""Incremental ingest of CSV export lines with Structured Streaming.

New Parquet files of (file_id, line_no, line) rows are picked up as they land.
Each micro-batch is parsed with the batch parser; header lines are also kept in
a headers table, so data lines that arrive in a later batch than their file's
header still map their fields by name. Data lines that arrive before their file's
header wait in a table of their own and are parsed in the batch that brings it. Every batch writes below a folder named
by its epoch with overwrite, so a batch replayed after a failure replaces its
own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabkit.functions.lookup import BROADCAST_ROWS, fits
from tabkit.sources.csv_lines import parse_lines
from tabkit.sources.tables import ADVERT_COLUMNS, ADVERT_SCHEMA

LINE_SCHEMA = "file_id long, line_no long, line string"


def _stored_before(spark: SparkSession, output: str, table: str, epoch: int) -> DataFrame:
    """The lines that batches before ``epoch`` wrote to a table below ``output``."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{output}/{table}")
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return spark.createDataFrame([], LINE_SCHEMA)
    rows = spark.read.schema(f"{LINE_SCHEMA}, epoch long").parquet(f"{output}/{table}")
    return rows.where(F.col("epoch") < epoch).drop("epoch")


def process_batch(batch: DataFrame, epoch: int, output: str) -> None:
    """Parse one micro-batch and write its adverts, quarantined lines, headers and lines without a header yet."""
    spark = batch.sparkSession
    batch = batch.persist()
    known = _stored_before(spark, output, "headers", epoch)
    headers = batch.where(F.col("line_no") == 0)
    files = known.select("file_id").union(headers.select("file_id")).distinct()
    files = files.withColumn("has_header", F.lit(True))
    marked = batch.join(F.broadcast(files) if fits(files, BROADCAST_ROWS) else files, "file_id", "left")
    early = F.coalesce((F.col("line_no") > 0) & F.col("file_id").isNotNull() & F.col("has_header").isNull(), F.lit(False))
    # Lines of files whose header came in an earlier batch were parsed with that batch.
    released = (
        _stored_before(spark, output, "waiting", epoch)
        .join(headers.select("file_id"), "file_id", "left_semi")
        .join(known.select("file_id"), "file_id", "left_anti")
    )
    lines = marked.where(~early).drop("has_header").unionByName(released)
    parsed = parse_lines(lines, ADVERT_SCHEMA, known_headers=known).persist()
    parsed.where(F.col("status") == "ok").select(*ADVERT_COLUMNS).write.mode("overwrite").parquet(
        f"{output}/adverts/epoch={epoch}"
    )
    parsed.where(F.col("status") == "bad").select("file_id", "line_no", "line").write.mode("overwrite").parquet(
        f"{output}/quarantine/epoch={epoch}"
    )
    marked.where(early).drop("has_header").write.mode("overwrite").parquet(f"{output}/waiting/epoch={epoch}")
    headers.write.mode("overwrite").parquet(f"{output}/headers/epoch={epoch}")
    parsed.unpersist()
    batch.unpersist()


def start_line_ingest(
    spark: SparkSession, source: str, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the stream from ``source`` (Parquet line files) into ``output``.

    ``available_now`` processes what is there and stops; otherwise the query keeps
    running and picks up new files every ten seconds.
    """
    lines = spark.readStream.schema(LINE_SCHEMA).parquet(source)
    writer = (
        lines.writeStream.foreachBatch(lambda df, epoch: process_batch(df, epoch, output))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingested_adverts(spark: SparkSession, output: str) -> DataFrame:
    """All adverts the stream has written so far."""
    return spark.read.parquet(f"{output}/adverts").select(*ADVERT_COLUMNS)
