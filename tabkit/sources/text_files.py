"""Reading text files as (file, line number, line) rows, the input of the CSV parser.

A large file is read as several blocks by different tasks. A line belongs to
the block where it starts, and a task reads its blocks front to back, so a
line's number is the count of lines in the earlier blocks of its file plus its
position in its own block. Only one row per block takes part in the running
count; the lines themselves are never shuffled or sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabkit.functions.lookup import BROADCAST_ROWS, fits


def read_text_lines(
    spark: SparkSession,
    path: str,
    file_col: str = "file_id",
    line_no_col: str = "line_no",
    line_col: str = "line",
) -> DataFrame:
    """Every line of the text files at ``path`` with its file path and 0-based line number.

    Lines end at ``\\n``, ``\\r\\n`` or ``\\r``. Row ids come from the file scan,
    whose split into blocks and read order are fixed by the file listing, so the
    two uses of the scan below (block counts and the lines) agree even when a
    lost task is recomputed.
    """
    tagged = spark.read.text(path).select(
        F.col("_metadata.file_path").alias(file_col),
        F.col("_metadata.file_block_start").alias("__block"),
        F.col("value").alias(line_col),
        F.monotonically_increasing_id().alias("__id"),
    )
    blocks = tagged.groupBy(file_col, "__block").agg(
        F.count(F.lit(1)).alias("__n"), F.min("__id").alias("__first")
    )
    earlier = Window.partitionBy(file_col).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        file_col, "__block", "__first", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before")
    )
    if fits(offsets, BROADCAST_ROWS):
        offsets = F.broadcast(offsets)
    return tagged.join(offsets, [file_col, "__block"]).select(
        file_col,
        (F.col("__before") + F.col("__id") - F.col("__first")).alias(line_no_col),
        line_col,
    )
