"""Sharding by extendible hashing: only shards over the byte limit split further."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabkit.llm.buffers import unused_name
from tabkit.sources.tables import write_result

#: Hash bits that the first pass adds to the directory, and a later one while many entries are open.
FIRST_BITS = 16
MORE_BITS = 8
#: Directory entries up to which it is broadcast; a larger one is joined by a shuffle.
BROADCAST_ENTRIES = 1 << 18
HASH_BITS = 64


def _directory(sizes: DataFrame, depth: int, last: int, max_bytes: int) -> DataFrame:
    """Grow the directory from ``depth`` to ``last`` bits: one row (``entry``, ``shard``) per used entry.

    ``sizes`` has the columns ``bits`` (a hash as 64 binary digits) and ``n_bytes``. A
    shard is named by the hash prefix that its rows share. Each prefix over
    ``max_bytes`` splits on its next bit. ``shard`` is NULL where the entry itself is
    over the limit, unless no bits are left.
    """
    entries = sizes.groupBy(F.substring("bits", 1, last).alias("entry")).agg(F.sum("n_bytes").alias("n_bytes"))
    entries = write_result(entries, "shard_entries")
    prefixes = entries.select("*", F.explode(F.sequence(F.lit(depth), F.lit(last))).alias("depth")).withColumn(
        "prefix", F.expr("substring(entry, 1, depth)")
    )
    # A prefix holds at least as much as its children, so the first that fits is the shortest.
    fitting = prefixes.groupBy("prefix", "depth").agg(F.sum("n_bytes").alias("total")).where(
        (F.col("total") <= max_bytes) | (F.col("depth") == HASH_BITS)
    )
    shards = prefixes.join(fitting, ["prefix", "depth"]).groupBy("entry").agg(F.min_by("prefix", "depth").alias("shard"))
    return entries.select("entry").join(shards, "entry", "left")


def assign_shards(docs: DataFrame, max_bytes: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``shard`` (text) and ``n_bytes`` (UTF-8 length of the text) to every row.

    The texts of a shard hold ``max_bytes`` at most; a longer text gets a shard of
    its own. NULL texts count as empty. The hash covers id and text, so repeated ids
    spread out; rows equal in both share all hash bits and, where they are over the
    limit together, are numbered and cut into shards by count. Existing columns
    named ``shard`` or ``n_bytes`` are replaced.
    """
    rows = docs.drop(*({"shard", "n_bytes"} - {id_col, text_col}))
    bits, entry = unused_name(rows, "bits"), unused_name(rows, "entry")
    digits = F.lpad(F.bin(F.xxhash64(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")))), HASH_BITS, "0")
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    left = rows.withColumns({bits: digits, "n_bytes": size})
    placed, depth, still_open = [], 0, 1
    while still_open:
        added = FIRST_BITS if still_open << FIRST_BITS <= BROADCAST_ENTRIES else MORE_BITS
        last = min(HASH_BITS, depth + added)
        sizes = left.select(F.col(bits).alias("bits"), "n_bytes")
        directory = write_result(_directory(sizes, depth, last, max_bytes).withColumnRenamed("entry", entry), "shard_directory")
        small = still_open << (last - depth) <= BROADCAST_ENTRIES or directory.count() <= BROADCAST_ENTRIES
        found = left.withColumn(entry, F.substring(bits, 1, last)).join(F.broadcast(directory) if small else directory, entry)
        placed.append(found.where(F.col("shard").isNotNull()).drop(entry))
        still_open = directory.where("shard IS NULL").count()
        left, depth = found.where(F.col("shard").isNull()).drop(entry, "shard"), last
    if depth == HASH_BITS:
        placed[-1] = _split_equal_rows(placed[-1], max_bytes)
    out = placed[0]
    for more in placed[1:]:
        out = out.unionByName(more)
    return out.drop(bits)


def _split_equal_rows(rows: DataFrame, max_bytes: int) -> DataFrame:
    """Cut shards named by a whole hash, whose rows are all equal, by the count that fits."""
    number = F.row_number().over(Window.partitionBy("shard").orderBy("n_bytes")) - 1
    fit = F.greatest(F.lit(1), F.floor(F.lit(max_bytes) / F.greatest(F.col("n_bytes"), F.lit(1))))
    whole = F.length("shard") == HASH_BITS
    numbered = rows.where(whole).withColumn("shard", F.concat("shard", F.lit("-"), F.floor(number / fit).cast("string")))
    return rows.where(~whole).unionByName(numbered)
