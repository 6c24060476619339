"""Exact deduplication that shuffles only rows whose text may occur more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabkit.llm.buffers import unused_name
from tabkit.session import new_output_path
from tabkit.sources.tables import write_result

#: Bits of the filter for each row, and the bound on its size (2**30 bits are 128 MB).
BITS_PER_ROW = 16
MAX_FILTER_BITS = 1 << 30
#: Bits in one of Spark's bitmaps.
BITMAP_BITS = 32768
#: Ways in which the rows of one text are spread when they meet their group's summary.
SALTS = 16

#: The same result in plain SQL.
EXACT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       doc_id = max(doc_id) OVER same_text AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""


def _slots(key: Column, bits: int) -> list[Column]:
    """The two filter positions of a text, or of its hash."""
    return [F.pmod(F.xxhash64(key, F.lit(k)), F.lit(bits)) for k in (0, 1)]


def repeated_slots(rows: DataFrame, key: Column, bits: int) -> DataFrame:
    """First pass: bitmaps of the filter positions that two or more rows have set."""
    slot = F.explode(F.array(*_slots(key, bits))).alias("slot")
    twice = rows.select(slot).groupBy("slot").count().where("count > 1")
    return twice.groupBy(F.floor(F.col("slot") / BITMAP_BITS).alias("block")).agg(
        F.bitmap_construct_agg(F.col("slot") % BITMAP_BITS).alias("bitmap")
    )


def _is_set(bitmap: Column, slot: Column) -> Column:
    place = (slot % BITMAP_BITS).cast("int")
    byte = F.conv(F.hex(F.substring(bitmap, F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, place % 8) == 1, F.lit(False))


def find_suspects(rows: DataFrame, key: Column, bits: int, out: str) -> DataFrame:
    """Second pass: add the boolean ``out``, false for rows whose ``key`` certainly occurs once."""
    seen, tested, names, found = repeated_slots(rows, key, bits), rows, [], []
    for k, slot in enumerate(_slots(key, bits)):
        block, bitmap = (unused_name(rows, f"{x}_{k}") for x in ("block", "bitmap"))
        blocks = seen.select(F.col("block").alias(block), F.col("bitmap").alias(bitmap))
        tested = tested.join(F.broadcast(blocks), F.floor(slot / BITMAP_BITS) == F.col(block), "left")
        names += [block, bitmap]
        found.append(_is_set(F.col(bitmap), slot))
    return tested.withColumn(out, found[0] & found[1]).drop(*names)


def _mark_part(rows: DataFrame, id_col: str, key: Column, digest: Column, bits: int) -> DataFrame:
    suspect, salt, group = (unused_name(rows, x) for x in ("suspect", "salt", "group_sha256"))
    tested = find_suspects(rows, key, bits, suspect)
    unique = tested.where(~F.col(suspect)).drop(suspect).withColumns(
        {"keep_id": F.col(id_col), "group_size": F.lit(1).cast("long"), "kept": F.lit(True), "text_sha256": digest}
    )
    suspects = tested.where(F.col(suspect)).drop(suspect).withColumn("text_sha256", digest)
    groups = (
        suspects.groupBy(F.col("text_sha256").alias(group))
        .agg(F.max(id_col).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .withColumn(salt, F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    )
    spread = F.pmod(F.xxhash64(F.col(id_col)), F.lit(SALTS))
    repeated = (
        suspects.join(groups, (F.col("text_sha256") == F.col(group)) & (spread == F.col(salt)))
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("keep_id")))
        .drop(group, salt)
    )
    return unique.unionByName(repeated.select(unique.columns))


def _mark(rows: DataFrame, id_col: str, key: Column, digest: Column, filter_bits: int) -> DataFrame:
    """Mark rows of equal ``key``, in as many parts as it takes for the filter of each to stay within its bound."""
    wanted = BITS_PER_ROW * rows.count()
    bits = min(filter_bits, 1 << (max(BITMAP_BITS, wanted) - 1).bit_length())
    parts = -(-wanted // filter_bits)
    if parts < 2:
        return _mark_part(rows, id_col, key, digest, bits)
    path = new_output_path(rows.sparkSession, "marked_copies")
    for part in range(parts):  # in turn, so that only one filter is in memory
        own = rows.where(F.pmod(F.xxhash64(key, F.lit(2)), F.lit(parts)) == part)
        _mark_part(own, id_col, key, digest, bits).write.mode("append").parquet(path)
    return rows.sparkSession.read.parquet(path)


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", filter_bits: int = MAX_FILTER_BITS) -> DataFrame:
    """Add ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` to every row.

    Texts are equal when they are identical; NULL counts as empty. Of equal texts
    the row with the largest id stays; rows that share that id all count as kept,
    and a NULL id stays only where its text has no other. Existing columns with
    the names of the new ones are replaced.

    The first pass counts filter positions, two per row, and keeps those set
    twice. The second pass tests each row against them: rows with a free position
    are unique and go straight through, only the rest shuffle. A filter serves 67
    million rows; more are dealt out by hash and marked part after part, for which
    ``docs`` is read once more each time. ``copy_groups`` reads texts only once.
    """
    rows = docs.drop(*({"keep_id", "group_size", "kept", "text_sha256"} - {id_col, text_col}))
    text = F.coalesce(F.col(text_col), F.lit(""))
    return _mark(rows, id_col, text, F.sha2(text, 256), filter_bits)


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", filter_bits: int = MAX_FILTER_BITS) -> DataFrame:
    """The id of every row with the columns that ``mark_copies`` adds; only ids and hashes are stored and moved."""
    digest = F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)
    hashes = write_result(docs.select(id_col, digest.alias("text_sha256")), "text_hashes")
    return _mark(hashes, id_col, F.col("text_sha256"), F.col("text_sha256"), filter_bits)


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one row of each distinct text, with the columns of ``docs``.

    It is the row with the largest id; of several rows with that id, any one stays.
    """
    parts = mark_copies(docs.select(F.struct("*").alias("row"), id_col, text_col), id_col, text_col).where("kept")
    single = parts.where("group_size = 1")
    several = parts.where("group_size > 1").dropDuplicates(["text_sha256"])
    return single.unionByName(several).select("row.*")
