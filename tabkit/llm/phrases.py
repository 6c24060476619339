"""Phrases of two or three words that occur together more often than their parts suggest.

The corpus is mined in shards that fit a task's memory. A phrase that occurs ``min_count``
times in the corpus reaches its proportional part of that number in at least one shard, so
each shard reports only phrases that reach it there. All reported phrases are then counted
over the whole corpus. From ``min_count`` shards on, the proportional part is a single
occurrence: the shards report everything, and the sums of their counts are exact already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabkit.sources.tables import write_result

#: Text that is mined at a time; a longer text comes alone.
SHARD_BYTES = 8 << 20
#: Rows handed to Spark at a time.
BATCH_ROWS = 50_000

# No UTF-8 text has this byte. It stands between the pieces that phrases may not cross.
BORDER = b"\xff"
_bytes = bytearray(range(256)).lower()
for _x in b".,;:!?\n\x0b\x0c\r":
    _bytes[_x] = BORDER[0]
_bytes[ord("\t")] = ord(" ")
PREPARED = bytes(_bytes)

COUNTED = "lang string, words string, next string, count long"


def shard_counts(text: bytes, support: int) -> pa.Table:
    """Columns ``words``, ``next`` and ``count``: words, and pairs of words with the word after them.

    Each word and each pair that occurs ``support`` times is there. ``next`` is NULL for
    single words and for pairs that end their piece. An empty ``words`` counts all words.
    """
    tokens = text.translate(PREPARED).replace(BORDER, b" " + BORDER + b" ").split()
    coded = pa.array([*tokens, BORDER, BORDER], pa.binary()).dictionary_encode()
    del tokens
    words, ids = coded.dictionary, coded.indices.to_numpy()
    border = int(ids[-1])
    own = np.bincount(ids, minlength=len(words))
    own[border] = 0
    frequent = np.flatnonzero(own >= support)

    first, second, third = ids[:-2].astype(np.int64), ids[1:-1], ids[2:]
    inside = (first != border) & (second != border)
    pairs, pair = np.unique(first[inside] * len(words) + second[inside], return_inverse=True)
    kept = (np.bincount(pair, minlength=len(pairs)) >= support)[pair]
    triples, n = np.unique(pair[kept] * len(words) + third[inside][kept], return_counts=True)
    pair, third = pairs[triples // len(words)], triples % len(words)
    joined = pc.binary_join_element_wise(words.take(pa.array(pair // len(words))), words.take(pa.array(pair % len(words))), b" ")
    after = words.take(pa.array(third, mask=third == border))
    return pa.table(
        {
            "words": pa.chunked_array([pa.array([b""], pa.binary()), words.take(pa.array(frequent)), joined]).cast(pa.string()),
            "next": pa.chunked_array([pa.nulls(1 + len(frequent), pa.binary()), after]).cast(pa.string()),
            "count": np.concatenate([[own.sum()], own[frequent], n]),
        }
    )


def count_in_shards(docs: DataFrame, support_per_byte: float) -> DataFrame:
    """The ``shard_counts`` of each language in each shard of ``docs`` (``lang``, ``text``)."""

    def mined(texts: dict[str, list[bytes]], size: int) -> Iterator[pa.RecordBatch]:
        support = max(1, int(np.ceil(support_per_byte * min(size, SHARD_BYTES))))
        for lang, own in texts.items():
            counts = shard_counts(BORDER.join(own), support)
            counts = counts.add_column(0, "lang", pa.array([lang]).take(pa.array(np.zeros(len(counts), np.int8))))
            yield from counts.combine_chunks().to_batches(BATCH_ROWS)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, size = {}, 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                texts.setdefault(lang, []).append(text.as_py())
                size += len(texts[lang][-1])
                if size >= SHARD_BYTES:
                    yield from mined(texts, size)
                    texts, size = {}, 0
        yield from mined(texts, size)

    return docs.mapInArrow(shards, COUNTED)


def count_phrases(docs: DataFrame, min_count: int) -> DataFrame:
    """``lang``, ``words``, ``next`` and ``count``: exact counts of what occurs ``min_count`` times.

    ``words`` is a word, or a pair of words; where it is a pair, ``next`` may be the word
    after it. The row with empty ``words`` counts all words of its language.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    counts = count_in_shards(docs, min_count / max(size, 1))
    if size < min_count * SHARD_BYTES:
        reported = counts.select("lang", "words").distinct()
        counts = count_in_shards(docs, 0).join(reported, ["lang", "words"], "left_semi")
    # All that concerns a pair is in one partition, so that both sums need one shuffle.
    each = counts.repartition("lang", "words").groupBy("lang", "words", "next").agg(F.sum("count").alias("count"))
    all_next, own_next = F.struct(F.lit(None).cast("string").alias("next"), "count"), F.struct("next", "count")
    often = F.col("next").isNotNull() & (F.col("count") >= min_count)
    both = F.when(often, F.array(all_next, own_next)).otherwise(F.array(all_next))
    found = each.select("lang", "words", F.inline(both)).groupBy("lang", "words", "next").agg(F.sum("count").alias("count"))
    return found.where((F.col("count") >= min_count) | (F.col("words") == ""))


def score_phrases(docs: DataFrame, min_count: int = 10, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """Phrases of two or three words with how strongly their parts belong together, per language.

    Texts are lower-cased (A-Z) and cut at punctuation and line ends; words are what spaces and
    tabs separate. ``a`` counts a phrase's occurrences, overlaps included. Of the ways to cut it
    in two, the one with the lowest score counts, the earliest of equal ones: ``l`` and ``r``
    count the parts, and ``score`` is a million times a * a / (l * r), rounded down. ``n`` counts
    the language's words.

    Phrases that occur fewer than ``min_count`` times are left out, and so are pairs of which
    at least half the occurrences lie in one longer phrase that is frequent itself. A NULL language
    counts as ``und``, a NULL text as empty; repeated rows count again; other columns are ignored.
    """
    lang, text = F.coalesce(lang_col, F.lit("und")), F.coalesce(text_col, F.lit(""))
    docs = docs.select(lang.alias("lang"), text.alias("text"))
    counted = write_result(count_phrases(docs, min_count), "phrase_counts")
    sizes = counted.where("words = ''").select("lang", F.col("count").alias("n"))
    parts = counted.where("words != '' AND next IS NULL").select("lang", "words", "count")

    def cut(left: Column, right: Column, k: int) -> Column:
        return F.struct(left.alias("left"), right.alias("right"), F.lit(k).alias("k"))

    first, second = (F.split("words", " ")[k] for k in (0, 1))
    after = F.col("next")
    cut_pair = F.array(cut(first, second, 1))
    cut_triple = F.array(cut(first, F.concat_ws(" ", second, after), 1), cut(F.col("words"), after, 2))
    cuts = counted.where("words LIKE '% %'").select(
        "lang",
        F.concat_ws(" ", "words", "next").alias("phrase"),
        F.col("count").alias("a"),
        F.inline(F.when(after.isNull(), cut_pair).otherwise(cut_triple)),
    )
    for side, name in (("left", "l"), ("right", "r")):
        own = parts.select("lang", F.col("words").alias(side), F.col("count").alias(name))
        cuts = cuts.join(own, ["lang", side])
    # Products of counts may pass 64 bits.
    a, l, r = (F.col(x).cast("decimal(14,0)") for x in "alr")
    score = F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), l * r)
    cuts = write_result(cuts.withColumn("score", score), "phrase_cuts")

    lowest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    covered = [
        cuts.where((F.instr(side, " ") > 0) & (2 * F.col("a") >= F.col(name))).select("lang", F.col(side).alias("phrase"))
        for side, name in (("left", "l"), ("right", "r"))
    ]
    scored = scored.join(covered[0].union(covered[1]).distinct(), ["lang", "phrase"], "left_anti")
    return scored.join(sizes, "lang").select("lang", "phrase", "a", "l", "r", "n", "score")


def top_phrases(phrases: DataFrame, k: int) -> DataFrame:
    """Add ``rank`` and keep each language's first ``k`` phrases, by score, count and text."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return phrases.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
