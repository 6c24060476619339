"""SimHash near-duplicates, with candidates found by chains of fingerprint segments."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabkit.llm.buffers import mix
from tabkit.llm.components import connected_components
from tabkit.sources.tables import write_result

SEED = 42
SHINGLE_WORDS = 4
MAX_BITS = 4
#: Runs of candidates up to this length are compared by shifting them against themselves.
SHORT_RUN = 32
_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles, as a signed integer.

    A-Z are lower-cased and words split at ASCII white space. A bit is set where over half
    of the shingles' XXH64 values have it. A text with fewer words than a shingle is one
    shingle; one without words has fingerprint 0, as NULL does.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return int(np.uint64(xxhash.xxh64_intdigest(joined, SEED)).astype(np.int64))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-shingle_words] + 1).tolist()]
    ends = ends[shingle_words - 1 :].tolist()
    digest, count = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for k in range(0, len(ends), _BLOCK):
        part = [digest(joined[a:b], SEED) for a, b in zip(starts[k : k + _BLOCK], ends[k : k + _BLOCK])]
        bits = np.unpackbits(np.array(part, np.uint64).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        count += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * count > len(ends), bitorder="little").view(np.int64)[0])


def fingerprint_column(text_col: str = "text", shingle_words: int = SHINGLE_WORDS):
    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(x, shingle_words) for x in texts.to_pylist()], pa.int64())

    return fingerprints(F.col(text_col))


def _segments(max_bits: int) -> list[np.ndarray]:
    """Masks of ``max_bits + 1`` consecutive segments of nearly equal width."""
    cuts = np.linspace(0, 64, max_bits + 2).round().astype(int)
    return [np.uint64((1 << int(b)) - (1 << int(a))) for a, b in zip(cuts, cuts[1:])]


# With d + 1 segments and at most d differing bits, some segment starts a chain around the
# ring in which the first l segments differ in at most l * d / (d + 1) bits, rounded down,
# for every l: none in the first, one in the first two, and so on. Fingerprints meet
# under a key made of such a first segment and the second with one bit masked.


def _keys(max_bits: int):
    masks = _segments(max_bits)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy().view(np.uint64)
            for start, first in enumerate(masks):
                second = masks[(start + 1) % len(masks)]
                for bit in range(64):
                    if int(second) >> bit & 1:
                        # Mixing before the segment and bit are added keeps the keys of different masks apart.
                        kept = prints & (first | second) & ~np.uint64(1 << bit)
                        key = mix(mix(kept) + np.uint64(64 * start + bit + 1))
                        where = pa.array(np.full(len(prints), start, np.int8))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(key.view(np.int64)), where, batch.column(0)], ["key", "start", "print"]
                        )

    return keys


def _linked(a: np.ndarray, b: np.ndarray, start: np.ndarray, masks: np.ndarray, max_bits: int) -> np.ndarray:
    """Which pairs keep every budget of the chain that begins at segment ``start``."""
    different, left = a ^ b, np.arange(len(a))
    total, at = np.zeros(len(a), np.int64), np.broadcast_to(start, a.shape).astype(np.int64)
    for length in range(1, len(masks) + 1):
        total = total + np.bitwise_count(different & masks[at % len(masks)])
        good = total <= length * max_bits // len(masks)
        different, left, total, at = different[good], left[good], total[good], at[good] + 1
    out = np.zeros(len(a), bool)
    out[left] = True
    return out


def _spanning(prints: np.ndarray, start: int, masks: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect a long run just as all of its links do, at most one per member."""
    left = prints
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            node = queue.pop()
            near = _linked(np.full(len(left), node), left, np.int64(start), masks, max_bits)
            found, left = left[near], left[~near]
            if len(found):
                yield np.full(len(found), node), found
                queue += found.tolist()
                queue = [np.uint64(x) for x in queue]


def _links(max_bits: int):
    masks = np.array(_segments(max_bits))

    def compare(key: np.ndarray, start: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        heads = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        lengths = np.diff(np.append(heads, len(key)))
        pairs = []
        for k in np.flatnonzero(lengths > SHORT_RUN):
            run = slice(heads[k], heads[k] + lengths[k])
            pairs += _spanning(np.unique(prints[run]), start[heads[k]], masks, max_bits)
        short = np.repeat(lengths <= SHORT_RUN, lengths) & np.repeat(lengths > 1, lengths)
        key, start, prints = key[short], start[short], prints[short]
        for step in range(1, SHORT_RUN):
            same = np.flatnonzero(key[step:] == key[:-step])
            if not len(same):
                break
            a, b = prints[same], prints[same + step]
            good = _linked(a, b, start[same], masks, max_bits)
            pairs.append((a[good], b[good]))
        if pairs:
            a, b = (np.concatenate(x).view(np.int64) for x in zip(*pairs))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            new = [batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2).to_numpy().view(np.uint64)]
            held = new if held is None else [np.concatenate(x) for x in zip(held, new)]
            if not len(held[0]):
                continue
            cut = int(np.searchsorted(held[0], held[0][-1]))  # the last run may go on in the next batch
            if cut:
                yield from compare(*(x[:cut] for x in held))
                held = [x[cut:] for x in held]
        if held is not None and len(held[0]):
            yield from compare(*held)

    return links


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) between distinct fingerprints (column ``print``).

    They join the same fingerprints into components as all pairs at ``max_bits`` or fewer
    differing bits would; every link has a differing-bit count within that bound.
    """
    keyed = prints.mapInArrow(_keys(max_bits), "key long, start byte, print long")
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_links(max_bits), "a long, b long")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``.

    Documents are linked where their fingerprints differ in at most ``max_bits`` bits, and
    ``component_id`` is the smallest id that links reach. Repeated ids give repeated rows;
    a NULL id never names a component unless the component has no other.
    """
    prints = docs.select(F.col(id_col).alias("doc_id"), fingerprint_column(text_col, shingle_words).alias("print"))
    prints = write_result(prints, "fingerprints")
    distinct = write_result(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    roots = connected_components(link_fingerprints(distinct.select("print"), max_bits))
    rooted = distinct.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root")
    )
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(lowest, "root").select(F.col("print").alias("named_print"), "component_id")
    return prints.join(named, F.col("print") == F.col("named_print"), "left").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Keep the document with the smallest id of each component, with all columns of ``docs``.

    Rows that share an id are one document and stay or go together; rows with a NULL id stay.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle_words, max_bits)
    dropped = groups.where("doc_id <> component_id").select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(dropped, id_col, "left_anti").select(docs.columns)
