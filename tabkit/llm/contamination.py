"""Benchmark decontamination: benchmark suffixes are searched in suffix arrays of the corpus."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabkit.llm.buffers import mix, slabs, word_hashes

WINDOW_WORDS = 13
#: A document is contaminated if at least one word in this many was found in the benchmark.
CONTAMINATED_ONE_IN = 20
#: Benchmark text that is searched, and so broadcast, at a time.
BLOCK_BYTES = 16 << 20
#: Leading words of a suffix by which positions are looked up before they are sorted.
PREFIX_WORDS = 3
_FILTER_BITS = 22

#: Digits, a-z and every byte of a non-ASCII character.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[48:58] = WORD_BYTES[97:123] = WORD_BYTES[128:] = True

RESULT = (
    "n_words long, n_hit long, hits array<long>, items array<string>,"
    " longest_words long, longest_item string, longest_start long"
)


@dataclass
class Benchmark:
    """The distinct windows of some items.

    ``keys`` are byte strings that sort like the windows' word hashes. Owners
    ``owner_from[w]:owner_from[w + 1]`` of window ``w`` say which item has it, and at
    which word.
    """

    names: list[str]
    keys: np.ndarray
    lengths: np.ndarray
    owner_from: np.ndarray
    owner_item: np.ndarray
    owner_word: np.ndarray
    filters: dict[int, np.ndarray]


def _suffix_keys(words: np.ndarray, at: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """The next ``length`` words from each position as one byte string, zeros beyond the text's end."""
    place = at[:, None] + np.arange(length)
    inside = place < ends[:, None]
    found = np.where(inside, words[np.minimum(place, len(words) - 1)] | np.uint64(1), np.uint64(0))
    return np.ascontiguousarray(found.astype(">u8")).view(f"S{8 * length}").ravel()


def _prefix_slots(words: np.ndarray, n: int) -> np.ndarray:
    """Filter slot of the ``n`` words from each position (the last positions wrap round)."""
    value = words.copy()
    for k in range(1, n):
        value = mix(value * np.uint64(3) + np.roll(words, -k))
    return (value >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)


def index_benchmark(names: list[str], texts: list[str | None], window: int = WINDOW_WORDS) -> Benchmark:
    """Cut items into windows of ``window`` words; a shorter item with words is one window."""
    words, owner = [], []
    for first, _, data, offsets in slabs(pa.array(texts, pa.string())):
        found, text = word_hashes(data, offsets, WORD_BYTES)
        words.append(found)
        owner.append(text + first)
    words = np.concatenate([*words, np.zeros(0, np.uint64)])
    owner = np.concatenate([*owner, np.zeros(0, np.int64)])
    ends = np.searchsorted(owner, owner, "right")
    starts = np.searchsorted(owner, owner)
    at = np.flatnonzero((np.arange(len(words)) + window <= ends) | ((starts == np.arange(len(words))) & (ends - starts < window)))
    if not len(at):
        empty = np.zeros(0, np.int64)
        return Benchmark(names, np.zeros(0, f"S{8 * window}"), empty, np.zeros(1, np.int64), empty, empty, {})
    lengths = np.minimum(ends[at] - at, window)
    keys, first, same = np.unique(_suffix_keys(words, at, ends[at], window), return_index=True, return_inverse=True)
    order = np.argsort(same, kind="stable")
    filters = {}
    for n in np.unique(np.minimum(lengths, PREFIX_WORDS)).tolist():
        filters[n] = np.zeros(1 << _FILTER_BITS, bool)
        filters[n][_prefix_slots(words, n)[at[np.minimum(lengths, PREFIX_WORDS) == n]]] = True
    counts = np.bincount(same, minlength=len(keys))
    return Benchmark(
        names, keys, lengths[first], np.append(0, np.cumsum(counts)), owner[at][order], (at - starts[at])[order], filters
    )


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...`` for ``counts[i]`` numbers each, one after the other."""
    return np.repeat(starts - np.append(0, np.cumsum(counts)[:-1]), counts) + np.arange(counts.sum())


def _search(bench: Benchmark, texts: pa.Array, window: int) -> Iterator[dict]:
    """For each text the words hit, the items found and the longest verbatim match."""
    for first, end, data, offsets in slabs(texts):
        words, text = word_hashes(data, offsets, WORD_BYTES)
        starts = np.searchsorted(text, np.arange(end - first + 1))
        rows = [{"n_words": n, "n_hit": 0, "hits": [], "items": []} for n in np.diff(starts).tolist()]
        # The suffix array leaves out positions whose first words begin no window.
        likely = np.zeros(len(words), bool)
        for n, filled in bench.filters.items():
            likely |= filled[_prefix_slots(words, n)]
        at = np.flatnonzero(likely)
        if len(at):
            keys = _suffix_keys(words, at, starts[text[at] + 1], window)
            order = np.argsort(keys, kind="stable")
            array, at = keys[order], at[order]
            low = np.searchsorted(array, bench.keys)
            # A window shorter than the keys is followed by anything: the last such key ends its range.
            blank = np.where(np.arange(window) < bench.lengths[:, None], np.uint64(0), ~np.uint64(0)).astype(">u8")
            upper = np.frombuffer(bench.keys.tobytes(), np.uint8) | np.ascontiguousarray(blank).view(np.uint8).ravel()
            counts = np.searchsorted(array, upper.view(bench.keys.dtype), "right") - low
            found = np.flatnonzero(counts)
            place = at[_ranges(low[found], counts[found])]
            which = np.repeat(found, counts[found])
            if len(place):
                _report(bench, rows, starts, text, place, which)
        yield from rows


def _report(bench: Benchmark, rows: list[dict], starts, text, place, which) -> None:
    """Enter the occurrences (word ``place``, window ``which``) into the rows of their texts."""
    cover = np.zeros(starts[-1] + 1, np.int64)
    np.add.at(cover, place, 1)
    np.add.at(cover, place + bench.lengths[which], -1)
    hit = np.flatnonzero(np.cumsum(cover)[:-1] > 0)
    owners = bench.owner_from[which + 1] - bench.owner_from[which]
    entry = _ranges(bench.owner_from[which], owners)
    place, length = np.repeat(place, owners), np.repeat(bench.lengths[which], owners)
    item, shift = bench.owner_item[entry], place - bench.owner_word[entry]
    # Neighbouring windows of one item at the same shift are one longer match.
    order = np.lexsort((place, shift, item))
    place, length, item, shift = place[order], length[order], item[order], shift[order]
    new = np.append(True, (np.diff(place) != 1) | (np.diff(shift) != 0) | (np.diff(item) != 0))
    heads = np.flatnonzero(new)
    length = length[heads] + np.diff(np.append(heads, len(place))) - 1
    place, item = place[heads], item[heads]
    order = np.lexsort((place, item, -length, text[place]))
    owner = text[place][order]
    for doc in np.unique(text[hit]).tolist():
        words = hit[slice(*np.searchsorted(text[hit], [doc, doc + 1]))] - starts[doc]
        own = order[slice(*np.searchsorted(owner, [doc, doc + 1]))]
        names = sorted({bench.names[x] for x in np.unique(item[own]).tolist()})
        edges = np.flatnonzero(np.diff(words) != 1)
        spans = np.stack([words[np.append(0, edges + 1)], words[np.append(edges, len(words) - 1)] + 1], axis=1)
        rows[doc] |= {
            "n_hit": len(words),
            "hits": spans.ravel().tolist(),
            "items": names,
            "longest_words": int(length[own[0]]),
            "longest_item": bench.names[item[own[0]]],
            "longest_start": int(place[own[0]] - starts[doc]),
        }


def _blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[tuple[list[str], list[str | None]]]:
    """The benchmark in blocks of about ``BLOCK_BYTES``, at least one."""
    names, texts, size = [], [], 0
    for name, text in benchmark.select(F.col(item_col).cast("string"), text_col).toLocalIterator():
        if size > BLOCK_BYTES:
            yield names, texts
            names, texts, size = [], [], 0
        names.append(name or "")
        texts.append(text)
        size += len(text or "")
    yield names, texts


def _finish(rows: list[dict]) -> dict:
    """Join what the blocks of the benchmark found in one text."""
    best = max(rows, key=lambda r: r.get("longest_words") or 0)
    if len(rows) == 1:
        return best
    spans = sorted(x for r in rows for x in zip(r["hits"][::2], r["hits"][1::2]))
    merged: list[list[int]] = []
    for a, b in spans:
        if merged and a <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], b)
        else:
            merged.append([a, b])
    items = sorted({x for r in rows for x in r["items"]})
    return best | {"n_hit": sum(b - a for a, b in merged), "hits": [x for s in merged for x in s], "items": items}


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """Add the struct ``contamination`` to every row of ``docs``.

    Its fields: ``n_words``; ``n_hit``, the words inside any occurrence of a benchmark window;
    ``hits``, their spans as word numbers (from, to, from, to, ...); ``items``, the items
    with occurring windows, sorted as strings; and the longest verbatim match with its
    item and first word. NULL and empty texts have no words, and items without words have
    no windows. Items that share an id count as one, and those without an id go by the empty
    string. Of equally long matches the one of the first item counts, in the order of the
    benchmark. An existing column called ``contamination`` is replaced.

    Each task sorts a suffix array of its texts, cut at ``window`` words, and searches all
    benchmark windows in it. The benchmark is broadcast in blocks of bounded size.
    """
    context = docs.sparkSession.sparkContext
    blocks = [context.broadcast(index_benchmark(*x, window)) for x in _blocks(benchmark, item_col, item_text_col)]
    kind = pa.struct(
        [("n_words", pa.int64()), ("n_hit", pa.int64()), ("hits", pa.list_(pa.int64())), ("items", pa.list_(pa.string())),
         ("longest_words", pa.int64()), ("longest_item", pa.string()), ("longest_start", pa.int64())]
    )

    @F.arrow_udf(RESULT)
    def searched(texts: pa.Array) -> pa.Array:
        found = zip(*(_search(block.value, texts, window) for block in blocks))
        return pa.array([_finish(list(rows)) for rows in found], kind)

    return docs.withColumn("contamination", searched(F.col(text_col)))


def is_contaminated(one_in: int = CONTAMINATED_ONE_IN):
    """Whether the words hit are at least one in ``one_in`` of the text's words."""
    hit = F.col("contamination.n_hit")
    return (hit > 0) & (one_in * hit >= F.col("contamination.n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """Remove the documents that ``is_contaminated`` names; the others keep their columns."""
    packed = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return find_contamination(packed, benchmark).where(~is_contaminated()).select("row.*")
