"""Long repeated passages, found with suffix arrays over the places where texts may repeat.

A passage of ``length`` bytes that occurs twice also repeats its anchor, the ``ANCHOR_BYTES``
within it that hash lowest. Only anchors therefore travel first. Where an anchor is repeated
in different surroundings, the surroundings meet in a task that sorts their suffixes,
takes the common prefixes of neighbours, and scans them with a stack for the maximal
repeats and all their occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabkit.llm.buffers import BYTE_VALUES, inverse_powers, mix, powers, slabs
from tabkit.sources.tables import write_result

ANCHOR_BYTES = 100
#: Surroundings whose suffixes are sorted together. Anchors with more go by window hash.
BLOCK_ROWS = 8192
#: Bits for a place within the part of a text that is scanned at a time.
_PLACE_BITS = 24
_PART = 1 << 20


def _anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same anchor: (text, first window, windows less one, anchor hash, surroundings' hash)."""
    n, width = len(data) - length + 1, length - ANCHOR_BYTES + 1
    if n <= 0:
        return tuple(np.zeros((5, 0), np.int64))
    sums = np.append(np.uint64(0), np.cumsum(BYTE_VALUES[data] * powers(len(data))))
    back = inverse_powers(len(data))
    grams = mix((sums[ANCHOR_BYTES:] - sums[:-ANCHOR_BYTES]) * back[: len(data) - ANCHOR_BYTES + 1])
    place = np.arange(len(grams), dtype=np.uint64)
    order = (grams >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS)) | place
    # Lowest value of each window of ``width`` places, from running minima within blocks of that width.
    blocks = np.full(-(-len(order) // width) * width, np.uint64(2**64 - 1))
    blocks[: len(order)] = order
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    lowest = np.minimum(ahead[:n], behind[width - 1 : width - 1 + n])
    anchor = (lowest & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
    ends = np.repeat(offsets[1:], np.diff(offsets))[:n]
    whole = np.flatnonzero(np.arange(n) + length <= ends)
    if not len(whole):
        return tuple(np.zeros((5, 0), np.int64))
    new = np.append(True, (np.diff(whole) > 1) | (np.diff(anchor[whole]) != 0) | (np.diff(ends[whole]) != 0))
    heads = np.flatnonzero(new)
    first, last = whole[heads], whole[np.append(heads[1:], len(whole)) - 1]
    around = (sums[last + length] - sums[first]) * back[first]
    around = mix(around + (last - first).astype(np.uint64) * np.uint64(1000) + (anchor[first] - first).astype(np.uint64))
    text = np.searchsorted(offsets, first, "right") - 1
    return text, first - offsets[text], last - first, grams[anchor[first]].view(np.int64), around.view(np.int64)


def _anchor_rows(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.column(0).to_numpy()
        for row, _, data, offsets in slabs(batch.column(1)):
            # A very long text is scanned in parts that overlap by one window less a byte.
            for part in range(0, max(1, len(data)), _PART) if len(offsets) == 2 else [0]:
                piece = data[part : part + _PART + length - 1] if len(offsets) == 2 else data
                where = np.array([0, len(piece)]) if len(offsets) == 2 else offsets
                text, first, more, anchor, around = _anchors(piece, where, length)
                columns = [keys[row + text], (first + part) << 16 | more, anchor, around]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["key", "run", "anchor", "around"])


def _repeated_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare neighbours in rows sorted by anchor and surroundings.

    ``whole``: the same surroundings occur again, so every window in them repeats. ``open``: the
    anchor also has other surroundings, to be compared in detail; of equal ones the outer
    rows stand for all.
    """

    def compare(rows: list[np.ndarray], first: int, last: int) -> pa.RecordBatch:
        key, run, anchor, around = rows
        same = np.concatenate([[False], anchor[1:] == anchor[:-1], [False]])
        equal = same & np.concatenate([[False], around[1:] == around[:-1], [False]])
        whole, open_ = equal[:-1] | equal[1:], (same & ~equal)[:-1] | (same & ~equal)[1:]
        at = np.flatnonzero(whole | open_)
        at = at[(at >= first) & (at < last)]
        columns = [key[at], run[at], anchor[at], whole[at], open_[at]]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["key", "run", "anchor", "whole", "open"])

    held, seen = None, 0  # rows kept back: the last one judged, and the one whose next row is not known yet
    for batch in batches:
        new = [x.to_numpy() for x in batch.columns]
        held = new if held is None else [np.concatenate(x) for x in zip(held, new)]
        if len(held[0]) > seen + 1:
            yield compare(held, seen, len(held[0]) - 1)
            held = [x[max(0, len(x) - 2) :] for x in held]
            seen = len(held[0]) - 1
    if held is not None:
        yield compare(held, seen, len(held[0]))


def maximal_repeats(common: list[int], left: list[int], length: int) -> Iterator[tuple[int, int, int]]:
    """Scan sorted suffixes for maximal repeats: (length, first suffix, end suffix).

    ``common[i]`` is the common prefix of suffixes ``i - 1`` and ``i``; ``left[i]`` is the byte before
    suffix ``i``, or a number of its own below zero where none is known. The suffixes
    between two shorter common prefixes share theirs; they are a maximal repeat if they do not
    all extend to the left by the same byte.
    """
    stack: list[list[int | None]] = []  # [common prefix, first suffix, byte before all of them or None]
    for i in range(1, len(left) + 1):
        now = common[i] if i < len(left) and common[i] >= length else 0
        first, before = i - 1, left[i - 1]
        while stack and stack[-1][0] > now:
            size, first, own = stack.pop()
            before = own if own == before else None
            if before is None or before < 0:
                yield size, first, i
        if now:
            if stack and stack[-1][0] == now:
                stack[-1][2] = stack[-1][2] if stack[-1][2] == before else None
            else:
                stack.append([now, first, before])


def _window_hashes(rows: np.ndarray, length: int) -> np.ndarray:
    """Hash of each window of each row (rows x windows)."""
    sums = np.cumsum(BYTE_VALUES[rows] * powers(rows.shape[1]), axis=1)
    sums = np.concatenate([np.zeros((len(rows), 1), np.uint64), sums], axis=1)
    return mix((sums[:, length:] - sums[:, :-length]) * inverse_powers(rows.shape[1])[: rows.shape[1] - length + 1])


def repeats_among(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Occurrences of maximal repeats among short texts: (text, start, bytes), the longest at each start."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    width = int(sizes.max(initial=length))
    rows = np.frombuffer(b"".join(x.ljust(2 * width - length, b"\0") for x in texts), np.uint8).reshape(len(texts), -1)
    hashes = _window_hashes(rows[:, :width], length)
    text, start = np.nonzero(np.arange(width - length + 1) + length <= sizes[:, None])
    # Suffixes whose first window is unique share too little with any other.
    _, group, count = np.unique(hashes[text, start], return_inverse=True, return_counts=True)
    before = np.where(start > 0, rows[text, np.maximum(start, 1) - 1].astype(np.int64), -1 - text)
    low, high = np.full(len(count), 1 << 40), np.full(len(count), -(1 << 40))
    np.minimum.at(low, group, before)
    np.maximum.at(high, group, before)
    # Nor does a group matter in which all extend to the left alike: its repeats begin further left.
    useful = (count > 1) & ((low != high) | (low < 0))
    keep = useful[group]
    text, start, before = text[keep], start[keep], before[keep]
    if not len(text):
        return text, start, start
    suffixes = np.lib.stride_tricks.sliding_window_view(rows, width, axis=1)[text, start]
    order = np.argsort(np.ascontiguousarray(suffixes).view(f"S{width}").ravel(), kind="stable")
    text, start, before, suffixes = text[order], start[order], before[order], suffixes[order]
    different = suffixes[1:] != suffixes[:-1]
    common = np.where(different.any(axis=1), different.argmax(axis=1), width)
    left = sizes[text] - start
    common = np.append(0, np.minimum(common, np.minimum(left[1:], left[:-1])))
    best = np.zeros(len(text), np.int64)
    for size, first, end in maximal_repeats(common.tolist(), before.tolist(), length):
        np.maximum(best[first:end], size, out=best[first:end])
    found = np.flatnonzero(best)
    return text[found], start[found], best[found]


def _surroundings(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the surroundings of open anchors out of their texts."""
    for batch in batches:
        out = []
        for key, text, runs in zip(*(x.to_pylist() for x in batch.columns)):
            data = text.encode()
            for run in runs:
                first = run["run"] >> 16
                out.append((run["anchor"], key, first, data[first : first + (run["run"] & 0xFFFF) + length]))
        columns = list(zip(*out)) or [()] * 4
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds)], ["anchor", "key", "first", "around"])


def _compared(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated spans (key, start, end) among surroundings sorted by anchor.

    An anchor with more surroundings than a block holds has its windows passed on with their
    hashes in ``window`` instead.
    """

    def table(key, start, end, window=None) -> pa.RecordBatch:
        window = pa.nulls(len(key), pa.int64()) if window is None else pa.array(window.view(np.int64))
        columns = [pa.array(np.asarray(x, np.int64)) for x in (key, start, end)]
        return pa.RecordBatch.from_arrays([*columns, window], ["key", "start", "end", "window"])

    def spans(rows: list[tuple]) -> pa.RecordBatch:
        _, key, first, around = zip(*rows)
        text, start, size = repeats_among(list(around), length)
        start = start + np.array(first)[text]
        return table(np.array(key)[text], start, start + size)

    def windows(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        for k in range(0, len(rows), 1024):
            _, key, first, around = zip(*rows[k : k + 1024])
            sizes = np.fromiter(map(len, around), np.int64)
            matrix = np.frombuffer(b"".join(x.ljust(sizes.max(), b"\0") for x in around), np.uint8).reshape(len(around), -1)
            text, start = np.nonzero(np.arange(sizes.max() - length + 1) + length <= sizes[:, None])
            hashes = _window_hashes(matrix, length)[text, start]
            start = start + np.array(first)[text]
            yield table(np.array(key)[text], start, start + length, hashes)

    block, own, large = [], [], None  # whole anchors, the anchor being read, and whether it is too large
    for batch in batches:
        for row in zip(*(x.to_pylist() for x in batch.columns)):
            if own and own[-1][0] != row[0]:
                if large == own[-1][0]:
                    yield from windows(own)
                else:
                    block += own
                own = []
                if len(block) >= BLOCK_ROWS:
                    yield spans(block)
                    block = []
            own.append(row)
            if len(own) > BLOCK_ROWS:
                large = row[0]
                yield from windows(own[:-1])
                own = own[-1:]
    if own and large == own[-1][0]:
        yield from windows(own)
    else:
        block += own
    if block:
        yield spans(block)


def _equal_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans whose window hash a neighbour in the sorted rows has too."""
    last = None
    for batch in batches:
        now = batch if last is None else pa.concat_batches([last, batch])
        hashes = now.column(3).to_numpy()
        same = hashes[1:] == hashes[:-1]
        repeated = np.append(False, same) | np.append(same, False)
        yield now.filter(pa.array(repeated)).select([0, 1, 2])
        last = now.slice(len(now) - 1) if len(now) else last


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """Spans (``key``, ``start``, ``end`` in bytes) that together cover every repeated passage.

    ``texts`` has a long ``key`` per distinct row and ``text``. A passage is a string of ``length``
    bytes that also starts anywhere else, in the same text or another; spans may overlap.
    """
    anchors = texts.mapInArrow(partial(_anchor_rows, length), "key long, run long, anchor long, around long")
    anchors = anchors.repartition("anchor").sortWithinPartitions("anchor", "around")
    found = write_result(
        anchors.mapInArrow(_repeated_anchors, "key long, run long, anchor long, whole boolean, open boolean"), "repeated_anchors"
    )
    start = F.shiftright("run", 16)
    whole = found.where("whole").select("key", start.alias("start"), (start + F.col("run").bitwiseAND(0xFFFF) + length).alias("end"))
    runs = found.where("open").groupBy("key").agg(F.collect_set(F.struct("run", "anchor")).alias("runs"))
    around = texts.join(runs, "key").select("key", "text", "runs")
    around = around.mapInArrow(partial(_surroundings, length), "anchor long, key long, first long, around binary")
    around = around.repartition("anchor").sortWithinPartitions("anchor")
    compared = write_result(
        around.mapInArrow(partial(_compared, length), "key long, start long, end long, window long"), "compared_repeats"
    )
    windows = compared.where("window IS NOT NULL").repartition("window").sortWithinPartitions("window")
    equal = windows.mapInArrow(_equal_windows, "key long, start long, end long")
    return whole.union(compared.where("window IS NULL").select("key", "start", "end")).union(equal)


def remove_repeats(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove from each text every byte inside a string of ``length`` bytes that occurs elsewhere.

    Texts are taken as UTF-8 bytes, NULL as empty, and repeats are judged on the input. Returns
    ``doc_id``, ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` (the longest
    removed runs). Repeated rows count as copies of each other.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.xxhash64(F.col(id_col), text).alias("key"), F.col(id_col).alias("doc_id"), text.alias("text"))
    spans = repeated_spans(texts.select("key", "text"), length)
    spans = spans.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    @F.arrow_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts, spans):
            data, parts, at, removed = text.as_py().encode(), [], 0, 0
            last = -1
            for start, end in sorted((x["start"], x["end"]) for x in own.as_py() or ()):
                if start > last:
                    removed += 1
                    parts.append(data[at:start])
                at = last = max(last, end)
            kept = b"".join([*parts, data[at:]])
            out.append({"kept": kept, "n_bytes": len(data), "n_removed": len(data) - len(kept), "n_spans": removed})
        return pa.array(out, pa.struct([("kept", pa.binary()), *((x, pa.int64()) for x in ("n_bytes", "n_removed", "n_spans"))]))

    return texts.join(spans, "key", "left").select("doc_id", cut("text", "spans").alias("cut")).select("doc_id", "cut.*")
