"""Text columns as flat byte arrays, so that tasks work on whole batches with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLAB_BYTES = 1 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x2545F4914F6CDD1D

ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32

_powers = {_BASE: np.ones(1, np.uint64), pow(_BASE, -1, 1 << 64): np.ones(1, np.uint64)}


def _first_powers(base: int, n: int) -> np.ndarray:
    known = _powers[base]
    while len(known) < n:
        known = np.concatenate([known, known * np.uint64(pow(base, len(known), 1 << 64))])
    _powers[base] = known
    return known[:n]


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base, modulo 2**64."""
    return _first_powers(_BASE, n)


def inverse_powers(n: int) -> np.ndarray:
    """Their inverses, with which hashes of strings at different places compare."""
    return _first_powers(pow(_BASE, -1, 1 << 64), n)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all of its bits."""
    x = (x ^ (x >> np.uint64(31))) * _MULTIPLIER
    return x ^ (x >> np.uint64(29))


#: One random-looking 64-bit value per byte, none of them zero.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)) | np.uint64(1)


def slabs(texts: pa.Array, limit: int = SLAB_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts of about ``limit`` bytes.

    Yields (first row, end row, UTF-8 bytes, offsets); row ``first + i`` is
    ``bytes[offsets[i]:offsets[i + 1]]``. NULL counts as empty. A text longer than
    the limit comes alone and whole.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_binary())
    _, where, content = texts.buffers()
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(where, np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(content, np.uint8) if content else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        end = min(end, n)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of a slab: (64-bit hashes, index of each word's text).

    A word is a longest run of bytes that ``is_word`` marks; words never cross texts.
    A-Z are lower-cased first.
    """
    low = ASCII_LOWER[data]
    inside = is_word[low]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    starts[heads] = inside[heads]
    at = np.flatnonzero(starts)
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    gaps = np.diff(np.append(at, len(data)))
    place = np.arange(at[0], len(data)) - np.repeat(at, gaps)
    values = np.where(inside[at[0] :], BYTE_VALUES[low[at[0] :]], np.uint64(0)) * powers(int(gaps.max()))[place]
    return mix(np.add.reduceat(values, at - at[0])), np.searchsorted(offsets, at, "right") - 1


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
