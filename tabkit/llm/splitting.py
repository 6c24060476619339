"""Splitting text into byte-level BPE pieces with a finite-state machine run in parallel.

The machine does what this pattern does, for all texts of a batch at once:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Texts are cut into chunks of equal length. For each chunk the machine is run from
every state at once, which gives the chunk's map from start to end state. A parallel
prefix scan composes the maps into the true start state of every chunk, and a last
run from there gives the cuts.
"""

from __future__ import annotations

from functools import cache
from itertools import product

import numpy as np
import regex
from tokenizers.pre_tokenizers import ByteLevel

# Classes of characters; those below NUMBER are letters.
LETTER, S_T_M_D, R_V, E, L, NUMBER, OTHER, APOSTROPHE, SPACE, WHITE = range(10)
# The same classes, raised by this much, for the first character of a text.
FIRST = 10
N_CLASSES = 20

# States, named for what was read last. FRESH: a piece has just ended. QUOTE: a piece that
# begins with an apostrophe; QUOTE_RV and QUOTE_L: and then r or v, or l. SPACES and WHITES:
# two or more white-space characters of which the last is, or is not, a space.
FRESH, LETTERS, NUMBERS, OTHERS, QUOTE, QUOTE_RV, QUOTE_L, ONE_SPACE, SPACES, ONE_WHITE, WHITES = range(11)
N_STATES = 11

CHUNK = 256
#: Characters after which most chunks have reached the same state from any start.
_MERGED = 8


@cache
def character_classes() -> np.ndarray:
    """The class of each code point, as the splitter of the tokenizers library sees it."""
    points = np.array([x for x in range(0x110000) if not 0xD800 <= x < 0xE000], np.uint32)
    text, out = points.tobytes().decode("utf-32-le"), np.full(0x110000, OTHER, np.uint8)
    splitter = ByteLevel(add_prefix_space=False, use_regex=True)
    for pattern, kind, near in ((r"\p{L}+", LETTER, "a"), (r"\p{N}+", NUMBER, "1"), (r"\s+", WHITE, "")):
        joined = "".join(regex.findall(pattern, text))
        found = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        if near:
            # The library may know an older Unicode. It cuts where its own classes change; a run is
            # of this class if its first character and a plain one stay together.
            runs = [span for _, span in splitter.pre_tokenize_str(joined)]
            same = [len(splitter.pre_tokenize_str(joined[first] + near)) == 1 for first, _ in runs]
            found = found[np.repeat(same, [end - first for first, end in runs])]
        out[found] = kind
    for letters, kind in (("stmd", S_T_M_D), ("rv", R_V), ("e", E), ("l", L), ("'", APOSTROPHE), (" ", SPACE)):
        out[[ord(x) for x in letters]] = kind
    return out


def _begin(kind: int) -> int:
    """The state after the first character of a piece."""
    if kind < NUMBER:
        return LETTERS
    return {NUMBER: NUMBERS, OTHER: OTHERS, APOSTROPHE: QUOTE, SPACE: ONE_SPACE, WHITE: ONE_WHITE}[kind]


def _step(state: int, kind: int) -> tuple[int, bool, bool]:
    """(next state, cut before this character, cut before the previous one)."""
    late = state in (QUOTE_RV, QUOTE_L)  # an apostrophe and a letter that turn out not to belong together
    if kind >= FIRST:
        return _begin(kind - FIRST), True, late
    if (state, kind) in ((QUOTE, S_T_M_D), (QUOTE_RV, E), (QUOTE_L, L)):
        return FRESH, False, False
    if state == QUOTE and kind in (R_V, L):
        return (QUOTE_RV if kind == R_V else QUOTE_L), False, False
    if late:
        state = LETTERS
    blank = state in (ONE_SPACE, SPACES, ONE_WHITE, WHITES)
    if blank and kind >= SPACE:
        return (SPACES if kind == SPACE else WHITES), False, False
    late |= state in (SPACES, WHITES)  # the last white-space character leaves the run
    if state in (ONE_SPACE, SPACES):  # a space belongs to what follows
        return (OTHERS if kind == APOSTROPHE else _begin(kind)), False, late
    same = (
        (state == LETTERS and kind < NUMBER)
        or (state == NUMBERS and kind == NUMBER)
        or (state in (OTHERS, QUOTE) and kind in (OTHER, APOSTROPHE))
    )
    return (OTHERS if state == QUOTE else state, False, late) if same else (_begin(kind), True, late)


_STEPS = [_step(state, kind) for state, kind in product(range(N_STATES), range(N_CLASSES))]
NEXT = np.array([x[0] * N_CLASSES for x in _STEPS], np.uint8)  # states are kept times N_CLASSES
CUTS = np.array([x[1] + 2 * x[2] for x in _STEPS], np.uint8)


def chunk_maps(kinds: np.ndarray) -> np.ndarray:
    """End state for each start state (rows) of each chunk (columns of ``kinds``)."""
    maps = np.repeat(np.arange(N_STATES, dtype=np.uint8)[:, None] * np.uint8(N_CLASSES), kinds.shape[1], axis=1)
    for row in kinds[:_MERGED]:
        maps = NEXT.take(maps + row)
    merged = (maps == maps[0]).all(axis=0)
    one, many = maps[0, merged], maps[:, ~merged]
    alike, others = kinds[_MERGED:, merged], kinds[_MERGED:, ~merged]
    for a, b in zip(alike, others):
        one, many = NEXT.take(one + a), NEXT.take(many + b)
    maps[:, merged], maps[:, ~merged] = one, many
    return maps // np.uint8(N_CLASSES)


def start_states(maps: np.ndarray) -> np.ndarray:
    """The state in which each chunk begins, by a prefix scan over composed maps."""
    maps, reach = maps.copy(), 1
    while reach < maps.shape[1]:
        maps[:, reach:] = np.take_along_axis(maps[:, reach:], maps[:, :-reach].astype(np.intp), axis=0)
        reach *= 2
    return np.append(np.uint8(FRESH), maps[FRESH, :-1])


def cut_positions(kinds: np.ndarray) -> np.ndarray:
    """Where pieces begin, and the end of the text, for classes of one or more texts."""
    n = -(-(len(kinds) + 1) // CHUNK)
    padded = np.full(n * CHUNK, FIRST, np.uint8)
    padded[: len(kinds)] = kinds
    chunks = np.ascontiguousarray(padded.reshape(n, CHUNK).T)
    state = start_states(chunk_maps(chunks)) * np.uint8(N_CLASSES)
    cuts = np.empty_like(chunks)
    for k, row in enumerate(chunks):
        at = state + row
        cuts[k], state = CUTS.take(at), NEXT.take(at)
    cuts = cuts.T.ravel()[: len(kinds) + 1]
    begins = (cuts & 1).astype(bool)
    begins[:-1] |= cuts[1:] > 1
    return np.flatnonzero(begins)


def split_pieces(texts: list[str]) -> tuple[list[str], np.ndarray]:
    """All pieces of the texts in order, and how many belong to each text."""
    joined = "".join(texts)
    if not joined:
        return [], np.zeros(len(texts), np.int64)
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
    try:
        codec, codes = "latin-1", np.frombuffer(joined.encode("latin-1"), np.uint8)
    except UnicodeEncodeError:
        codec, codes = "utf-32-le", np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    kinds = character_classes().take(codes)
    starts = np.unique(np.append(0, ends[:-1]))
    kinds[starts[starts < len(kinds)]] += np.uint8(FIRST)
    at = cut_positions(kinds)
    # Pieces are split at a character that the texts don't have, which is faster than slicing.
    border = next((x for x in map(chr, range(256 if codec == "latin-1" else 0xD800)) if x not in joined), None)
    if border is None:
        where = at.tolist()
        pieces = [joined[a:b] for a, b in zip(where, where[1:])]
    else:
        pieces = np.insert(codes, at[1:-1], ord(border)).tobytes().decode(codec).split(border)
    return pieces, np.diff(np.searchsorted(at, np.append(0, ends)))
