"""Packing examples into sequences under limits on tokens, segments and loss-bearing tokens."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

from tabkit.llm.encoding import id_encoder

#: Pieces among which the next one of a sequence is chosen.
POOL = 2048
#: Shortest piece that is cut off to fill a sequence.
MIN_CUT = 16
#: Pieces of each kind that are tried for it.
CUT_TRIES = 8
OUT_ROWS = 8192

SCHEMA = (
    "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, loss_tokens long"
)


@dataclass
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048

    def array(self) -> np.ndarray:
        return np.array([self.tokens, self.segments, self.loss_tokens], float)


@dataclass
class Piece:
    """Tokens ``start:end`` of an example; ``loss`` counts the loss-bearing ones before each token."""

    key: object
    ids: bytes
    loss: np.ndarray
    start: int
    end: int

    def demand(self) -> tuple[int, int, int]:
        return self.end - self.start, 1, int(self.loss[self.end] - self.loss[self.start])

    def cut(self, tokens: int, loss_tokens: int) -> tuple[Piece, Piece | None]:
        """The longest part from the front that keeps both limits, and the rest."""
        most = int(np.searchsorted(self.loss, self.loss[self.start] + loss_tokens, "right")) - 1
        at = min(self.end, self.start + tokens, most)
        rest = Piece(self.key, self.ids, self.loss, at, self.end) if at < self.end else None
        return Piece(self.key, self.ids, self.loss, self.start, at), rest


class Packer:
    """Fills one sequence after the other from a pool of pieces.

    The next piece is the one that fits and whose demand has the largest dot product with
    the room that is left, each measured against its limit: while much of one limit is
    left, pieces that use much of it come first.
    """

    def __init__(self, limits: Limits):
        self.limits, self.caps = limits, limits.array()
        # Places for waiting pieces. An empty one demands more than any sequence has.
        self.pieces: list[Piece | None] = []
        self.demands = np.zeros((0, 3))
        self.free: list[int] = []

    def __len__(self) -> int:
        return len(self.pieces) - len(self.free)

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Take in an example, cut to what a sequence may hold. Parts that fill one come back at once."""
        rest: Piece | None = piece
        while rest:
            part, rest = rest.cut(self.limits.tokens, self.limits.loss_tokens)
            if part.end - part.start == self.limits.tokens:
                yield [part]
            else:
                self._wait(part)

    def _wait(self, piece: Piece) -> None:
        if not self.free:
            more = max(64, len(self.pieces))
            self.free = list(range(len(self.pieces), len(self.pieces) + more))
            self.pieces += [None] * more
            self.demands = np.concatenate([self.demands, np.full((more, 3), np.inf)])
        at = self.free.pop()
        self.pieces[at], self.demands[at] = piece, piece.demand()

    def _take(self, at: int) -> Piece:
        piece, self.pieces[at], self.demands[at] = self.pieces[at], None, np.inf
        self.free.append(at)
        return piece

    def fill(self) -> list[Piece]:
        """The pieces of the next sequence."""
        room, chosen = self.caps.copy(), []
        while True:
            fitting = np.flatnonzero((self.demands <= room).all(axis=1))
            if not len(fitting):
                break
            best = int(fitting[(self.demands[fitting] @ (room / self.caps**2)).argmax()])
            room -= self.demands[best]
            chosen.append(self._take(best))
        if room[0] >= MIN_CUT and room[1] >= 1:
            chosen += self._cut_to_fit(room)
        return chosen

    def _cut_to_fit(self, room: np.ndarray) -> list[Piece]:
        """Fill the room that is left with the front of a piece, if a long enough one fits."""
        left = np.flatnonzero(self.demands[:, 0] < np.inf)
        tokens, _, loss = self.demands[left].T
        # Long pieces, and those with many tokens that bear no loss, have the longest fronts to offer.
        likely = {*left[np.argsort(-tokens)[:CUT_TRIES]].tolist(), *left[np.argsort(loss - tokens)[:CUT_TRIES]].tolist()}
        cuts = {k: self.pieces[k].cut(int(room[0]), int(room[2])) for k in sorted(likely)}
        best = max(cuts, key=lambda k: cuts[k][0].end - cuts[k][0].start, default=None)
        if best is None or cuts[best][0].end - cuts[best][0].start < MIN_CUT:
            return []
        self._take(best)
        self._wait(cuts[best][1])
        return [cuts[best][0]]


def _powers(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """Deal a last, partly filled sequence out to shorter ones whose lengths are powers of two."""
    total = sum(x.end - x.start for x in pieces)
    pieces = pieces[::-1]
    while total:
        room, own = 1 << (total.bit_length() - 1), []
        total -= room
        while room:
            piece = pieces.pop()
            part, rest = piece.cut(room, piece.end)
            own.append(part)
            room -= part.end - part.start
            if rest:
                pieces.append(rest)
        yield own


_counted = np.arange(1)


def count_up(n: int) -> np.ndarray:
    """0 to ``n``, as a view that texts whose tokens all bear loss share."""
    global _counted
    if len(_counted) <= n:
        _counted = np.arange(2 * n + 1)
    return _counted[: n + 1]


def _packed(limits: Limits, key_type: pa.DataType, encode: Callable[[pa.Array], Iterator[list[bytes]]] | None = None):
    names = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "loss_tokens"]

    def rows(sequence: list[Piece], number: int) -> Iterator[tuple]:
        offset = 0
        for x in sequence:
            length = x.end - x.start
            crc = zlib.crc32(x.ids[4 * x.start : 4 * x.end])
            yield x.key, x.start, length, crc, len(x.ids) // 4, number, offset, int(x.loss[x.end] - x.loss[x.start])
            offset += length

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Piece]]:
        packer = Packer(limits)
        for batch in batches:
            tokens = chain.from_iterable(encode(batch.column(1))) if encode else (x.as_py() for x in batch.column(1))
            losses = batch.column(2) if batch.num_columns > 2 else pa.nulls(len(batch))
            for key, ids, loss in zip(batch.column(0).to_pylist(), tokens, losses):
                loss = loss.as_py()
                n = len(ids or b"") // 4
                if n:
                    bearing = count_up(n) if loss is None else np.append(0, np.cumsum(np.frombuffer(loss, np.uint8) > 0))
                    yield from packer.add(Piece(key, ids, bearing, 0, n))
                while len(packer) >= POOL:
                    yield packer.fill()
        while len(packer):
            sequence = packer.fill()
            full = len(packer) or sum(x.end - x.start for x in sequence) > limits.tokens - MIN_CUT
            yield from [sequence] if full else _powers(sequence)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, out = TaskContext.get().partitionId() << 32, []
        for number, sequence in enumerate(sequences(batches)):
            out += rows(sequence, first + number)
            if len(out) >= OUT_ROWS:
                yield table(out)
                out = []
        yield table(out)

    def table(out: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*out)) or [()] * 8
        kinds = [key_type, *[pa.int64()] * 7]
        return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds)], ["doc_id", *names])

    return packed


def pack_texts(
    docs: DataFrame, tokenizer: str, end_id: int, limits: Limits = Limits(), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode whole texts as ``token_ids`` does, with every token bearing loss, and pack them.

    Encoding and packing share one pass and one worker; see ``pack_sequences`` for the result.
    """
    encode = id_encoder(docs.sparkSession, tokenizer, end_id)
    key = docs.schema[id_col].dataType
    packed = _packed(limits, to_arrow_type(key), encode)
    return docs.select(id_col, text_col).mapInArrow(packed, f"doc_id {key.simpleString()}, {SCHEMA}")


def pack_sequences(examples: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Pack examples (``doc_id``, ``ids``, ``loss``) into sequences; one row per piece.

    ``ids`` holds 32-bit integers as bytes. ``loss`` has a byte per token, not zero where the
    token bears loss, and is NULL where all do. Examples may be cut anywhere, and each token lies
    in exactly one piece. ``offset`` is a piece's place in its sequence, without gaps.
    Sequences are full but for less than ``MIN_CUT`` tokens, unless another limit is reached; the
    last ones of each task are powers of two long. Examples without tokens have no rows.

    Each task packs its own partition from a pool of bounded size, so nothing shuffles.
    """
    key = examples.schema["doc_id"].dataType
    packed = _packed(limits, to_arrow_type(key))
    return examples.select("doc_id", "ids", "loss").mapInArrow(packed, f"doc_id {key.simpleString()}, {SCHEMA}")
