"""Token counts by finite-state transducers compiled from a byte-level BPE vocabulary."""

from __future__ import annotations

import json
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabkit.llm.encoding import PieceMemo, byte_characters, read_definition, splits_as_expected, text_batches
from tabkit.llm.splitting import split_pieces

#: Compiled states kept by a worker; beyond it compiles afresh.
MAX_STATES = 150_000


class TokenTransducer:
    """Reads a piece byte by byte; each transition carries the change in the token count.

    After each byte the tokens of what was read so far are final but for the last few,
    and their last token settles everything: it is the one that BPE would not merge
    or cut at the border to the token before it. A state is the part of the input that may
    still become a token, with the last token and count at each place in it. There
    are finitely many; they are compiled when first reached.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list):
        to_byte = {c: bytes([x]) for x, c in enumerate(byte_characters())}

        def raw(token: str) -> bytes:
            return b"".join(to_byte[c] for c in token)

        pairs = (x.split(" ") if isinstance(x, str) else x for x in merges)
        self.ranks = {(raw(a), raw(b)): k for k, (a, b) in enumerate(pairs)}
        written = (x for x in vocabulary if all(c in to_byte for c in x))
        self.tokens = {x for x in map(raw, written) if len(x) == 1 or self.merge([x[i : i + 1] for i in range(len(x))]) == [x]}
        self.stems = {x[:k] for x in self.tokens for k in range(len(x))}
        self.borders: dict[tuple[bytes, bytes], bool] = {}
        self.reset()

    def reset(self) -> None:
        self.states = [(b"", (None,), (0,))]
        self.numbers = {self.states[0]: 0}
        self.moves: list[dict[int, tuple[int, int]]] = [{}]

    def merge(self, parts: list[bytes]) -> list[bytes]:
        """BPE by its definition: merge the pair of lowest rank, leftmost first, until none is left."""
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), k) for k, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts = [*parts[:at], parts[at] + parts[at + 1], *parts[at + 2 :]]
        return parts

    def apart(self, a: bytes, b: bytes) -> bool:
        """Whether BPE keeps the border between two tokens."""
        if (a, b) not in self.borders:
            text = a + b
            self.borders[a, b] = self.merge([text[i : i + 1] for i in range(len(text))]) == [a, b]
        return self.borders[a, b]

    def compile(self, state: int, byte: int) -> tuple[int, int]:
        """(next state, change in the token count) of a transition."""
        stem, last, counts = self.states[state]
        stem += bytes([byte])
        for k in range(len(stem)):
            token = stem[k:]
            if token in self.tokens and (last[k] is None or self.apart(last[k], token)):
                break
        last, change = (*last, token), counts[k] + 1
        counts = (*counts, change)
        while stem not in self.stems:
            stem, last, counts = stem[1:], last[1:], counts[1:]
        found = (stem, last, tuple(x - change for x in counts))
        if found not in self.numbers:
            self.numbers[found] = len(self.states)
            self.states.append(found)
            self.moves.append({})
        self.moves[state][byte] = self.numbers[found], change
        return self.moves[state][byte]

    def count(self, piece: bytes) -> int:
        if len(self.states) > MAX_STATES:
            self.reset()
        state = total = 0
        for byte in piece:
            state, change = self.moves[state].get(byte) or self.compile(state, byte)
            total += change
        return total


class TokenCounter(PieceMemo):
    """Counts tokens as the tokenizers library does, without tokens added at the ends."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        if not splits_as_expected(model):
            raise ValueError("only byte-level BPE with its standard split pattern can be compiled")
        self.added = [x["content"] for x in model["added_tokens"]]
        self.transducer = TokenTransducer(model["model"]["vocab"], model["model"]["merges"])

    def work_out(self, piece: str) -> int:
        return self.transducer.count(piece.encode())

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text. A token added to the vocabulary counts one wherever it stands."""
        parts, added = [], []
        for text in texts:
            own = [text]
            for x in self.added:
                if x in text:
                    own = [part for piece in own for part in piece.split(x)]
            parts += own
            added.append(len(own) - 1)
        self.trim()
        pieces, n = split_pieces(parts)
        sums = np.append(0, np.cumsum(np.fromiter(map(self.__getitem__, pieces), np.int64, len(pieces))))
        added = np.array(added, np.int64)
        ends = np.append(0, np.cumsum(n))[np.append(0, np.cumsum(added + 1))]
        return added + np.diff(sums[ends])


@cache
def _counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def count_tokens(docs: DataFrame, tokenizer: str, text_col: str = "text", name: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each text; NULL counts as empty.

    ``tokenizer`` is the path, on the driver, of a tokenizers file with a byte-level BPE
    model. An existing column called ``name`` is replaced.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer))

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        counter = _counter(definition.value)
        return pa.array(np.concatenate([counter.count(x) for x in text_batches(texts)] or [np.zeros(0, np.int64)]))

    return docs.withColumn(name, counted(F.col(text_col)))
