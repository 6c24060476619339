"""SentencePiece ids of whole texts, segmenting each distinct marked word only once.

The library writes white space as a marker before the word that follows. Where no piece of
the vocabulary has a marker after another character, no piece reaches from one marked word
into the next. Each word is then looked up in a table of distinct words, and the ids of a
text are those of its words in order.
"""

from __future__ import annotations

import re
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tabkit.llm.encoding import text_batches

MARKER = "▁"
MARKED_WORD = re.compile(f"{MARKER}+[^{MARKER}]*")
#: Words remembered by a worker, and the longest that are.
MAX_WORDS = 500_000
MAX_WORD_CHARS = 64


class WordTable:
    """The ids of each distinct marked word, as 32-bit integers in bytes."""

    def __init__(self, model: bytes):
        self.processor = own = SentencePieceProcessor(model_proto=model)
        crossing = any(re.search(f"[^{MARKER}]{MARKER}", own.id_to_piece(k)) for k in range(own.get_piece_size()))
        self.by_word = not crossing and own.normalize("a") == MARKER + "a"
        # The library puts a marker before a text, but not before an empty one.
        lone = own.encode("a ")[len(own.encode("a")) :]
        self.fixed = {MARKER: np.array(lone, np.int32).tobytes()}
        self.ids = dict(self.fixed)

    def segment(self, words: list[str]) -> list[bytes]:
        """The ids of distinct words; those not yet in the table are added."""
        if len(self.ids) > MAX_WORDS:
            self.ids = dict(self.fixed)
        new = [x for x in words if x not in self.ids]
        for word, ids in zip(new, self.processor.encode([x[1:] for x in new], num_threads=1)):
            self.ids[word] = array("i", ids).tobytes()
        found = list(map(self.ids.__getitem__, words))
        for word in new:
            if len(word) > MAX_WORD_CHARS:
                del self.ids[word]
        return found

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and how many belong to each text."""
        if not self.by_word:
            ids = self.processor.encode(texts, num_threads=1)
            return np.array([x for own in ids for x in own], np.int32), np.array([*map(len, ids)], np.int64)
        split = [MARKED_WORD.findall(x) for x in self.processor.normalize(texts)]
        words = pa.array([x for own in split for x in own], pa.large_string()).dictionary_encode()
        distinct = self.segment(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        table = np.frombuffer(b"".join(distinct), np.int32)
        sizes = np.array([*map(len, distinct)], np.int64) // 4
        at = words.indices.to_numpy()
        # Where each word's ids begin in the table, less where they begin in the result.
        ends = np.append(0, np.cumsum(sizes[at]))
        shift = (np.cumsum(sizes) - sizes)[at] - ends[:-1]
        ids = table[np.arange(ends[-1]) + np.repeat(shift, sizes[at])]
        return ids, np.diff(ends[np.cumsum([0, *map(len, split)])])


@cache
def _table(model: bytes) -> WordTable:
    return WordTable(model)


def _shared_model(spark: SparkSession, model: str):
    with open(model, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_pieces(docs: DataFrame, model: str, text_col: str = "text", name: str = "ids") -> DataFrame:
    """Add each text's ids (array<int>) as the sentencepiece library gives them, without begin or end ids.

    ``model`` is the path, on the driver, of a SentencePiece model. A NULL text counts as
    empty and has no ids. An existing column called ``name`` is replaced.
    """
    shared = _shared_model(docs.sparkSession, model)

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        table = _table(shared.value)
        ids, sizes = zip((np.zeros(0, np.int32), np.zeros(1, np.int64)), *map(table.encode, text_batches(texts)))
        return pa.ListArray.from_arrays(np.cumsum(np.concatenate(sizes)).astype(np.int32), np.concatenate(ids))

    return docs.withColumn(name, encoded(F.col(text_col)))


def decode_pieces(docs: DataFrame, model: str, ids_col: str = "ids", name: str = "decoded") -> DataFrame:
    """Add the text that the sentencepiece library decodes from an array of ids; NULL gives an empty text."""
    shared = _shared_model(docs.sparkSession, model)

    @F.arrow_udf("string")
    def decoded(rows: pa.Array) -> pa.Array:
        decode = _table(shared.value).processor.decode
        # Scalars of pyarrow are slow to read one by one.
        own = (x.values.to_numpy().tolist() if x.is_valid else [] for x in rows)
        return pa.array([decode(ids) if ids else "" for ids in own], pa.string())

    return docs.withColumn(name, decoded(F.col(ids_col)))
