"""Token ids of whole texts, working out each distinct piece of text only once."""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tabkit.llm.splitting import split_pieces

#: Pieces remembered by a worker, and the longest that are.
MAX_PIECES = 800_000
MAX_PIECE_CHARS = 64
#: Characters that are split at a time; a longer text comes alone.
BATCH_CHARS = 1 << 20


def read_definition(path: str) -> str:
    """The contents of a tokenizers file, to be sent to the workers."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def splits_as_expected(model: dict) -> bool:
    """Whether a definition is byte-level BPE over pieces as ``splitting`` cuts them."""
    before = model["pre_tokenizer"] or {}
    plain = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    same = model["model"]["type"] == "BPE" and not model["normalizer"] and before == before | plain
    return same and all(not x["lstrip"] and not x["rstrip"] and not x["single_word"] for x in model["added_tokens"])


def text_batches(texts: pa.Array) -> Iterator[list[str]]:
    """Runs of whole texts of about ``BATCH_CHARS`` characters; NULL becomes empty."""
    batch, size = [], 0
    for text in texts:
        batch.append(text.as_py() or "")
        size += len(batch[-1])
        if size >= BATCH_CHARS:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def byte_characters() -> list[str]:
    """The character by which byte-level vocabularies write each byte.

    Printable bytes stand for themselves, the others for the characters from 256 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(x if x in plain else next(rest)) for x in range(256)]


BYTE_LETTERS = str.maketrans(dict(enumerate(byte_characters())))


class PieceMemo(dict):
    """What each piece of text comes to; pieces not yet known are worked out when asked for."""

    def work_out(self, piece: str):
        raise NotImplementedError

    def __missing__(self, piece: str):
        found = self.work_out(piece)
        if len(piece) <= MAX_PIECE_CHARS:
            self[piece] = found
        return found

    def trim(self) -> None:
        if len(self) > MAX_PIECES:
            self.clear()


class Encoder(PieceMemo):
    """Token ids as little-endian unsigned 32-bit integers, equal to the library's for the whole text."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.by_piece = splits_as_expected(model)
        self.added = [x["content"] for x in model["added_tokens"]]

    def work_out(self, piece: str) -> bytes:
        ids = [x.id for x in self.model.tokenize(piece.encode().decode("latin-1").translate(BYTE_LETTERS))]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode_whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text. Texts that hold an added token's string go to the library whole."""
        whole = {k for k, x in enumerate(texts) if not self.by_piece or any(a in x for a in self.added)}
        self.trim()
        pieces, n = split_pieces(["" if k in whole else x for k, x in enumerate(texts)])
        ids = list(map(self.__getitem__, pieces))
        ends = np.append(0, np.cumsum(n)).tolist()
        return [
            self.encode_whole(text) if k in whole else b"".join(ids[a:b])
            for k, (text, a, b) in enumerate(zip(texts, ends, ends[1:]))
        ]


@cache
def encoder(definition: str) -> Encoder:
    """This worker's encoder for a tokenizer definition."""
    return Encoder(definition)


def id_encoder(spark: SparkSession, tokenizer: str, end_id: int) -> Callable[[pa.Array], Iterator[list[bytes]]]:
    """A function for workers: runs of texts to their ids and ``end_id``, as 32-bit integers in bytes."""
    definition = spark.sparkContext.broadcast(read_definition(tokenizer))
    end = struct.pack("<I", end_id)

    def encode(texts: pa.Array) -> Iterator[list[bytes]]:
        own = encoder(definition.value)
        for batch in text_batches(texts):
            yield [x + end for x in own.encode(batch)]

    return encode


def row_encoder(spark: SparkSession, tokenizer: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for workers: batches of an id and a text to batches of ``doc_id`` and ``ids``."""
    encode = id_encoder(spark, tokenizer, end_id)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for ids in encode(batch.column(1)):
                own = batch.column(0).slice(first, len(ids))
                yield pa.RecordBatch.from_arrays([own, pa.array(ids, pa.binary())], ["doc_id", "ids"])
                first += len(ids)

    return encoded


def token_ids(docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` of each row: its text's ids and ``end_id`` as little-endian unsigned 32-bit integers.

    ``tokenizer`` is the path, on the driver, of a tokenizers file. NULL counts as empty.
    """
    encoded = row_encoder(docs.sparkSession, tokenizer, end_id)
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(encoded, f"doc_id {kind}, ids binary")
