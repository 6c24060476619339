"""Ids by distinct words against the library's own ids of whole texts."""

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tabkit.llm import pieces
from tabkit.llm.pieces import WordTable, decode_pieces, encode_pieces


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_and_decoded_texts_equal_the_library(odd_docs, no_docs, model):
    library = SentencePieceProcessor(model_file=model)
    found = decode_pieces(encode_pieces(odd_docs, model), model).collect()
    for row in found:
        ids = library.encode(row.text or "")
        assert row.ids == ids and row.decoded == library.decode(ids)
    assert len(found) == odd_docs.count() and encode_pieces(no_docs, model).count() == 0


@pytest.mark.parametrize("remembered", [0, 500_000])
def test_random_texts(model, remembered, monkeypatch):
    monkeypatch.setattr(pieces, "MAX_WORDS", remembered)
    library, rng = SentencePieceProcessor(model_file=model), random.Random(5)
    with open(model, "rb") as file:
        table = WordTable(file.read())
    assert table.by_word
    parts = [" ", "  ", " " * 17, "▁", "\t", "\n", "the", "The", "é", "日本", "<s>", "</s>", "<unk>", "<0x0A>", "\x00", "😀", "ing", "x" * 70, "\xa0", "1", ","]
    for _ in range(30):
        texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(40)]
        ids, sizes = table.encode(texts)
        assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == library.encode(texts)
