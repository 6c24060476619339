import random
from collections import Counter

import pytest

from tabkit.llm import repeats
from tabkit.llm.repeats import remove_repeats


def plain(texts, length=200):
    """The same by counting every window."""
    data = [(x or "").encode() for x in texts]
    seen = Counter(x[k : k + length] for x in data for k in range(len(x) - length + 1))
    out = []
    for x in data:
        gone = bytearray(len(x))
        for k in range(len(x) - length + 1):
            if seen[x[k : k + length]] > 1:
                gone[k : k + length] = b"\1" * length
        spans = sum(gone[k] and not (k and gone[k - 1]) for k in range(len(x)))
        out.append((len(x), sum(gone), spans, bytes(b for b, g in zip(x, gone) if not g)))
    return out


def made_up(seed, copies=1):
    rng = random.Random(seed)
    text = lambda n: "".join(rng.choices("abcdefgh é", k=n))
    passages = [text(n) for n in (150, 185, 199, 200, 201, 260, 400, 900)] + ["ab" * 300, "x" * 450]
    out = [None, "", "short", text(5000)]
    for _ in range(60 * copies):
        parts = [text(rng.randint(0, 120))]
        for _ in range(rng.randint(0, 4)):
            own = rng.choice(passages)
            at = rng.randint(0, 40)
            parts += [own[at : at + rng.randint(100, 1000)], text(rng.randint(0, 250))]
        out.append("".join(parts))
    changed = list(out[10])
    changed[len(changed) // 2 : len(changed) // 2 + 1] = "#"
    return out + [out[5], "".join(changed)]


def check(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs).collect()}
    expected = plain(texts)
    assert len(rows) == len(texts)
    assert [k for k, x in enumerate(expected) if rows[k] != x] == []


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_removed_bytes_equal_a_count_of_all_windows(spark, seed):
    check(spark, made_up(seed))


def test_anchors_with_many_surroundings_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_ROWS", 5)
    check(spark, made_up(4))


def test_a_text_longer_than_a_part(spark):
    rng = random.Random(9)
    text = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=(1 << 20) + 5000))
    border = 1 << 20
    other = "start " + text[border - 150 : border + 150] + " end"
    docs = spark.createDataFrame([(1, text), (2, other)], "doc_id long, text string")
    rows = {r.doc_id: (r.n_removed, r.n_spans) for r in remove_repeats(docs).collect()}
    assert rows == {1: (300, 1), 2: (300, 1)}


def test_odd_rows(odd_docs, no_docs):
    rows = remove_repeats(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert {r.doc_id: len(r.kept) for r in rows if r.n_removed} == {7: 0, 8: 0}
    assert remove_repeats(no_docs).count() == 0
