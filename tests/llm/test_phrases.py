"""Mined phrases against a count of everything in plain Python."""

import random
import re
from collections import Counter

import pytest

from tabkit.llm import phrases
from tabkit.llm.phrases import score_phrases, top_phrases


def plain_phrases(rows, min_count):
    counts, sizes = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        low = "".join(chr(ord(x) + 32) if "A" <= x <= "Z" else x for x in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = {x: a for x, a in counts.items() if len(x) > 2 and a >= min_count}
    out = set()
    for (lang, *words), a in found.items():
        cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        longer = [b for (other, *long), b in found.items() if other == lang and len(long) > len(words) and words in (long[:2], long[1:])]
        if not any(100 * b >= 50 * a for b in longer):
            out.add((lang, " ".join(words), a, l, r, sizes[lang], score))
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = ["Alpha", "beta", "gamma", "é", "\xa0", "the", "the", "x" * 300, "日本", "New York", "new york city", "a\x1cb"]
    gaps = [" ", " ", " ", "  ", "\t", ", ", ".\n", "\r\n", "! "]
    texts = ["".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randrange(60))) for _ in range(200)]
    return [(rng.choice(["en", "de", None, "und"]), x) for x in texts] + [("en", None), ("fr", ""), ("fr", " . "), ("en", texts[0])]


@pytest.mark.parametrize("shard_bytes", [200, 20_000, 1 << 23])
def test_phrases_equal_a_plain_count(spark, rows, shard_bytes, monkeypatch):
    monkeypatch.setattr(phrases, "SHARD_BYTES", shard_bytes)
    docs = spark.createDataFrame([(*x, 1, "n") for x in rows], "lang string, text string, count int, words string")
    found = {tuple(x) for x in score_phrases(docs, 10).collect()}
    assert found == plain_phrases(rows, 10) and len({x[0] for x in found}) == 3


def test_shards_report_what_reaches_their_support():
    counts = phrases.shard_counts(b"a b c. A b c, a b\xff" + b"a", 3).to_pylist()
    assert {(x["words"], x["next"]): x["count"] for x in counts} == {("", None): 9, ("a", None): 4, ("b", None): 3, ("a b", "c"): 2, ("a b", None): 1}


def test_rank_breaks_ties_by_count_and_text(spark, no_docs):
    rows = [("en", "b b", 5, 9), ("en", "a a", 5, 9), ("en", "c c", 6, 9), ("en", "d d", 1, 10), ("de", "z z", 1, 1)]
    top = top_phrases(spark.createDataFrame(rows, "lang string, phrase string, a long, score long"), 3)
    assert {(x.lang, x.rank, x.phrase) for x in top.collect()} == {("en", 1, "d d"), ("en", 2, "c c"), ("en", 3, "a a"), ("de", 1, "z z")}
    assert score_phrases(no_docs, lang_col="bits").count() == 0
