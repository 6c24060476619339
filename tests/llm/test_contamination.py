import random
import re

from tabkit.llm import contamination
from tabkit.llm.contamination import drop_contaminated, find_contamination, is_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items):
    doc, hit, found = words(text), set(), set()
    for name, item in items:
        own = words(item)
        for window in [own[k : k + 13] for k in range(max(1, len(own) - 12))] if own else []:
            for at in range(len(doc) - len(window) + 1):
                if doc[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(str(name))
    return len(doc), len(hit), sorted(found)


def made_up(seed):
    rng = random.Random(seed)
    vocabulary = ["la", "le", "li", "Été", "x1", "9", "lo"]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(k, text(rng.choice([13, 14, 30, 60]))) for k in range(12)] + [(20, "only four words here"), (21, "zebra"), (22, None), (23, "!?")]
    docs = [text(40) for _ in range(30)]
    for _ in range(60):
        parts = rng.choice(items)[1] or ""
        own = parts.split()
        a = rng.randint(0, max(0, len(own) - 14))
        docs.append(f"{text(rng.randint(0, 20))}. {', '.join(own[a : a + rng.randint(1, 40)]).upper()}; {text(rng.randint(0, 90))}")
    return docs + [None, "", "zebra", "Only FOUR words, here!"], items


def check(spark, seed):
    texts, items = made_up(seed)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = find_contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(rows) == len(texts)
    assert any(r.contamination.n_hit for r in rows)
    for row in rows:
        found = row.contamination
        assert (found.n_words, found.n_hit, found["items"]) == plain(row.text, items), row.text
        if found.n_hit:
            part = words(row.text)[found.longest_start : found.longest_start + found.longest_words]
            own = words(dict((str(a), b) for a, b in items)[found.longest_item])
            assert any(own[k : k + len(part)] == part for k in range(len(own)))


def test_words_hit_equal_a_plain_search(spark):
    check(spark, 1)
    check(spark, 2)


def test_a_benchmark_in_several_blocks_gives_the_same(spark, monkeypatch):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", 100)
    check(spark, 3)


def test_contaminated_documents_go(spark, odd_docs, no_docs):
    benchmark = spark.createDataFrame([(1, "the cat sat on the mat the cat sat on the mat the cat")], "item_id long, text string")
    kept = drop_contaminated(odd_docs, benchmark)
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count() - 1
    assert drop_contaminated(no_docs, benchmark).count() == 0
    assert find_contamination(odd_docs, benchmark.limit(0)).where(is_contaminated()).count() == 0


def test_items_without_an_id_go_by_the_empty_string(spark):
    items = spark.createDataFrame([(None, "alpha beta"), ("7", "beta gamma"), (None, None)], "item_id string, text string")
    docs = spark.createDataFrame([(1, "alpha beta gamma")], "doc_id long, text string")
    found = find_contamination(docs, items).first().contamination
    assert (found["items"], found.n_hit, found.longest_words) == (["", "7"], 3, 2)
