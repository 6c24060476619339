import random
import re

import numpy as np
import xxhash

from tabkit.llm.components import connected_components
from tabkit.llm.simhash import drop_near_duplicates, fingerprint, link_fingerprints, near_duplicates


def plain_fingerprint(text):
    """The same fingerprint bit by bit."""
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (value >> 63 << 64)


def plain_roots(values, links):
    root = {x: x for x in values}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {x: find(x) for x in values}


def test_fingerprints_equal_the_plain_ones(odd_docs):
    for row in odd_docs.collect():
        assert fingerprint(row.text) == plain_fingerprint(row.text)


def test_links_join_what_all_pairs_would(spark):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(300)}
    for centre in list(prints)[:12]:
        prints |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))) for _ in range(20)}
    # A large group of near copies, compared as a long run.
    prints |= {rng.choice([3, 7]) ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for _ in range(600)}
    values = np.array(sorted(prints), np.uint64)
    pairs = np.argwhere(np.bitwise_count(values[:, None] ^ values) <= 4)
    signed = values.view(np.int64).tolist()
    expected = plain_roots(signed, [(signed[a], signed[b]) for a, b in pairs])
    links = link_fingerprints(spark.createDataFrame([(x,) for x in signed], "print long"))
    found = links.collect()
    assert all((a ^ b & (1 << 64) - 1).bit_count() <= 4 or bin((a ^ b) & (1 << 64) - 1).count("1") <= 4 for a, b in found)
    assert plain_roots(signed, found) == expected


def test_components_of_a_long_path(spark):
    links = [(k, k + 1) for k in range(200)] + [(500, 501), (501, 501)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).toPandas()
    assert dict(zip(found["node"], found["root"])) == {**{k: 0 for k in range(201)}, 500: 500, 501: 500}


def test_one_document_of_each_group_stays(spark, odd_docs, no_docs):
    rows = near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    component = {r.doc_id: r.component_id for r in rows}
    assert component[0] == component[1] == component[2] == 0 and component[5] == 4
    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {1, 2, 5}.isdisjoint(r.doc_id for r in kept.collect())
    assert near_duplicates(no_docs).count() == drop_near_duplicates(no_docs).count() == 0
