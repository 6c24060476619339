import math
import random
from collections import Counter

from pyspark.sql import functions as F

from tabkit.llm.importance import MAX_RATIO, MIN_DEVIATIONS, SMOOTHING, kth_largest, select_probable
from tabkit.llm.licence_texts import LICENCE_TEXTS
from tabkit.llm.licences import canonical_text, known_licences, scan_licences


def made_up_documents(spark, n=3000):
    """Made-up texts: every fifth one holds words that the wanted ones never have."""
    rng = random.Random(3)
    good = ["river", "stone", "walked", "evening", "quietly", "garden", "the", "and", "under"]
    bad = ["blarg", "zzkrt", "qwompf"]
    rows = []
    for k in range(n):
        text = [rng.choice(good) for _ in range(rng.randint(20, 200))]
        for _ in range(len(text) // 12 * (k % 5 == 0) + (k % 5 == 0)):
            text.insert(rng.randrange(len(text)), rng.choice(bad))
        rows.append((k, " ".join(text)))
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_unlabelled_documents_are_judged_rightly(spark):
    docs = made_up_documents(spark)
    labels = spark.range(3000).where("id % 3 = 0").selectExpr("id AS doc_id", "id % 5 <> 0 AS wanted")
    rows = select_probable(docs, labels).where("doc_id % 3 <> 0").collect()
    wrong = [r.doc_id for r in rows if r.selected != (r.doc_id % 5 != 0)]
    assert len(rows) == 2000 and len(wrong) < 40


def test_scores_are_sums_of_log_ratios(spark):
    docs = made_up_documents(spark, 600)
    labels = spark.range(600).selectExpr("id AS doc_id", "id % 5 <> 0 AS wanted")
    found = {r.doc_id: r for r in select_probable(docs, labels).collect()}
    learnt = {r.id for r in spark.range(600).where("id % 5 <> 0").where(F.pmod(F.xxhash64("id"), F.lit(3)) > 0).collect()}

    def grams(text):
        return [text[k : k + 5] for k in range(len(text) - 4)]

    everything = Counter(g for r in found.values() for g in grams(r.text))
    wanted = Counter(g for k in learnt for g in grams(found[k].text))
    share = wanted.total() / everything.total()
    ratios = {}
    for gram, n in everything.items():
        telling = abs(wanted[gram] - n * share) > MIN_DEVIATIONS * math.sqrt(n * share + 1)
        ratios[gram] = telling * min(MAX_RATIO, math.log((wanted[gram] + SMOOTHING) / (n * share + SMOOTHING)))
    assert any(ratios.values())
    for row in found.values():
        assert math.isclose(row.score, sum(ratios[g] for g in grams(row.text)), abs_tol=1e-2)


def test_documents_of_similar_weight_are_drawn_by_chance(spark):
    """Half of the texts are accepted, and the others are close enough for some to be drawn in their place."""
    keys = spark.range(4000).selectExpr("id AS doc_id", "if(id % 2 = 0, 'a plain text', 'a plain tale') AS text")
    labels = spark.range(4000).where("id % 4 = 0 OR id % 8 IN (1, 3)").selectExpr("id AS doc_id", "id % 8 <> 3 AS wanted")
    one, two = ({r.doc_id for r in select_probable(keys, labels, seed=x).where("selected").collect()} for x in (1, 2))
    assert len(one) == len(two) == 2000 and len(one - two) > 100
    even = sum(x % 2 == 0 for x in one)
    assert 1100 < even < 2000


def test_without_labels_every_document_stays(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([], "doc_id long, wanted boolean")
    assert select_probable(odd_docs, labels).where("selected").count() == odd_docs.count()
    assert select_probable(no_docs, labels).count() == 0


def test_kth_largest(spark):
    rng = random.Random(6)
    values = [rng.choice([rng.gauss(0, 1), 0.5, 1e6]) for _ in range(5000)]
    keys = spark.createDataFrame([(x,) for x in values], "key double")
    for k in (1, 1700, 2500, 5000):
        assert kth_largest(keys, k, exact_rows=10) == sorted(values)[-k]


def test_licences_match_whatever_their_spelling(spark, odd_docs, no_docs):
    known = known_licences(spark, [("X-1", "You may use this licence, free of charge."), ("Y-2", "Under the Y License.")])
    rows = [
        (1, "Copyright (c) 2020 Somebody\n\nYOU MAY use this License free of charge"),
        (2, "You may use this licence, free of charge, but not today."),
        (3, "Some text.\n  under the Y licence\nMore text. "),
        (4, None),
        (5, ""),
    ]
    found = {r.doc_id: r for r in scan_licences(spark.createDataFrame(rows, "doc_id long, text string"), known).collect()}
    assert [found[k].license_id for k in (1, 2, 3, 4, 5)] == ["X-1", None, None, None, None]
    assert [found[k].notices for k in (1, 2, 3, 4, 5)] == [["X-1"], [], ["Y-2"], [], []]
    assert scan_licences(odd_docs, known).count() == odd_docs.count()
    assert scan_licences(no_docs, known).count() == 0


def test_holders_named_in_conditions_are_not_copyright_lines(spark):
    rows = spark.createDataFrame([("The above copyright notice stays.\n(c) 1999 A\n© B",)], "t string")
    assert rows.select(canonical_text(rows.t)).first()[0] == "the above copyright notice stays"


def test_whole_texts_of_common_licences_are_known(spark):
    """Texts as they stand in projects; the holders are made up for the test."""
    texts = dict(reversed(LICENCE_TEXTS))
    heads = {
        "MIT": "The MIT License (MIT)\n=====\n\nCopyright (c) 2020 Somebody\n\n",
        "ISC": "ISC License\n\nCopyright 2020, Somebody\n\n",
        "BSD-3-Clause": "BSD 3-Clause License\n\nCopyright (c) 2020, Somebody\nAll rights reserved.\n\n",
        "BSD-2-Clause": "Copyright (c) 2020, Somebody.\n\nAll rights reserved.\n\n",
    }
    names = [*heads, "Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "Unlicense", "CC0-1.0"]
    rows = [(x, heads.get(x, "") + texts[x]) for x in names]
    rows += [(x, "Copyright (c) 2020 Somebody " + " ".join(texts[x].split())) for x in ("MIT", "ISC", "BSD-2-Clause")]
    rows += [("", texts["Apache-2.0"] + "\nNot for use on Sundays."), ("", "MIT License")]
    found = scan_licences(spark.createDataFrame(rows, "doc_id string, text string"), known_licences(spark)).collect()
    assert sorted((r.doc_id, r.license_id or "") for r in found) == sorted((x, x) for x, _ in rows)


def test_standard_notices_of_source_files_are_found(spark):
    """Heads of source files, made up for the test around the licences' own notices."""
    apache = """/*
 * Copyright 2020 Somebody
 *
 * Licensed under the Apache License, Version 2.0 (the "License"); you may
 * not use this file except in compliance with the License.
 * You may obtain a copy of the License at
 *
 *     http://www.apache.org/licenses/LICENSE-2.0
 */
int main;"""
    gnu = """# Copyright (C) 2020 Somebody
# This {} is free software; you can redistribute it and/or modify
# it under the terms of the GNU {} as published by
# the Free Software Foundation; either version {} of the License, or
# (at your option) any later version.
#
# It is useful.
"""
    heads = {
        '// Licensed under the Apache License, Version 2.0 (the "License");\nint main;': ["Apache-2.0"],
        apache: ["Apache-2.0"],
        gnu.format("program", "General Public License", 2): ["GPL-2.0-or-later"],
        gnu.format("library", "Lesser General Public License", 2.1): ["LGPL-2.1-or-later"],
        "// SPDX-License-Identifier: (MPL-2.0 OR GPL-2.0+) AND Zlib\nint main;": ["GPL-2.0-or-later", "MPL-2.0", "Zlib"],
        "Text.\nThis project is released under the MIT License.\n": ["MIT"],
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": ["CC-BY-4.0"],
        "Some text that is licensed under no terms.\n\nSPDX-License-Identifier: Nonesuch": [],
    }
    rows = spark.createDataFrame(list(enumerate(heads)), "doc_id long, text string")
    found = {r.doc_id: r.notices for r in scan_licences(rows, known_licences(spark)).collect()}
    assert [found[k] for k in range(len(heads))] == list(heads.values())
