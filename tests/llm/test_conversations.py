"""Conversation repair against trying out all edits. All turns here are made up for the tests."""

import random
import re
from itertools import product

import pytest

from tabkit.llm import conversations
from tabkit.llm.conversations import cheapest_edits, edited, repair, repair_conversations


def plain_edits(turns):
    """The cheapest edits of up to five turns, found by trying all with up to two insertions a gap."""
    best = None
    choices = [["D"] if fault in "bd" else ["K", "Ru", "Ra", "D"] for _, fault in turns]
    gaps = [["", "u", "a", "ua", "au"]] * (len(turns) + 1)
    for picked, added in product(product(*choices), product(*gaps)):
        roles = edits = added[0]
        edits, cost = "I" * len(edits), 5 * len("".join(added))
        for (role, fault), pick, more in zip(turns, picked, added[1:]):
            roles += {"K": role, "D": ""}.get(pick, pick[1:]) + more
            edits += pick[0] + "I" * len(more)
            cost += {"K": 0, "R": 1, "D": 2}[pick[0]] + 5 * (fault == "c" and pick != "D")
        if re.fullmatch("(s?(ua)+)?", roles):
            best = min(best or (cost, edits), (cost, edits))
    return best


@pytest.mark.parametrize("settle", [1, 256])
def test_edits_are_the_cheapest(settle, monkeypatch):
    monkeypatch.setattr(conversations, "SETTLE", settle)
    rng = random.Random(7)
    for n in [0, 1, 1, 2, 2, *[3] * 30, *[4] * 6]:
        turns = [(rng.choice("suuaa?"), rng.choice("ssssbdc")) for _ in range(n)]
        assert cheapest_edits(turns) == plain_edits(turns), turns


def test_long_conversations_are_repaired():
    turns = [("ua"[k % 2], "s") for k in range(20_000)]
    assert cheapest_edits(turns) == (0, "K" * 20_000)
    assert cheapest_edits(turns[1:]) == (2, "D" + "K" * 19_998)


def test_faults_and_repaired_turns():
    found = repair([(None, "system", "Be kind."), (1, "user", "Hi?"), (3, "user", "Hi?"), (4, None, "Hello! "), (7, "user", "And"), (7, "assistant", " \t")])
    assert found == {
        "gaps": 3, "blank": 1, "duplicate": 1, "truncated": 1, "illegal": 3, "cost": 7, "audit": "KKDRDD",
        "repaired": [{"role": "system", "text": "Be kind."}, {"role": "user", "text": "Hi?"}, {"role": "assistant", "text": "Hello! "}],
    }
    assert edited([("assistant", "Yes.")], "IK") == [{"role": "user", "text": ""}, {"role": "assistant", "text": "Yes."}]


def test_conversations_of_a_table(spark):
    rows = [
        (2, 1, "assistant", "Good.", 1), (2, 0, "user", "How are you?", 1), (None, None, "user", None, 1), (None, 0, "user", "x.", 1),
        *[(3, k, "ua"[k % 2] + "x", f"{k}.", 1) for k in range(600)],
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost long")
    found = {x.conv_id: x for x in repair_conversations(turns).collect()}
    assert {k: (x.cost, x.audit) for k, x in found.items()} == {2: (0, "KK"), None: (4, "DD"), 3: (0, "K" * 600)}
    assert [x.text for x in found[3].repaired] == [f"{k}." for k in range(600)]
    assert repair_conversations(turns.limit(0)).count() == 0
