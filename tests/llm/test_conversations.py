"""Conversation repair against a search through all edits. All messages are made up for the tests."""

import hashlib
import random
import re

import pytest

from tidemark.llm import conversations
from tidemark.llm.conversations import derive, repair_conversations, repair_report

TURNS = "conv_id long, turn long, role string, text string, cost string"


def search(messages):
    """(cost, edits) of the best repair among all of them."""
    count = len(messages) // 2
    best = (4 * count, "D" * count)

    def go(done, roles, cost, edits):
        nonlocal best
        if cost > best[0]:
            return
        if done == count and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, edits))
        for role in "ua":
            go(done, roles + role, cost + 3, edits + "I")
        if done < count:
            initial, state = messages[2 * done : 2 * done + 2]
            go(done + 1, roles, cost + 4, edits + "D")
            if state != "x":
                extra = 3 if state == "-" else 0
                go(done + 1, roles + initial, cost + extra, edits + "K")
                for role in "ua":
                    go(done + 1, roles + role, cost + extra + 3, edits + "R")

    go(0, "", 0, "")
    return best


def made_up_messages(rng, count):
    return "".join(rng.choice("suaut") + rng.choice("   x-") for _ in range(count))


def test_cheapest_edits_are_found():
    rng = random.Random(3)
    for _ in range(150):
        messages = made_up_messages(rng, rng.randint(0, 4))
        assert derive(messages)[0][:2] == search(messages), messages


@pytest.mark.parametrize("block", [1, 3, 512])
def test_long_conversations_are_repaired_in_blocks(spark, monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)
    rng = random.Random(4)
    names = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}
    for _ in range(60):
        talk = conversations._Conversation()
        messages = made_up_messages(rng, rng.randint(1, 40))
        rows = []
        for n, (initial, state) in enumerate(zip(messages[::2], messages[1::2])):
            talk.add((n, names[initial], str(n), {"x": "blank", "-": "truncated"}.get(state), False, 0), initial + state)
            if len(talk.tokens) - talk.derived == block:
                rows += talk.settle(False)
        rows += talk.settle(True)
        cost, edits, _ = derive(messages)[0]
        assert ("".join(r[4] for r in rows), sum(r[5] for r in rows)) == (edits, cost)
        assert re.fullmatch("(s?(ua)+)?", "".join(r[2][0] for r in rows if r[4] != "D"))


def test_faults_edits_and_odd_rows(spark):
    rows = [
        (1, 0, "user", "Hello.", "x"), (1, 1, "assistant", "Hi", "x"), (1, 4, "assistant", " \n", "x"),
        (2, 0, "user", "Same.", "x"), (2, 0, "user", "Same.", "x"), (2, 1, "assistant", "Yes. ", "x"),
        (3, None, None, None, None), (None, 7, "user", "Alone.", None),
        (4, 0, "user", "word " * 50_000 + ".", "x"), (4, 1, "assistant", "Long!", "x"),
    ]
    turns = spark.createDataFrame(rows, TURNS)
    report = {r.conv_id: r for r in repair_report(repair_conversations(turns)).collect()}
    assert (report[1].audit, report[1].cost, report[1].gaps, report[1].blank, report[1].truncated, report[1].illegal) == ("KKD", 7, 2, 1, 1, 1)
    assert report[1].repaired_sha256 == hashlib.sha256(b"user:Hello.\nassistant:Hi").hexdigest()
    assert (report[2].audit, report[2].duplicate) == ("KDK", 1)
    assert (report[3].audit, report[3].repaired_sha256) == ("D", hashlib.sha256(b"").hexdigest())
    assert (report[None].audit, report[None].cost) == ("KI", 3)
    assert (report[4].audit, report[4].cost) == ("KK", 0)
    assert repair_report(repair_conversations(turns.limit(0))).count() == 0
