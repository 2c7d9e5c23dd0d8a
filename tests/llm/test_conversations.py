"""Conversation repair against a search of all edits. The chat turns are made up for the test."""

from __future__ import annotations

import heapq
import itertools

import pandas as pd

from registrylake.llm import conversations

FOLLOWING = {0: [("s", 1), ("u", 2)], 1: [("u", 2)], 2: [("a", 3)], 3: [("u", 2)]}


def cheapest(signature):
    """Least cost and its first audit in text order, by searching all edits."""
    agenda, seen = [(0, "", 0, 0)], set()
    while True:
        cost, audit, row, state = heapq.heappop(agenda)
        if row == len(signature) and state in (0, 3):
            return cost, audit
        if (row, state) in seen:
            continue
        seen.add((row, state))
        for role, after in FOLLOWING[state]:
            if role != "s":
                heapq.heappush(agenda, (cost + 5, audit + "I", row, after))
        if row < len(signature):
            letter = signature[row]
            heapq.heappush(agenda, (cost + 2, audit + "D", row + 1, state))
            if letter not in "bd":
                for role, after in FOLLOWING[state]:
                    extra = 5 if letter.isupper() else 0
                    if letter.lower() == role:
                        heapq.heappush(agenda, (cost + extra, audit + "K", row + 1, after))
                    if role != "s":
                        heapq.heappush(agenda, (cost + extra + 1, audit + "R", row + 1, after))


def test_edits_equal_a_search_of_all():
    signatures = ["".join(s) for n in range(5) for s in itertools.product("suaoUAb", repeat=n)]
    signatures.sort(key=lambda s: s[::-1])
    halves = [pd.DataFrame({"signature": part}) for part in (signatures[:700], signatures[700:])]
    got = pd.concat(conversations.repair_signatures(iter(halves)))
    for signature, cost, audit in got.itertuples(index=False):
        assert (cost, audit) == cheapest(signature), signature


def test_long_conversations_stay_cheap():
    signature = "su" + "a" * 100_000 + "dUa" * 10_000
    (out,) = conversations.repair_signatures(iter([pd.DataFrame({"signature": [signature]})]))
    assert len(out["audit"][0].replace("I", "")) == len(signature)
    assert conversations.node_before.cache_info().currsize < 1000


def repaired(spark, rows, schema="conv_id long, turn long, role string, text string"):
    found = conversations.repair_conversations(spark.createDataFrame(rows, schema)).collect()
    return {r["conv_id"]: r for r in found}


def test_faults_and_text(spark):
    got = repaired(spark, [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."), (1, 3, "assistant", " \n"),
        (1, 5, "assistant", "More?"), (1, 6, "assistant", "Fine, and then"), (2, None, "user", "Only a question."), (3, 4, "user", ""),
    ])
    one = got[1]
    assert (one["gaps"], one["blank"], one["duplicate"], one["truncated"], one["illegal"]) == (1, 1, 0, 1, 3)
    # Of the equally cheap answers the last stays, as D sorts before K.
    assert one["audit"] == "KKDDKD" and one["cost"] == 6
    assert one["repaired"] == "system:Be kind.\nuser:Hello?\nassistant:More?"
    assert (got[2]["gaps"], got[2]["cost"], got[2]["audit"], got[2]["repaired"]) == (0, 2, "D", "")
    assert (got[3]["blank"], got[3]["audit"]) == (1, "D")


def test_odd_rows(spark):
    rows = [
        (7, 2, "assistant", "Yes.", "x"), (7, 1, "user", "Really?", "x"), (7, 1, "user", "Really?", "x"), (7, 9, "user", "Really?", "x"),
        (None, 1, None, None, None), (None, 2, "user", "Hm.", None), (8, 3, None, "Who?", None), (8, 4, "assistant", "Me.", None),
    ]
    got = repaired(spark, rows, "conv_id long, turn long, role string, text string, audit string")
    assert (got[7]["duplicate"], got[7]["audit"], got[7]["repaired"]) == (2, "KDKD", "user:Really?\nassistant:Yes.")
    assert (got[8]["audit"], got[8]["repaired"]) == ("RK", "user:Who?\nassistant:Me.")
    assert (got[None]["blank"], got[None]["audit"]) == (1, "DD")
    assert repaired(spark, [], "conv_id long, turn long, role string, text string") == {}


def test_a_crowded_conversation(spark):
    rows = [(5, n, "user" if n % 2 == 0 else "assistant", f"Line {n}.") for n in range(20_000)] + [(n, 0, "user", "Hi.") for n in range(100, 130)]
    got = repaired(spark, rows)
    assert got[5]["cost"] == 0 and got[5]["repaired"].count("\n") == 19_999
    assert got[5]["repaired"].startswith("user:Line 0.\nassistant:Line 1.\nuser:Line 2.")
