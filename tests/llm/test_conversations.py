"""Conversation repair against a search through all edits, and odd rows."""

import heapq
import itertools
import re

from pyspark.sql import functions as F

from molforge.llm.conversations import SharedEndings, repair_conversations

BEGUN = re.compile(r"(s?(ua)*u?)?\Z")
WHOLE = re.compile(r"(s?(ua)+)?\Z")


def search(signature):
    """The cheapest edits by trying all in order of cost and letters."""
    waiting, seen = [(0, "", 0, "")], set()
    while waiting:
        cost, edits, at, roles = heapq.heappop(waiting)
        if at == len(signature) and WHOLE.match(roles):
            return cost, edits
        if (at, roles[-1:]) in seen:
            continue
        seen.add((at, roles[-1:]))
        steps = [(5, "I", at, n) for n in "ua"]
        if at < len(signature):
            symbol = signature[at]
            steps.append((2, "D", at + 1, ""))
            if symbol != "x":
                extra = 5 * symbol.isupper()
                steps += [(extra + 1, "R", at + 1, n) for n in "ua"]
                if symbol.lower() != "o":
                    steps.append((extra, "K", at + 1, symbol.lower()))
        for more, edit, to, role in steps:
            if BEGUN.match(roles + role):
                heapq.heappush(waiting, (cost + more, edits + edit, to, roles + role))


def test_repairs_are_cheapest():
    backward = sorted("".join(s) for n in range(5) for s in itertools.product("suaoxUS", repeat=n))
    endings = SharedEndings()
    for signature in backward:
        assert endings.repair(signature) == search(signature[::-1])


def test_long_conversation():
    endings = SharedEndings()
    assert endings.repair("au" * 50_000) == (0, "K" * 100_000)
    assert endings.repair("au" * 50_000 + "x") == (2, "D" + "K" * 100_000)


def test_faults_and_edits(spark):
    # Chat turns made up for this test.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
            (2, 5, "assistant", "Well."), (2, 7, "user", "cut off"), (2, 7, "user", "Why?"), (2, 9, "assistant", " \t"), (2, None, "tool", "Found it."),
            (3, 1, "user", "Same."), (3, 1, "user", "Same."), (3, 2, None, "Who?"), (3, 3, "user", None),
            (None, None, None, None)]
    odd = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("signature", F.lit(1)).withColumn("turns", F.lit("x"))
    found = {r["conv_id"]: r for r in repair_conversations(odd.repartition(5)).collect()}
    assert len(found) == 4
    faults = {k: (r["gaps"], r["blank"], r["duplicate"], r["truncated"], r["illegal"], r["cost"], r["audit"]) for k, r in found.items()}
    assert faults[1] == (0, 0, 0, 0, 0, 0, "KKK")
    assert faults[2] == (2, 1, 0, 1, 2, *search("oauUx"))
    assert faults[3] == (0, 1, 1, 0, 3, *search("uxox"))
    assert faults[None] == (0, 1, 0, 0, 0, 2, "D")
    assert [tuple(t) for t in found[3]["repaired"]] == [("user", "Same."), ("assistant", "Who?")]
    assert found[None]["repaired"] == []
    assert repair_conversations(odd.limit(0)).count() == 0
