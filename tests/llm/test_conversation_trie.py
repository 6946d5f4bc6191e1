"""The trie over put-together conversations against one built turn by turn.

All turns are made up for the tests.
"""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from fleetpulse.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def turn_by_turn(turns, base, head):
    stored = defaultdict(list)
    for conv, turn, role, text in turns:
        stored[conv].append((turn is not None, turn or 0, role or "", text or ""))
    stored = {c: [t[2:] for t in sorted(ts)] for c, ts in stored.items()}
    whole = {c: tuple(stored.get(base(c), [])[: head(c)] + ts[head(c) :]) for c, ts in stored.items()}
    members, children = defaultdict(list), defaultdict(set)
    for c, ts in whole.items():
        for depth in range(len(ts) + 1):
            members[ts[:depth]].append(c)
            if depth:
                children[ts[: depth - 1]].add(ts[:depth])
    leaves, saved, found = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[n] for n in below) if below else 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[n] for n in below)
        parent = min(members[node[:-1]]) if node else None
        ends = sorted(c for c in members[node] if whole[c] == node)
        found.append((min(members[node]), len(node), parent, len(members[node]), len(below), leaves[node], saved[node], ends))
    return sorted(found, key=str)


def build(spark, turns, schema=SCHEMA):
    conv = F.col("conv_id")
    trie = conversation_trie(spark.createDataFrame(turns, schema).repartition(3), base=conv - conv % 10, head=conv % 4, longest_head=3)
    return sorted(map(tuple, trie.collect()), key=str)


def test_nodes_equal_those_built_turn_by_turn(spark):
    r = random.Random(3)
    turns = []
    for conv in r.sample(range(60), 45):
        # Few different texts, so that conversations share long openings.
        turns += [(conv, i, r.choice(["user", "bot"]), r.choice(["é", "yes", "no"])) for i in range(r.randrange(1, 7))]
    # A long conversation with two copies, turns without number, role or text,
    # and a repeated row.
    for conv in (70, 80, 90):
        turns += [(conv, i, "user", f"turn {i}") for i in range(300)]
    turns += [(100, None, None, None), (100, 1, None, "x"), (100, 1, None, "x"), (101, None, "bot", None), (101, 0, "", "x")]
    assert build(spark, turns) == turn_by_turn(turns, base=lambda c: c - c % 10, head=lambda c: c % 4)


def test_conversations_without_turns_or_base(spark):
    # 23 has no base and only as many turns as it would take from it.
    turns = [(23, i, "user", "t") for i in range(3)] + [(21, 0, "user", "gone"), (21, 1, "user", "stays")]
    assert build(spark, turns) == [
        (21, 0, None, 2, 1, 1, 0, [23]),
        (21, 1, 21, 1, 0, 1, 0, [21]),
    ]
    assert build(spark, [(None, 0, "user", "no conversation")]) == []
    other = [(1, 0, "user", "a", "x", 5)]
    assert len(build(spark, other, SCHEMA + ", ref string, depth int")) == 1
