"""The tree of conversations against a plain walk over small, made-up chats."""

import random
from collections import defaultdict
from hashlib import sha256
from zlib import crc32

from strainscope.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, n long, node string, parent int"


def chats():
    rng = random.Random(5)
    rows = []
    for c in [*range(60), *range(100, 130), *range(4090, 4230), -7, 300, 707, 999]:
        for turn in rng.sample([None, *range(8)], rng.choice([0, 1, 2, 4, 7])):
            rows.append((c, turn, rng.choice(["user", None]), rng.choice(["", None, "hé", "what?", "𝄞𝄞𝄞"]), 1, "x", None))
    rows += [(5000 + i, 0, "user", "same start", 1, "x", None) for i in range(40)]
    return rows


def plain(rows):
    own = defaultdict(list)
    for c, turn, role, text, *_ in rows:
        own[c].append((-1 if turn is None else turn, role or "", text or ""))
    own = {c: [t[1:] for t in sorted(turns)] for c, turns in own.items()}
    members = defaultdict(list)
    for c, turns in own.items():
        h = crc32(str(c).encode()) % 6
        whole = tuple(own.get(c - int(c % 100 if c >= 0 else -(-c % 100)), [])[:h] + turns[h:])
        for d in range(len(whole) + 1):
            members[whole[:d]].append((c, d == len(whole)))
    out = {}
    for node, found in members.items():
        below = [other for other in members if other[:len(node)] == node]
        kids = [o for o in below if len(o) == len(node) + 1]
        ends = ",".join(str(c) for c, end in sorted(found) if end)
        out[min(found)[0], len(node)] = (
            min(members[node[:-1]])[0] if node else None, len(found), len(kids),
            sum(not any(o[:-1] == b for o in members if o) for b in below),
            sum((len(members[b]) - 1) * len(b[-1][1]) for b in below if b), sha256(ends.encode()).hexdigest())
    return out


def test_tree_equals_a_plain_walk(spark, monkeypatch):
    monkeypatch.setattr(conversations, "MANY_CHILDREN", 5)
    rows = chats()
    table = spark.createDataFrame(rows, SCHEMA)
    lists = conversations.with_shared_openings(conversations.turn_lists(table))
    out = conversations.prefix_tree(lists).collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in out} == plain(rows)
    assert len(out) == len(plain(rows))


def test_empty_table_and_repeated_rows(spark):
    table = spark.createDataFrame([(1, 0, "user", "a", 1, "x", None)] * 3, SCHEMA)
    tree = lambda t: conversations.prefix_tree(conversations.turn_lists(t)).collect()
    assert tree(table.limit(0)) == []
    # repeated rows are repeated turns
    assert sorted(r["depth"] for r in tree(table)) == [0, 1, 2, 3]
