"""Near duplicates against comparing all pairs of small, made-up tables."""

from __future__ import annotations

import random

import pytest

from strainscope.llm import near

SCHEMA = "doc_id long, text string, links int, node string, n_chars long"


def rows():
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6)))
    texts = [None, "", " \n ", "one", "one", "one two", "one  two", "one two three four", "one two three four five"]
    passage = [word() for _ in range(40)]
    for _ in range(15):
        base = [word() for _ in range(rng.randint(6, 200))]
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 7)):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
        texts.append(" ".join(base[:20] + passage + base[20:]))
    rng.shuffle(texts)
    return [(i, t, 1, "x", None) for i, t in zip(rng.sample(range(10**6), len(texts)), texts)]


def plain(data):
    sets = {}
    for i, text, *_ in data:
        words = (text or "").split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    ids = sorted(sets)
    links = {i: [j for j in ids if j != i and sets[i] and 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j])] for i in ids}
    label = {}
    for i in ids:
        stack = [i]
        while stack:
            j = stack.pop()
            if j not in label:
                label[j] = i
                stack += links[j]
    return {i: (label[i], len(links[i])) for i in ids}


@pytest.mark.parametrize("limit", [2048, 8])
def test_links_and_classes_equal_all_pairs(spark, monkeypatch, limit):
    monkeypatch.setattr(near, "NODE_TEXTS", limit)  # 8: nodes are split, and dealt out in blocks
    got = near.near_duplicates(spark.createDataFrame(rows(), SCHEMA).repartition(3)).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == plain(rows())


def test_repeated_rows_are_documents_of_their_own(spark):
    words = [f"w{i}" for i in range(60)]
    a, b = " ".join(words), " ".join(words[:-2])
    data = [(1, a, 1, "x", None)] * 2 + [(2, b, 1, "x", None), (3, "else", 1, "x", None)]
    got = near.near_duplicates(spark.createDataFrame(data, SCHEMA)).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 2), (1, 1, 2), (2, 1, 2), (3, 3, 0)]


def test_empty_table(spark):
    assert near.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
