"""Removal of repeated strings against a set of all windows, over small, made-up texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from strainscope.llm import substrings

SCHEMA = "doc_id long, text string, place int, own string"


def rows():
    rng = random.Random(9)
    some = lambda n: "".join(rng.choice("abcdefg hé") for _ in range(n))
    passages = [some(n) for n in (380, 390, 398, 399, 400, 401, 450, 900, 3000)]
    texts = [None, "", "a", "x" * 399, "x" * 400, "yz" * 300, some(5000), some(450)]
    for _ in range(60):
        texts.append("".join(some(rng.choice([0, 1, 30, 300, 700])) + rng.choice(passages) for _ in range(rng.randint(1, 3))))
    texts += texts[-5:] + [passages[8][100:1000], passages[8][:700] + passages[7][300:]]
    return [(i, t, 1, "x") for i, t in enumerate(texts)]


def plain(data):
    raw = {i: (t or "").encode() for i, t, *_ in data}
    seen = Counter(b[k:k + 400] for b in raw.values() for k in range(len(b) - 399))
    out = {}
    for i, b in raw.items():
        gone = bytearray(len(b))
        for k in range(len(b) - 399):
            if seen[b[k:k + 400]] > 1:
                gone[k:k + 400] = b"\1" * 400
        kept = bytes(c for c, g in zip(b, gone) if not g)
        out[i] = (len(b), sum(gone), bytes(gone).replace(b"\0\0", b"\0").count(b"\0\1") + (gone[:1] == b"\1"),
                  hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("together", [20_000, 3])
def test_equals_all_windows(spark, monkeypatch, together):
    monkeypatch.setattr(substrings, "TOGETHER", together)
    got = substrings.without_repeats(spark.createDataFrame(rows(), SCHEMA).repartition(3)).collect()
    assert {r[0]: tuple(r[1:5]) for r in got} == plain(rows())


def test_empty_table(spark):
    assert substrings.without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
