"""Exact duplicates, source mixes and fingerprints against plain Python over small tables."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from strainscope.llm import exact, fingerprints, mixing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, print string, count int"


def rows():
    """Made-up documents: copies, nulls, empty and long texts, odd characters."""
    rng = random.Random(5)
    texts = [None, "", " ", "\n\n", "é" * 3, "word", "a b\tc\x0bd e", "x" * 9000, "x" * 9001, "One. Two! Three?\nFour."]
    texts += [" ".join(rng.choice(["ha", "ti on.", "re\n", "日本", "ouwh"]) for _ in range(rng.randint(1, 300))) for _ in range(200)]
    texts += rng.choices(texts, k=150)
    rng.shuffle(texts)
    ids = rng.sample(range(20_000), len(texts))
    return [(i, t, "en", rng.choice([None, "", "b", "a", "a", "a", "a", "ç"]), None, 1, "x", 2) for i, t in zip(ids, texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3)


def test_duplicates_equal_grouping_whole_texts(docs):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows():
        groups[text or ""].append(doc_id)
    want = {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for i in ids}
    got = {r[0]: tuple(r[1:]) for r in exact.exact_duplicates(docs).collect()}
    assert got == want


def test_texts_of_equal_fingerprint_are_told_apart(docs, monkeypatch):
    monkeypatch.setattr(exact, "text_prints", lambda d: d.selectExpr(
        "doc_id", "0L as print", "0L as n_bytes", "sha2(coalesce(text, ''), 256) as text_sha256"))
    monkeypatch.setattr(exact, "COMPARED_BYTES", 100_000)
    got = exact.exact_duplicates(docs).collect()
    sizes = Counter(r["text_sha256"] for r in got)
    assert all(r["group_size"] == sizes[r["text_sha256"]] for r in got)


def test_chunk_hashes_combine_to_the_whole_polynomial():
    data = np.frombuffer(random.Random(1).randbytes(10_000), np.uint8)
    (m1, b1), (m2, b2) = exact.MODULI
    whole = [sum((int(c) + 1) * pow(b, i, m) for i, c in enumerate(data)) % m for m, b in exact.MODULI]
    assert exact.fingerprints(data, np.array([0, len(data)]))[0] == (whole[0] << 31) | whole[1]


def plain_targets(sizes, weights=(5, 2, 1), share=1.5):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, total = {}, share * sum(sizes.values())
    while len(target) < len(sizes):
        free = [s for s in names if s not in target]
        level = (total - sum(target.values())) / sum(weight[s] for s in free)
        full = [s for s in free if level * weight[s] > 2 * sizes[s]]
        target.update({s: 2 * sizes[s] for s in full} if full else {s: level * weight[s] for s in free})
    return target


def test_mix_meets_the_targets(docs):
    size = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows()}
    source = {r[0]: r[3] for r in rows()}
    total = Counter()
    for i, s in source.items():
        total[s] += size[i]
    target = plain_targets(total)
    got = mixing.mix(docs).collect()
    assert len(got) == len(size) and sorted(map(tuple, got)) == sorted(map(tuple, mixing.mix(docs.repartition(5)).collect()))
    taken = Counter()
    for r in got:
        s = source[r["doc_id"]]
        assert (r["size"], r["source_size"]) == (size[r["doc_id"]], total[s]) and r["target"] == pytest.approx(target[s])
        assert r["taken"] == r["copies"] * r["size"] and r["copies"] in (0, 1, 2)
        taken[s] += r["taken"]
    for s in total:
        assert abs(taken[s] - target[s]) <= max(20, 0.02 * target[s]), (s, taken[s], target[s])


def test_rates_solve_the_balancing_problem(spark):
    """Targets are met, and below the bound the logarithm of a rate is in proportion to the document's words."""
    rng = random.Random(11)
    data = [(i, rng.choice(["a", "b", "b", "b", "c", None]), rng.choice([0, 1, 3, rng.randint(1, 80), rng.randint(1, 9000)])) for i in range(900)]
    by_source = defaultdict(list)
    for r in mixing.document_rates(spark.createDataFrame(data, "doc_id long, source string, size long")).collect():
        by_source[r["source"]].append(r)
    assert sum(map(len, by_source.values())) == len(data)
    for found in by_source.values():
        assert sum(r["size"] * r["rate"] for r in found) == pytest.approx(found[0]["target"], rel=1e-6)
        duals = [np.log(r["rate"]) / r["size"] for r in found if r["size"] and r["rate"] < 2]
        assert all(r["rate"] <= 2 for r in found) and (not duals or np.ptp(duals) < 1e-9)


def test_fingerprints_follow_the_next_document(docs):
    texts = {r[0]: r[1] or "" for r in rows()}
    order = sorted(texts, reverse=True)
    after = dict(zip(order, order[1:] + order[:1]))
    got = {r["doc_id"]: r for r in fingerprints.edited_fingerprints(docs).collect()}
    assert len(got) == len(texts)
    by_print = {}
    for i, text in texts.items():
        half = len(text) // 2
        edited = text[:len(text) - half] + texts[after[i]][:half]
        r = got[i]
        assert r["n_chars"] == len(text) and r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        for t, p in ((text, r["fingerprint"]), (edited, r["edited_fingerprint"])):
            assert by_print.setdefault(t, p) == p
        assert 0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1
        if edited == text:
            assert r["near_edited"] == 1
    assert len(set(by_print.values())) == len(by_print)


def test_texts_without_sentence_ends_stay_alike(spark):
    """Made-up texts in words, in a script without spaces, and in one endless word."""
    rng = random.Random(8)
    some = {"words": lambda: "".join(rng.choices("abcdefgh", k=5)) + " ", "han": lambda: chr(rng.randrange(0x4E00, 0x5E00)),
            "endless": lambda: rng.choice("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")}
    for kind, word in some.items():
        rows = [(i, "".join(word() for _ in range(400))) for i in range(10)]
        for r in fingerprints.edited_fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect():
            assert r["near_edited"] > 0.15 and r["near_edited"] > r["near_next"], (kind, r)


def test_tree_locates_an_edit(spark):
    lines = [f"Line {i}. It goes on." for i in range(60)]
    other = [*lines[:30], "Line 30. It went on.", *lines[31:]]
    a, b = fingerprints.merkle_tree(spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join(other))],
                                                          "doc_id long, text string").coalesce(1)).collect()
    assert a["root"] != b["root"]
    assert [i for i, (x, y) in enumerate(zip(a["paragraphs"], b["paragraphs"])) if x != y] == [30]
    assert [i for i, (x, y) in enumerate(zip(a["sentences"], b["sentences"])) if x != y] == [61]
    assert len(a["sections"]) > 1 and len(set(a["sections"]) ^ set(b["sections"])) <= 3


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact.exact_duplicates(none).count() == mixing.mix(none).count() == 0
    assert fingerprints.edited_fingerprints(none).count() == 0
