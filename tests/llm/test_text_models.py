"""Pieces against the library that defines them; models on held-out, made-up texts."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import product

import pytest
import sentencepiece

from strainscope.llm import language, pieces, quality, toxicity

SCHEMA = "doc_id long, text string, lang string, score string, perplexity int, n_tokens int"
ODD = [None, "", " ", "\n", "a  b\nc\t d  ", "x" * 300, " " * 90, "日本語 😀 é", "ab" * 100, "aaaa aaa", "\x00x", "12 !!", "a▁b"]


@pytest.fixture(scope="module")
def docs(spark):
    """Words of two made-up languages; some texts hold insults made up for the test."""
    rng, rows = random.Random(2), []
    for i in range(600):
        lang = "xx" if i % 2 else "yy"
        syllables = ["ka", "ri", "tu", "mo"] if i % 2 else ["ée", "lo", "na", "sch"]
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(5, 80))]
        if i % 5 == 0:
            words[rng.randrange(len(words))] = "zwogg" + rng.choice(["er", "in", "ka", "tu", "s"])
        if i % 7 == 0:
            words = [w.upper() + "!?#" for w in words]
        rows.append((i, " ".join(words), lang, "x", 1, 2))
    rows += [(1000 + i, t, None, "x", 1, 2) for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, int(i % 5 == 0), int(i % 7 != 0)) for i in range(600)] + [(5, None, None), (9999, 1, 0)],
                                 "doc_id long, toxic int, quality int")


def test_pieces_equal_the_library(docs):
    model = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model_file())
    rows = pieces.encode_texts(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert r["token_ids"] == model.encode(r["text"] or "") and r["n_tokens"] == len(r["token_ids"])
        assert r["round_trip"] == (None if r["text"] is None else "▁" not in r["text"])


def test_toxic_words_are_found_in_unseen_texts(docs, labels):
    model = toxicity.fit_labelled(docs.where("doc_id % 3 > 0"), labels)
    got = {r["doc_id"]: r for r in toxicity.score_texts(docs, model).collect()}
    unseen = [i for i in range(0, 600, 3) if i % 7]
    assert sum(got[i]["predicted"] == (i % 5 == 0) for i in unseen) > 0.95 * len(unseen)
    assert got[1000]["score"] == got[1001]["score"] < 0.7
    kept = toxicity.keep_clean(docs, model)
    assert kept.schema == docs.schema and kept.count() == sum(r["predicted"] == 0 for r in got.values())


def test_languages_are_told_apart(docs):
    model = language.fit_labelled(docs.where("doc_id % 3 > 0"))
    got = {r["doc_id"]: r for r in language.identify(docs, model).collect()}
    unseen = range(0, 600, 3)
    assert sum(got[i]["lang_pred"] == ("xx" if i % 2 else "yy") for i in unseen) > 0.95 * len(unseen)
    assert [got[1000 + i]["lang_pred"] for i in (0, 1, 2, 11)] == ["und"] * 4


def test_junk_is_harder_to_predict(docs, labels):
    got = {r["doc_id"]: r for r in quality.classify(docs, labels).collect()}
    good, junk = [i for i in range(600) if i % 7], range(0, 600, 7)
    assert sum(got[i]["kept"] for i in good) > 0.95 * len(good)
    assert sum(got[i]["kept"] for i in junk) < 0.1 * len(junk)
    assert got[1000]["perplexity"] is None and not got[1000]["kept"]


def test_every_script_has_its_own_characters(spark):
    """Made-up texts: most in 60 common letters, some in a rare script; junk mixes up the rare script's letters."""
    rng, rows = random.Random(3), []
    common, rare = [chr(0x4E00 + i) for i in range(60)], ["мо", "ла", "ти", "ку", "не"]
    for i in range(400):
        text = "".join(rng.choices(rare if i % 4 == 0 else common, k=200))
        if i % 20 == 0:
            text = "".join(rng.sample(text, len(text)))
        rows.append((i, text, "rare" if i % 4 == 0 else "common"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 20 > 0)) for i in range(400)], "doc_id long, quality int")
    got = {r["doc_id"]: r["kept"] for r in quality.classify(docs, labels).collect()}
    assert not any(got[i] for i in range(0, 400, 20))
    assert sum(got[i] for i in range(400) if i % 20) > 0.95 * 380


def plain_kneser_ney(counts):
    """Probability of each n-gram in ``counts``, by the textbook's recursion."""
    if not next(iter(counts)):
        return {"": 1 / 0x110000}
    shorter = Counter({g[1:]: 0 for g in counts})
    shorter.update(g[1:] for g, n in counts.items() if n)
    lower, seen = plain_kneser_ney(shorter), Counter(counts.values())
    y = seen[1] / max(seen[1] + 2 * seen[2], 1)
    off = [0] + [min(max(k - (k + 1) * y * seen[k + 1] / max(seen[k], 1), 0.1), k) for k in (1, 2, 3)]
    after = defaultdict(list)
    for g, n in counts.items():
        after[g[:-1]].append(n)
    found = {}
    for g, n in counts.items():
        total = sum(after[g[:-1]])
        left = sum(off[min(m, 3)] for m in after[g[:-1]]) / total if total else 1
        found[g] = (n - off[min(n, 3)]) / max(total, 1) + left * lower[g[1:]]
    return found


def test_probabilities_equal_the_plain_recursion(spark):
    rng = random.Random(6)
    counts = {"".join(g): rng.choice([0, 0, 1, 1, 2, 3, 4, 9]) for g in product("abя日😀", repeat=4) if rng.random() < 0.5}
    rows = [(bytearray(b"".join(ord(c).to_bytes(3) for c in g)), n) for g, n in counts.items()]
    got = {"".join(chr(int.from_bytes(r["gram"][i:i + 3])) for i in range(0, 12, 3)): r["p"]
           for r in quality.kneser_ney(spark.createDataFrame(rows, "gram binary, n long")).collect()}
    assert got == pytest.approx(plain_kneser_ney(counts))


def test_empty_tables(docs, labels):
    none = docs.limit(0)
    assert pieces.encode_texts(none).count() == quality.classify(none, labels).count() == 0
    assert language.identify(none, language.fit_labelled(none)).count() == 0
    assert toxicity.score_texts(docs, toxicity.fit_labelled(none, labels)).count() == docs.count()
