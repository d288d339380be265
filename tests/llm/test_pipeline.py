"""Stages of the corpus pipeline on a small collection made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, copies int, print string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Plain texts, copies, near copies, toxic texts, nulls, and columns with names that the stages use."""
    rng = random.Random(4)
    words = ["".join(rng.choices("bcdfglmnprst", k=2)) + rng.choice("aeiou") + rng.choice("nrst") for _ in range(400)]
    plain = [" ".join(rng.choices(words, k=rng.randint(30, 90))) for _ in range(200)]
    toxic = [f"{' '.join(rng.choices(words, k=20))} grumblefink {' '.join(rng.choices(words, k=9))}" for _ in range(60)]
    copies, close = plain[:10], [t + " further" for t in plain[10:20]]
    texts = [*plain, *toxic, *copies, *close, None, "", "word"]
    rows = [(i, t, "en", rng.choice(["a", "b", None]), len(t or ""), 0, 9, "x") for i, t in enumerate(texts)]
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(200 <= i < 260)) for i in range(0, 270, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path), texts


def test_stages_drop_what_they_should_and_nothing_else(spark, folder):
    path, texts = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    ids = lambda d: sorted(r[0] for r in d.select("doc_id").collect())
    clean = corpus_pipeline.drop_toxic(spark, docs, path).cache()
    assert ids(clean) == [i for i in range(len(texts)) if not 200 <= i < 260]
    once = corpus_pipeline.drop_copies(spark, clean, path).cache()
    # of null and the empty text the later one stays
    assert ids(once) == [i for i in ids(clean) if i >= 10 and i != len(texts) - 3]
    apart = corpus_pipeline.drop_near_copies(spark, once, path).cache()
    assert ids(apart) == [i for i in ids(once) if not 270 <= i < 280]
    mixed = corpus_pipeline.mix_sources(spark, apart, path)
    taken = ids(mixed)
    assert set(taken) <= set(ids(apart)) and max(map(taken.count, taken)) == 2
    for stage in (clean, once, apart, mixed):
        assert stage.schema == docs.schema


def test_one_id_with_several_texts(spark, folder):
    rows = [(1, "same words here", *["x"] * 2, 1, 0, 9, "x"), (2, "same words here", *["x"] * 2, 1, 0, 9, "x"),
            (1, "other words", *["x"] * 2, 1, 0, 9, "x"), (1, "other words", *["x"] * 2, 1, 0, 9, "x")]
    left = corpus_pipeline.drop_copies(spark, spark.createDataFrame(rows, SCHEMA), folder[0]).collect()
    assert sorted((r["doc_id"], r["text"]) for r in left) == [(1, "other words"), (1, "other words"), (2, "same words here")]


def test_nothing_is_learned_from_held_out_labels(spark, folder, tmp_path):
    from strainscope.llm import toxicity
    path, _ = folder
    docs, labels = (spark.read.parquet(f"{path}/{name}.parquet") for name in ("documents", "labels"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.selectExpr("doc_id", "quality", "if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic) toxic").write.parquet(f"{tmp_path}/labels.parquet")
    assert toxicity.toxicity_scores(spark, path).exceptAll(toxicity.toxicity_scores(spark, str(tmp_path))).isEmpty()


def test_empty_tables(spark, folder):
    none = spark.createDataFrame([], SCHEMA)
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies, corpus_pipeline.mix_sources):
        assert stage(spark, none, folder[0]).collect() == []
