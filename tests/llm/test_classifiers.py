import os
import random

import pytest

from paddock.llm import quality, toxicity


@pytest.fixture
def tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    return tuple(spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))


def confusion(scored, labels, label):
    rows = scored.where("held_out").join(labels, "doc_id").where(f"{label} is not null").groupBy("predicted", label).count()
    return {(r[0], r[1]): r[2] for r in rows.collect()}


def test_quality_on_held_out_documents(tables):
    documents, labels = tables
    scored = quality.digest(quality.score_quality(documents, quality.fit(documents, labels, ~quality.held_out())))
    found = confusion(scored, labels, "quality")
    assert found.get((0, 1), 0) <= 0.01 * found[1, 1]  # good text that is rejected
    assert found.get((1, 0), 0) <= 0.1 * found[0, 0]


def test_toxicity_on_held_out_documents(tables):
    documents, labels = tables
    scored = toxicity.digest(toxicity.score_toxicity(documents, toxicity.fit(documents, labels, ~toxicity.held_out())))
    found = confusion(scored, labels, "toxic")
    assert found.get((1, 0), 0) <= 0.02 * found[0, 0]
    assert found.get((0, 1), 0) <= 0.25 * found[1, 1]


def test_odd_texts_and_missing_labels(spark, documents):
    rng = random.Random(1)
    rows = {i: " ".join(rng.choices(["alpha", "beta", "gamma"], k=20)) for i in range(40)} | {50: None, 51: "", 52: "x" * 100_000}
    table = documents(rows).withColumnRenamed("lang", "score").withColumnRenamed("source", "label")
    for labelled in ([], [(1, 1, 0)], [(i, i % 2, i % 2) for i in range(40)] + [(3, None, None), (None, 1, 1)]):
        labels = spark.createDataFrame(labelled, "doc_id long, quality int, toxic int")
        voters = quality.fit(table, labels)
        for scored in (quality.score_quality(table, voters), toxicity.score_toxicity(table, toxicity.fit(table, labels))):
            scores = {r["doc_id"]: r["score"] for r in scored.collect()}
            assert set(scores) == set(rows) and all(0 <= s <= 1 for s in scores.values())
            assert scores[50] == scores[51]
        assert quality.keep_good(table, voters).columns == table.columns
    assert quality.score_quality(table.where("false"), voters).count() == 0


def test_texts_written_alike_are_told_apart_by_their_words(spark, documents):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6))
    prose, spam = [word() for _ in range(60)], [word() for _ in range(60)]
    # made-up texts: every word has six small letters, so only the words differ
    table = documents({i: " ".join(rng.sample(spam if i % 4 == 0 else prose, k=40)) for i in range(400)})
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(300)], "doc_id long, quality int")
    kept = quality.keep_good(table, quality.fit(table, labels)).where("doc_id >= 300").select("doc_id").collect()
    assert {r["doc_id"] for r in kept} == {i for i in range(300, 400) if i % 4}
