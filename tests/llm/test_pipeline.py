"""All five stages on a small corpus whose right outcome is known."""

# Texts, names and addresses in this module are made up for the test.

import random

import corpus_pipeline


def test_each_stage_takes_effect_and_clean_documents_stay(spark, documents, tmp_path):
    rng = random.Random(8)
    words = ["".join(rng.choices("aeioulnrstdm", k=rng.randint(2, 8))) for _ in range(400)]
    prose = lambda n: ". ".join(" ".join(rng.choices(words, k=10)).capitalize() for _ in range(n)) + "."
    junk = lambda: " ".join(rng.choices(["$$$", "CLICK!!!", "0000", "%%%", "WIN!!!", "###"], k=80))
    text = {i: prose(12) for i in range(200)} | {i: junk() for i in range(200, 300)}
    passage = " ".join(rng.choices(words, k=40))
    text[400], text[401] = text[2], prose(1) + " " + passage  # a copy, and a text that is mostly a benchmark passage
    text[5] += " Write to jane.doe@example.com."
    documents([(i, t, f"src{i % 2}") for i, t in text.items()]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 200), 0) for i in range(300)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    uses = corpus_pipeline.run(spark, str(tmp_path)).collect()
    found = {r["doc_id"]: r["text"] for r in uses}
    assert not {400, 401} & set(found) and not set(range(200, 300)) & set(found)
    assert len(found) > 150  # the mix may leave out some documents of a source, no stage before it may
    assert all(found[i] == text[i] for i in found if i != 5)
    assert 5 not in found or "jane.doe" not in found[5]
