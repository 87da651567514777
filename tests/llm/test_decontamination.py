import hashlib
import re

from paddock.llm import decontamination


def words(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def brute_force(texts, items):
    windows = {(tuple(w[i:i + 13]), item) for item, t in items for w in [words(t)] if w
               for i in range(max(1, len(w) - 12))}
    out = {}
    for doc, text in texts.items():
        own, hit, found = words(text), set(), set()
        for window, item in windows:
            for i in range(len(own) - len(window) + 1):
                if tuple(own[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found.add(str(item))
        names = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out[doc] = (len(own), len(hit), len(found), names, 0 < len(hit) and 20 * len(hit) >= len(own))
    return out


def test_equals_brute_force(spark, documents, corpus):
    del corpus[95]
    items = [(1, corpus[0]), (2, " ".join(corpus[5].upper().split()[:30])), (3, corpus[8]), (10, corpus[8]),
             (4, "changed"), (5, ""), (6, None), (None, corpus[9]), (7, "Café, ONE")]
    corpus[96] = "some café--one more and CHANGED"
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    wanted = brute_force(corpus, [x for x in items if x[0] is not None])
    for size in (decontamination.PASS_BYTES, 200):  # in one pass, and in several
        found = decontamination.find_contamination(documents(corpus), benchmark, pass_bytes=size)
        rows = {r["doc_id"]: tuple(r)[1:] for r in decontamination.digest(found).collect()}
        assert rows == wanted
    kept = decontamination.remove_contaminated(documents(corpus), benchmark)
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert {r["doc_id"]: r["text"] for r in kept.collect()} == {i: t for i, t in corpus.items() if not wanted[i][-1]}


def test_clashing_columns_and_empty_tables(spark, documents):
    table = documents({1: "a b"}).withColumnRenamed("lang", "spans").withColumnRenamed("source", "items")
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.remove_contaminated(table, none).collect() == table.collect()
    assert decontamination.remove_contaminated(table.where("false"), none).count() == 0
