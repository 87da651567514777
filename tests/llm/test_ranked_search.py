import math
import re
from collections import Counter

import pytest

from paddock.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def plain(rows, items, k=20):
    """Score every document for every item."""
    bags = [(i, Counter(terms(t))) for i, t in rows]
    n = sum(bool(b) for _, b in bags)
    total = sum(b.total() for _, b in bags)
    held = Counter(w for _, b in bags for w in b)
    out = []
    for item, text in items.items():
        found = []
        for i, bag in bags:
            m = 75 + 25 * bag.total() * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[w] + 1))) * (10 ** 9 * bag[w] // (1000 * bag[w] + 12 * m))
                        for w in terms(text))
            if score > 0 and i is not None:
                found.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(found)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("pass_bytes", [ranked_search.PASS_BYTES, 200])
def test_equals_scoring_every_document(spark, documents, corpus, monkeypatch, pass_bytes):
    monkeypatch.setattr(ranked_search, "CELLS", 40)
    rows = [*corpus.items(), (7, corpus[7]), (7, "other Words é"), (None, corpus[8]), *((i, "One two two") for i in range(100, 140))]
    items = {1: corpus[3], 2: " ".join(corpus[i][:200] for i in range(5)), 3: "one ONE two", 4: "", 5: "nowhere", 6: "É é", 7: "two-two;one"}
    table = spark.createDataFrame([*items.items(), (None, "one"), (8, None), (3, items[3]), (3, "zz")], "item_id long, text string")
    found = ranked_search.search(documents([(i, t, "s") for i, t in rows]), table, pass_bytes=pass_bytes)
    assert sorted(map(tuple, found.collect())) == plain(rows, items)


def test_empty_tables(spark, documents):
    items = spark.createDataFrame([("a", "one")], "item_id string, text string")
    assert ranked_search.search(documents({}), items).count() == 0
    assert ranked_search.search(documents({1: "one"}), items.where("false")).columns == ["item_id", "rank", "doc_id", "score"]
