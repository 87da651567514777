import hashlib
import re

from paddock.llm import substrings

WINDOW = 13


def brute_force(texts):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - WINDOW + 1):
            first.setdefault(tuple(words[i][k:k + WINDOW]), i)
    out = {}
    for i, own in words.items():
        gone = {j for k in range(len(own) - WINDOW + 1) if first[tuple(own[k:k + WINDOW])] < i
                for j in range(k, k + WINDOW)}
        kept = " ".join(w for j, w in enumerate(own) if j not in gone)
        out[i] = (len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def test_equals_brute_force(documents, corpus):
    rows = substrings.digest(substrings.remove_repeats(documents(corpus))).collect()
    found = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in rows}
    assert found == brute_force(corpus)
    assert sum(r["n_removed"] > 0 for r in rows) > 20


def test_repeated_rows_and_null_ids_keep_their_words(documents):
    text = " ".join(f"w{i}" for i in range(20))
    rows = [(1, text, "a"), (1, text, "a"), (None, text, "a"), (2, text + " more", "a")]
    result = substrings.remove_repeats(documents(rows)).collect()
    assert sorted((r["doc_id"] or 0, r["kept_text"]) for r in result) == [(0, text), (1, text), (1, text), (2, "more")]
    assert [r["removed"] for r in result if r["doc_id"] == 2] == [[[0, 20]]]


def test_empty_table(documents):
    assert substrings.remove_repeats(documents({1: "a"}).where("false")).count() == 0
