import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Make a documents table of {doc_id: text} or of (doc_id, text, source) rows."""
    def make(rows):
        rows = [(i, t, "src0") for i, t in rows.items()] if isinstance(rows, dict) else rows
        return spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows], SCHEMA).repartition(3)
    return make


@pytest.fixture
def corpus():
    """Made-up texts: shared passages, copies, near copies, long, short, empty and null ones."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéßñ", k=rng.randint(1, 6))) for _ in range(300)]
    words = lambda n: rng.choices(vocabulary, k=n)
    passage, texts = words(40), {}
    for i in range(60):
        own = words(rng.choice([3, 12, 13, 14, 60, 300]))
        if i % 4 == 0:
            at = rng.randint(0, len(own))
            own = own[:at] + passage[rng.randint(0, 20):rng.randint(21, 40)] + own[at:]
        texts[i] = rng.choice([" ", "\n", "\t "]).join(own)
    for i in range(60, 75):
        texts[i] = texts[i - 30]
    for i in range(75, 85):
        near = texts[i - 40].split()
        near[len(near) // 2] = "changed"
        texts[i] = " ".join(near)
    return texts | {90: None, 91: "", 92: " \n ", 93: "One", 94: " wide space\x0bTab", 95: "a " * 9000}
