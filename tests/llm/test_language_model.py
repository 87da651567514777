import itertools
import os
from collections import Counter
from math import isclose, log10

import numpy as np
from pyspark.sql import functions as F

from paddock.llm import language_model
from paddock.llm.markov import HiddenMarkov


def random_model(symbols, states, seed=2):
    rng = np.random.default_rng(seed)
    emits = rng.random((symbols, states))
    moves = rng.random((states, states))
    return HiddenMarkov(np.full(states, 1 / states), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))


def paths(model, sequence):
    """Every path of states with its probability."""
    for path in itertools.product(range(len(model.start)), repeat=len(sequence)):
        p = model.start[path[0]] * model.emits[sequence[0], path[0]]
        for (a, b), s in zip(itertools.pairwise(path), sequence[1:], strict=True):
            p *= model.moves[a, b] * model.emits[s, b]
        yield path, p


def test_forward_and_expected_counts_equal_sums_over_all_paths():
    model = random_model(4, 3)
    sequences = [np.array(s) for s in ([0], [1, 2, 3, 1, 0], [3, 3], [2, 0, 1, 1])]
    totals = [sum(p for _, p in paths(model, s)) for s in sequences]
    assert np.allclose(model.log10(sequences), np.log10(totals))
    start, moves, emits = np.zeros(3), np.zeros((3, 3)), np.zeros((4, 3))
    for s, total in zip(sequences, totals, strict=True):
        for path, p in paths(model, s):
            start[path[0]] += p / total
            for a, b in itertools.pairwise(path):
                moves[a, b] += p / total
            for symbol, state in zip(s, path, strict=True):
                emits[symbol, state] += p / total
    counts, value = model.expected(sequences)
    assert np.allclose(counts.start, start) and np.allclose(counts.moves, moves) and np.allclose(counts.emits, emits)
    assert isclose(value, sum(map(log10, totals)))


def test_classes_of_words_agree_between_python_and_sql(spark):
    words = [b"a", b"ab", b"abc", "été".encode(), b"x" * 50]
    table = spark.createDataFrame([(w,) for w in words], "word binary")
    rows = table.selectExpr("word", "crc32(substring(word, -3, 3)) % 64 AS class").collect()
    assert {bytes(r["word"]): r["class"] for r in rows} == {w: language_model.word_class(w) for w in words}


def test_counts_base_and_repeated_rows(documents, corpus, monkeypatch):
    monkeypatch.setattr(language_model, "OWN", 200)
    rows = [(i, t, "s") for i, t in corpus.items()] + [(7, corpus[7], "s"), (7, "other words", "s"), (None, corpus[8], "s")]
    out = language_model.digest(language_model.fit_and_score(documents(rows), ~language_model.held_out())).collect()
    assert len(out) == len(rows)
    held = {r["doc_id"]: r["held_out"] for r in out}
    tokens = lambda t: [*(t or "").encode().lower().split(), None]
    counts = Counter(w for i, t, _ in rows if i is not None and not held[i] for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    wanted = sorted((len(w), sum(x in counts for x in w), round(sum(log10((counts[x] + 0.1) / (n + 0.1 * (v + 1))) for x in w), 4))
                    for w in (tokens(t) for _, t, _ in rows))
    assert sorted((r["n_tokens"], r["n_known"], round(r["base_score"], 4)) for r in out) == wanted
    assert {r["train_tokens"] for r in out} == {n}


def test_frequent_words_outside_the_sample_have_state_probabilities(documents, monkeypatch):
    """Two kinds of text with words of their own: the sample sees two documents, the model knows both kinds."""
    monkeypatch.setattr(language_model, "SAMPLE", 2)
    monkeypatch.setattr(language_model, "PASSES", 12)
    kinds = [[f"{kind}{i}" for i in range(20)] for kind in "ab"]
    rng = np.random.default_rng(4)
    rows = {i: " ".join(rng.choice(kinds[i % 2], 40)) for i in range(400)}
    rows |= {1000: " ".join(kinds[0]), 1001: " ".join(kinds[1]), 1002: " ".join(w for pair in zip(*kinds) for w in pair)}
    scored = language_model.fit_and_score(documents(rows), F.col("doc_id") < 1000)
    per_word = {r["doc_id"]: (r["score"] - r["base_score"]) / r["n_tokens"] for r in scored.where("doc_id >= 1000").collect()}
    # a text of one kind is likelier than its words alone, one that mixes them is not
    assert min(per_word[1000], per_word[1001]) > 0.15 and per_word[1002] < 0.05


def test_empty_table(documents):
    assert language_model.digest(language_model.fit_and_score(documents({}), ~language_model.held_out())).count() == 0


def test_scores_add_up_to_a_probability_and_beat_single_words(spark, data_root):
    table = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet"))
    scored = language_model.digest(language_model.fit_and_score(table, ~language_model.held_out()))
    total = scored.where("held_out").selectExpr("sum(score)", "sum(base_score)", "max(score)").first()
    assert total[0] > 0.97 * total[1] and total[2] <= 0
