import numpy as np
from pyspark.sql import functions as F

from paddock.llm import nearest


def test_equals_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(8, 12))
    rows = {i: (centres[i % 8] + rng.normal(scale=0.3, size=12)).round(1).tolist() for i in range(900)}
    rows |= {i: rows[i - 500] for i in range(900, 940)}  # ties
    odd = [(2000, None), (2020, [None, *rows[0][1:]]), (2040, [float("nan")] * 12), (2060, [float("inf")] * 12), (None, rows[1])]
    table = spark.createDataFrame([*rows.items(), *odd], "vec_id long, embedding array<double>")
    monkeypatch.setattr(nearest, "BLOCK", 100)
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 20)
    monkeypatch.setattr(nearest, "PASS", 30)
    vectors = table.select("vec_id", nearest.integer_vector(F.col("embedding")).alias("vector"))
    found = {}
    for r in nearest.top_k(vectors, F.col("vec_id") % 20 == 0).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    whole = {i: np.floor(64 * np.array(v)) for i, v in rows.items()}
    for q in range(0, 940, 20):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in whole if i != q)[:20]
        assert [found[q][k] for k in range(1, 21)] == [(i, -s) for s, i in best]
    assert set(found) == set(range(0, 940, 20))


def test_fewer_candidates_than_wanted(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [1.0, 1.0])], "vec_id long, vector array<double>")
    rows = nearest.top_k(table, F.col("vec_id") % 20 == 0).collect()
    assert [tuple(r) for r in rows] == [(0, 1, 1, 2)]
    assert nearest.top_k(table.where("false"), F.lit(True)).count() == 0


def test_large_components_and_repeated_ids(spark):
    """Every other row is a candidate, also one with the query's id, and large scores are exact."""
    rows = [(0, [2e6, 1.0]), (1, [2e6, 3.0]), (1, [3e6, 1.0]), (2, [1.0, -1.0]), (0, [5.0, 5.0]), (3, [9e15, 9e15])]
    table = spark.createDataFrame([(i, [64 * x for x in v]) for i, v in rows], "vec_id long, vector array<double>")
    found = nearest.top_k(table, F.col("vec_id") % 20 == 0, k=4).collect()
    limit, wanted = 2 ** 63 - 1, []
    for at in (0, 4):
        scores = sorted((-min(limit, sum(int(64 * x) * int(64 * y) for x, y in zip(rows[at][1], v))), i)
                        for j, (i, v) in enumerate(rows) if j != at)
        wanted += [(0, rank, i, -s) for rank, (s, i) in enumerate(scores[:4], 1)]
    assert sorted(map(tuple, found)) == sorted(wanted)
