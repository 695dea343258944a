"""Nearest-neighbour search against brute force on vectors made for the tests."""

import numpy as np
from pyspark.sql import functions as F

from tapewise.llm import vector_forest


def test_recall_ties_and_odd_vectors(spark):
    vectors = np.random.default_rng(3).standard_normal((1500, 16)).round(3)
    vectors[40:80] = vectors[0]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(2000, None, "x"), (2100, [0.0] * 16, "x"), (2200, [float("nan")] * 16, "x"), (2300, [1.0, None], "x"),
             (None, [1.0] * 16, "x"), (2400, [1.0, 2.0], "x"), (100, vectors[100].tolist(), "x")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    got = {}
    for r in vector_forest.nearest(df, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["score"], r["vec_id"]))
    assert set(got) == set(range(0, 1500, 100))
    assert got[0] == [(0.0, i) for i in range(40, 50)]
    hits = 0
    for q, found in got.items():
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        assert found == sorted(found) and np.allclose([s for s, _ in found], distance[[i for _, i in found]])
        hits += len({i for _, i in found} & set(np.lexsort((np.arange(1500), distance))[:10].tolist()))
    assert hits >= 0.9 * 10 * len(got)


def test_few_and_no_rows(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in vector_forest.nearest(df, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 1.0)]
    assert vector_forest.nearest(df.limit(0), F.col("vec_id") == 0).count() == 0
