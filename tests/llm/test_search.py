"""Exact top-k search against a full sort."""

import numpy as np
from pyspark.sql import functions as F

from shoplens.llm import top_k_search


def _best(vectors, queries, k):
    out = []
    for q in queries:
        scores = [(-sum(x * y for x, y in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q]
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_search_matches_a_full_sort(spark, monkeypatch):
    monkeypatch.setattr(top_k_search, "CANDIDATE_BLOCK", 200)
    monkeypatch.setattr(top_k_search, "QUERY_BLOCK", 20)
    monkeypatch.setattr(top_k_search, "_PAIRS", 1000)
    rng = np.random.default_rng(1)
    data = rng.normal(size=(600, 40)) * 30
    data[50:200] = data[50]
    vectors = {i: [int(x) for x in v] for i, v in enumerate(data)}
    rows = [(i, v, "x") for i, v in vectors.items()] + [(1000, None, "x"), (None, [1] * 40, "x")]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>, score string")
    found = top_k_search.top_k_inner_products(df, F.col("vec_id") % 5 == 0, k=7)
    assert sorted(map(tuple, found.collect())) == _best(vectors, range(0, 600, 5), 7)


def test_few_or_no_candidates_and_uneven_or_huge_vectors(spark):
    vectors = {1: [2**30, 5], 2: [2**30], 3: [], 4: [-(2**30), 2**30, 1]}
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<long>")
    found = top_k_search.top_k_inner_products(df, F.lit(True), k=20)
    assert sorted(map(tuple, found.collect())) == _best(vectors, vectors, 20)
    assert top_k_search.top_k_inner_products(df.limit(0), F.lit(True)).count() == 0
    assert top_k_search.top_k_inner_products(df.where("vec_id = 3"), F.lit(True)).count() == 0
    assert top_k_search.top_k_inner_products(df.where("vec_id = 3"), F.lit(None).cast("boolean")).count() == 0


def test_vectors_are_rounded_down_or_left_out(spark):
    rows = [(1, [0.5, -0.001]), (2, [float("nan")]), (3, [float("-inf")]), (4, [None, 1.0]), (5, None), (6, [])]
    df = spark.createDataFrame(rows, "i int, v array<float>").select("i", top_k_search.quantize(F.col("v")).alias("q"))
    assert {r["i"]: r["q"] for r in df.collect()} == {1: [32, -1], 2: None, 3: None, 4: None, 5: None, 6: []}
