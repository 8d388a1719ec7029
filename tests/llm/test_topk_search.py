"""Top-k search against a comparison with every row."""

import math

import numpy as np
import pytest

from cartwheel.llm import topk_search


def brute_force(queries, data, k):
    found = {}
    for q, v in queries:
        scores = [(-sum(a * b for a, b in zip(v, w)), i) for i, w in data
                  if i is not None and i != q and w is not None and None not in w and len(w) == len(v)]
        found[q] = [(i, -s) for s, i in sorted(scores)[:k]]
    return {(q, rank, i, s) for q, best in found.items() for rank, (i, s) in enumerate(best, 1)}


@pytest.mark.parametrize("k,per_cell,block", [(5, 40, 16), (1, 1000, 1000), (30, 25, 60)])
def test_search_equals_a_comparison_with_every_row(spark, monkeypatch, k, per_cell, block):
    rng = np.random.default_rng(k)
    centres = rng.integers(-200, 200, (6, 8))
    data = [(i, (centres[i % 6] + rng.integers(-9, 9, 8)).tolist()) for i in range(400)]
    data += [(1000 + i, data[7][1]) for i in range(90)]         # one vector very often
    data += [(2000, [1, 2]), (2001, [3, 4]), (2002, []), (2003, None), (2004, [None] * 8), (None, data[0][1]), data[3], data[3]]
    queries = [r for r in data if r[0] is not None and r[0] % 7 == 0 and r[1] is not None and None not in r[1]]
    for name, value in (("VECTORS_PER_CELL", per_cell), ("BLOCK_ROWS", block)):
        monkeypatch.setattr(topk_search, name, value)
    schema = "id bigint, vector array<bigint>"
    frame = spark.createDataFrame(data, schema).repartition(4)
    got = topk_search.top_k(spark.createDataFrame(queries + queries[:2], schema), frame, k).collect()
    want = brute_force(queries, data, k)
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert topk_search.top_k(frame.limit(0), frame, k).count() == topk_search.top_k(frame, frame.limit(0), k).count() == 0


def test_products_of_large_numbers():
    one = np.array([[2 ** 31 + 1, 3]])
    assert topk_search.products(one, one).tolist() == [[(2 ** 31 + 1) ** 2 + 9]]


def test_all_embeddings(spark, data_dir):
    root = f"{data_dir}/odd"
    rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()]
    usable = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    got = {tuple(r) for r in topk_search.best_matches(spark, root).collect()}
    assert got == brute_force([r for r in usable if r[0] % 50 == 0], usable, 5)
