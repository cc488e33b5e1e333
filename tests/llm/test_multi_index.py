"""The multi-index against distances to all vectors, on random vectors made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from authtrail.llm import multi_index as mi

SCHEMA = "vec_id long, vector array<float>, first string, rank int"


def _all_distances(ids, vectors, query, k):
    """(id, distance) of the k ids nearest to a query's id; an id's nearest row counts."""
    found = {}
    for own in vectors[ids == query]:
        for i, d in zip(ids.tolist(), np.sqrt(((vectors - own) ** 2).sum(axis=1))):
            if i != query:
                found[i] = min(d, found.get(i, np.inf))
    return sorted(found.items(), key=lambda x: (x[1], x[0]))[:k]


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(20, 12))
    found = (centres[draw.integers(0, 20, 3000)] + draw.normal(size=(3000, 12)) * 0.4).astype(np.float32)
    found[100:900] = found[100]  # a group of copies beyond the size of a block
    return found


def test_recall_and_exact_distances(spark, vectors, monkeypatch):
    monkeypatch.setattr(mi, "BLOCK_ROWS", 256)
    rows = [(k, v.tolist(), "clash", 0) for k, v in enumerate(vectors)]
    odd = [(None, [1.0] * 12), (5000, None), (5001, [0.0] * 12), (5002, [float("nan")] * 12), (5003, [None] * 12), (5004, [float("inf")] * 12), (5005, [])]
    index = mi.build_index(spark.createDataFrame(rows + [(*r, "clash", 0) for r in odd], SCHEMA).repartition(3))
    assert index.sizes.sum() == len(vectors)
    is_query, ids, hits = F.col("vec_id") % 50 == 0, np.arange(len(vectors)), 0
    found = {}
    for query, rank, vec_id, score in mi.search_index(index, is_query).orderBy("query_id", "rank").collect():
        found.setdefault(query, []).append((vec_id, score))
        assert rank == len(found[query])
    assert set(found) == set(range(0, len(vectors), 50))
    for query, best in found.items():
        true = _all_distances(ids, vectors.astype(float), query, 10)
        assert len(best) == 10 and best == sorted(best, key=lambda x: (x[1], x[0]))
        assert np.allclose([d for _, d in best], [np.linalg.norm(vectors[query].astype(float) - vectors[i]) for i, _ in best], rtol=1e-12, atol=0)
        hits += len({i for i, _ in best} & {i for i, _ in true})
    assert hits >= 0.9 * 10 * len(found)
    assert mi.vectors_to_visit(index, is_query) < len(vectors)


def test_few_repeated_and_missing_rows(spark):
    rows = [(0, [1.0, 2.0, 3.0]), (0, [1.0, 2.0, 3.0]), (1, [1.0, 2.0]), (2, [1.0, 2.0, 4.0]), (2, [9.0, 2.0, 4.0]), (3, [1.0, 2.0, 4.0])]
    index = mi.build_index(spark.createDataFrame(rows, "vec_id long, vector array<double>"))
    assert [tuple(r) for r in mi.search_index(index, F.col("vec_id") == 0).orderBy("rank").collect()] == [(0, 1, 2, 1.0), (0, 2, 3, 1.0), (0, 3, 1, 3.0)]
    assert mi.search_index(index, F.col("vec_id") == 77).count() == 0
    assert mi.build_index(spark.createDataFrame([], "vec_id long, vector array<double>")) is None


def test_cells_come_in_order_of_summed_distance():
    draw = np.random.default_rng(1)
    first, second = draw.random(9), draw.random(7)
    sizes = draw.integers(0, 3, (9, 7))
    cells = mi.visited_cells(first, second, sizes, int(sizes.sum()))
    sums = [first[i] + second[j] for i, j in cells]
    assert sums == sorted(sums) and len(cells) == len(set(cells)) == np.count_nonzero(sizes)
    some = mi.visited_cells(first, second, sizes, 10)
    assert some == cells[:len(some)] and sum(sizes[c] for c in some) >= 10 > sum(sizes[c] for c in some[:-1])
