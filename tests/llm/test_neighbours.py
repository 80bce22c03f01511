"""Nearest neighbours against brute force."""

from __future__ import annotations

import numpy as np

from fleetshift.llm import neighbours


def test_answers_equal_brute_force_with_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_VECTORS", 150)  # several cells and parts
    random = np.random.default_rng(2)
    centres = random.standard_normal((12, 16))
    vectors = [(centres[i % 12] + 0.4 * random.standard_normal(16)).tolist() for i in range(900)]
    for i in range(300, 700):  # a third and more are copies
        vectors[i] = vectors[300]
    rows = list(enumerate(vectors))
    odd = [(1000, None), (1050, [0.0] * 16), (1001, [1.0, None] + [0.0] * 14), (1100, [float("nan")] * 16),
           (1002, [1.0]), (None, vectors[0]), (50, vectors[50])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    table = table.selectExpr("*", "'x' node", "'y' cell")
    found: dict[int, list] = {}
    for r in neighbours.nearest_neighbours(table).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert sorted(found) == list(range(0, 900, 50))
    hits = 0
    for query, answers in found.items():
        scores = np.round(unit @ unit[query], 12)
        scores[query] = -2
        expected = np.lexsort((np.arange(900), -scores))[:5].tolist()
        hits += len(set(expected) & {i for i, _ in answers})
        assert all(abs(score - unit[i] @ unit[query]) < 1e-12 for i, score in answers)
        if 300 <= query < 700:
            assert [i for i, _ in answers] == expected
    assert hits >= 0.9 * 5 * len(found)


def test_queries_of_a_cell_are_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_VECTORS", 300)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 20)
    search = neighbours.search

    def bounded(cell, queries, k, ratio):
        assert len(queries) <= 50, "more queries than a block holds"  # blocks are dealt by a hash
        return search(cell, queries, k, ratio)

    monkeypatch.setattr(neighbours, "search", bounded)
    vectors = np.random.default_rng(4).standard_normal((900, 16))
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    found = {(r["query_id"], r["vec_id"]) for r in neighbours.nearest_neighbours(table, every=2).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = unit @ unit.T - 3 * np.eye(900)
    expected = {(q, int(v)) for q in range(0, 900, 2) for v in np.argsort(-scores[q])[:5]}
    assert len(found) == len(expected) and len(found & expected) >= 0.95 * len(expected)


def test_few_or_no_rows(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest_neighbours(empty).count() == 0
    three = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<float>")
    assert [r["vec_id"] for r in neighbours.nearest_neighbours(three).orderBy("rank").collect()] == [2, 1]
