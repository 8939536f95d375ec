"""Exact vector search against all products."""

from __future__ import annotations

import numpy as np
import pytest

from tablewright.llm import top_products


def expected(rows: list[tuple], k: int) -> list[tuple]:
    found = []
    for i, (query, vector, wanted) in enumerate(rows):
        if wanted:
            scores = [(-int(np.dot(vector, other)), key) for j, (key, other, _) in enumerate(rows) if j != i]
            found += [(query, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("held", [64, 4096])
def test_best_products_equal_brute_force(spark, monkeypatch, held):
    monkeypatch.setattr(top_products, "FEWEST", held)
    monkeypatch.setattr(top_products, "MOST", held)
    monkeypatch.setattr(top_products, "QUERIES", 20)
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(6, 8))
    spread = (centres[draw.integers(0, 6, 500)] + 0.05 * draw.normal(size=(500, 8))) * draw.lognormal(3, 1, (500, 1))
    rows = [(i, np.floor(v).astype(int).tolist(), i % 9 == 0) for i, v in enumerate(spread)]
    # Many equal vectors, also among the queries, and zero vectors.
    rows += [(1000 + i, rows[0][1], i % 50 == 0) for i in range(200)] + [(2000 + i, [0] * 8, i == 0) for i in range(20)]
    odd = [(5000, None, True), (5001, [1, None], True), (None, [1] * 8, True)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, vector array<long>, wanted boolean, score string")
    assert sorted(map(tuple, top_products.top_products(vectors, k=5).collect())) == expected(rows, 5)


def test_few_or_no_vectors(spark):
    vectors = spark.createDataFrame([(1, [2, 1], True), (2, [1], True), (2, [1], False)], "vec_id long, vector array<long>, wanted boolean")
    assert sorted(map(tuple, top_products.top_products(vectors).collect())) == [(1, 1, 2, 2), (1, 2, 2, 2), (2, 1, 1, 2), (2, 2, 2, 1)]
    assert top_products.top_products(vectors.limit(0)).count() == 0


def test_bands_hold_every_direction_within_the_cosine():
    draw = np.random.default_rng(2)
    units = draw.normal(size=(2000, 5))
    units /= np.linalg.norm(units, axis=1)[:, None]
    for cosine in (0.3, 0.9):
        low, high = top_products.bands(units[:50], np.full(50, cosine))
        close = units[:50] @ units.T >= cosine
        inside = ((units[None] >= low[:, None]) & (units[None] <= high[:, None])).all(axis=2)
        assert (inside | ~close).all()
