"""The preference model is that of all pairs of labelled documents."""

from __future__ import annotations

import random

import numpy as np

from tablewright.llm import ranking


def test_every_good_document_meets_every_bad_one(spark):
    # Made-up texts; marks and repeats are likelier in the bad ones, but occur in both.
    rng = random.Random(3)
    rows = []
    for i in range(600):
        good = i % 3 > 0
        words = [rng.choice(("lake", "Tree", "## x", "so.", "go go", "a", "longer", "winter")[: 8 if rng.random() < 0.7 else 5 - good]) for _ in range(40)]
        rows.append((i, " ".join(words), int(good)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = ranking.train_ranker(docs.select("doc_id", "text"), docs.select("doc_id", "quality"))

    x, good = np.array([ranking.features(t) for _, t, _ in rows]), np.array([g == 1 for *_, g in rows])
    scale = np.where(x.std(axis=0) > 1e-6, x.std(axis=0), 1)
    gaps = (x[good][:, None] - x[~good][None]).reshape(-1, x.shape[1])
    slope = gaps.T @ (1 / (1 + np.exp(gaps @ model.weights))) / len(gaps) / scale - 1e-3 * model.weights * scale
    assert np.abs(model.weights * scale).max() > 0.1
    assert np.abs(slope).max() < 1e-4
    assert np.isclose(model.line, np.quantile(x @ model.weights, (~good).mean(), method="midpoint"), atol=1e-3)
