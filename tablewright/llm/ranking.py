"""Quality classifier learnt from preference pairs (Bradley-Terry).

Each document marked good forms a pair with each one marked bad. The model is a
linear score whose difference within a pair gives the odds that the good one wins,
so it is fitted by logistic loss on feature differences. The pairs are never listed:
a pair's odds depend on two scores only, so Spark sums up the features of documents
with nearly equal scores, and the loss over all pairs follows from those sums. A
quantile of the scores of all labelled documents, the share of bad ones among them,
is the decision line.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.frames import map_text, stage, take, texts
from tablewright.llm.perplexity import text_figures

# Scores within 1/STEPS count as equal while the model is fitted, and within 1/FINE_STEPS for the decision line.
STEPS = 16
FINE_STEPS = 4096
# Beyond this distance from the mean score, scores are no longer told apart.
FARTHEST = 50

UPPER = bytes(range(65, 91)) + b"!"
CLOSERS = re.compile(rb"[.!?;:]\s")
# Words of nothing but punctuation, and words that end in two or more marks of it.
MARKS = re.compile(rb"(?<!\S)[!-/:-@\[-`{-~]+(?!\S)")
ENDINGS = re.compile(rb"(?<![!-/:-@\[-`{-~])[!-/:-@\[-`{-~]{2,}(?!\S)")
FEATURES = ("symbols", "shouting", "repeated_words", "repeated_lines", "stutter", "marks", "endings", "variety",
            "word_length", "long_text", "sentences")


def features(text: str) -> list[float]:
    """Shares and rates of a text, all within a few units; zeros for an empty one."""
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat = text_figures(text)
    if not n_words:
        return [0.0] * len(FEATURES)
    raw = text.encode()
    words = raw.split()
    shouting = len(raw) - len(raw.translate(None, UPPER))
    stutter = sum(map(bytes.__eq__, words, words[1:]))
    marks, endings = len(MARKS.findall(raw)), len(ENDINGS.findall(raw))
    return [min(n_symbols / n_words, 4.0), shouting / len(raw), n_repeat / n_words, n_dup_lines / (1 + raw.count(b"\n")),
            stutter / n_words, marks / n_words, endings / n_words, len(set(words)) / n_words ** 0.8,
            min(word_chars / n_words, 20.0) / 10, np.log10(n_words) / 4, min(len(CLOSERS.findall(raw)) / n_words, 1.0)]


@dataclass
class PairwiseModel:
    weights: np.ndarray
    line: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Between 0 and 1; 0.5 lies at the decision line."""
        return 1 / (1 + np.exp(np.clip(self.line - rows @ self.weights, -50, 50)))


def score_sums(known: DataFrame, weights: np.ndarray, middle: float) -> tuple[np.ndarray, np.ndarray]:
    """Sums over the good and over the bad rows of ``known`` (good, x), one matrix for each step of the score from ``middle``.

    A matrix sums up the products of (1, x) with itself: the number of rows, their features and the products of these.
    """
    size = len(weights) + 1
    left, right = np.triu_indices(size)
    names = [f"s{i}" for i in range(len(left))]

    def run(batches):
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(-1, size - 1)
            step = np.floor(np.clip(x @ weights - middle, -FARTHEST, FARTHEST) * STEPS).astype(np.int64)
            group, at = np.unique(2 * step + batch.column(0).to_numpy(zero_copy_only=False), return_inverse=True)
            row = np.column_stack([np.ones(len(x)), x])
            sums = [np.bincount(at, row[:, i] * row[:, j], len(group)) for i, j in zip(left, right)]
            yield pa.RecordBatch.from_arrays([pa.array(group), *map(pa.array, sums)], names=["part", *names])

    found = known.mapInArrow(run, "part long, " + ", ".join(f"{n} double" for n in names))
    found = found.groupBy("part").agg(*[F.sum(n).alias(n) for n in names]).toArrow().sort_by("part")
    out = np.zeros((found.num_rows, size, size))
    out[:, left, right] = out[:, right, left] = np.column_stack([found[n].to_numpy() for n in names])
    good = found["part"].to_numpy() % 2 == 1
    return out[good], out[~good]


def decision_line(known: DataFrame, weights: np.ndarray, middle: float) -> float:
    """The score between as many of the lowest documents as there are bad ones and the others."""

    def run(batches):
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(-1, len(weights))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(x @ weights)], names=["good", "score"])

    step = F.floor(F.greatest(F.least(F.col("score") - middle, F.lit(float(FARTHEST))), F.lit(float(-FARTHEST))) * FINE_STEPS)
    steps = known.mapInArrow(run, "good boolean, score double").groupBy(step.alias("step")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~F.col("good")).alias("bad"), F.min("score").alias("low"), F.max("score").alias("high"))
    steps = steps.toArrow().sort_by("step")
    last, bad = np.cumsum(steps["n"].to_numpy()), steps["bad"].to_numpy().sum()
    ranks = np.column_stack([last - steps["n"].to_numpy() + 1, last]).ravel()
    return float(np.interp([bad, bad + 1], ranks, np.column_stack([steps["low"].to_numpy(), steps["high"].to_numpy()]).ravel()).mean())


def fit_pairs(known: DataFrame, ridge: float = 1e-3) -> PairwiseModel:
    """Newton's method on the logistic loss of good minus bad features, over all pairs in ``known`` (good, x).

    Without labels of both kinds there is no pair, and every text scores 0.5.
    """
    weights, mean, scale = np.zeros(len(FEATURES)), np.zeros(len(FEATURES)), None
    for _ in range(30):
        good, bad = score_sums(known, weights, float(mean @ weights))
        if not len(good) or not len(bad):
            return PairwiseModel(np.zeros(len(FEATURES)), 0.0)
        if scale is None:
            total = good.sum(axis=0) + bad.sum(axis=0)
            mean = total[0, 1:] / total[0, 0]
            spread = total.diagonal()[1:] / total[0, 0] - mean ** 2
            scale = np.where(spread > 1e-12, np.sqrt(np.maximum(spread, 1e-12)), 1)
        n_good, n_bad, x_good, x_bad = good[:, 0, 0], bad[:, 0, 0], good[:, 0, 1:], bad[:, 0, 1:]
        gaps = (x_good @ weights / n_good)[:, None] - x_bad @ weights / n_bad
        lost = 1 / (1 + np.exp(np.clip(gaps, -50, 50)))
        near, pairs = lost * (1 - lost), n_good.sum() * n_bad.sum()
        mixed = x_good.T @ near @ x_bad
        squares = np.tensordot(near @ n_bad, good[:, 1:, 1:], 1) + np.tensordot(n_good @ near, bad[:, 1:, 1:], 1)
        curve = squares - mixed - mixed.T
        # Scores within a step differ a little, and the features with them.
        within = squares - (x_good.T * (near @ n_bad / n_good)) @ x_good - (x_bad.T * (n_good @ near / n_bad)) @ x_bad
        slope = x_good.T @ (lost @ n_bad) - x_bad.T @ (n_good @ lost) - within @ weights
        slope = slope / pairs / scale - ridge * weights * scale
        step = np.linalg.solve(curve / pairs / np.outer(scale, scale) + ridge * np.eye(len(weights)), slope)
        weights = weights + step / scale
        if np.abs(step).max() < 1e-3:
            break
    weights = weights.astype(np.float32).astype(float)  # the same model whatever order the sums are added in
    return PairwiseModel(weights, decision_line(known, weights, float(mean @ weights)))


def train_ranker(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> PairwiseModel:
    """Fit on every labelled document; only features are joined with the labels, not texts."""
    marks = take(labels, key, label).toDF("key", "good").where("key IS NOT NULL AND good IS NOT NULL").distinct()
    rows = map_text(take(docs, key, text).toDF("key", "text"), "text", lambda column: {"x": [features(t) for t in texts(column)]},
                    "x array<double>", keep_text=False)
    return fit_pairs(stage(rows.join(marks, "key").select((F.col("good") == 1).alias("good"), "x"), "labelled-features"))


def rank_documents(docs: DataFrame, model: PairwiseModel, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    The score depends on the text alone, so equal texts score alike; null and
    empty texts share the score of a text without any feature.
    """

    def compute(column: pa.Array) -> dict:
        part = texts(column)
        score = model.score(np.array([features(t) for t in part]).reshape(-1, len(FEATURES)))
        return {"score": score, "predicted": (score >= 0.5).astype(np.int32)}

    return map_text(docs, text, compute, "score double, predicted int", keep_text)
