"""Main text of web pages by a linear-chain conditional random field.

A page is a sequence of leaf blocks. Each block has features of its tags, the
class names above it and its text; the label of a block also depends on the one
before it. Weights are trained on labelled pages, and the most likely labels of a
page are decoded with the Viterbi algorithm.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablewright.llm.frames import map_text, texts
from tablewright.llm.labelled_pages import labelled_pages
from tablewright.llm.page_blocks import NAMES, features, read_blocks

TRAINING_PAGES = 250


@dataclass
class ChainModel:
    """Log weights: ``block`` by feature and ``step`` by label before and label; label 1 is article."""

    block: np.ndarray
    bias: float
    step: np.ndarray

    def decode(self, rows: list[list[int]]) -> list[bool]:
        """The most likely labels of a page."""
        score, came = [0.0, 0.0], []
        (s00, s01), (s10, s11) = self.step.tolist()
        for i, row in enumerate(rows):
            here = self.bias + float(self.block[row].sum())
            if i == 0:
                score = [0.0, here]
                continue
            to0 = (score[0] + s00, score[1] + s10)
            to1 = (score[0] + s01, score[1] + s11)
            came.append((to0[1] > to0[0], to1[1] > to1[0]))
            score = [max(to0), max(to1) + here]
        label = score[1] > score[0]
        path = [label] if rows else []
        for back in reversed(came):
            label = back[label]
            path.append(label)
        return path[::-1]


def train_chain(pages: list[tuple[list[list[int]], list[int]]], rounds: int = 200, rate: float = 0.1, ridge: float = 1e-4) -> ChainModel:
    """Maximise the likelihood of labelled sequences (feature numbers and labels) by gradient steps.

    All pages run through the forward and backward recursions together, padded to
    the longest.
    """
    pages = [p for p in pages if p[0]]
    size, longest = len(pages), max(len(rows) for rows, _ in pages)
    x = np.zeros((size, longest, len(NAMES) + 1))
    y, real = np.zeros((size, longest), int), np.zeros((size, longest), bool)
    for i, (rows, labels) in enumerate(pages):
        for j, row in enumerate(rows):
            x[i, j, row] = 1
        x[i, : len(rows), -1] = 1
        y[i, : len(rows)], real[i, : len(rows)] = labels, True
    both = real[:, 1:]
    seen_steps = np.array([[(both & (y[:, :-1] == a) & (y[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    weights, step = np.zeros(x.shape[2]), np.zeros((2, 2))
    moment, square = np.zeros(len(weights) + 4), np.zeros(len(weights) + 4)
    for turn in range(1, rounds + 1):
        score = np.stack([np.zeros((size, longest)), x @ weights], axis=2)
        ahead, behind = np.zeros_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0]
        for t in range(1, longest):
            moved = np.logaddexp.reduce(ahead[:, t - 1, :, None] + step, axis=1) + score[:, t]
            ahead[:, t] = np.where(real[:, t, None], moved, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            moved = np.logaddexp.reduce(step + (score[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
            behind[:, t] = np.where(real[:, t + 1, None], moved, 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        chance = np.exp(ahead[:, :, 1] + behind[:, :, 1] - total[:, None]) * real
        pair = np.exp(ahead[:, :-1, :, None] + step + (score + behind)[:, 1:, None, :] - total[:, None, None, None])
        slope = np.concatenate([np.einsum("ij,ijk->k", y * real - chance, x), (seen_steps - (pair * both[:, :, None, None]).sum((0, 1))).ravel()])
        slope = slope / size - ridge * np.concatenate([weights, step.ravel()])
        moment, square = 0.9 * moment + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = rate * (moment / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
        weights, step = weights + move[:-4], step + move[-4:].reshape(2, 2)
    return ChainModel(weights[:-1], float(weights[-1]), step)


def as_sequence(page: str) -> tuple[list[list[int]], list[int]]:
    """Features and labels of a page with ``data-label`` marks."""
    blocks = read_blocks(page)
    return [features(b) for b in blocks], [int(above.label == "keep") for _, _, above in blocks]


@cache
def default_model() -> ChainModel:
    """The model trained on the built-in labelled pages."""
    return train_chain([as_sequence(page) for page in labelled_pages(TRAINING_PAGES)])


def main_blocks(html: str, model: ChainModel) -> list[str]:
    """Article blocks of a page in order, white space within each made single."""
    blocks = read_blocks(html)
    return [block[0] for block, kept in zip(blocks, model.decode([features(b) for b in blocks])) if kept]


def extract_main_text(pages: DataFrame, html: str = "html", model: ChainModel | None = None, keep_html: bool = True) -> DataFrame:
    """Add main_blocks (array of strings).

    Null and empty pages, and pages without article text, have no blocks. Broken
    markup is read as far as it goes; nothing is cut from long pages, and equal
    pages give equal blocks.
    """
    chain = model or default_model()

    def compute(column: pa.Array) -> dict:
        return {"main_blocks": [main_blocks(page, chain) for page in texts(column)]}

    return map_text(pages, html, compute, "main_blocks array<string>", keep_html)
