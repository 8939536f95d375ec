"""How well the order of a text's words fits all other texts: a model of word pairs.

Every word that makes up at least one in ``LIMIT`` of all repeated words is known, so there are at most
``LIMIT`` known words, held as a sorted array of hashes. Pairs of neighbouring known words are
counted over all distinct texts; that table grows with the corpus and stays partitioned.

Texts are gathered in blocks, which keep their words as numbers. A block sends each of its pairs once
to the part of the table that counts it, and gets the counts back in the same order. What travels
thus grows in proportion to the texts, however many pairs they share. The pairs of a small
corpus go to every task instead.

Probabilities follow modified Kneser-Ney smoothing. A text's own occurrences are taken off the
counts first; otherwise shuffled words would look usual because the text itself was counted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.frames import portions, stage, take, texts

ID_BITS = 20
LIMIT = 1 << ID_BITS
SEPARATORS = b" \t\n\r\x0b\x0c.,;:!?\"()"
# Words that a block of texts gathers, different words that a task counts together, and numbers that it works on at a time.
GATHERED, COUNTED, SLICE = 1 << 21, 1 << 20, 1 << 18
# Fewest parts of the table of pairs.
PARTS = 15


# A word's hash is a polynomial in ODD whose coefficients are the hashes of its bytes, modulo 2**64.
ODD = 0x9E3779B97F4A7C15
IN_WORD = np.array([b not in SEPARATORS for b in range(256)])
VALUE = np.array([xxhash.xxh3_64_intdigest(bytes([b]).lower()) if b not in SEPARATORS else 0 for b in range(256)], np.uint64)


def word_hashes(part: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Number of the text and hash of every word; A-Z count as a-z, and punctuation separates words like blanks."""
    raw = [t.encode() for t in part]
    symbol = np.frombuffer(b" " + b" ".join(raw) + b" ", np.uint8)
    inside = IN_WORD[symbol]
    edge = np.flatnonzero(inside[1:] != inside[:-1])
    before, last = edge[::2], edge[1::2]
    power = np.full(len(symbol), ODD, np.uint64).cumprod()
    total = (VALUE[symbol] * power).cumsum()
    inverse = np.full(len(symbol), pow(ODD, -1, 1 << 64), np.uint64).cumprod()
    starts = np.cumsum([1, *[len(t) + 1 for t in raw]])
    return np.searchsorted(starts, before + 1, "right") - 1, ((total[last] - total[before]) * inverse[before]).view(np.int64)


def find(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Position of each key in ``sorted_keys``, or -1."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[at] == keys, at, -1)


def distinct_pairs(text: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of neighbouring words of a text, leaving out negative ids: number of the text, packed pair, occurrences in it."""
    near = (ids[:-1] >= 0) & (ids[1:] >= 0) & (text[:-1] == text[1:])
    code, own = np.unique((text[:-1] << 2 * ID_BITS | ids[:-1] << ID_BITS | ids[1:])[near], return_counts=True)
    return code >> 2 * ID_BITS, code & (1 << 2 * ID_BITS) - 1, own


def distinct_texts(batch: pa.RecordBatch) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The different texts of a batch of (text, copies), their hashes, and the share of its copies that the batch holds."""
    part = texts(batch.column(0))
    hashes, at, held = np.unique(np.array([xxhash.xxh3_64_intdigest(t.encode()) for t in part], np.uint64).view(np.int64),
                                 return_index=True, return_counts=True)
    return [part[i] for i in at], hashes, held / batch.column(1).to_numpy()[at]


def packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers by significance of their bytes, so that leading zeros lie together, and compressed."""
    return pa.compress(numbers.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, size: int, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, 8 * size, "zstd", asbytes=True), np.uint8).reshape(8, -1).T.copy().view(kind).ravel()


@dataclass
class WordOrder:
    """Known words, what each word adds to a pair's probability, and the repeated pairs of a small corpus.

    Otherwise ``parts`` is the number of parts that the table of pairs has.
    """

    words: np.ndarray
    total: np.ndarray
    left_over: np.ndarray
    follows: np.ndarray
    discount: np.ndarray
    pair: np.ndarray
    pair_n: np.ndarray
    parts: int

    def unseen(self, pair: np.ndarray) -> np.ndarray:
        """Probability of the second word if no other text has the pair."""
        return self.left_over[pair >> ID_BITS] * self.follows[pair & LIMIT - 1]

    def lift(self, pair: np.ndarray) -> np.ndarray:
        """What one counted occurrence adds to the probability, as a multiple of ``unseen``."""
        return 1 / (self.total[pair >> ID_BITS] * self.unseen(pair))

    def counted(self, pair: np.ndarray) -> np.ndarray:
        """Occurrences of each pair in all texts; 0 for pairs that the model does not hold."""
        at = find(self.pair, pair)
        return np.where(at >= 0, self.pair_n[at], 0) if len(self.pair) else np.zeros(len(pair), np.int64)

    def surprise(self, pair: np.ndarray, own: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Nats for the second word of each pair, which occurs ``n`` times in all texts and ``own`` times in this one."""
        others = np.maximum(n - own, 0)
        return -np.log(self.unseen(pair)) - np.log1p((others - self.discount[np.minimum(others, 3)]) * self.lift(pair))


def discounts(counts: dict[int, int]) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts of 0, 1, 2 and 3 or more, from how many pairs have each count."""
    n = [max(counts.get(k, 0), 1) for k in (1, 2, 3, 4)]
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0, *[min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.05), k - 0.05) for k in (1, 2, 3)]])


def known_words(docs: DataFrame, text: str, limit: int = LIMIT) -> np.ndarray:
    """Sorted hashes of the words that make up one in ``limit`` or more of all words that occur twice."""

    def merged(held):
        words, counts = (np.concatenate(x) for x in zip(*held))
        word, group = np.unique(words, return_inverse=True)
        return word, np.bincount(group, counts, len(word)).astype(np.int64)

    def run(batches):
        held = []
        for batch in batches:
            for part in portions(texts(batch.column(0))):
                held.append(np.unique(word_hashes(part)[1], return_counts=True))
                if sum(len(word) for word, _ in held) >= COUNTED:
                    held = [merged(held)]
                    if len(held[0][0]) >= COUNTED // 2:
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in held.pop()], names=["word", "n"])
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in merged(held)], names=["word", "n"])

    counts = stage(take(docs, text).mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).where("n >= 2"), "word-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    return np.sort(counts.where(F.col("n") >= max(2, total / limit)).select("word").toArrow()["word"].to_numpy())


def count_pairs(weighted: DataFrame, words: np.ndarray) -> DataFrame:
    """(pair, n) over all distinct texts from (text, copies); each of k copies adds a k-th. A row for each pair suits small tables."""
    shared = weighted.sparkSession.sparkContext.broadcast(words)

    def run(batches):
        for batch in batches:
            part, _, share = distinct_texts(batch)
            text, word = word_hashes(part)
            text, pair, own = distinct_pairs(text, find(shared.value, word))
            yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(own * share[text])], names=["pair", "n"])

    return weighted.mapInArrow(run, "pair long, n double").groupBy("pair").agg(F.round(F.sum("n")).cast("long").alias("n"))


def number_words(weighted: DataFrame, words: np.ndarray) -> DataFrame:
    """Blocks of texts from (text, copies): (block, hashes, shares, size, words).

    ``words`` holds ``size`` packed numbers. Known words count from 2, 1 is any other word, and 0 ends a text.
    """
    shared = weighted.sparkSession.sparkContext.broadcast(words)
    schema = "block long, hashes array<long>, shares array<double>, size long, words binary"

    def run(batches):
        block, held = TaskContext.get().partitionId() << 32, []

        def gathered():
            hashes, shares, numbers = (np.concatenate(x) for x in zip(*held))
            return pa.RecordBatch.from_arrays([pa.array([block]), pa.array([hashes]), pa.array([shares]), pa.array([len(numbers)]),
                                               pa.array([packed(numbers.astype(np.int64))])], names=["block", "hashes", "shares", "size", "words"])

        for batch in batches:
            part, hashes, share = distinct_texts(batch)
            text, word = word_hashes(part)
            ends = np.searchsorted(text, np.arange(len(part)), "right")
            held.append((hashes, share, np.insert(find(shared.value, word).astype(np.int32) + 2, ends, 0)))
            if sum(len(numbers) for *_, numbers in held) >= GATHERED:
                yield gathered()
                block, held = block + 1, []
        if held:
            yield gathered()

    return weighted.mapInArrow(run, schema)


def block_pairs(size: int, words: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``distinct_pairs`` of a block's texts, sought in a few texts at a time."""
    numbers = unpacked(words, size)
    ends = np.flatnonzero(numbers == 0) + 1
    edges = [0, *np.unique([*ends[np.searchsorted(ends, np.arange(SLICE, size, SLICE))], size])]
    found = []
    for a, b in zip(edges, edges[1:]):
        text, pair, own = distinct_pairs(np.cumsum(numbers[a:b] == 0), numbers[a:b] - 2)
        found.append(((text + np.searchsorted(ends, a, "right")).astype(np.int32), pair, own.astype(np.int32)))
    return tuple(np.concatenate(x) for x in zip(*found))


def block_counts(shares: list[float], size: int, words: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The different pairs of a block, sorted, and the occurrences of each."""
    text, pair, own = block_pairs(size, words)
    n = own * np.array(shares)[text]
    del text, own
    order = np.argsort(pair)
    pair, n = pair[order], n[order]
    first = np.flatnonzero(np.diff(pair, prepend=-1))
    return pair[first], np.add.reduceat(n, first)


def by_part(pair: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of sorted pairs by the part of the table that counts them, and where each part starts and ends."""
    part = pair % parts
    order = np.argsort(part, kind="stable")
    return order, np.searchsorted(part[order], np.arange(parts + 1))


def send_pairs(blocks: DataFrame, parts: int) -> DataFrame:
    """(part, block, size, steps, n): each pair of a block once, and its occurrences in the block.

    The pairs of a part have the same remainder by ``parts``; the steps are those between their quotients.
    """

    def run(batches):
        for batch in batches:
            for block, shares, size, words in zip(*[c.to_pylist() for c in batch.columns]):
                pair, n = block_counts(shares, size, words)
                order, edge = by_part(pair, parts)
                for i, (a, b) in enumerate(zip(edge, edge[1:])):
                    if a < b:
                        row = i, block, b - a, packed(np.diff(pair[order[a:b]] // parts, prepend=0)), packed(n[order[a:b]])
                        yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, (pa.int64(),) * 3 + (pa.binary(),) * 2)],
                                                         names=["part", "block", "size", "steps", "n"])

    return blocks.select("block", "shares", "size", "words").mapInArrow(run, "part long, block long, size long, steps binary, n binary")


# How many pairs start with a word, by their occurrences (the last: any number), their occurrences together, and how many end with it.
WORD_FIGURES = ("once", "twice", "thrice", "four", "starts", "total", "ends")


def count_part(rows: pa.Table, parts: int) -> pa.Table:
    """Counts of all pairs in one part: for each block in the order in which it sent them, and summed up by word."""
    part, block, size, steps, n = (c.to_pylist() for c in rows.columns)
    pair, at = np.unique(np.concatenate([np.cumsum(unpacked(x, k)) * parts + part[0] for x, k in zip(steps, size)]), return_inverse=True)
    n = np.rint(np.bincount(at, np.concatenate([unpacked(x, k, np.float64) for x, k in zip(n, size)]))).astype(np.int64)
    replies = pa.table({"part": part, "block": block, "counts": [packed(n[x]) for x in np.split(at, np.cumsum(size)[:-1])]})
    first, second = pair >> ID_BITS, pair & LIMIT - 1
    figures = [np.bincount(first[n == k], minlength=LIMIT) for k in (1, 2, 3, 4)]
    figures += [np.bincount(first, minlength=LIMIT), np.bincount(first, n, LIMIT).astype(np.int64), np.bincount(second, minlength=LIMIT)]
    used = np.flatnonzero(figures[4] + figures[6])
    sums = pa.table({"word": used} | {name: x[used] for name, x in zip(WORD_FIGURES, figures)})
    return pa.concat_tables([replies, sums], promote_options="default")


def fit_word_order(weighted: DataFrame, words: np.ndarray, limit: int = LIMIT) -> tuple[WordOrder, DataFrame]:
    """The model that every task gets, and the blocks of texts with the counts of their pairs.

    If all texts have at most ``limit`` words, the model holds the pairs itself and there are no such blocks.
    """
    blocks = stage(number_words(weighted, words), "numbered-words")
    size = blocks.agg(F.sum("size")).first()[0] or 0
    parts = max(PARTS, size // GATHERED) | 1
    counted = stage(send_pairs(blocks, parts).groupBy("part").applyInArrow(
        lambda rows: count_part(rows, parts), "part long, block long, counts binary, word long, " + ", ".join(f"{c} long" for c in WORD_FIGURES)), "pair-counts")
    table = counted.where("word IS NOT NULL").groupBy("word").agg(*[F.sum(c).alias(c) for c in WORD_FIGURES]).toArrow()
    figure = {c: np.zeros(len(words)) for c in WORD_FIGURES}
    for c in WORD_FIGURES:
        figure[c][table["word"].to_numpy()] = table[c].to_numpy()
    cut = discounts({k: int(figure[c].sum()) for k, c in enumerate(WORD_FIGURES[:4], 1)})
    left = cut[1] * figure["once"] + cut[2] * figure["twice"] + cut[3] * (figure["starts"] - figure["once"] - figure["twice"])
    total, follows, small = figure["total"], figure["ends"] + 0.5, size <= limit
    pairs = count_pairs(weighted, words).where(F.lit(small) & (F.col("n") >= 2)).toArrow().sort_by("pair")
    model = WordOrder(words, np.maximum(total, 1), np.where(total > 0, left / np.maximum(total, 1), 1), follows / max(follows.sum(), 1), cut,
                      pairs["pair"].to_numpy(), pairs["n"].to_numpy(), 0 if small else parts)
    replies = counted.where("block IS NOT NULL").groupBy("block").agg(F.collect_list(F.struct("part", "counts")).alias("replies"))
    return model, blocks.join(replies, "block").where(F.lit(not small))


def order_figures(weighted: DataFrame, model: WordOrder, blocks: DataFrame) -> DataFrame:
    """(hash, n_pairs, disorder) of every distinct text that has pairs of known words.

    ``disorder`` is the surprise at words given the word before, divided by the surprise at the
    same words alone: below 1 where the order is usual, and 1 or more where it tells nothing.
    """
    shared = weighted.sparkSession.sparkContext.broadcast(model)

    def sums(hashes, share, text, pair, own, n):
        m = shared.value
        add = lambda values: share * np.bincount(text, values, len(hashes))
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (hashes, add(own), add(own * m.surprise(pair, own, n)), add(-own * np.log(m.follows[pair & LIMIT - 1])))],
                                          names=["hash", "n_pairs", "spent", "alone"])

    def of_texts(batches):
        for batch in batches:
            part, hashes, share = distinct_texts(batch)
            text, word = word_hashes(part)
            text, pair, own = distinct_pairs(text, find(shared.value.words, word))
            yield sums(hashes, share, text, pair, own, shared.value.counted(pair))

    def of_blocks(batches):
        for batch in batches:
            for hashes, shares, size, words, replies in zip(*[c.to_pylist() for c in batch.columns]):
                text, pair, own = block_pairs(size, words)
                sent, at = np.unique(pair, return_inverse=True)
                order, edge = by_part(sent, shared.value.parts)
                n = np.zeros(len(sent), np.int64)
                for reply in replies:
                    a, b = edge[reply["part"]], edge[reply["part"] + 1]
                    n[order[a:b]] = unpacked(reply["counts"], b - a)
                for a in range(0, len(pair), SLICE):
                    some = slice(a, a + SLICE)
                    low, high = text[some][0], text[some][-1] + 1
                    yield sums(np.array(hashes[low:high]), np.array(shares[low:high]), text[some] - low, pair[some], own[some], n[at[some]])

    schema = "hash long, n_pairs double, spent double, alone double"
    parts = (blocks.select("hashes", "shares", "size", "words", "replies").mapInArrow(of_blocks, schema) if model.parts
             else weighted.mapInArrow(of_texts, schema))
    figures = parts.groupBy("hash").agg(*[F.sum(c).alias(c) for c in ("n_pairs", "spent", "alone")])
    return figures.where("n_pairs > 0.5 AND alone > 0").select("hash", "n_pairs", (F.col("spent") / F.col("alone")).alias("disorder"))
