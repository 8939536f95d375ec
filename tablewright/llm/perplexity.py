"""Quality rules: text statistics and perplexity bands per language.

A character trigram model with modified Kneser-Ney smoothing is counted over all
distinct texts with Spark. Its n-grams are packed into integers (seven bits a
symbol), so the tables that the executors look up hold at most 128**3 entries,
whatever the size of the corpus. A document's score is the model's surprise in
nats per word: line noise, shouting or symbol litter costs more than prose, and
tables or lists of tiny tokens cost less. Each language gets its own lower and
upper bound around its median, measured over all distinct texts that pass the base
rules. Copies of a text count once, so that many of them do not move the bounds.

Spelling says nothing about the order of words, so a second model, of word pairs (see
``word_order``), sets another upper bound per language: shuffled words exceed it.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.frames import add_columns, bound_batches, lookup, map_text, portions, stage, take, texts
from tablewright.llm.word_order import fit_word_order, known_words, order_figures

BITS = 7
SPACE = 32
BLANKS = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
# Band limits as shares of the median: a constant part and one divided by the root of the word count.
LOW = (0.06, 0.6)
HIGH = (0.15, 1.0)
# The same for the disorder of words, by the root of the number of word pairs.
DISORDER = (0.15, 1.0)


def symbols(batch: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of 7-bit symbols, and where each text starts.

    Two zero symbols open every text. ASCII stands for itself, white space is one
    symbol, and other characters share the 31 codes of the control characters.
    """
    code = np.frombuffer("".join("\0\0" + t for t in batch).encode("utf-32-le"), np.uint32)
    table = np.arange(128, dtype=np.uint8)
    table[1:32] = 31
    table[9:14] = SPACE
    out = np.where(code < 128, table[np.minimum(code, 127)], (1 + code % 31).astype(np.uint8))
    sizes = np.fromiter((len(t) + 2 for t in batch), np.int64, len(batch))
    return out, np.cumsum(sizes) - sizes


def trigrams(symbol: np.ndarray) -> np.ndarray:
    """Packed trigram that ends at each position from the third on."""
    s = symbol.astype(np.int32)
    return (s[:-2] << 2 * BITS) | (s[1:-1] << BITS) | s[2:]


def inside(starts: np.ndarray, total: int) -> np.ndarray:
    """Which trigrams end within a text rather than in the marks before the next one."""
    ok = np.ones(max(total - 2, 0), bool)
    later = starts[1:]
    ok[later - 2] = False
    ok[later - 1] = False
    return ok


@dataclass
class NgramModel:
    """Log probabilities (nats) in arrays sorted by packed n-gram.

    ``back`` holds the log weight that a context leaves to the shorter n-gram.
    """

    tri: np.ndarray
    tri_log: np.ndarray
    pair: np.ndarray
    pair_log: np.ndarray
    context: np.ndarray
    back: np.ndarray
    single_log: np.ndarray
    single_back: np.ndarray

    def score(self, keys: np.ndarray) -> np.ndarray:
        """Log probability of the last symbol of each trigram given the other two."""
        if not len(self.tri):
            return np.full(len(keys), -np.log(1 << BITS), np.float32)
        at = np.minimum(np.searchsorted(self.tri, keys), len(self.tri) - 1)
        out = self.tri_log[at]
        new = np.flatnonzero(self.tri[at] != keys)
        if len(new):
            left, right = keys[new] >> BITS, keys[new] & ((1 << 2 * BITS) - 1)
            c = np.minimum(np.searchsorted(self.context, left), len(self.context) - 1)
            p = np.minimum(np.searchsorted(self.pair, right), len(self.pair) - 1)
            short = np.where(self.pair[p] == right, self.pair_log[p],
                             self.single_back[right >> BITS] + self.single_log[right & 127])
            out[new] = short + np.where(self.context[c] == left, self.back[c], 0)
        return out


def _discounts(counts: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts of 0, 1, 2 and 3 or more."""
    n = [max(int((counts == k).sum()), 1) for k in (1, 2, 3, 4)]
    y = n[0] / (n[0] + 2 * n[1])
    d = [k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3)]
    return np.array([0, *[min(max(x, 0.05), k - 0.05) for k, x in zip((1, 2, 3), d)]])


def _smoothed(keys: np.ndarray, counts: np.ndarray, shorter: np.ndarray) -> tuple:
    """Probabilities of ``keys`` given their contexts, and what each context leaves over."""
    d = _discounts(counts)
    left = keys >> BITS
    cut = d[np.minimum(counts, 3)]
    context, group = np.unique(left, return_inverse=True)
    total = np.bincount(group, counts)
    back = np.bincount(group, cut) / total
    return (counts - cut) / total[group] + back[group] * shorter, context, back


def kneser_ney(tri: np.ndarray, counts: np.ndarray) -> NgramModel:
    """The model from all distinct packed trigrams and their counts."""
    order = np.argsort(tri)
    tri, counts = tri[order].astype(np.int32), counts[order].astype(np.int64)
    mask, size = (1 << 2 * BITS) - 1, 1 << BITS
    pair, pair_n = np.unique(tri & mask, return_counts=True)
    single_n = np.bincount(pair & (size - 1), minlength=size)
    used = single_n.sum() or 1
    single = (np.maximum(single_n - 0.5, 0) + 0.5 * (single_n > 0).sum() / size) / used if len(tri) else np.full(size, 1 / size)
    single = np.maximum(single, 1e-9)
    pair_p, pair_context, pair_back = _smoothed(pair, pair_n, single[pair & (size - 1)])
    single_back = np.ones(size)
    single_back[pair_context] = pair_back
    tri_p, context, back = _smoothed(tri, counts, pair_p[np.searchsorted(pair, tri & mask)])
    log = lambda x: np.log(np.maximum(x, 1e-12)).astype(np.float32)
    return NgramModel(tri, log(tri_p), pair, log(pair_p), context, log(back), log(single), log(single_back))


def weigh_copies(docs: DataFrame, text: str = "text") -> DataFrame:
    """(text, copies): every text with the number of rows that hold the same one."""
    bound_batches(docs.sparkSession)
    source = take(docs, text).toDF("text").withColumn("hash", F.xxhash64("text"))
    repeated = stage(source.groupBy("hash").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1"), "repeated-texts")
    return source.join(repeated, "hash", "left").select("text", F.coalesce("copies", F.lit(1)).alias("copies"))


def count_trigrams(weighted: DataFrame) -> DataFrame:
    """(ngram, n) over all distinct texts; each task sends one row per distinct trigram.

    Each of k equal texts adds a k-th of its counts, so texts need not be brought together.
    """

    def run(batches):
        total = np.zeros(1 << 3 * BITS)
        for batch in batches:
            copies = batch.column(1).to_numpy()
            part_texts, done = texts(batch.column(0)), 0
            for part in portions(part_texts):
                s, starts = symbols(part)
                within = inside(starts, len(s))
                keys = trigrams(s)
                total += np.bincount(keys[within], minlength=len(total))
                ends = [*starts[1:], len(s)]
                for i in np.flatnonzero(copies[done : done + len(part)] > 1):
                    own = keys[starts[i] : ends[i] - 2]
                    np.subtract.at(total, own, 1 - 1 / copies[done + i])
                done += len(part)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen])], names=["ngram", "n"])

    return weighted.mapInArrow(run, "ngram long, n double").groupBy("ngram").agg(F.round(F.sum("n")).cast("long").alias("n"))


def fit_model(weighted: DataFrame) -> NgramModel:
    """Count with Spark and smooth on the driver, which gets at most 128**3 n-grams."""
    counts = count_trigrams(weighted).toArrow()
    return kneser_ney(counts["ngram"].to_numpy(), counts["n"].to_numpy())


def text_figures(text: str) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and words in repeated 3-word windows."""
    raw = text.encode()
    words = raw.split()
    chars = len(text) - (len(raw) - len(raw.translate(None, BLANKS)))
    marks = len(raw) - len(raw.translate(None, SYMBOLS))
    lines = [x for x in raw.split(b"\n") if x.strip()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        counts, end = Counter(windows), 0
        for i, window in enumerate(windows):
            if counts[window] > 1:
                repeated += i + 3 - max(i, end)
                end = i + 3
    return len(words), chars, marks, len(lines) - len(set(lines)), repeated


HASH = "_text_hash"
FIGURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def total_surprise(part: list[str], model: NgramModel) -> np.ndarray:
    """Nats that the model needs for each text."""
    s, starts = symbols(part)
    logs = np.concatenate([model.score(trigrams(s)), np.zeros(2, np.float32)])
    logs[:-2][~inside(starts, len(s))] = 0
    return -np.add.reduceat(logs, starts, dtype=np.float64)


def score_texts(docs: DataFrame, model: NgramModel, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add the text figures, ``base_failed``, ``surprise`` (nats per word; null without words) and a hash of the text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(column: pa.Array) -> dict:
        part = texts(column)
        figures = np.array([text_figures(t) for t in part], np.int64).reshape(-1, 5)
        total = np.concatenate([np.zeros(0), *(total_surprise(x, shared.value) for x in portions(part))])
        words = figures[:, 0]
        out = {name: figures[:, i] for i, name in enumerate(FIGURES)}
        out["surprise"] = pa.array(total / np.maximum(words, 1), mask=words == 0)
        out[HASH] = np.array([xxhash.xxh3_64_intdigest(t.encode()) for t in part], np.uint64).view(np.int64)
        return out

    scored = map_text(docs, text, compute, ", ".join(f"{n} long" for n in FIGURES) + f", surprise double, {HASH} long", keep_text)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return add_columns(scored, {"base_failed": failed})


def disordered_texts(passed: DataFrame, order: DataFrame) -> DataFrame:
    """(key) of the texts in ``passed`` (lang, hash) whose words are in less order than their language's bound allows.

    The key is the exclusive or of the hashes of language and text.
    """
    known = stage(passed.join(order, "hash"), "texts-in-languages")
    usual = known.groupBy("lang").agg(F.percentile_approx("disorder", 0.5, 10000).alias("usual"))
    bound = F.col("usual") * (1 + DISORDER[0] + DISORDER[1] / F.sqrt("n_pairs"))
    return (known.join(usual.withColumnRenamed("lang", "of"), F.col("lang").eqNullSafe(F.col("of"))).where(F.col("disorder") > bound)
            .select(F.xxhash64("lang").bitwiseXOR(F.col("hash")).alias("key")).distinct())


def quality_verdicts(docs: DataFrame, text: str = "text", lang: str = "lang", keep_text: bool = True) -> DataFrame:
    """Add the figures of ``score_texts``, ``in_order`` and ``kept``.

    A document is kept if it passes the base rules, its surprise lies in the band of
    its language and its words are in order. The band goes from ``LOW`` below to
    ``HIGH`` above the median of the language's distinct texts, both as shares of that
    median and wider for short texts, whose mean varies more. ``in_order`` is false
    where word pairs surprise more than ``DISORDER`` above the language's median; it is
    true for texts without pairs of known words and for those that fail the base rules.
    Null and empty texts have no words and fail the base rules; a null language is a
    language of its own. Equal texts of one language get equal verdicts. With
    ``keep_text`` every input column comes back and texts are scored twice (for the
    medians and for the verdict) rather than stored; without, the small figures are
    stored between the two steps.
    """
    weighted = weigh_copies(docs, text)
    scored = score_texts(docs, fit_model(weighted), text, keep_text)
    if not keep_text:
        scored = stage(scored, "quality-scores")
    passed = take(scored, lang, HASH, "surprise", "base_failed").toDF("lang", "hash", "surprise", "failed").where("NOT failed")
    distinct = stage(passed.groupBy("lang", "hash").agg(F.max("surprise").alias("surprise")), "distinct-scores")
    middles = stage(distinct.groupBy("lang").agg(F.percentile_approx("surprise", 0.5, 10000).alias("middle"),
                                                 F.first(F.xxhash64("lang")).alias("_lang_hash")), "quality-bands")
    order = order_figures(weighted, *fit_word_order(weighted, known_words(docs, text)))
    disordered = stage(disordered_texts(distinct.select("lang", "hash"), order).withColumn("_disordered", F.lit(True)), "disordered-texts")
    judged = lookup(scored, lang, middles, "lang")
    judged = add_columns(judged, {"_key": F.col("_lang_hash").bitwiseXOR(F.col(HASH))})
    judged = lookup(judged, "_key", disordered, "key")
    root = F.sqrt(F.greatest("n_words", F.lit(1)))
    usual = (F.col("surprise") / F.col("middle")).between(1 - (LOW[0] + LOW[1] / root), 1 + (HIGH[0] + HIGH[1] / root))
    in_order = F.col("_disordered").isNull() | F.col("base_failed")
    return add_columns(judged, {"in_order": in_order, "kept": ~F.col("base_failed") & F.coalesce(usual, F.lit(True)) & in_order},
                       drop=("middle", HASH, "_lang_hash", "_key", "_disordered"))
