"""The word-pair model on texts made up for the tests: exact counts, one result for any division of the model, shuffled words."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm import perplexity, word_order


def made_up_texts(n: int, seed: int) -> list[str]:
    """Texts in which every word has three usual followers among 300 words."""
    rng = random.Random(seed)
    names = ["".join(rng.choice("bdfklmnprst") + rng.choice("aeiou") for _ in range(3)) for _ in range(300)]
    after = [[rng.randrange(300) for _ in range(3)] for _ in range(300)]
    out = []
    for _ in range(n):
        at, words = rng.randrange(300), []
        for _ in range(rng.randrange(150, 250)):
            words.append(names[at])
            at = rng.choice(after[at]) if rng.random() < 0.9 else rng.randrange(300)
        out.append(" ".join(words))
    return out


def shuffled(text: str, seed: int) -> str:
    words = text.split()
    random.Random(seed).shuffle(words)
    return " ".join(words)


@pytest.fixture(scope="module")
def prose(spark):
    plain = made_up_texts(400, 1)
    rows = [(i, shuffled(t, i) if i % 20 == 0 else t, "xx") for i, t in enumerate(plain)]
    rows += [(1000 + i, plain[1], "xx") for i in range(200)] + [(2000, None, "xx"), (2001, "", None), (2002, "one", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_words_are_told_apart_like_strings():
    part = ["The cat, (the) CAT!", "", "naïve Übung don't\tstop", "the", " . "]
    text, word = word_order.word_hashes(part)
    plain = ["the", "cat", "the", "cat", "naïve", "Übung", "don't", "stop", "the"]
    assert text.tolist() == [0, 0, 0, 0, 2, 2, 2, 2, 3]
    assert [[a == b for b in word] for a in word] == [[a == b for b in plain] for a in plain]


def test_pairs_are_counted_once_per_distinct_text(spark, prose):
    weighted = perplexity.weigh_copies(prose)
    words = word_order.known_words(prose, "text")
    got = {r["pair"]: r["n"] for r in word_order.count_pairs(weighted, words).collect()}
    code = lambda w: int(word_order.find(words, word_order.word_hashes([w])[1])[0])
    want = Counter()
    for text in {r["text"] for r in prose.collect()} - {None}:
        ids = [code(w) for w in text.split()]
        want.update((a << word_order.ID_BITS) | b for a, b in zip(ids, ids[1:]) if a >= 0 and b >= 0)
    assert got == dict(want)


def test_joined_pairs_score_like_those_sent_to_tasks(spark, prose):
    weighted = perplexity.weigh_copies(prose)
    words = word_order.known_words(prose, "text")
    figures = []
    for limit in (word_order.LIMIT, 300):
        model, rare = word_order.fit_word_order(weighted, words, limit)
        assert (rare.count() > 0) == (limit == 300)
        figures.append({r["hash"]: (r["n_pairs"], r["disorder"]) for r in word_order.order_figures(weighted, model, rare).collect()})
    assert figures[0].keys() == figures[1].keys() and len(figures[0]) >= 400
    assert np.allclose([figures[0][k] for k in figures[0]], [figures[1][k] for k in figures[0]], rtol=1e-5)


def test_pairs_of_a_full_block_are_found_in_little_memory():
    numbers = np.random.default_rng(3).integers(0, 5000, word_order.GATHERED)
    numbers[np.random.default_rng(4).integers(0, len(numbers), 4000)] = 0
    numbers[-1] = 0
    whole = word_order.distinct_pairs(np.cumsum(numbers == 0), numbers - 2)
    packed = word_order.packed(numbers)
    tracemalloc.start()
    found = word_order.block_pairs(len(numbers), packed)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert all(np.array_equal(a, b) for a, b in zip(found, whole))
    assert peak < 6 * numbers.nbytes
    assert [len(x) for x in word_order.block_pairs(0, word_order.packed(numbers[:0]))] == [0, 0, 0]


def test_shuffled_words_are_rejected(prose):
    judged = perplexity.quality_verdicts(prose).where("NOT base_failed").withColumn("mixed", F.expr("doc_id < 1000 AND doc_id % 20 = 0")).toPandas()
    assert len(judged) > 500
    assert not judged[judged.mixed].in_order.any()
    assert judged[~judged.mixed].in_order.all()


def test_blocks_send_each_pair_once_however_many_texts_share_it(spark, prose):
    weighted = perplexity.weigh_copies(prose).coalesce(1)
    words = word_order.known_words(prose, "text")
    blocks = word_order.number_words(weighted, words)
    assert blocks.count() == 1
    sent = word_order.send_pairs(blocks, 15).agg(F.count("part"), F.sum("size")).first()
    assert tuple(sent) == (15, word_order.count_pairs(weighted, words).count())
